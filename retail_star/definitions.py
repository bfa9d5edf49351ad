"""Reference implementations of the jobs in plain DuckDB SQL.

Each job with an exactly specifiable result has a ``.sql`` file of the same name next to its module. The SQL favours
obvious correctness over scalability; the tests compare job output against it. A file can declare dependencies on
other files with a ``-- uses: first, second`` line.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


def sql_definition(name: str) -> str | None:
    """Return the job's reference SQL as a single query over the input tables, or ``None`` if it has none."""
    if name not in _load_sql_definitions():
        return None
    deps, pending = {}, [name]
    while pending:
        cte = pending.pop()
        deps[cte] = re.findall(
            r"\w+",
            " ".join(
                re.findall(
                    r"^-- uses: (.+)$", _load_sql_definitions()[cte], re.MULTILINE
                )
            ),
        )
        pending += [dep for dep in deps[cte] if dep not in deps]
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_definitions()[cte]})"
        for cte in TopologicalSorter(deps).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_sql_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }
