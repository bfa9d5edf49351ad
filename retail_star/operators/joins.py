"""Many-to-one joins that tolerate skewed join keys on the many side.

Spark broadcasts the lookup side when its runtime size is small enough. Otherwise, adaptive query execution (AQE)
splits skewed partitions, but only if both sides are shuffled for this join alone and nothing downstream relies on
that partitioning. Null-safe equality ensures both, because its shuffle keys differ from those of any aggregation
on the same columns. It also means that null keys match each other.

Two consecutive joins of this kind on the same key do share a partitioning, which prevents skew splitting. Use a
plain ``join`` when both tables have one row per key. Deduplicate before joining: Spark detects skew from
compressed size, and duplicate rows compress to almost nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, lit


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Enrich ``rows`` with the non-key columns of ``lookup``, which should have at most a few rows per join key."""
    key_aliases = {column: f"_key_{column}" for column in _normalize_join_keys(on)}
    join_condition = expr(
        " AND ".join(f"`{left}` <=> `{right}`" for left, right in key_aliases.items())
    )
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def semi_join(rows: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows whose join key is in ``keys``, which should be distinct."""
    return lookup_join(rows, keys.select(*_normalize_join_keys(on)), on, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows whose join key is not in ``keys``, which should be distinct."""
    return lookup_join(rows, keys.select(*_normalize_join_keys(on)), on, "left_anti")


def flag_known(
    rows: DataFrame, keys: DataFrame, on: str | Sequence[str], flag: str
) -> DataFrame:
    """Add a boolean column ``flag`` indicating whether the row's join key is in ``keys``, which must be distinct."""
    flagged_keys = keys.select(*_normalize_join_keys(on), lit(True).alias(flag))
    return lookup_join(rows, flagged_keys, on).withColumn(flag, isnotnull(flag))


def _normalize_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
