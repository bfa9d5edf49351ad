"""Change detection and scan pruning for incremental loads."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from retail_star.functions.clock import day_of
from retail_star.sources.workspace import materialize_with_metrics

# A hash table of this many integer keys uses tens of megabytes.
MAX_BROADCAST_KEYS = 2_000_000


def count_by_date(df: DataFrame, time_col: str) -> dict[str, int]:
    """Count rows per date of ``time_col``. Inputs are append-only, so an unchanged count means no new rows."""
    return {
        str(day): n_rows
        for day, n_rows in df.groupBy(day_of(time_col)).count().collect()
    }


def changed_dates(
    counts: Mapping[str, int], previous_counts: Mapping[str, int]
) -> list[date]:
    return sorted(
        date.fromisoformat(day)
        for day, n_rows in counts.items()
        if previous_counts.get(day) != n_rows
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key_col: str) -> DataFrame:
    """Return a superset of the rows whose integer ``key_col`` is in ``keys_df``, without shuffling ``df``.

    When IDs increase over time, a min/max range filter lets the scan skip most files. If the key set is small
    enough, a broadcast semi join also removes the remaining unmatched rows.
    """
    metric_exprs = {
        "n_keys": count("*"),
        "lowest": F.min(key_col),
        "highest": F.max(key_col),
    }
    distinct_keys_df, metrics = materialize_with_metrics(
        keys_df.select(key_col).distinct(), "keys", **metric_exprs
    )
    in_range_df = df.filter(col(key_col).between(metrics["lowest"], metrics["highest"]))
    return (
        in_range_df.join(broadcast(distinct_keys_df), key_col, "left_semi")
        if metrics["n_keys"] <= MAX_BROADCAST_KEYS
        else in_range_df
    )
