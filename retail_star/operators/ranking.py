"""Top-N and deduplication per group.

Spark applies a small rank limit in every input partition before it shuffles, so a group sends at most ``limit``
rows per partition to the task that ranks it, however large the group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def keep_first(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``by``, keeping the first row in ``order``. Null keys form their own group."""
    return top_n_per_group(df, by, order, 1, "_rank").drop("_rank")


def get_latest_revisions(df: DataFrame, key: str) -> DataFrame:
    """Return the row with the highest ``revision`` for each key, dropping the ``revision`` column."""
    return keep_first(df, [key], [desc("revision")]).drop("revision")
