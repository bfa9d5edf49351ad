"""Incremental windowed aggregation for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from retail_star.sources.stored import StoredTable
from retail_star.sources.tables import column_names
from retail_star.sources.workspace import cached


class WindowTotals:
    """A table of measures summed by ``window_start`` and grouping keys.

    ``key_schema`` and ``measure_schema`` are DDL strings. ``processed_keys`` stores the ``dedup_key`` of every row
    included in the totals, so that no row is counted twice.
    """

    def __init__(
        self,
        path: str,
        key_schema: str,
        measure_schema: str,
        processed_keys: StoredTable,
        dedup_key: Sequence[str],
    ):
        schema = f"window_start timestamp_ntz, {key_schema}, {measure_schema}"
        self._table = StoredTable(
            processed_keys.spark, path, schema, by_date="window_start"
        )
        self._counted = processed_keys
        self._row_key = dedup_key
        self._cell = ["window_start", *column_names(key_schema)]
        self._sums = [
            zeroifnull(F.sum(name)).alias(name) for name in column_names(measure_schema)
        ]

    def add(
        self, batch_df: DataFrame, aggregate_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Add unprocessed rows to the totals. ``aggregate_fn`` reduces them to keys and measures per ``window``.

        The totals are committed first, along with the version of ``processed_keys`` that will match them. If that
        version is missing, a batch failed between the two commits, and its retry only has to append the keys.
        """
        next_version = self._counted.version() + 1
        with cached(self._counted.unseen(batch_df, self._row_key)) as new_rows:
            if self._table.progress().get("counted_version") != next_version:
                self._merge(aggregate_fn(new_rows), next_version)
            self._counted.append(new_rows)

    def read(self) -> DataFrame:
        return self._table.read()

    def _merge(self, batch_totals: DataFrame, processed_keys_version: int) -> None:
        with cached(
            batch_totals.withColumn("window_start", col("window.start")).drop("window")
        ) as increments:
            dates = self._table.partitions_of(increments)
            merged = (
                self._table.read(dates)
                .unionByName(increments)
                .groupBy(*self._cell)
                .agg(*self._sums)
            )
            self._table.replace(merged, dates, counted_version=processed_keys_version)
