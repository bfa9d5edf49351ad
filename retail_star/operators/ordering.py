"""Skew-resistant row numbering, running totals and previous/next values.

A window function processes each group in a single task. These operators range-partition the rows instead, so a
large group is split across several partitions of similar size, identified by the ``_span`` column. Each partition
is processed independently and then adjusted with the carry-over from the group's other partitions. Only groups
that cross a partition boundary need a carry-over, so there are at most two per partition. The number of range
partitions equals the number of shuffle partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    get,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from retail_star.operators.joins import lookup_join
from retail_star.operators.ranking import keep_first
from retail_star.session import choose_task_count
from retail_star.sources.workspace import materialize

_SPAN = "_span"
_SEQUENCE = "_sequence"

_SAMPLES_PER_SPAN = 20


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str, start: int = 0
) -> tuple[DataFrame, int]:
    """Return the rows numbered consecutively from ``start``, and the row count. ``order`` should be unique."""
    sorted_df = _sorted_spans(df, order)
    offsets, total = {}, 0
    for partition_id, min_seq, size in sorted(
        sorted_df.groupBy(_SPAN).agg(F.min(_SEQUENCE), count("*")).collect()
    ):
        offsets[partition_id] = start + total - min_seq
        total += size
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    numbered = sorted_df.withColumn(
        output_col, expr(f"{_SEQUENCE} + array({offsets_sql})[{_SPAN}]")
    )
    return numbered.drop(_SPAN, _SEQUENCE), total


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """An aggregate over a row's preceding or following rows, evaluated by :func:`with_running_aggregates`."""

    value: Column | str
    adds: bool
    from_later_rows: bool

    def per_span(self) -> Column:
        """Return a group's partial aggregate for one partition, to carry over to its other partitions."""
        if self.adds:
            return F.sum(self.value)
        agg_func = min_by if self.from_later_rows else max_by
        return agg_func(self.value, when(isnotnull(self.value), col(_SEQUENCE)))

    def along(self, value: Column | str, by: Sequence[str], order_col: str) -> Column:
        """Return the aggregate as a window expression over a partition's rows or a group's partial aggregates."""
        sort_order = desc(order_col) if self.from_later_rows else asc(order_col)
        window = (
            Window.partitionBy(*by)
            .orderBy(sort_order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (F.sum(value) if self.adds else last(value, ignorenulls=True)).over(
            window
        )

    def combine(self, local: Column, carry: Column) -> Column:
        return (
            zeroifnull(local) + zeroifnull(carry)
            if self.adds
            else coalesce(local, carry)
        )


def total_before(value: Column | str) -> RunningAggregate:
    """Sum ``value`` over the group's preceding rows; 0 for its first row."""
    return RunningAggregate(value, adds=True, from_later_rows=False)


def total_after(value: Column | str) -> RunningAggregate:
    """Sum ``value`` over the group's following rows; 0 for its last row."""
    return RunningAggregate(value, adds=True, from_later_rows=True)


def value_before(value: Column | str) -> RunningAggregate:
    """Take the previous non-null value in the group."""
    return RunningAggregate(value, adds=False, from_later_rows=False)


def value_after(value: Column | str) -> RunningAggregate:
    """Take the next non-null value in the group."""
    return RunningAggregate(value, adds=False, from_later_rows=True)


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, evaluated within each ``by`` group. ``order`` should be unique in a group."""
    if not by:
        # A constant key avoids Spark's unpartitioned window warning. That window only sees one row per partition.
        return with_running_aggregates(
            df.withColumn("_all", lit(True)), ["_all"], order, **aggs
        ).drop("_all")
    sorted_df = _sorted_spans(df, [*by, *order])
    local_keys = [_SPAN, *by]
    carry_aggs = {f"_outside_{name}": agg for name, agg in aggs.items()}
    carry_df = (
        sorted_df.groupBy(*local_keys)
        .agg(*(agg.per_span().alias(column) for column, agg in carry_aggs.items()))
        .withColumns(
            {column: agg.along(column, by, _SPAN) for column, agg in carry_aggs.items()}
        )
        .dropna(how="all", subset=list(carry_aggs))
    )
    local_df = sorted_df.withColumns(
        {
            name: agg.along(agg.value, local_keys, _SEQUENCE)
            for name, agg in aggs.items()
        }
    )
    combined = {
        name: agg.combine(col(name), col(f"_outside_{name}"))
        for name, agg in aggs.items()
    }
    return (
        lookup_join(local_df, broadcast(carry_df), local_keys)
        .withColumns(combined)
        .drop(_SPAN, _SEQUENCE, *carry_aggs)
    )


def join_nearby_rows(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    max_offset: int,
    output_col: str,
) -> DataFrame:
    """Pair each row with every other row of its group at most ``max_offset`` positions away.

    The struct column ``output_col`` holds the other row's ``order`` columns, which must be unique in a group. The
    sorted rows are split into small blocks that overlap by ``max_offset``, and the window is partitioned by block.
    """
    numbered, _ = number_rows(df, [*by, *order], "_place", start=max_offset)
    first_block, own_block, last_block = (
        expr(f"(_place + {offset}) DIV {100 * max_offset + 1}")
        for offset in (-max_offset, 0, max_offset)
    )
    window = (
        Window.partitionBy("_block", *by)
        .orderBy("_place")
        .rowsBetween(-max_offset, max_offset)
    )
    return (
        numbered.withColumn("_block", explode(sequence(first_block, last_block)))
        .withColumn(output_col, collect_list(struct(*order)).over(window))
        .filter(col("_block") == own_block)
        .select(*df.columns, explode(output_col).alias(output_col))
        .filter(col(output_col) != struct(*order))
    )


def median_bounds(
    df: DataFrame, by: Sequence[str], value: str, weight: str | None = None
) -> DataFrame:
    """Return the exact lower and upper median of ``value`` per group, as ``lower_middle`` and ``upper_middle``.

    The two are equal for an odd count. ``weight`` optionally names a frequency column; by default each row counts once.
    """
    histogram = (
        df.filter(isnotnull(value))
        .groupBy(*by, value)
        .agg(F.sum(weight or lit(1)).alias("_equal"))
    )
    ranked = with_running_aggregates(
        histogram,
        by,
        [value],
        _below=total_before("_equal"),
        _above=total_after("_equal"),
    )
    median_rows = ranked.filter("abs(_below - _above) <= _equal")
    return median_rows.groupBy(*by).agg(
        F.min(value).alias("lower_middle"), F.max(value).alias("upper_middle")
    )


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    on: Sequence[str],
    event_order: Sequence[str],
    version_order: Sequence[str],
    n_events: int | None = None,
) -> DataFrame:
    """Left-join each event to the latest version of its join key at or before the event time.

    ``event_order`` and ``version_order`` each list a time column followed by tiebreakers. Both sides are unioned
    into one timeline and versions are forward-filled, so the cost is one sort regardless of the number of versions
    per key. Range boundaries are precomputed from a sample of the events, and each range is seeded with a copy of
    the last version before it. Pass an approximate ``n_events`` to avoid counting the events.
    """
    (event_time, *event_tiebreakers), (version_time, *version_tiebreakers) = (
        event_order,
        version_order,
    )
    value_cols = [column for column in versions.columns if column not in on]

    def build_sort_key(time_col: str, is_event: bool, salt: Column) -> Column:
        return struct(
            *on,
            col(time_col).alias("_time"),
            lit(is_event).alias("_is_event"),
            salt.alias("_lot"),
        )

    salt = xxhash64(*event_tiebreakers)
    n_partitions = choose_task_count(events.sparkSession)
    sample_interval = 1 + (events.count() if n_events is None else n_events) // (
        n_partitions * _SAMPLES_PER_SPAN
    )
    keyed_events = events.withColumn("_place", build_sort_key(event_time, True, salt))
    sample = keyed_events.filter(salt % sample_interval == 0).agg(
        sort_array(collect_set("_place")).alias("places")
    )
    bounds = materialize(
        sample.selectExpr(
            f"filter(places, (_, i) -> i % {_SAMPLES_PER_SPAN} = 0) places"
        ),
        "bounds",
    )

    deduped_versions = keep_first(
        versions.dropna(subset=[*on, version_time]),
        [*on, version_time],
        [*map(desc, version_tiebreakers)],
    )
    version_cols = [
        build_sort_key(version_time, False, expr("0L")).alias("_place"),
        struct(*value_cols).alias("_version"),
    ]
    keyed_versions = materialize(
        _with_span(deduped_versions.select(*on, *version_cols), bounds, n_partitions),
        "versions",
    )
    last_versions = keyed_versions.groupBy(_SPAN).agg(
        max_by(struct(*on, "_place", "_version"), "_place").alias("last")
    )
    partitions = bounds.selectExpr(
        f"explode(sequence(0, size(places))) {_SPAN}", "true AS _all"
    ).join(last_versions, _SPAN, "left")
    seed_versions = partitions.select(
        _SPAN, value_before("last").along("last", ["_all"], _SPAN).alias("last")
    ).dropna()

    timeline = _with_span(keyed_events, bounds, n_partitions).unionByName(
        keyed_versions.unionByName(seed_versions.select(_SPAN, "last.*")),
        allowMissingColumns=True,
    )
    current = value_before("_version").along("_version", [_SPAN, *on], "_place")
    return (
        timeline.withColumn("_current", current)
        .filter("_version IS NULL")
        .select(*events.columns, "_current.*")
    )


def _with_span(df: DataFrame, bounds: DataFrame, n_partitions: int) -> DataFrame:
    """Assign each row a range partition id by binary search for ``_place`` in the boundary array in ``bounds``."""
    df = df.withColumn(_SPAN, lit(0))
    for power in reversed(range(n_partitions.bit_length() + 1)):
        candidate_id = col(_SPAN) + (1 << power)
        meets_lower_bound = get(bounds.scalar(), candidate_id - 1) <= col("_place")
        df = df.withColumn(
            _SPAN, when(meets_lower_bound, candidate_id).otherwise(col(_SPAN))
        )
    return df


def _sorted_spans(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    # Spark resamples range boundaries for every job, so materialize the result to keep partition ids stable.
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    position_cols = {
        _SPAN: spark_partition_id(),
        _SEQUENCE: monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_cols), "spans")
