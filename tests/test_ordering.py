"""Compare range-partitioned operators with the window functions they replace, using groups that span many ranges."""

from __future__ import annotations

import statistics
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, first, last, row_number, zeroifnull

from retail_star.operators import ordering
from tests.support import assert_same_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def rows(spark):
    """Return a DataFrame with a null key in half of the rows and a long run of null values."""
    return spark.range(0, 2000, numPartitions=5).selectExpr(
        "id",
        "IF(id % 2 = 0, NULL, string(id % 14)) AS key",
        "IF(id BETWEEN 300 AND 1500 OR id % 5 = 0, NULL, pmod(hash(id), 40) - 20) AS value",
    )


def test_row_numbers_are_consecutive_and_follow_sort_order(rows):
    order_by = [desc("key"), "id"]
    numbered_df, row_count = ordering.number_rows(rows, order_by, "n", start=7)
    assert row_count == 2000
    assert_same_rows(
        numbered_df,
        rows.withColumn(
            "n", row_number().over(Window.orderBy(*order_by)).cast("bigint") + 6
        ),
    )


@pytest.mark.parametrize("by", [["key"], []])
def test_running_aggregates_match_window_functions(rows, by):
    preceding_window = (
        Window.partitionBy(*by).orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    )
    following_window = preceding_window.rowsBetween(1, Window.unboundedFollowing)
    expected_columns = {
        "a": zeroifnull(F.sum("value").over(preceding_window)),
        "b": zeroifnull(F.sum("value").over(following_window)),
        "c": last("value", True).over(preceding_window),
        "d": first("value", True).over(following_window),
    }
    aggregates = [
        ordering.total_before,
        ordering.total_after,
        ordering.value_before,
        ordering.value_after,
    ]
    result_df = ordering.with_running_aggregates(
        rows,
        by,
        ["id"],
        **{name: agg("value") for name, agg in zip("abcd", aggregates)},
    )
    assert_same_rows(result_df, rows.withColumns(expected_columns))


def test_nearby_rows_are_joined_across_block_boundaries(rows):
    nearby_df = ordering.join_nearby_rows(rows, ["key"], ["id"], 2, "other").selectExpr(
        "id", "other.id AS other"
    )
    pairs = [
        (row_id, row_id + offset * (14 if row_id % 2 else 2))
        for row_id in range(2000)
        for offset in (-2, -1, 1, 2)
    ]
    assert collect_sorted_rows(nearby_df) == [
        (row_id, other_id) for row_id, other_id in pairs if 0 <= other_id < 2000
    ]


def test_median_bounds_are_exact(rows):
    groups = defaultdict(list)
    for _, key, value in rows.filter("value IS NOT NULL").collect():
        groups[key].append(value)
    expected = {
        (key, statistics.median_low(values), statistics.median_high(values))
        for key, values in groups.items()
    }
    assert (
        set(collect_sorted_rows(ordering.median_bounds(rows, ["key"], "value")))
        == expected
    )


def test_as_of_join_matches_latest_version_at_or_before_each_event(spark):
    events = [
        (n, key, ts)
        for n, (key, ts) in enumerate(
            (key, ts) for key in ("a", "b", None) for ts in (None, *range(60))
        )
    ]
    versions = [("a", 5, 1), ("a", 5, 2), ("a", 58, 3), ("a", None, 4), (None, 0, 5)]
    joined_df = ordering.as_of_join(
        spark.createDataFrame(events, "n int, key string, at int"),
        spark.createDataFrame(versions, "key string, since int, version int"),
        ["key"],
        ["at", "n"],
        ["since", "version"],
    )
    expected = [
        (n, None if key != "a" or ts is None or ts < 5 else 2 if ts < 58 else 3)
        for n, key, ts in events
    ]
    assert collect_sorted_rows(joined_df.select("n", "version")) == expected
