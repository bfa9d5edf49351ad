from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from retail_star.functions import clock
from retail_star.functions.draws import uniform_int
from retail_star.functions.numbers import coerce_price
from retail_star.functions.sphere import z_order_key
from tests.support import collect_sorted_rows


def apply_to_texts(spark, column_func, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_func("text")).collect())


def test_prices_are_rounded_half_away_from_zero(spark):
    expected = {
        "12": "12",
        " 12 ": "12",
        "1e3": "1000",
        ".5": "0.5",
        "5.": "5",
        "+7": "7",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "0.005": "0.01",
        "9999999999999999.99": "9999999999999999.99",
    }
    assert apply_to_texts(spark, coerce_price, expected) == {
        text: Decimal(price) for text, price in expected.items()
    }


def test_invalid_prices_become_zero_and_nulls_are_preserved(spark):
    invalid_prices = [
        "",
        "n/a",
        "1,200",
        "1_000",
        "12d",
        "NaN",
        "inf",
        "true",
        "۱۲۰۰",
        "12\n",
        "\t12",
        "1e30",
        "1e-999999999",
    ]
    assert apply_to_texts(spark, coerce_price, [*invalid_prices, None]) == {
        **dict.fromkeys(invalid_prices, 0),
        None: None,
    }


def test_clock_functions_ignore_dst_gap_in_session_time_zone(spark):
    df = spark.range(1).select(
        clock.timestamp_ntz_literal("2024-03-10 02:44:59.999999").alias("at")
    )
    slot_start = clock.time_slot_start(clock.time_slot_index("at", 15), 15)
    result_df = df.select(
        clock.format_timestamp("at"),
        clock.week_start_of("at"),
        slot_start,
        col("at") - clock.minute_interval(30),
    )
    assert collect_sorted_rows(result_df.toDF(*"abcd")) == [
        (
            "2024-03-10 02:44:59",
            date(2024, 3, 4),
            datetime(2024, 3, 10, 2, 30),
            datetime(2024, 3, 10, 2, 14, 59, 999999),
        )
    ]


def test_pre_epoch_timestamps_round_down_to_slot_start(spark):
    df = spark.range(1).select(
        clock.timestamp_ntz_literal("1969-12-31 23:59:59.5").alias("at")
    )
    assert collect_sorted_rows(
        df.select(clock.time_slot_start(clock.time_slot_index("at", 30), 30).alias("a"))
    ) == [(datetime(1969, 12, 31, 23, 30),)]


def test_uniform_int_samples_are_uniform_and_independent(spark):
    samples_df = spark.range(100_000).select(
        uniform_int(1, 10, 42, "a", "id").alias("a"),
        uniform_int(1, 5, 42, "b", "id").alias("b"),
    )
    counts = {
        (a, b): count for a, b, count in samples_df.groupBy("a", "b").count().collect()
    }
    assert counts.keys() == {(a, b) for a in range(1, 11) for b in range(1, 6)}
    assert all(abs(count - 2000) < 5 * math.sqrt(2000) for count in counts.values())


def test_uniform_int_rejects_empty_range():
    with pytest.raises(ValueError):
        uniform_int(1, 0, 42, "a", "id")


def test_z_order_keeps_quadrants_contiguous(spark):
    points = [
        (lat + offset, lon + offset)
        for lat in (10.0, -80.0)
        for lon in (-80.0, -170.0)
        for offset in (0, 60)
    ]
    sorted_points = (
        spark.createDataFrame(points, "lat double, lon double")
        .orderBy(z_order_key())
        .collect()
    )
    quadrants = [(lat > 0, lon > -90) for lat, lon in sorted_points]
    assert quadrants == sorted(quadrants)
