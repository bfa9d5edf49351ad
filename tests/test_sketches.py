"""Tests for sketch accuracy on inputs too large for exact results."""

from __future__ import annotations

from decimal import Decimal

import pytest

from retail_star.plans.sketches.audiences import (
    build_reach_sketches,
    roll_up_reach,
    estimate_audience_overlap,
)
from retail_star.plans.sketches.distributions import (
    find_heavy_hitters,
    compute_ticket_total_percentiles,
)
from tests.support import make_input_df, collect_sorted_rows

NOON = "2024-03-01 12:00"


@pytest.fixture
def many_tickets(spark):
    """Return tickets for stores 0 and 1, which have 300,000 customers each and 100,000 in common."""
    return spark.range(0, 600_000, numPartitions=6).selectExpr(
        "id AS ticket_id",
        "IF(id < 300000, id, id - 100000) AS customer_id",
        "string(id DIV 300000) AS store_id",
        f"timestamp_ntz'{NOON}' AS sold_at",
    )


def test_reach_rollup_counts_distinct_customers(many_tickets):
    overall = (
        roll_up_reach(build_reach_sketches(many_tickets))
        .filter("store_id IS NULL AND week_start IS NULL")
        .first()
    )
    assert (overall.n_tickets, overall.n_customers) == (
        600_000,
        pytest.approx(500_000, rel=0.03),
    )


def test_large_audience_overlap_estimate_is_within_error_bound(spark, many_tickets):
    stores = make_input_df(
        spark,
        "stores",
        [("0", None, None, None, "kiosk"), ("1", None, None, None, "market")],
    )
    ((_, _, *estimates),) = collect_sorted_rows(
        estimate_audience_overlap(many_tickets, stores)
    )
    assert estimates == pytest.approx([300_000, 300_000, 100_000], rel=0.03)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    lines = spark.range(0, 400_000, numPartitions=6).selectExpr(
        "id AS ticket_id",
        "1 AS line_no",
        "CASE WHEN id < 800 THEN 'just enough' WHEN id < 1199 THEN 'just too few' ELSE string(id) END AS product_id",
        f"timestamp_ntz'{NOON}' AS loaded_at",
    )
    assert collect_sorted_rows(find_heavy_hitters(lines).drop("week_start")) == [
        ("just enough", 400_000, pytest.approx(800, abs=120))
    ]


def test_percentiles_preserve_cents_beyond_double_precision(spark):
    price = Decimal("9999999999999999.99")
    tickets = make_input_df(
        spark, "tickets", [(ticket_id, 1, None, NOON, NOON) for ticket_id in (1, 2, 3)]
    )
    lines = make_input_df(
        spark,
        "ticket_lines",
        [(ticket_id, 1, "p", ticket_id, price, NOON) for ticket_id in (1, 2, 3)],
    )
    percentiles = compute_ticket_total_percentiles(
        tickets, lines, make_input_df(spark, "stores", [])
    )
    assert collect_sorted_rows(
        percentiles.select("n_tickets", "p50", "p90", "p99")
    ) == [(3, 2 * price, 3 * price, 3 * price)]


def test_percentiles_preserve_order_of_totals_that_are_equal_as_doubles(spark):
    prices = [Decimal(9 * 10**17 + cents) / 100 for cents in range(1, 1001)]
    tickets = make_input_df(
        spark,
        "tickets",
        [(ticket_id, 1, None, NOON, NOON) for ticket_id in range(1000)],
    )
    lines = make_input_df(
        spark,
        "ticket_lines",
        [(ticket_id, 1, "p", 1, price, NOON) for ticket_id, price in enumerate(prices)],
    )
    percentiles = compute_ticket_total_percentiles(
        tickets, lines, make_input_df(spark, "stores", [])
    )
    assert collect_sorted_rows(percentiles.select("p50", "p90", "p99")) == [
        (prices[499], prices[899], prices[989])
    ]
