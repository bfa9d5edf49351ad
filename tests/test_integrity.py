"""Tests for the integrity report: edge-case rows, hot keys and shuffle behavior."""

from __future__ import annotations

from retail_star.plans.quality import validation
from retail_star.plans.quality.validation import check_integrity
from tests.support import make_input_df, collect_sorted_rows
from tests.test_plans import count_shuffled_rows
from tests.test_scaling import max_partition_rows, count_line_shuffles

NOON = "2024-03-01 12:00"


def run_integrity_checks(
    spark, lines_df, tickets=((1, "s", NOON),), product_ids=("p",)
):
    return check_integrity(
        make_input_df(
            spark,
            "tickets",
            [
                (ticket_id, 7, store_id, sold_at, NOON)
                for ticket_id, store_id, sold_at in tickets
            ],
        ),
        lines_df,
        make_input_df(spark, "stores", [("s", "One", 1, 2, None)]),
        make_input_df(
            spark,
            "products",
            [(product_id, "Milk", 3, "dairy") for product_id in product_ids],
        ),
    )


def generate_lines(spark, n_lines, ticket_id_expr, line_no_expr):
    return spark.range(n_lines).selectExpr(
        f"{ticket_id_expr} ticket_id", f"int({line_no_expr}) line_no", "'p' product_id"
    )


def test_lines_are_shuffled_once(spark, as_on_a_cluster):
    lines_df = generate_lines(spark, 5000, "id DIV 5", "1 + id % 5")
    assert count_line_shuffles(run_integrity_checks(spark, lines_df), lines_df) == 1


def test_null_keys_duplicate_ids_and_extreme_line_numbers_are_counted(
    spark, as_on_a_cluster
):
    tickets = [
        (1, "s", NOON),
        (1, "s", NOON),
        (2, "gone", None),
        (2, None, NOON),
        (None, "s", NOON),
    ]
    line_numbers = [
        -(2**31),
        -1,
        0,
        1,
        1,
        1023,
        1023,
        1024,
        2048,
        2**31 - 1,
        None,
        None,
    ]
    orphan_lines = [
        (None, 1, None),
        (None, 2, "p"),
        (9, 3, "p"),
        (9, 3, "gone"),
        (9, 4, "twice"),
        (9, None, "p"),
    ]
    lines_df = make_input_df(
        spark,
        "ticket_lines",
        [
            (*line, 1, 3, NOON)
            for line in [(1, n, "p") for n in line_numbers] + orphan_lines
        ],
    )
    assert collect_sorted_rows(
        run_integrity_checks(spark, lines_df, tickets, ["p", "twice", "twice"])
    ) == [
        ("line_after_gap", 16, 5),
        ("line_null_product", 16, 1),
        ("line_repeats", 19, 3),
        ("line_unknown_product", 16, 1),
        ("line_without_ticket", 16, 5),
        ("ticket_null_store", 4, 1),
        ("ticket_null_time", 4, 1),
        ("ticket_repeats", 5, 1),
        ("ticket_unknown_store", 4, 1),
        ("ticket_without_lines", 4, 2),
    ]


def test_duplicates_are_aggregated_before_the_shuffle(spark, as_on_a_cluster):
    report_df = run_integrity_checks(
        spark, generate_lines(spark, 100_000, "1L", "2 + id % 2")
    )
    assert max(count_shuffled_rows(report_df)) < 1000
    assert {("line_repeats", 100_000, 99_998), ("line_after_gap", 2, 1)} < set(
        collect_sorted_rows(report_df)
    )


def test_oversized_ticket_is_split_across_partitions(spark, as_on_a_cluster):
    lines_df = generate_lines(spark, 100_000, "1L", "1 + id").filter(
        "line_no NOT IN (2047, 4096)"
    )
    empty_orphans_df = spark.range(0).selectExpr(
        "id AS ticket_id", "id AS block_no", "false AS has_ticket"
    )
    assert (
        max_partition_rows(
            validation._flag_lines(
                lines_df.selectExpr("*", "1 AS n_copies"), empty_orphans_df
            )
        )
        < 60_000
    )
    assert ("line_after_gap", 99_998, 2) in collect_sorted_rows(
        run_integrity_checks(spark, lines_df)
    )
