"""Tests for shuffle behavior and line ID stability when publishing deltas."""

from __future__ import annotations

from retail_star.operators import receipts
from tests.support import make_input_df
from tests.test_scaling import count_line_shuffles, read_sample_tables

NOON = "2024-03-01 12:00"


def publish_lines(publisher, line_keys):
    tables = {
        "stores": [],
        "products": [],
        "tickets": [(ticket_id, 7, None, NOON, NOON) for ticket_id in (1, 2)],
        "ticket_lines": [(*key, "p", 1, 1, NOON) for key in line_keys],
    }
    return publisher.publish(
        *(make_input_df(publisher.spark, name, rows) for name, rows in tables.items())
    )


def test_lines_are_edited_and_numbered_in_one_shuffle(spark, as_on_a_cluster):
    tickets_df, lines_df, edits_df = read_sample_tables(
        spark, "tickets", "ticket_lines", "line_edits"
    )
    assert (
        count_line_shuffles(
            receipts.build_line_fact(
                tickets_df, receipts.apply_line_edits(lines_df, edits_df)
            ),
            lines_df,
        )
        == 1
    )
