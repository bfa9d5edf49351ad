"""Incremental loads must pick up new rows, even for loaded dates, and leave outputs unchanged when there are none."""

from __future__ import annotations

import csv
import json
from datetime import date
from pathlib import Path

import pytest

from retail_star.jobs import JOBS
from retail_star.operators import feeds
from retail_star.plans import loads
from retail_star.plans.loads.lines import (
    TICKETS_PER_RANGE,
    ClosedDateError,
    EditableLines,
)
from tests.support import assert_matches_sql_definition, make_input_df, write_tables


def make_pages(crawl_id, page, **prices):
    """Build a synthetic category page and store feed page that list the same IDs."""
    records = [
        {"id": record_id, "title": f"{record_id} {price}", "price": price}
        for record_id, price in prices.items()
    ]
    bodies = {
        "dairy": {"items": records},
        "stores": {"data": {"finalResult": [{"data": record} for record in records]}},
    }
    return [
        (crawl_id, feed, page, 200, json.dumps(body), "2024-03-20")
        for feed, body in bodies.items()
    ]


def make_crawls(**start_times):
    return [
        (int(name[1:]), 1, f"2024-03-{start_time}", 0, 0, 20)
        for name, start_time in start_times.items()
    ]


INITIAL_TABLES = {
    "categories": [("snacks", 1), ("dairy", 2)],
    "crawls": make_crawls(c1="01 08:00", c3="20 08:00"),
    "landed_pages": [
        *make_pages(1, 0, a=10, b=10, c=10),
        *make_pages(3, 0, a=30, b=30, d=30, k=30),
        *make_pages(3, 2, e=30),
    ]
    + make_pages(5, 0, f=50),
    "stores": [("k", "known", 1, 2, "kiosk"), ("z", "unseen", 1, 2, "kiosk")],
    "products": [("k", "known", 1, "dairy"), ("z", "unseen", 1, "dairy")],
    "tickets": [
        (1, 7, "k", "2024-03-01", "2024-03-01"),
        (4, 7, "k", "2024-03-20 09:00", "2024-03-20 09:00"),
    ],
    "ticket_lines": [
        (1, 1, "k", 1, 10, "2024-03-01"),
        (3, 1, "a", 3, 10, "2024-03-02"),
        (4, 1, "z", 4, 10, "2024-03-20 09:00"),
    ],
    "line_edits": [(1, 1, 1, "upsert", "k", 5, 10, "2024-03-20 09:00")],
}

# Late-arriving data: a crawl, a page that fills a gap, a page that removes IDs from a crawl, and rows for a loaded date.
NEW_ROWS = {
    "crawls": make_crawls(c2="01 18:00", c5="20 18:00"),
    "landed_pages": [
        *make_pages(2, 0, a=20, c=20),
        *make_pages(3, 1, g=30),
        (
            3,
            "snacks",
            0,
            200,
            '{"items": [{"id": "b"}, {"id": "d"}, {"id": "k"}]}',
            "2024-03-21",
        ),
    ],
    "tickets": [
        (3, 8, "k", "2024-03-01", "2024-03-20 18:00"),
        (5, 8, "a", "2024-03-21", "2024-03-21"),
    ],
    "ticket_lines": [
        (1, 2, "a", 2, 10, "2024-03-20 18:00"),
        (5, 1, "a", 5, 10, "2024-03-21"),
    ],
    "line_edits": [
        (2, 1, 1, "upsert", "k", 6, 10, "2024-03-20 08:00"),
        (3, 4, 1, "delete", None, None, None, "2024-03-20 18:00"),
    ],
}
UPDATED_TABLES = {
    name: rows + NEW_ROWS.get(name, []) for name, rows in INITIAL_TABLES.items()
}


@pytest.fixture
def folders(tmp_path):
    initial_dir = write_tables(tmp_path / "earlier", **INITIAL_TABLES)
    updated_dir = write_tables(tmp_path / "later", **UPDATED_TABLES)
    return initial_dir, updated_dir, str(tmp_path / "out")


@pytest.mark.parametrize(
    "name",
    [
        *(
            "upsert_stores",
            "upsert_products",
            "backfill_crawl_catalogs",
            "product_price_history",
        ),
        *("incremental_line_load", "refresh_daily_sales", "apply_line_edits"),
    ],
)
def test_incremental_run_matches_full_load_and_rerun_is_a_noop(
    spark, folders, monkeypatch, name
):
    initial_dir, updated_dir, output_dir = folders
    for data_dir in (initial_dir, updated_dir):
        assert_matches_sql_definition(
            JOBS[name](spark, data_dir, output_dir), name, data_dir
        )
    written_paths = set(Path(output_dir).rglob("*"))
    monkeypatch.delattr(feeds, "parse_pages")
    assert_matches_sql_definition(
        JOBS[name](spark, updated_dir, output_dir), name, updated_dir
    )
    assert set(Path(output_dir).rglob("*")) == written_paths


def test_late_rows_for_closed_date_raise_an_error(spark, folders):
    initial_dir, updated_dir, output_dir = folders
    loads.incremental_line_load(
        spark, initial_dir, output_dir, complete_before=date(2024, 3, 21)
    )
    with pytest.raises(ClosedDateError, match="2024-03-20"):
        loads.incremental_line_load(spark, updated_dir, output_dir)


def test_edit_rewrites_only_the_affected_ticket_range_partition(spark, tmp_path):
    editable_lines = EditableLines(spark, str(tmp_path))
    noon = "2024-03-01 12:00"
    editable_lines.absorb(
        make_input_df(
            spark,
            "ticket_lines",
            [(n * TICKETS_PER_RANGE, 1, "p", 1, 1, noon) for n in range(3)],
        )
    )
    unaffected_files = editable_lines.table.read(["1", "2"]).inputFiles()
    editable_lines.apply(
        make_input_df(
            spark, "line_edits", [(1, 0, 1, "delete", None, None, None, noon)]
        )
    )
    assert (
        editable_lines.current().count() == 2
        and editable_lines.table.read(["1", "2"]).inputFiles() == unaffected_files
    )
