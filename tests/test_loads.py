"""Repeated, reordered and interrupted loads must produce the same result as a single clean load."""

from __future__ import annotations

import json
from datetime import date, datetime
from retail_star.operators.feeds import read_product_records
from retail_star.plans import loads
from retail_star.plans.loads.dimensions import backfill_snapshots
from retail_star.plans.loads.files import load_page_files, load_ticket_files
from retail_star.plans.loads.lines import LineLoader
from retail_star.sources.stored import StoredTable
from retail_star.sources.tables import read_tables
from tests.support import (
    assert_matches_sql_definition,
    make_input_df,
    collect_sorted_rows,
)


def test_page_load_quarantines_malformed_lines_and_is_idempotent(spark, tmp_path):
    response = {"crawl_id": 1, "feed": "stores", "page": 0, "status": 200, "body": ""}
    valid_line = json.dumps(response | {"fetched_at": "2024-03-10T02:30:00"})
    # Synthetic malformed lines: truncated JSON, a type mismatch, a missing page key and a non-object value.
    malformed_lines = [
        valid_line[:30],
        valid_line.replace("200", '"OK"'),
        '{"status": 200}',
        "[1]",
    ]
    (tmp_path / "responses.jsonl").write_text(
        "\n".join([valid_line, "", *malformed_lines, valid_line])
    )
    for _ in range(2):
        pages_df = load_page_files(
            spark, str(tmp_path / "responses.jsonl"), str(tmp_path)
        )
    assert collect_sorted_rows(pages_df) == [
        (1, "stores", 0, 200, "", datetime(2024, 3, 10, 2, 30))
    ]
    assert (tmp_path / "pages" / "feed=stores").is_dir()
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "unreadable_lines"))
    ) == [("responses.jsonl", line) for line in sorted(malformed_lines)]


def test_reloading_ticket_file_replaces_its_imported_and_rejected_rows(spark, tmp_path):
    def read_rejected_rows():
        table = StoredTable(
            spark,
            str(tmp_path / "rejected_ticket_records"),
            "file_name string, reason string",
        )
        return collect_sorted_rows(table.read())

    # The invalid records are synthetic.
    initial_files = [
        ("a", "2024-03-01", "header\n1,,,,,,,,\n2,,,,north,,,,\n3\n"),
        ("b", "2024-03-01", "header\n1,,,,,,,,\n,,,,,,,,"),
    ]
    load_ticket_files(
        make_input_df(spark, "ticket_files", initial_files), str(tmp_path)
    )
    assert read_rejected_rows() == [
        ("a", "bad_lat"),
        ("a", "field_count"),
        ("b", "no_ticket_id"),
    ]

    imported_df = load_ticket_files(
        make_input_df(
            spark, "ticket_files", [("a", "2024-04-09", "header\n2,,,,,,,,")]
        ),
        str(tmp_path),
    )
    assert collect_sorted_rows(imported_df.select("file_name", "ticket_id")) == [
        ("a", 2),
        ("b", 1),
    ]
    assert read_rejected_rows() == [("b", "no_ticket_id")]


def test_upsert_recovers_from_interruption_and_is_idempotent(
    spark, awkward_dir, tmp_path, stop_before_commit
):
    with stop_before_commit("current_stores"):
        loads.upsert_stores(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        assert_matches_sql_definition(
            loads.upsert_stores(spark, awkward_dir, str(tmp_path)),
            "upsert_stores",
            awkward_dir,
        )


def test_backfill_resumes_and_reruns_individual_dates(
    spark, awkward_dir, tmp_path, stop_before_commit
):
    pages_df, categories_df, crawls_df = read_tables(
        spark, awkward_dir, "landed_pages", "categories", "crawls"
    )
    snapshot_date = date(2024, 3, 10)
    committed_files = backfill_snapshots(
        pages_df, categories_df, crawls_df, str(tmp_path), [snapshot_date]
    ).inputFiles()
    with stop_before_commit("crawl_catalogs"):
        backfill_snapshots(pages_df, categories_df, crawls_df, str(tmp_path))
    resumed_df = backfill_snapshots(
        pages_df, categories_df, crawls_df, str(tmp_path), dates_per_step=3
    )
    assert_matches_sql_definition(resumed_df, "backfill_crawl_catalogs", awkward_dir)
    assert committed_files and set(committed_files) < set(resumed_df.inputFiles())

    rerun_df = backfill_snapshots(
        pages_df.limit(0), categories_df, crawls_df, str(tmp_path), [snapshot_date]
    )
    assert set(rerun_df.inputFiles()) == set(resumed_df.inputFiles()) - set(
        committed_files
    )


def test_line_id_sequence_continues_across_interrupted_and_repeated_runs(
    spark, awkward_dir, tmp_path, stop_before_commit
):
    def load(cutoff_date):
        loader = LineLoader(spark, str(tmp_path))
        loader.load(
            *read_tables(spark, awkward_dir, "tickets", "ticket_lines"), cutoff_date
        )
        return loader.fact.read()

    load(date(2024, 3, 4))
    with stop_before_commit("loaded_lines"):
        load(date(2024, 3, 18))
    load(date(2024, 3, 15))
    load(date(2024, 3, 15))
    assert_matches_sql_definition(
        load(date(2025, 1, 1)), "incremental_line_load", awkward_dir
    )


def test_records_are_rejected_when_numbers_do_not_fit_column_type(spark, tmp_path):
    # The records are synthetic.
    fields = [
        ("1e999", "1"),
        ("9" * 400, "1"),
        ("1", "1e3"),
        ("1", "10.555"),
        ("-35.5", "10.500"),
        (".5", "7"),
    ]
    records = [
        f"{ticket_id},,,,{lat},,,,{total}"
        for ticket_id, (lat, total) in enumerate(fields)
    ]
    files_df = make_input_df(
        spark, "ticket_files", [("a", "2024-03-01", "\n".join(["header", *records]))]
    )
    imported_df = load_ticket_files(files_df, str(tmp_path))
    assert collect_sorted_rows(
        imported_df.select("ticket_id", "lat", "total_paid")
    ) == [(4, -35.5, 10.5), (5, 0.5, 7)]
