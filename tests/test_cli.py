from __future__ import annotations

from datetime import date, datetime

from retail_star.cli import build_parser, main
from retail_star.jobs import JOBS
from tests.support import assert_matches_sql_definition, sample_dir


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_options_are_parsed_using_job_parameter_types():
    parse_args = build_parser().parse_args
    args = parse_args(
        "run_seeded_star in --n-tickets 5 --anchor 2024-03-01T12:00 --categories a b --destinations x=/y".split()
    )
    assert (args.n_tickets, args.anchor, args.seed) == (5, datetime(2024, 3, 1, 12), 42)
    assert (args.categories, args.destinations) == (["a", "b"], {"x": "/y"})
    assert parse_args(
        "backfill_crawl_catalogs in --dates 2024-03-01".split()
    ).dates == [date(2024, 3, 1)]


def test_job_runs_and_writes_its_result(spark, tmp_path):
    main(
        [
            "cohort_retention",
            sample_dir("sf0.001"),
            "--result-dir",
            str(tmp_path / "result"),
        ]
    )
    assert_matches_sql_definition(
        spark.read.parquet(str(tmp_path / "result")),
        "cohort_retention",
        sample_dir("sf0.001"),
    )
