"""Tests that streaming results are independent of micro-batch boundaries and restart points."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from retail_star.sources.tables import read_tables
from retail_star.streaming.pages import (
    FeedHealthStream,
    PriceAlertStream,
    ProductDimensionStream,
)
from retail_star.streaming.sessions import SessionStream
from retail_star.streaming.tickets import (
    CategorySalesStream,
    HeaderFactStream,
    TicketIngestStream,
)
from tests.support import (
    assert_matches_sql_definition,
    make_input_df,
    collect_sorted_rows,
)

# Job name -> (stream class, static input tables, tables whose writes are interrupted before commit).
STREAMS = {
    "stream_dim_products": (
        ProductDimensionStream,
        ["categories"],
        ["live_products", "feed_state"],
    ),
    "stream_feed_health": (FeedHealthStream, [], ["feed_health", "counted_pages"]),
    "stream_price_alerts": (
        PriceAlertStream,
        ["categories", "products"],
        ["price_alerts"],
    ),
    "stream_ticket_ingest": (TicketIngestStream, [], ["undated_tickets"]),
    "stream_fact_tickets": (HeaderFactStream, ["stores"], ["live_fact_tickets"]),
    "stream_category_sales": (CategorySalesStream, ["products"], ["counted_lines"]),
    "stream_customer_sessions": (SessionStream, [], ["sessions"]),
}


def test_batch_is_scanned_once_each_for_summary_headers_and_lines(
    spark, awkward_dir, tmp_path
):
    tickets, lines, stores = read_tables(
        spark, awkward_dir, "tickets", "ticket_lines", "stores"
    )
    job = HeaderFactStream(spark, str(tmp_path), stores)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(record_batches):
        for record_batch in record_batches:
            rows_read.add(record_batch.num_rows)
            yield record_batch

    batch = job.prepare(tickets, lines)
    job.merge(batch.mapInArrow(count_rows, batch.schema), 0)
    assert rows_read.value == 3 * batch.count()
    assert_matches_sql_definition(job.result(), "stream_fact_tickets", awkward_dir)


def test_joins_headers_and_lines_across_midnight_and_batches_with_duplicates_and_nulls(
    spark, tmp_path
):
    job = HeaderFactStream(spark, str(tmp_path), make_input_df(spark, "stores", []))

    def merge_and_get_totals(headers, lines):
        tickets = make_input_df(
            spark,
            "tickets",
            [(ticket_id, None, None, None, ts) for ticket_id, ts in headers],
        )
        job.merge(
            job.prepare(
                tickets,
                make_input_df(
                    spark, "ticket_lines", [(*key, "p", 2, 5, ts) for *key, ts in lines]
                ),
            ),
            0,
        )
        return collect_sorted_rows(
            job.result().select("ticket_id", "num_products", "total_paid")
        )

    eleven_pm = "2024-03-01 23:00"
    midnight = "2024-03-02 00:00"
    just_before_one_am = "2024-03-02 00:59:59.999999"
    headers = [
        (1, midnight),
        (2, "2024-03-01 23:59:59.999999"),
        (3, None),
        (None, midnight),
    ]
    lines = [
        (1, 2, midnight),
        (1, 3, "2024-03-01 22:59:59.999999"),
        (3, 1, None),
        (None, 1, midnight),
    ]
    assert merge_and_get_totals([], []) == merge_and_get_totals(headers[1:], []) == []
    assert merge_and_get_totals(2 * headers, 2 * lines) == [(1, 1, 10)]
    assert merge_and_get_totals([], [(1, 1, eleven_pm)]) == [(1, 2, 20)]
    assert (
        merge_and_get_totals([], [(2, 1, just_before_one_am)])
        == merge_and_get_totals(headers, lines)
        == [(1, 2, 20), (2, 1, 10)]
    )
    assert (job.headers.read().count(), job.lines.read().count()) == (4, 6)


def test_late_page_unblocks_pending_page_and_updates_and_deletes_products(
    spark, tmp_path
):
    job = ProductDimensionStream(
        spark, str(tmp_path), make_input_df(spark, "categories", [("dairy", 1)])
    )

    def ingest_and_get_prices(*pages):
        rows = [
            (crawl_id, "dairy", page, 200, f'{{"items": [{items}]}}', "2024-03-01")
            for crawl_id, page, items in pages
        ]
        job.land("landed_pages", make_input_df(spark, "landed_pages", rows))
        job.catch_up()
        return dict(collect_sorted_rows(job.result().select("product_id", "price")))

    later_crawl_page = (2, 0, '{"id": "a", "price": 20}, {"id": "b", "price": 20}')
    assert ingest_and_get_prices(
        later_crawl_page, (1, 1, '{"id": "a", "price": 10}, {"id": "c", "price": 10}')
    ) == {"a": 20, "b": 20}
    assert collect_sorted_rows(job.waiting()) == [(1, "dairy", 1)]
    assert ingest_and_get_prices((1, 0, '{"id": "b"}')) == {"a": 10, "c": 10}
    assert job.waiting().isEmpty()

    files_before = set(job.firsts.read().inputFiles() + job.state.read().inputFiles())
    assert ingest_and_get_prices(
        (9000, 0, '{"id": "a", "price": 5}, {"id": "d", "price": 5}')
    ) == {"a": 10, "c": 10, "d": 5}
    assert files_before < set(
        job.firsts.read().inputFiles() + job.state.read().inputFiles()
    )
    expected_changes = [(1, "a"), (1, "b"), (1, "c"), (2, "a"), (2, "b"), (9000, "d")]
    assert (
        collect_sorted_rows(job.firsts.read().select("crawl_id", "product_id"))
        == expected_changes
    )


def test_product_changes_are_appended_and_result_uses_latest_change(spark, tmp_path):
    job = ProductDimensionStream(
        spark, str(tmp_path), make_input_df(spark, "categories", [("dairy", 1)])
    )
    for batch_id, crawl_id in enumerate([3, 2, 1]):
        page = (
            crawl_id,
            "dairy",
            0,
            200,
            f'{{"items": [{{"id": "a", "price": {crawl_id}}}]}}',
            "2024-03-01",
        )
        job.merge(job.prepare(make_input_df(spark, "landed_pages", [page])), batch_id)
    assert collect_sorted_rows(job.firsts.read().select("crawl_id")) == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted_rows(job.result().select("product_id", "price")) == [("a", 1)]


def test_late_ticket_merges_two_sessions_across_midnight(spark, tmp_path):
    job = SessionStream(spark, str(tmp_path))

    def ingest_and_get_sessions(*tickets):
        job.land(
            "tickets",
            make_input_df(
                spark,
                "tickets",
                [
                    (ticket_id, 7, store_id, ts, ts)
                    for ticket_id, store_id, ts in tickets
                ],
            ),
        )
        job.catch_up()
        return collect_sorted_rows(job.result())

    assert (
        len(
            ingest_and_get_sessions(
                (1, "a", "2024-03-01 23:10"),
                (2, "a", "2024-03-01 23:40"),
                (3, "b", "2024-03-02 00:40"),
            )
        )
        == 2
    )
    assert ingest_and_get_sessions((4, None, "2024-03-02 00:10")) == [
        (7, datetime(2024, 3, 1, 23, 10), datetime(2024, 3, 2, 0, 40), 4, 2)
    ]


def test_late_ticket_rewrites_only_partitions_of_affected_sessions(spark, tmp_path):
    job = SessionStream(spark, str(tmp_path))

    def merge_and_list_files(*tickets):
        job.merge(
            job.prepare(
                make_input_df(
                    spark, "tickets", [(*ids, "a", ts, ts) for *ids, ts in tickets]
                )
            ),
            0,
        )
        return {
            day: job.sessions.read([day]).inputFiles()
            for day in job.sessions.partitions()
        }

    long_session_tickets = [
        (100 + n, 9, datetime(2024, 3, 1) + timedelta(minutes=30 * n))
        for n in range(110)
    ]
    files_before = merge_and_list_files(
        *((day, 7, f"2024-03-0{day} 12:00") for day in range(1, 8)),
        *long_session_tickets,
    )
    files_after = merge_and_list_files(
        (8, 7, "2024-03-05 12:30"), (9, 9, "2024-02-29 23:30")
    )
    assert [day for day in files_after if files_after[day] != files_before[day]] == [
        "2024-03-03",
        "2024-03-05",
    ]
    assert sorted(job.result().toPandas().n_tickets) == [1] * 6 + [2, 111]
