from __future__ import annotations

import codecs
from datetime import datetime
from pathlib import Path

import pytest
from retail_star.plans import quality
from retail_star.sources.tables import read_current_version, write_table
from tests.support import collect_sorted_rows, write_tables

NOON = "2024-03-01 12:00:30.999999"
STORES = [("101", "One", 35.75, 51.5, "market"), (None, None, None, None, None)]
PRODUCTS = [
    ("1", "Milk", 12000, "dairy"),
    ("7", "Roll", 19.5, "bakery"),
    ("5", "Refund", -5, None),
]
STORE_PAGE = (
    1,
    "stores",
    0,
    200,
    '{"data": {"finalResult": [{"data": {"id": 101, "title": "یک"}}, {}]}}',
    NOON,
)
PRODUCT_PAGE = (
    1,
    "dairy",
    0,
    200,
    '{"items": [{"id": 1, "title": "Milk", "price": 12500000}]}',
    NOON,
)

HEADERS = {
    "dim_stores": "storeId,storeName,lat,lon,vendor_type",
    "dim_products": "productId,name,price,category",
    "fact_tickets": "ticketId,customerId,storeId,storeName,lat,lon,datetime,numProducts,total_paid",
    "fact_ticket_items": "ticketItemId,ticketId,customerId,datetime,productId,quantity,price,lineAmount",
}


def read_published_records(output_dir, table_name):
    records = []
    for path in (output_dir / table_name).glob("part-*.csv"):
        header, *raw_records = path.read_bytes().splitlines()
        assert header == codecs.BOM_UTF8 + HEADERS[table_name].encode()
        records += [record.decode() for record in raw_records]
    return sorted(records)


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "data",
        categories=[("dairy", 1)],
        landed_pages=[
            STORE_PAGE,
            PRODUCT_PAGE,
            (1, "toys", 0, 200, '{"items": [{"id": 2, "price": 3}]}', NOON),
        ],
        stores=STORES[:1],
        products=PRODUCTS,
        tickets=[
            (10, 7, "101", NOON, NOON),
            (20, None, None, None, NOON),
            (30, 7, "999", NOON, NOON),
        ],
        ticket_lines=[
            (ticket_id, 1, "1", 2, 1, NOON) for ticket_id in (10, 10, 20, 30, 40)
        ]
        + [(10, 2, "8", 1, 1, NOON)],
    )


def test_validation_routes_each_line_to_exactly_one_table(spark, data_dir, tmp_path):
    quality.validate_ticket_lines(spark, data_dir, str(tmp_path))
    accepted, quarantined, verdict_counts = (
        read_current_version(spark, str(tmp_path), name)
        for name in ("accepted_lines", "quarantined_lines", "verdict_counts")
    )
    assert collect_sorted_rows(
        accepted.select("ticket_id", "product_id", "n_copies")
    ) == [(10, "1", 2)]
    assert collect_sorted_rows(
        quarantined.select("ticket_id", "product_id", "verdict")
    ) == [
        (10, "8", "unknown_product"),
        (20, "1", "no_time"),
        (30, "1", "unknown_store"),
        (40, "1", "no_ticket"),
    ]
    assert collect_sorted_rows(verdict_counts)[0] == ("accepted", 1, 2)
