"""Feed parsing tests with hand-computed expected results. All responses, including malformed ones, are synthetic."""

from __future__ import annotations

from decimal import Decimal

import pytest

from retail_star.functions.json_text import PARSER_LIMIT_ERROR
from retail_star.operators import feeds
from retail_star.operators.dimensions import (
    build_product_dimension,
    build_store_dimension,
)
from retail_star.plans.crawl import dim_products
from tests.support import make_input_df, collect_sorted_rows, write_tables


def make_pages_df(spark, *responses):
    return make_input_df(
        spark, "landed_pages", [(1, *response, "2024-03-01") for response in responses]
    )


def make_store_page(*elements):
    return f'{{"data": {{"finalResult": [{", ".join(elements)}]}}}}'


def test_malformed_element_ends_store_feed_but_keeps_earlier_records(spark):
    first_record = '{"data": {"id": 101, "title": "فروشگاه یک", "lat": 35.75, "long": "51.5", "vendor_type": "market"}}'
    duplicate = '{"data": {"id": "102", "title": "Fills no gaps", "lat": 1}}'
    pages_df = make_pages_df(
        spark,
        (
            "stores",
            0,
            200,
            make_store_page(first_record, '{"data": {"id": 102}}', "{}"),
        ),
        (
            "stores",
            1,
            200,
            make_store_page(
                duplicate,
                '{"data": {"id": 103}}',
                '{"data": null}',
                '{"data": {"id": 104}}',
            ),
        ),
        ("stores", 2, 200, make_store_page('{"data": {"id": 105}}')),
    )
    assert collect_sorted_rows(
        build_store_dimension(feeds.read_store_records(pages_df))
    ) == [
        (None, None, None, None, None),
        ("101", "فروشگاه یک", 35.75, 51.5, "market"),
        ("102", None, None, None, None),
        ("103", None, None, None, None),
    ]


def test_categories_paginate_independently_and_deduplication_keeps_first_record(spark):
    category_names = ["dairy", "beverages", "snacks", "bakery", "frozen", "fruit"]
    ignored_body = '{"items": [{"id": 90, "price": 1}]}'
    pages_df = make_pages_df(
        spark,
        (
            "dairy",
            0,
            200,
            '{"items": [{"id": 1, "title": "شیر", "price": 12000}, {"id": 2, "price": null}, {"price": 9}]}',
        ),
        ("dairy", 1, 200, '{"items": []}'),
        ("dairy", 2, 200, ignored_body),
        (
            "beverages",
            0,
            200,
            '{"items": [{"id": "1", "price": 9}, {"id": 2, "price": 800}, {"id": 4, "price": "n/a"}]}',
        ),
        ("beverages", 1, 429, ignored_body),
        ("snacks", 0, 200, "<html>"),
        ("snacks", 1, 200, ignored_body),
        ("bakery", 0, 200, '{"items": [{"id": 5, "price": -5}]}'),
        ("bakery", 1, 200, '{"items": [{"id": 6, "Price": 3}]}'),
        ("bakery", 2, 200, '{"items": [{"id": 7, "title": " Roll ", "price": 19.5}]}'),
        ("bakery", 3, 200, ignored_body),
        ("frozen", 0, None, None),
        ("fruit", 0, 200, '{"items": [{"id": 8, "price": "300"}]}'),
        ("fruit", 2, 200, ignored_body),
        ("toys", 0, 200, ignored_body),
    )
    categories_df = make_input_df(spark, "categories", zip(category_names, range(1, 7)))
    assert collect_sorted_rows(
        build_product_dimension(
            feeds.read_product_records(pages_df, categories_df, max_pages=3)
        )
    ) == [
        ("1", "شیر", 12000, "dairy"),
        ("4", None, 0, "beverages"),
        ("5", None, -5, "bakery"),
        ("7", " Roll ", Decimal("19.5"), "bakery"),
        ("8", None, 300, "fruit"),
    ]


def test_body_must_be_a_single_complete_json_value(spark):
    expected_labels = {
        ' {"items": [{}]}\n': "ok",
        '{"items": [{}]} <!-- cached -->': "bad_json",
        '{"items": [{}]}, {}': "bad_json",
        '{"items": [{}]}]': "bad_json",
        "{'items': [{}]}": "bad_json",
        '{"items":[{"id":1}]},"end-of-response-body"': "bad_json",
        '{"items": [{"id": 1e5, 2e5 : 3}]}': "bad_json",
        '{"items": [{"id": 01e5}]}': "bad_json",
        " ": "bad_json",
        "null": "no_records",
        '"items"': "no_records",
        '{"items": "[{}]"}': "no_records",
        '{"Items": [{}]}': "no_records",
        '{"items": [{}, "{}"]}': "bad_record",
    }
    pages_df = make_pages_df(
        spark,
        *(("dairy", page, 200, body) for page, body in enumerate(expected_labels)),
    )
    assert collect_sorted_rows(
        feeds.classify_pages(pages_df).select("page", "label")
    ) == list(enumerate(expected_labels.values()))


def test_numbers_are_normalized_to_plain_notation_and_strings_are_preserved(spark):
    expected_prices = {
        "12000": "12000",
        "19.5": "19.5",
        "1e7": "10000000",
        "2.5E-5": "0.000025",
        "1e20": "1" + "0" * 20,
        "1e-20": "0." + "0" * 19 + "1",
        "-12.50e+1": "-125",
        "0e3": "0",
        "1" * 39: "1" * 39,
        "1" * 38 + "2": "1" * 38 + "2",
        "1e99999999999": "1e99999999999",
        '"1e7"': "1e7",
        '"a\\": 1e7"': 'a": 1e7',
        '"\\u0031 "': "1 ",
    }
    body = (
        '{"items": ['
        + ", ".join(f'{{"price": {literal}}}' for literal in expected_prices)
        + "]}"
    )
    parsed_df = feeds.parse_pages(
        feeds.product_pages(
            make_pages_df(spark, ("dairy", 0, 200, body)),
            make_input_df(spark, "categories", [("dairy", 1)]),
        )
    )
    assert collect_sorted_rows(
        feeds.flatten_products(parsed_df).select("pos", "raw_price")
    ) == list(enumerate(expected_prices.values()))


def test_pages_exceeding_parser_limits_do_not_end_the_feed(spark, tmp_path):
    bodies = [
        '{"banner": "' + "x" * 21_000_000 + '", "items": [{"id": 1, "price": 5}]}',
        '{"items": [{"id": 2, "price": ' + "9" * 1200 + "}]}",
        '{"items": [{"id": 3, "price": 7, "title": "' + "y" * 60_000 + '"}]}',
    ]
    page_rows = [
        (1, "dairy", page, 200, body, "2024-03-01") for page, body in enumerate(bodies)
    ]
    products_df = dim_products(
        spark, write_tables(tmp_path, landed_pages=page_rows, categories=[("dairy", 1)])
    )
    assert collect_sorted_rows(products_df.drop("category")) == [
        ("1", None, 5),
        ("2", None, 0),
        ("3", "y" * 60_000, 7),
    ]


def test_deeply_nested_valid_json_raises_instead_of_being_labeled_malformed(spark):
    nested_body = '{"items": [{}], "tree": ' + "[" * 2000 + "]" * 2000 + "}"
    assert collect_sorted_rows(
        feeds.classify_pages(
            make_pages_df(spark, ("dairy", 0, 200, nested_body[:-5]))
        ).select("label")
    ) == [("bad_json",)]
    with pytest.raises(Exception, match=PARSER_LIMIT_ERROR):
        feeds.classify_pages(
            make_pages_df(spark, ("dairy", 0, 200, nested_body))
        ).collect()
