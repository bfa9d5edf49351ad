"""Parse saved feed responses into records.

A crawl reads the store feed and one feed per category, paginating from page 0. A feed ends at its first missing,
failed or empty page, or at its first malformed element, in which case the preceding elements are kept. Pages are
classified independently and in parallel; the end of each feed is then found by aggregating page numbers only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    create_map,
    explode,
    expr,
    lit,
    posexplode_outer,
    trim,
    when,
)

from retail_star.functions.json_text import parse_json_bodies
from retail_star.functions.numbers import parse_double
from retail_star.operators.joins import lookup_join
from retail_star.sources.tables import get_category_order
from retail_star.sources.workspace import materialize

STORE_FEED = "stores"
FEED_KEY = ["crawl_id", "feed"]
PAGE_KEY = [*FEED_KEY, "page"]

# JSON path to the element array in each response type, and the keys extracted from each element.
STORE_ELEMENTS_PATH = "$.data.finalResult"
PRODUCT_ELEMENTS_PATH = "$.items"
STORE_KEYS = ["id", "title", "lat", "long", "vendor_type"]
PRODUCT_KEYS = ["id", "title", "price"]

_ALL_KEYS = list(dict.fromkeys(STORE_KEYS + PRODUCT_KEYS))
_RAW_RECORD_TYPE = f"struct<{', '.join(f'{key}: variant' for key in _ALL_KEYS)}>"
RECORDS_TYPE = f"array<struct<{', '.join(f'{key}: string' for key in _ALL_KEYS)}>>"


def is_store_feed() -> Column:
    return col("feed") == STORE_FEED


def category_feed_positions(categories: DataFrame) -> dict[str, int]:
    """Map each category feed to its position in the request order. Position 0 is reserved for the store feed."""
    return {
        feed: position
        for feed, position in get_category_order(categories).items()
        if feed != STORE_FEED
    }


def filter_by_feeds(pages: DataFrame, positions: Mapping[str, int]) -> DataFrame:
    """Return the pages of the given feeds, with ``feed_pos``. Uses a filter, not a join, for predicate pushdown."""
    position_map = create_map(
        *(lit(part) for entry in positions.items() for part in entry)
    ).cast("map<string, int>")
    return pages.filter(col("feed").isin(*positions)).withColumn(
        "feed_pos", position_map[col("feed")]
    )


def store_pages(pages: DataFrame, max_pages: int | None = None) -> DataFrame:
    """Return the store feed's pages from page 0, optionally limited to ``max_pages`` per crawl."""
    return filter_by_feeds(pages.filter(_within_page_limit(max_pages)), {STORE_FEED: 0})


def product_pages(
    pages: DataFrame, categories: DataFrame, max_pages: int | None = None
) -> DataFrame:
    """Return the given categories' pages from page 0, optionally limited to ``max_pages`` per crawl and feed."""
    return filter_by_feeds(
        pages.filter(_within_page_limit(max_pages)), category_feed_positions(categories)
    )


def requested_pages(
    pages: DataFrame,
    categories: DataFrame,
    max_store_pages: int | None = None,
    max_product_pages: int | None = None,
) -> DataFrame:
    """Return the union of :func:`store_pages` and :func:`product_pages` in a single scan."""
    within_limit = (is_store_feed() & _within_page_limit(max_store_pages)) | (
        ~is_store_feed() & _within_page_limit(max_product_pages)
    )
    return filter_by_feeds(
        pages.filter(within_limit),
        {STORE_FEED: 0, **category_feed_positions(categories)},
    )


def with_document(pages: DataFrame, read_keys: Sequence[str] = ()) -> DataFrame:
    """Replace ``body`` with the parsed variant ``document``, which is null for failed requests and invalid JSON."""
    return parse_json_bodies(
        pages, expr("IF(status = 200, body, NULL)"), "document", read_keys
    ).drop("body")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace ``body`` with the page's status label and usable records, without a shuffle.

    ``label`` is the first match among ``fetch_error``, ``http_error``, ``bad_json``, ``no_records`` and
    ``bad_record``, otherwise ``ok``. ``n_elements`` counts all elements and ``n_usable`` counts those before the
    first malformed one; ``records`` holds the usable elements' values as strings.
    """
    # A store element wraps its record in "data". Without that key it is an advert and counts as an empty record.
    elements = expr(f"""
        IF(feed = '{STORE_FEED}',
           transform(try_variant_get(document, '{STORE_ELEMENTS_PATH}', 'array<struct<data: variant>>'),
                     e -> IF(e IS NULL, NULL, try_cast(coalesce(e.data, parse_json('{{}}')) AS {_RAW_RECORD_TYPE}))),
           try_variant_get(document, '{PRODUCT_ELEMENTS_PATH}', 'array<{_RAW_RECORD_TYPE}>'))
    """)
    first_malformed = (
        "nullif(array_position(transform(elements, e -> e IS NULL), true), 0)"
    )
    counts = {
        "n_elements": expr("coalesce(array_size(elements), 0)"),
        "n_usable": expr(
            f"cast(coalesce({first_malformed} - 1, array_size(elements), 0) AS int)"
        ),
    }
    label = expr("""
        CASE WHEN status IS NULL THEN 'fetch_error'
             WHEN status != 200 THEN 'http_error'
             WHEN document IS NULL THEN 'bad_json'
             WHEN n_elements = 0 THEN 'no_records'
             WHEN n_usable < n_elements THEN 'bad_record'
             ELSE 'ok' END
    """)
    fields = ", ".join(f"string(e.{key}) AS {key}" for key in _ALL_KEYS)
    records = expr(f"transform(slice(elements, 1, n_usable), e -> struct({fields}))")
    parsed_pages = (
        with_document(pages, _ALL_KEYS)
        .withColumn("elements", elements)
        .withColumns(counts)
    )
    return parsed_pages.withColumns({"label": label, "records": records}).drop(
        "document", "elements"
    )


def classify_pages(pages: DataFrame) -> DataFrame:
    """Return the deduplicated output of :func:`parse_pages` without the ``records`` column."""
    return parse_pages(pages).drop("records").distinct()


def find_stop_pages(
    labelled_pages: DataFrame, first_page: Column | int = 0
) -> DataFrame:
    """Find each feed's ``stop_page``: the lowest page number from ``first_page`` on that is missing or not ``ok``.

    The stop page is either the first page or follows a valid page, so only those candidates are checked. This
    takes two aggregations and never sorts or collects a feed.
    """
    page = col("page").cast("bigint")
    start_page = lit(first_page).cast("bigint")
    is_valid = (col("label") == "ok") & (page >= start_page)
    candidates = when(is_valid, array(start_page, page, page + 1)).otherwise(
        array(start_page)
    )
    return (
        labelled_pages.withColumn("candidate", explode(candidates))
        .groupBy(*FEED_KEY, "candidate")
        .agg(bool_or(is_valid & (page == col("candidate"))).alias("sound"))
        .filter("NOT sound")
        .groupBy(*FEED_KEY)
        .agg(F.min("candidate").alias("stop_page"))
    )


def filter_reachable_pages(labelled_pages: DataFrame) -> DataFrame:
    """Return the pages with usable records, up to and including each feed's stop page."""
    usable_pages = labelled_pages.filter("n_usable > 0")
    return (
        lookup_join(usable_pages, find_stop_pages(labelled_pages), FEED_KEY, "inner")
        .filter("page <= stop_page")
        .drop("stop_page")
    )


def materialize_parsed_pages(pages: DataFrame) -> DataFrame:
    """Parse, deduplicate and materialize pages, so reading labels and records does not parse the bodies twice."""
    return materialize(parse_pages(pages).dropDuplicates(PAGE_KEY), "parsed-pages")


def read_feeds(scoped_pages: DataFrame) -> DataFrame:
    """Return the reachable pages with their parsed records."""
    return filter_reachable_pages(materialize_parsed_pages(scoped_pages))


def flatten_stores(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per usable store element, keyed by ``crawl_id``, ``page`` and ``pos``."""
    return _explode_records(parsed_pages.filter(is_store_feed())).select(
        "crawl_id",
        "page",
        "pos",
        col("record.id").alias("store_id"),
        col("record.title").alias("store_name"),
        parse_double(trim("record.lat")).alias("lat"),
        parse_double(trim("record.long")).alias("lon"),
        "record.vendor_type",
    )


def flatten_products(parsed_pages: DataFrame, *page_columns: str) -> DataFrame:
    """Return one row per usable product element, keyed by ``crawl_id``, ``category``, ``page`` and ``pos``."""
    return _explode_records(parsed_pages.filter(~is_store_feed())).selectExpr(
        "crawl_id",
        "feed AS category",
        "feed_pos",
        "page",
        "pos",
        "record.id AS product_id",
        "record.title AS product_name",
        "record.price AS raw_price",
        *page_columns,
    )


def read_store_records(pages: DataFrame, max_pages: int | None = None) -> DataFrame:
    """Return all store records reachable by paginating through the landed pages in order."""
    return flatten_stores(read_feeds(store_pages(pages, max_pages)))


def read_product_records(
    pages: DataFrame, categories: DataFrame, max_pages: int | None = None
) -> DataFrame:
    """Return all product records reachable by paginating through the landed pages in order."""
    return flatten_products(read_feeds(product_pages(pages, categories, max_pages)))


def _within_page_limit(max_pages: int | None) -> Column:
    return (
        col("page") >= 0 if max_pages is None else col("page").between(0, max_pages - 1)
    )


def _explode_records(parsed_pages: DataFrame) -> DataFrame:
    # For an inner explode Spark infers a filter on the array, which would parse an unmaterialized body again.
    return parsed_pages.select(
        "*", posexplode_outer("records").alias("pos", "record")
    ).filter("pos IS NOT NULL")
