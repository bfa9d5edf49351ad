"""Build the store and product dimensions from feed records. Deduplication keeps the first record per id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, lit, struct

from retail_star.functions.numbers import coerce_price
from retail_star.operators.joins import lookup_join
from retail_star.operators.ordering import (
    with_running_aggregates,
    total_after,
    total_before,
    value_after,
    value_before,
)
from retail_star.operators.ranking import keep_first

STORE_COLUMNS = ["store_id", "store_name", "lat", "lon", "vendor_type"]
PRODUCT_COLUMNS = ["product_id", "product_name", "price", "category"]

STORE_ORDER = ["crawl_id", "page", "pos"]
PRODUCT_ORDER = ["crawl_id", "feed_pos", "page", "pos"]


class EmptyDimensionError(RuntimeError):
    """Raised when a dimension has no rows, so no facts can be built on it."""

    def __init__(self, dimension: str):
        super().__init__(f"The {dimension} dimension is empty; nothing was published.")
        self.dimension = dimension


def require_rows(dimension: DataFrame, name: str) -> DataFrame:
    if dimension.isEmpty():
        raise EmptyDimensionError(name)
    return dimension


def first_store_records(records: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the first record for each store, overall or ``per`` crawl. Null ids are treated as a single store."""
    return keep_first(records, [*per, "store_id"], STORE_ORDER)


def build_store_dimension(records: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    return first_store_records(records, per).select(*per, *STORE_COLUMNS)


def store_snapshots(records: DataFrame) -> DataFrame:
    """Build one snapshot of the store dimension per crawl, excluding null ids."""
    return build_store_dimension(
        records.filter("store_id IS NOT NULL"), per=["crawl_id"]
    )


def first_product_records(records: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return each product's first record in request order, overall or ``per`` crawl, even if it has no price."""
    return keep_first(records, [*per, "product_id"], PRODUCT_ORDER)


def filter_complete_records(records: DataFrame) -> DataFrame:
    """Return the product records with a non-null id and price. The price is not validated."""
    return records.filter("product_id IS NOT NULL AND raw_price IS NOT NULL")


def clean_product_records(
    first_records: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Convert deduplicated records to dimension rows, dropping incomplete ones and coercing invalid prices to 0."""
    return (
        filter_complete_records(first_records)
        .withColumn("price", coerce_price("raw_price"))
        .select(*per, *PRODUCT_COLUMNS)
    )


def build_product_dimension(records: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Build the product dimension.

    Deduplication runs before filtering, so a product whose first record has no price is dropped even if a later
    record has one.
    """
    return clean_product_records(first_product_records(records, per), per)


def latest_per_id(snapshots: DataFrame, key: str) -> DataFrame:
    """Return the latest row for each id from per-crawl dimension snapshots."""
    return keep_first(snapshots, [key], [desc("crawl_id")]).drop("crawl_id")


def price_listings(records: DataFrame, crawls: DataFrame) -> DataFrame:
    """Return each product's price per known crawl, with the crawl's start time. Only positive prices are kept."""
    listings = build_product_dimension(records, per=["crawl_id"]).filter("price > 0")
    dated_listings = lookup_join(
        listings, crawls.select("crawl_id", "started_at"), "crawl_id", "inner"
    )
    return dated_listings.select("product_id", "started_at", "crawl_id", "price")


def build_scd2_versions(
    snapshots: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 versions by keeping the first of each run of snapshots with equal ``attributes``.

    Snapshots are ordered by ``started_at`` and ``crawl_id``. Adds a 1-based ``version_no``, the version's snapshot
    count ``n_sightings``, ``valid_from``, and ``valid_to``, which is exclusive and null for the current version.
    Comparison is null-safe, and reverting to earlier values starts a new version.
    """
    order_by = ["started_at", "crawl_id"]
    values = struct(*attributes)
    one = lit(1)
    with_previous = with_running_aggregates(
        snapshots,
        [key],
        order_by,
        previous=value_before(values),
        n_later=total_after(one),
    )
    versions = with_running_aggregates(
        with_previous.filter(~values.eqNullSafe(col("previous"))).drop("previous"),
        [key],
        order_by,
        n_earlier_runs=total_before(one),
        valid_to=value_after("started_at"),
        n_later_than_next=value_after("n_later"),
    )
    return versions.selectExpr(
        *snapshots.columns,
        "n_earlier_runs + 1 AS version_no",
        "started_at AS valid_from",
        "valid_to",
        "n_later - coalesce(n_later_than_next, -1) AS n_sightings",
    )


def merge_dimension(
    existing: DataFrame, incoming: DataFrame, key: str, history_cols: Sequence[str] = ()
) -> DataFrame:
    """Upsert ``incoming`` into ``existing`` on ``key``. No rows are deleted.

    ``change_type`` marks each row as ``inserted``, ``updated``, ``unchanged`` or ``unseen``. Each column in
    ``history_cols`` adds ``previous_<column>``, its value before the merge. Columns present only in ``incoming``
    are appended last and are not compared.
    """
    attributes = existing.drop(key).columns
    extra_cols = incoming.drop(*existing.columns).columns
    old = existing.select(key, struct(*attributes).alias("old"))
    new = incoming.select(key, struct(*attributes).alias("new"), *extra_cols)
    change_type = expr("""
        CASE WHEN old IS NULL THEN 'inserted'
             WHEN new IS NULL THEN 'unseen'
             WHEN old <=> new THEN 'unchanged'
             ELSE 'updated' END
    """)
    previous_values = [
        col(f"old.{column}").alias(f"previous_{column}") for column in history_cols
    ]
    joined = old.join(new, key, "full").withColumn("merged", coalesce("new", "old"))
    return joined.select(
        key, "merged.*", *previous_values, change_type.alias("change_type"), *extra_cols
    )
