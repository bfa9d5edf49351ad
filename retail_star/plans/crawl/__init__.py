"""Jobs that parse landed feed pages into records and dimensions, and analyse the crawled catalog."""

from retail_star.plans.crawl.dimensions import (
    dim_products,
    dim_stores,
    empty_dimension_gate,
)
from retail_star.plans.crawl.drift import (
    catalog_changes,
    category_overlap,
    feed_field_profile,
    store_conflicts,
)
from retail_star.plans.crawl.pages import (
    crawl_resume_plan,
    page_cutoff,
    page_scope,
    page_status,
)
from retail_star.plans.crawl.prices import category_price_index, lines_at_listed_price
from retail_star.plans.crawl.records import (
    complete_product_records,
    first_product_sightings,
    first_store_sightings,
    price_conversions,
    product_cleaning_audit,
    product_records,
    store_records,
)
from retail_star.plans.crawl.tuning import crawl_coverage, crawl_pacing

__all__ = [
    "catalog_changes",
    "category_overlap",
    "category_price_index",
    "complete_product_records",
    "crawl_coverage",
    "crawl_pacing",
    "crawl_resume_plan",
    "dim_products",
    "dim_stores",
    "empty_dimension_gate",
    "feed_field_profile",
    "first_product_sightings",
    "first_store_sightings",
    "lines_at_listed_price",
    "page_cutoff",
    "page_scope",
    "page_status",
    "price_conversions",
    "product_cleaning_audit",
    "product_records",
    "store_conflicts",
    "store_records",
]
