"""Restartable, idempotent loads that append to or merge into stored tables."""

from retail_star.plans.loads.daily_sales import refresh_daily_sales
from retail_star.plans.loads.dimensions import (
    backfill_crawl_catalogs,
    product_price_history,
    store_history,
    upsert_products,
    upsert_stores,
)
from retail_star.plans.loads.files import import_ticket_files, ingest_landed_pages
from retail_star.plans.loads.lines import apply_line_edits, incremental_line_load

__all__ = [
    "apply_line_edits",
    "backfill_crawl_catalogs",
    "import_ticket_files",
    "incremental_line_load",
    "ingest_landed_pages",
    "product_price_history",
    "refresh_daily_sales",
    "store_history",
    "upsert_products",
    "upsert_stores",
]
