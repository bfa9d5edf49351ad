"""Structured Streaming jobs that update stored tables with exactly-once semantics, regardless of arrival order."""

from retail_star.streaming.pages import (
    stream_dim_products,
    stream_feed_health,
    stream_price_alerts,
)
from retail_star.streaming.sessions import stream_customer_sessions
from retail_star.streaming.tickets import (
    stream_category_sales,
    stream_fact_tickets,
    stream_ticket_ingest,
)

__all__ = [
    "stream_category_sales",
    "stream_customer_sessions",
    "stream_dim_products",
    "stream_fact_tickets",
    "stream_feed_health",
    "stream_price_alerts",
    "stream_ticket_ingest",
]
