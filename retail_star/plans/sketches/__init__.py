"""Estimates and samples with stated error bounds."""

from retail_star.plans.sketches.audiences import (
    approx_audience_overlap,
    approx_customer_reach,
)
from retail_star.plans.sketches.distributions import (
    approx_heavy_products,
    approx_ticket_quantiles,
    sample_tickets_per_store,
)

__all__ = [
    "approx_audience_overlap",
    "approx_customer_reach",
    "approx_heavy_products",
    "approx_ticket_quantiles",
    "sample_tickets_per_store",
]
