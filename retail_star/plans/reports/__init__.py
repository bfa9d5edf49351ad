"""Reports on sales, products and customers."""

from retail_star.plans.reports.customers import cohort_retention, customer_rfm
from retail_star.plans.reports.pricing import discount_periods, revenue_bridge
from retail_star.plans.reports.products import (
    product_abc_classes,
    product_repurchase,
    top_products_per_store,
)

__all__ = [
    "cohort_retention",
    "customer_rfm",
    "discount_periods",
    "product_abc_classes",
    "product_repurchase",
    "revenue_bridge",
    "top_products_per_store",
]
