"""Prediction and scoring models trained on warehouse data. Results are deterministic for the same input."""

from retail_star.plans.models.anomalies import ticket_anomaly_scores
from retail_star.plans.models.customers import (
    customer_segments,
    predict_customer_return,
)
from retail_star.plans.models.demand import forecast_store_demand
from retail_star.plans.models.elasticity import price_elasticity
from retail_star.plans.models.recommendations import recommend_products

__all__ = [
    "customer_segments",
    "forecast_store_demand",
    "predict_customer_return",
    "price_elasticity",
    "recommend_products",
    "ticket_anomaly_scores",
]
