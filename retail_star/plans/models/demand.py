"""Forecasting each store's daily ticket count."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, inline, lit, pmod, struct, when

from retail_star.functions.clock import day_of
from retail_star.functions.numbers import sum_integers
from retail_star.operators.periods import Period
from retail_star.operators.receipts import distinct_non_null_tickets
from retail_star.sources.tables import read_table
from retail_star.sources.workspace import materialize

DEFAULT_START = date(2024, 3, 25)

# Half-life of the exponential decay used to weight past days.
HALF_LIFE_DAYS = 14

# A store's own weekly seasonality outweighs the global prior once its history exceeds this many tickets.
SEASONALITY_PRIOR_TICKETS = 1_000

# Weights are scaled to integers by this factor, so forecasts do not depend on row order.
_WEIGHT_SCALE = 2**20


def forecast_store_demand(
    spark: SparkSession, data_dir: str, start: date = DEFAULT_START
) -> DataFrame:
    """Forecast each store's daily ticket count for the week from ``start``, alongside the actual counts."""
    return forecast_week(read_table(spark, data_dir, "tickets"), start)


def forecast_week(tickets: DataFrame, start: date) -> DataFrame:
    """Forecast daily tickets as a store's exponentially weighted weekly level times its day-of-week seasonality.

    Only tickets before ``start`` are used for fitting. Most stores have too little data to estimate seasonality, so
    it is shrunk towards the global estimate. Days are offsets from ``start``, so past days are negative.
    """
    tickets_in_range = tickets.filter(
        Period(end=start + timedelta(days=7)).holds("sold_at")
    )
    day_offset = datediff(day_of("sold_at"), lit(start)).alias("day")
    ticket_counts = (
        distinct_non_null_tickets(tickets_in_range, "store_id", "sold_at")
        .groupBy("store_id", day_offset)
        .count()
    )
    daily_counts = materialize(ticket_counts, "daily-tickets")
    day = col("day")
    seasonality, effective_weeks = _compute_global_seasonality(
        dict(daily_counts.filter(day < 0).groupBy("day").sum("count").collect())
    )

    def sum_tickets(condition: Column, weight: Column | int = 1) -> Column:
        return sum_integers(when(condition, col("count") * weight))

    decay_weight = (_WEIGHT_SCALE * 2 ** (day / HALF_LIFE_DAYS)).cast("bigint")
    weekly_level = sum_tickets(day < 0, decay_weight) / (
        effective_weeks * _WEIGHT_SCALE
    )

    def forecast_day(offset: int) -> Column:
        smoothed_count = (
            sum_tickets((day < 0) & (pmod(day, 7) == offset))
            + SEASONALITY_PRIOR_TICKETS * seasonality[offset]
        )
        return struct(
            lit(start + timedelta(days=offset)).alias("sale_date"),
            sum_tickets(day == offset).alias("n_actual"),
            sum_tickets(day == offset - 7).alias("n_week_before"),
            (
                weekly_level
                * smoothed_count
                / (sum_tickets(day < 0) + SEASONALITY_PRIOR_TICKETS)
            ).alias("forecast"),
        )

    forecasts = array(*map(forecast_day, range(7)))
    store_forecasts = daily_counts.groupBy("store_id").agg(
        F.min("day").alias("first_day"), forecasts.alias("week")
    )
    return store_forecasts.filter("first_day < 0").select("store_id", inline("week"))


def _compute_global_seasonality(
    daily_totals: Mapping[int, int],
) -> tuple[list[float], float]:
    """Return each weekday's share of weekly tickets across all stores, and the decay-weighted weeks of history."""
    days = range(min(daily_totals, default=-1), 0)
    overall_mean = max(sum(daily_totals.values()), 1) / len(days)
    weekday_means = []
    for weekday in range(7):
        counts = [daily_totals.get(day, 0) for day in days if day % 7 == weekday]
        weekday_means.append(
            sum(counts) / len(counts) if counts and daily_totals else overall_mean
        )
    seasonality = [mean / sum(weekday_means) for mean in weekday_means]
    return seasonality, sum(
        seasonality[day % 7] * 2 ** (day / HALF_LIFE_DAYS) for day in days
    )
