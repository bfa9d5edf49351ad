"""Price elasticity of demand, estimated from ticket lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    ln,
    regr_intercept,
    regr_slope,
    when,
)

from retail_star.operators.receipts import distinct_lines
from retail_star.sources.tables import read_table

# Minimum line count and price variation required to estimate a product's elasticity.
MIN_LINES = 30
MIN_SPREAD_PERCENT = 1


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's percentage change in line quantity for a one percent price increase."""
    return fit_elasticities(read_table(spark, data_dir, "ticket_lines"))


def fit_elasticities(lines: DataFrame) -> DataFrame:
    """Regress log quantity on log price per product by least squares, using moments that allow partial aggregation."""
    valid_lines = lines.filter("product_id IS NOT NULL AND price > 0 AND quantity > 0")
    regression_cols = ln("quantity"), ln("price")
    return (
        distinct_lines(valid_lines, "product_id", "quantity", "price")
        .groupBy("product_id")
        .agg(
            count("*").alias("n_lines"),
            count_distinct("price").alias("n_prices"),
            when(F.min("quantity") == F.max("quantity"), 0.0)
            .otherwise(regr_slope(*regression_cols))
            .alias("elasticity"),
            regr_intercept(*regression_cols).alias("intercept"),
            (100 * F.max("price") >= (100 + MIN_SPREAD_PERCENT) * F.min("price")).alias(
                "price_moved"
            ),
        )
        .filter(col("price_moved") & (col("n_lines") >= MIN_LINES))
        .drop("price_moved")
    )
