"""Product affinity and frequent itemsets. A basket is the set of products on one ticket, with or without a header."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, array_sort, col, get, size

from retail_star.operators.baskets import Baskets, frequent_pairs, frequent_sets
from retail_star.session import run_concurrently
from retail_star.sources.tables import read_table


def product_pair_affinity(
    spark: SparkSession, data_dir: str, min_baskets: int = 5
) -> DataFrame:
    """Return the product pairs that occur in at least ``min_baskets`` baskets, with confidence and lift."""
    return pair_affinities(read_table(spark, data_dir, "ticket_lines"), min_baskets)


def pair_affinities(lines: DataFrame, min_baskets: int) -> DataFrame:
    """Compute confidence and lift for each frequent product pair.

    ``product_a`` sorts before ``product_b``. A lift above 1 means they co-occur more often than expected by chance.
    """
    baskets = Baskets.from_lines(lines, min_baskets)
    pairs, n_baskets = run_concurrently(
        lines.sparkSession,
        lambda: frequent_pairs(baskets.members, min_baskets),
        baskets.count,
    )
    for side in "ab":
        pairs = baskets.describe(
            pairs, side, product_id=f"id_{side}", n_baskets=f"baskets_{side}"
        )
    ordered_pairs = pairs.selectExpr(
        "least(id_a, id_b) AS product_a",
        "greatest(id_a, id_b) AS product_b",
        "n_both",
        "IF(id_a < id_b, baskets_a, baskets_b) AS n_a",
        "IF(id_a < id_b, baskets_b, baskets_a) AS n_b",
    )
    return ordered_pairs.selectExpr(
        "*",
        "n_both / n_a AS confidence_ab",
        "n_both / n_b AS confidence_ba",
        f"n_both / n_a * {n_baskets} / n_b AS lift",
    )


def frequent_itemsets(
    spark: SparkSession, data_dir: str, min_baskets: int = 10, max_size: int = 4
) -> DataFrame:
    """Return all itemsets of two to ``max_size`` products that occur in at least ``min_baskets`` baskets."""
    return frequent_bundles(
        read_table(spark, data_dir, "ticket_lines"), min_baskets, max_size
    )


def frequent_bundles(lines: DataFrame, min_baskets: int, max_size: int) -> DataFrame:
    """Find frequent itemsets, with products sorted ascending in ``product_1``, ``product_2``, ... and null-padded."""
    baskets = Baskets.from_lines(lines, min_baskets)
    itemsets_by_size, n_baskets = run_concurrently(
        lines.sparkSession,
        lambda: frequent_sets(baskets.members, min_baskets, max_size),
        baskets.count,
    )
    itemsets = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), itemsets_by_size
    )
    positions = range(1, max_size + 1)
    for position in positions:
        itemsets = baskets.describe(
            itemsets, f"item_{position}", product_id=f"id_{position}"
        )
    members = array_sort(
        array_compact(array(*(f"id_{position}" for position in positions)))
    )
    return itemsets.withColumn("members", members).select(
        *(
            get("members", position - 1).alias(f"product_{position}")
            for position in positions
        ),
        size("members").alias("set_size"),
        "n_baskets",
        (col("n_baskets") / n_baskets).alias("support"),
    )
