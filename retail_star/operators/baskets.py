"""Exact item co-occurrence counts for baskets of any size.

Enumerating all pairs in a basket is quadratic in the basket size. Three exact optimizations limit that cost:

1. Support pruning: an item in fewer than ``support`` baskets cannot be in a frequent pair, so it is dropped first.
2. Prefix filtering, as in set-similarity joins: a frequent pair occurs in at least ``support`` baskets, so it is
   still generated at least once if each item is excluded from its ``support - 1`` largest baskets. Candidate
   pairs are then looked up in the excluded baskets, so a very large basket needs lookups but generates no pairs.
3. Tiling: the remaining items of a large basket are split into tiles, so no task holds more than two of its tiles.

A *members* table has one row per ``basket`` and ``item``, both integers. Any other columns are context columns,
which act as grouping keys: pairs are only generated and counted within the same context.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from retail_star.operators.joins import lookup_join, semi_join, anti_join
from retail_star.operators.ordering import (
    number_rows,
    with_running_aggregates,
    total_before,
)
from retail_star.operators.spreading import distinct_rows, spread
from retail_star.sources.workspace import materialize, materialize_with_metrics, release

TILE_SIZE = 512


@dataclass(frozen=True)
class Baskets:
    """Tickets as sets of products. ``catalog`` maps ``item`` to ``product_id`` and its ``n_baskets``."""

    contents: DataFrame
    catalog: DataFrame
    members: DataFrame
    n_items: int

    @classmethod
    def from_lines(
        cls, lines: DataFrame, support: int, headers: DataFrame | None = None
    ) -> Baskets:
        """Build baskets, indexing the products in at least ``support`` baskets from 0, least frequent first.

        ``contents`` lists the product ids in each basket. If deduplicated ``headers`` are given, only those
        tickets are included, and the header columns are added to ``contents``.
        """
        purchases = lines.filter("product_id IS NOT NULL").select(
            "ticket_id", "product_id"
        )
        if headers is None:
            purchases = distinct_rows(purchases, "ticket_id", "product_id")
        else:
            purchases = distinct_rows(purchases, "ticket_id").join(headers, "ticket_id")
        contents = materialize(
            purchases.withColumnRenamed("ticket_id", "basket"), "basket-contents"
        )
        counts = contents.groupBy("product_id").agg(F.count("*").alias("n_baskets"))
        frequent = counts.filter(col("n_baskets") >= support)
        catalog, n_items = number_rows(
            frequent, ["n_baskets", desc("product_id")], "item"
        )
        # Use a shuffle hash join to avoid sorting all baskets of a best-selling product in one task.
        members = lookup_join(
            contents, catalog.hint("shuffle_hash"), "product_id", "inner"
        ).select("basket", "item")
        return cls(contents, catalog, members, n_items)

    def count(self) -> int:
        """Return the number of non-empty baskets."""
        return distinct_rows(self.contents.select("basket"), "basket").count()

    def describe(self, df: DataFrame, item_col: str, **aliases: str) -> DataFrame:
        """Add catalog columns for the item in ``item_col``. ``aliases`` maps catalog columns to output names."""
        columns = [
            col(column).alias(alias)
            for column, alias in {"item": item_col, **aliases}.items()
        ]
        return lookup_join(df, self.catalog.select(*columns), item_col)


def frequent_pairs(
    members: DataFrame, support: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return the item pairs ``a < b`` that occur in at least ``support`` baskets, with the count as ``n_both``."""
    return PairCooccurrences(members, support, tile_size).frequent()


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair in both directions, as ``(a, b)`` and ``(b, a)``."""
    return pairs.selectExpr(
        *pairs.drop("a", "b").columns,
        "inline(array(struct(a, b), struct(b AS a, a AS b)))",
    )


def frequent_sets(
    members: DataFrame, support: int, largest: int, tile_size: int = TILE_SIZE
) -> list[DataFrame]:
    """Return the frequent itemsets of each size from 2 to ``largest``.

    Each DataFrame has ``item_1`` < ``item_2`` < ... and ``n_baskets``. Two frequent itemsets that share a basket
    and differ only in their last item form a candidate of the next size. Each level therefore reuses pair
    counting, with the common prefix as the context.
    """
    levels = []
    for size in range(2, largest + 1):
        cooccurrences = PairCooccurrences(members, support, tile_size)
        frequent = materialize(cooccurrences.frequent(), "frequent-sets")
        prefix = {"a": f"item_{size - 1}"}
        levels.append(
            frequent.withColumnsRenamed(
                {**prefix, "b": f"item_{size}", "n_both": "n_baskets"}
            )
        )
        if size < largest:
            occurrences = cooccurrences.occurrences(frequent).withColumnsRenamed(
                {**prefix, "b": "item"}
            )
            members = materialize(occurrences, "set-members")
    return levels


class PairCooccurrences:
    """Co-occurrences of items ``a < b`` in a members table.

    ``listed`` has one row per basket and pair, except where the prefix filter excluded either item from the basket.
    """

    def __init__(self, members: DataFrame, support: int, tile_size: int = TILE_SIZE):
        self._support = support
        self._context = [
            column for column in members.columns if column not in ("basket", "item")
        ]
        self._pair = [*self._context, "a", "b"]
        basket_key = [*self._context, "basket"]
        sizes, metrics = materialize_with_metrics(
            spread(members, *basket_key)
            .groupBy(*basket_key)
            .agg(F.count("*").alias("size")),
            "basket-sizes",
            n_large=count_if(col("size") > tile_size),
            n_rows=expr(f"sum(size * (size + 1) DIV 2 * int(size <= {tile_size}))"),
        )
        self._n_large = metrics["n_large"]
        self._n_rows = metrics["n_rows"] or 0
        if not self._n_large:
            self.listed = _pairs_within_tiles(
                _collect_tile_items(members, basket_key, self._n_rows), basket_key
            )
            release(sizes)
            return
        large = materialize(sizes.filter(col("size") > tile_size), "large-baskets")
        release(sizes)
        self._crowded = materialize(
            lookup_join(members, large, basket_key, "inner"), "large-basket-members"
        )
        item_key = [*self._context, "item"]
        largest_first = [desc("size"), desc("basket")]
        ranked = with_running_aggregates(
            self._crowded, item_key, largest_first, n_larger=total_before(lit(1))
        )
        self._sat_out = materialize(
            ranked.filter(col("n_larger") < support - 1), "sat-out"
        )
        untiled_pairs = _pairs_within_tiles(
            _collect_tile_items(
                anti_join(members, large, basket_key), basket_key, self._n_rows
            ),
            basket_key,
        )
        retained = anti_join(self._crowded, self._sat_out, [*basket_key, "item"])
        (n_tiled,) = (
            retained.groupBy(*basket_key)
            .count()
            .selectExpr("zeroifnull(sum(count * count DIV 2))")
            .first()
        )
        self.listed = untiled_pairs.unionByName(
            _tiled_pairs(retained, basket_key, tile_size, n_tiled)
        )
        self._n_rows += n_tiled

    def frequent(self) -> DataFrame:
        """Return the pairs that meet the minimum support, with their exact basket count as ``n_both``."""
        occurrences = spread(self.listed, *self._pair, n_rows=self._n_rows)
        counts = occurrences.groupBy(*self._pair).agg(F.count("*").alias("n_both"))
        if self._n_large:
            excluded_counts = self._missed(counts).groupBy(*self._pair).count()
            counts = counts.join(excluded_counts, self._pair, "left").selectExpr(
                *self._pair, "n_both + zeroifnull(count) AS n_both"
            )
        return counts.filter(col("n_both") >= self._support)

    def occurrences(self, pairs: DataFrame) -> DataFrame:
        """Return one row per basket and pair, for the ``pairs`` returned by :meth:`frequent`."""
        matched = semi_join(self.listed, pairs, self._pair)
        return matched.unionByName(self._missed(pairs)) if self._n_large else matched

    def _missed(self, pairs: DataFrame) -> DataFrame:
        """Return the co-occurrences excluded by the prefix filter, for pairs that can still meet the support.

        An item is excluded from all of its baskets at or above some size cutoff. Every excluded co-occurrence is
        therefore in an excluded basket of the item with the lower cutoff, so only those few baskets are probed
        for the other item.
        """
        context_cols = self._context
        exclusions = self._sat_out.groupBy(*context_cols, "item").agg(
            F.min(struct("size", "basket")), collect_list("basket")
        )
        for side in "ab":
            side_exclusions = exclusions.toDF(
                *context_cols, side, f"from_{side}", f"baskets_{side}"
            )
            pairs = lookup_join(pairs, side_exclusions, [*context_cols, side], "inner")
        probes = pairs.filter(
            f"n_both + least(size(baskets_a), size(baskets_b)) >= {self._support}"
        ).selectExpr(
            *self._pair,
            "explode(IF(from_a <= from_b, baskets_a, baskets_b)) AS basket",
            "IF(from_a <= from_b, b, a) AS item",
        )
        return semi_join(probes, self._crowded, [*context_cols, "basket", "item"]).drop(
            "item"
        )


def _collect_tile_items(
    members: DataFrame, tile_key: list[str], n_pairs: int
) -> DataFrame:
    partitioned = spread(members, *tile_key, n_rows=n_pairs)
    return partitioned.groupBy(*tile_key).agg(
        sort_array(collect_list("item")).alias("items")
    )


def _pairs_within_tiles(tiles: DataFrame, basket_key: list[str]) -> DataFrame:
    left_items = tiles.select(
        *basket_key, "items", posexplode("items").alias("place", "a")
    )
    return left_items.selectExpr(
        *basket_key, "a", "explode(slice(items, place + 2, size(items))) AS b"
    )


def _tiled_pairs(
    members: DataFrame, basket_key: list[str], tile_size: int, n_pairs: int
) -> DataFrame:
    tiled_members = members.withColumn(
        "tile", pmod(xxhash64("item"), ceil(col("size") / tile_size))
    )
    tiles = _collect_tile_items(tiled_members, [*basket_key, "tile"], n_pairs)
    later_tiles = tiles.filter("tile > 0").selectExpr(
        *basket_key, "items AS others", "explode(sequence(0, tile - 1)) AS tile"
    )
    cross_tile_pairs = (
        later_tiles.join(tiles, [*basket_key, "tile"])
        .withColumn("one", explode("items"))
        .withColumn("other", explode("others"))
        .selectExpr(*basket_key, "least(one, other) AS a", "greatest(one, other) AS b")
    )
    return _pairs_within_tiles(tiles, basket_key).unionByName(cross_tile_pairs)
