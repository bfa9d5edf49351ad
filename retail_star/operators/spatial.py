"""Exact radius and nearest-neighbour searches that avoid all-pairs comparisons in dense areas.

A fixed grid suffers from skew when a third of the points share one cell. This module uses a packed R-tree instead:
points are sorted along a space-filling curve and grouped recursively into bounding boxes of 16 children, so the
fan-out is independent of density. All queries traverse the tree together, with one equi-join per level. Boxes that
are out of range are pruned, and boxes that are fully in range are returned without being expanded.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, least, lit, rint, when

from retail_star.functions.sphere import (
    COORDINATE_COLUMNS,
    chord_km,
    z_order_key,
    cartesian_coordinates,
    surface_km,
)
from retail_star.operators.joins import lookup_join
from retail_star.operators.ordering import number_rows
from retail_star.operators.ranking import top_n_per_group
from retail_star.session import choose_task_count
from retail_star.sources.workspace import materialize

FAN_OUT = 16

# A level with at most this many boxes, about 10 MB, is broadcast. Larger levels use a shuffle join.
BROADCAST_BOXES = 100_000

# Distances are rounded to a hundredth of a millimetre for ranking, so floating-point noise does not break ties.
_TIE_DIGITS = 8

_AXES = "xyz"


class PointIndex:
    """A packed R-tree over rows with ``lat`` and ``lon``. Each bounding box stores the aggregates in ``aggs``.

    ``members`` holds each point once per level, with the ``level`` and ``box`` that contain it. The boxes of
    level 0 are the points themselves.
    """

    def __init__(self, points: DataFrame, **aggs: Column):
        numbered, self.size = number_rows(
            points, [z_order_key(), *points.columns], "point"
        )
        self.depth = 1
        while FAN_OUT**self.depth < self.size:
            self.depth += 1
        ancestors = ", ".join(
            f"point DIV {FAN_OUT**level}L" for level in range(self.depth)
        )
        self.members = numbered.withColumns(cartesian_coordinates()).selectExpr(
            "*", f"posexplode(array({ancestors})) AS (level, box)"
        )
        boxes = self.members.groupBy("level", "box").agg(
            F.count("*").alias("n_points"),
            *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
            *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
            *(agg.alias(name) for name, agg in aggs.items()),
        )
        self._boxes = materialize(boxes.sortWithinPartitions("level"), "point-index")
        self._summaries = list(aggs)

    def within(self, queries: DataFrame, radius_km: float) -> DataFrame:
        """For each query, return disjoint boxes that together contain exactly the points within ``radius_km``."""
        max_chord = chord_km(radius_km)
        frontier, matches = self._at_root(queries), []
        query_cols = [*queries.columns, *_AXES]
        for level in reversed(range(self.depth)):
            children = self._open(frontier, level).filter(col("nearest") <= max_chord)
            matches.append(children.filter(col("farthest") <= max_chord))
            frontier = children.filter(col("farthest") > max_chord).select(
                *query_cols, col("box").alias("parent")
            )
        return reduce(DataFrame.unionByName, matches).select(
            *queries.columns, "level", "box", *self._summaries
        )

    def nearest(self, queries: DataFrame, count: int, ties: Sequence[str]) -> DataFrame:
        """Return the ``count`` nearest points for each distinct query position.

        Each row has the point's aggregates, ``distance_km`` and ``rank_no``. The farthest corner of any box with at
        least ``count`` points is an upper bound on the result distances. The search radius shrinks to the tightest
        such bound at every level, so no initial radius is needed.
        """
        frontier = self._at_root(queries).withColumn("reach", lit(float("inf")))
        query_cols = [*queries.columns, *_AXES, "reach"]
        upper_bound = F.min(when(col("n_points") >= count, col("farthest"))).over(
            Window.partitionBy(*COORDINATE_COLUMNS)
        )
        in_range = col("nearest") <= col("reach") + 10.0 ** (1 - _TIE_DIGITS)
        for level in reversed(range(1, self.depth)):
            children = (
                self._open(frontier, level)
                .filter(in_range)
                .withColumn("reach", least("reach", upper_bound))
            )
            frontier = children.filter(in_range).select(
                *query_cols, col("box").alias("parent")
            )
        points = self._open(frontier, 0).filter(in_range)
        candidates = points.select(
            *queries.columns,
            *self._summaries,
            surface_km(col("nearest")).alias("distance_km"),
        )
        return top_n_per_group(
            candidates,
            COORDINATE_COLUMNS,
            [rint(col("distance_km") * 10**_TIE_DIGITS), *ties],
            count,
        )

    def _at_root(self, queries: DataFrame) -> DataFrame:
        repartitioned = queries.repartition(
            choose_task_count(queries.sparkSession), *COORDINATE_COLUMNS
        )
        # Box 0 is the implicit root above the top level. Like any other box, it has at most FAN_OUT children.
        return repartitioned.withColumns(
            {**cartesian_coordinates(), "parent": expr("IF(x IS NULL, NULL, 0L)")}
        )

    def _open(self, frontier: DataFrame, level: int) -> DataFrame:
        """Join each frontier row to the children of its ``parent`` box, adding their min and max chord distances."""
        boxes = self._boxes.filter(col("level") == level).withColumn(
            "parent", expr(f"box DIV {FAN_OUT}")
        )
        if self.size <= BROADCAST_BOXES * FAN_OUT**level:
            boxes = broadcast(boxes)
        min_deltas = [
            f"greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0D)" for axis in _AXES
        ]
        max_deltas = [
            f"greatest({axis} - low_{axis}, high_{axis} - {axis})" for axis in _AXES
        ]
        return lookup_join(frontier, boxes, "parent", "inner").withColumns(
            {
                "nearest": _euclidean_norm(min_deltas),
                "farthest": _euclidean_norm(max_deltas),
            }
        )


def _euclidean_norm(components: Sequence[str]) -> Column:
    return expr(
        f"sqrt({' + '.join(f'{component} * {component}' for component in components)})"
    )
