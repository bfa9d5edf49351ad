"""Geographic coordinates as 3D Cartesian points.

The straight-line (chord) distance between two points increases with their great-circle distance, so spatial searches
can use 3D bounding boxes without special-casing the poles or the antimeridian.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, expr, least, lit

EARTH_RADIUS_KM = 6371.0
COORDINATE_COLUMNS = ["lat", "lon"]

_Z_ORDER_BITS = 30


def has_valid_coordinates() -> Column:
    """Check that ``lat`` and ``lon`` are in range and not (0, 0), which feeds send for an unknown location."""
    return expr(
        "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)"
    )


def cartesian_coordinates() -> dict[str, Column]:
    """Return Earth-centred ``x``, ``y`` and ``z`` coordinates in kilometres."""
    return {
        "x": expr("cos(radians(lat)) * cos(radians(lon))") * EARTH_RADIUS_KM,
        "y": expr("cos(radians(lat)) * sin(radians(lon))") * EARTH_RADIUS_KM,
        "z": expr("sin(radians(lat))") * EARTH_RADIUS_KM,
    }


def chord_km(surface_km: float) -> float:
    return (
        2
        * EARTH_RADIUS_KM
        * math.sin(min(surface_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def surface_km(chord: Column) -> Column:
    return 2 * EARTH_RADIUS_KM * asin(least(chord / (2 * EARTH_RADIUS_KM), lit(1.0)))


def z_order_key() -> Column:
    """Return the Z-order (Morton) key of ``lat`` and ``lon``. Sorting by it clusters nearby points."""
    scale = 2**_Z_ORDER_BITS - 1
    axes = [
        f"cast((lat + 90) / 360 * {scale} as bigint)",
        f"cast((lon + 180) / 360 * {scale} as bigint)",
    ]
    # Parsing binary digits as base 4 inserts a zero bit between them, so the two axes can be interleaved.
    lat_bits, lon_bits = (
        expr(f"cast(conv(bin({axis}), 4, 10) as bigint)") for axis in axes
    )
    return 2 * lat_bits + lon_bits
