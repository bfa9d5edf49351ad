"""Geospatial analysis of store locations."""

from retail_star.plans.geo.depots import depot_locations
from retail_star.plans.geo.neighbourhoods import (
    nearest_stores,
    store_clusters,
    store_local_share,
)

__all__ = [
    "depot_locations",
    "nearest_stores",
    "store_clusters",
    "store_local_share",
]
