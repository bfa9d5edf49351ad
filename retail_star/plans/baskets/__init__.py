"""Market basket analysis."""

from retail_star.plans.baskets.bundles import frequent_itemsets, product_pair_affinity
from retail_star.plans.baskets.network import (
    product_communities,
    product_copurchase_rank,
)

__all__ = [
    "frequent_itemsets",
    "product_communities",
    "product_copurchase_rank",
    "product_pair_affinity",
]
