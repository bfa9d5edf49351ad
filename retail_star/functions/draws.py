"""Deterministic pseudorandom values.

``rand(seed)`` depends on how rows are partitioned. These functions instead hash the seed, a purpose label and the
row key, so values are stable across retries, repartitioning and separate jobs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

DEFAULT_SEED = 42


def random_bits(seed: int, purpose: str, *key: Column | str) -> Column:
    """Return a uniformly distributed 64-bit integer. Each ``purpose`` gives an independent random stream."""
    return xxhash64(lit(f"{seed}/{purpose}"), *key)


def uniform_int(
    low: int, high: int, seed: int, purpose: str, *key: Column | str
) -> Column:
    """Return a uniformly distributed integer between ``low`` and ``high``, inclusive."""
    if high < low:
        raise ValueError(f"No integer lies between {low} and {high}.")
    return pmod(random_bits(seed, purpose, *key), lit(high - low + 1)) + low
