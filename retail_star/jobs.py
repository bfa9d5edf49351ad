"""Registry of jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from retail_star import streaming
from retail_star.plans import (
    baskets,
    crawl,
    geo,
    loads,
    models,
    quality,
    reports,
    sketches,
    star,
)

JOB_MODULES = [
    crawl,
    star,
    loads,
    quality,
    reports,
    geo,
    baskets,
    sketches,
    models,
    streaming,
]

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
