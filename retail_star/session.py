"""Helpers for building Spark sessions and running independent Spark jobs concurrently."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Performance and memory tuning only; these settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative and streaming jobs rerun the same stages, so they benefit from a larger codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, opening and listing files is cheap, and small inputs should still use all cores.
SINGLE_MACHINE_SETTINGS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("retail_star").config(
        map=RECOMMENDED_SETTINGS
    )
    if master:
        builder = builder.master(master).config(
            map=SINGLE_MACHINE_SETTINGS if is_single_machine(master) else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def is_single_machine(master: str) -> bool:
    return master == "local" or master.startswith("local[")


def choose_task_count(spark: SparkSession, enough: int | None = None) -> int:
    """Choose a task count for stages that Spark cannot size by input bytes, such as before an explode.

    Returns the configured number of shuffle partitions, capped at ``enough`` if given, but at least one per core.
    """
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        spark.sparkContext.defaultParallelism,
        n_partitions if enough is None else min(n_partitions, enough),
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that small jobs do not leave the cluster idle, and return their results.

    Waits for all steps to finish. If several fail, raises the exception from the first in argument order.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
