"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are materialized there as Parquet. This truncates lineage, survives executor loss, lets
later reads prune columns, and gives the planner actual size statistics for choosing broadcast joins.
Each application gets its own subdirectory, which can be expired once the application has ended.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from retail_star.session import is_single_machine
from retail_star.sources.folders import ScratchFolder

# Parquet options for large tables that only Spark reads. The v2 writer delta-encodes increasing ids.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_MATERIALIZED: WeakKeyDictionary[DataFrame, ScratchFolder] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_machine(sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="retail-star-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new unique path under the shared checkpoint directory."""
    return _scratch_folder(spark, label).path


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch directory for a trial run."""
    return output_dir or scratch_path(spark, "output")


def materialize(rows: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``rows`` to scratch space and return a scan of the result. ``options`` are passed to the Parquet writer."""
    spark = rows.sparkSession
    folder = _scratch_folder(spark, label)
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.options(**options).parquet(folder.path)
    materialized = spark.read.schema(rows.schema).parquet(folder.path)
    _MATERIALIZED[materialized] = folder
    return materialized


def release(*dfs: DataFrame) -> None:
    """Delete the files of :func:`materialize` results, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _MATERIALIZED.pop(df, None):
            folder.remove()


def materialize_with_metrics(
    rows: DataFrame, label: str, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and evaluate whole-table aggregates in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        ),
        label,
    )
    return materialized, observation.get


def materialize_with_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    materialized, metrics = materialize_with_metrics(rows, label, n_rows=F.count("*"))
    return materialized, metrics["n_rows"]


def materialize_split(
    rows: DataFrame, label: str, condition: Column
) -> tuple[DataFrame, DataFrame]:
    """Materialize ``rows`` and return those matching ``condition`` and the rest. Each scans only its own partition."""
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    flagged = rows.withColumn("meets", condition.eqNullSafe(True))
    with _concurrent_output_writers(spark, 2):
        flagged.write.parquet(path, partitionBy="meets")
    materialized = spark.read.schema(flagged.schema).parquet(path)
    return materialized.filter("meets").drop("meets"), materialized.filter(
        "NOT meets"
    ).drop("meets")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block. Lineage is preserved, so a lost executor's partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def _concurrent_output_writers(spark: SparkSession, count: int) -> Iterator[None]:
    """Let a task write to ``count`` partitions concurrently. By default it buffers and sorts all its rows first."""
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(conf_key)
    if int(original_value) >= count:
        yield
        return
    spark.conf.set(conf_key, count)
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


def _scratch_folder(spark: SparkSession, label: str) -> ScratchFolder:
    return ScratchFolder(
        spark,
        f"{shared_folder(spark)}/retail-star-{spark.sparkContext.applicationId}/{label}",
    )
