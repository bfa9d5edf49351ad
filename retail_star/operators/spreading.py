"""Repartitioning that scales the partition count with the input to keep partition size bounded.

Map-side partial aggregation collects each input task's groups in a hash table. When nearly every key is unique, that
table holds the task's whole input and spills without reducing the shuffle. Such data is repartitioned first and
aggregated afterwards. All duplicates of a row then go to one task, which keeps a single entry for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 1_500_000

# About a million ticket lines as Parquet.
FILE_BYTES_PER_TASK = 8 << 20

_MAX_SAMPLED_FILES = 64


def estimate_partition_count(rows: DataFrame, n_rows: int | None = None) -> int:
    """Estimate the partition count from ``n_rows``, or from the input file size if unknown; at least one per core."""
    estimate = (
        _estimate_input_bytes(rows) // FILE_BYTES_PER_TASK
        if n_rows is None
        else n_rows // ROWS_PER_TASK
    )
    return max(rows.sparkSession.sparkContext.defaultParallelism, estimate + 1)


def spread(rows: DataFrame, *key: str, n_rows: int | None = None) -> DataFrame:
    """Repartition by ``key``, so aggregates, windows and plain equi-joins on that key need no further shuffle."""
    return rows.repartition(estimate_partition_count(rows, n_rows), *key)


def distinct_rows(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition by the ``key`` columns, then deduplicate. Intended for data with few duplicates."""
    return spread(rows, *key).distinct()


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Return the total size of the input files of ``rows``, extrapolating from a sample if there are many."""
    spark = rows.sparkSession
    files = sorted(rows.inputFiles())
    jvm = spark._jvm
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    path_cls = jvm.org.apache.hadoop.fs.Path
    uri_cls = jvm.java.net.URI
    paths = [
        path_cls(uri_cls(file))
        for file in files[:: 1 + len(files) // _MAX_SAMPLED_FILES]
    ]
    sampled_bytes = sum(
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() for path in paths
    )
    return sampled_bytes * len(files) // max(len(paths), 1)
