"""Versioned Parquet tables with atomic commits.

Spark's overwrite removes the old files before the new ones are in place, so a load that merges into the table
it reads would lose data if it failed midway. Here each write goes to a new directory and is committed by a small
version manifest. Readers see either the old or the new snapshot, and a load's progress metadata is committed with
its rows. A table supports one writer at a time. Nothing is ever deleted; that is left to a retention job.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from retail_star.operators.joins import anti_join
from retail_star.sources.folders import Folder

_PARTITION_COLUMN = "part"

# A partition fragmented across this many directories is compacted into one by the next append.
MAX_FOLDERS = 64

_MAX_RANGES = 4096


def partition_by_id_range(column: str, width: int) -> str:
    """Return a SQL expression that buckets ids into ranges of ``width``, wrapping to bound the partition count."""
    return f"pmod({column} DIV {width}, {_MAX_RANGES})"


class StoredTable:
    """A versioned table at ``path``, optionally partitioned by the SQL date expression ``by_date``.

    Partition names are date strings, and ``"none"`` holds the rows with a null date. Dates have low
    cardinality, so partition names are safe to collect to the driver. ``by`` partitions the table by any
    other low-cardinality SQL expression. Each file of a partitioned table is sorted by the ``order``
    columns, which reduces file size and downstream shuffle size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        by_date: str | None = None,
        by: str | None = None,
        order: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        by = f"date({by_date})" if by_date else by
        self._divided = by is not None
        self._order = order
        self._partition = expr(f"coalesce(string({by or 'null'}), 'none')")
        self._versions = Folder(spark, f"{path}/versions")
        self._known: dict[str, Any] = {"version": 0, "folders": {}, "progress": {}}
        if version_files := self._versions.names():
            self._known = json.loads(self._versions.read_text(version_files[-1]))

    def version(self) -> int:
        """Return the current version, which is the number of commits so far."""
        return self._current()["version"]

    def exists(self) -> bool:
        return self.version() > 0

    def progress(self) -> dict[str, Any]:
        """Return the progress metadata passed as keyword arguments to previous writes."""
        return self._current()["progress"]

    def partitions(self) -> list[str]:
        return sorted(self._current()["folders"])

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the partitions that ``df`` would be written to."""
        return sorted(
            name for (name,) in df.select(self._partition).distinct().collect()
        )

    def partitions_from(self, df: DataFrame, time_column: str) -> list[str]:
        """Return the existing partitions from the earliest ``time_column`` in ``df`` onwards; ``none`` sorts last."""
        (min_date,) = df.agg(F.min(time_column).cast("date").cast("string")).first()
        return [
            name
            for name in self.partitions()
            if min_date is not None and name >= min_date
        ]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or of the given partitions. Later writes do not affect the result."""
        folders = self._current()["folders"]
        names = folders if partitions is None else sorted(set(partitions))
        paths = [
            f"{self.path}/{folder}"
            for name in names
            for folder in folders.get(name, [])
        ]
        if not paths:
            null_exprs = [
                f"cast(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in self.schema
            ]
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def append(self, df: DataFrame, **progress: Any) -> None:
        to_compact = [
            name
            for name, paths in self._current()["folders"].items()
            if len(paths) >= MAX_FOLDERS
        ]
        self.replace(
            df.to(self.schema).union(self.read(to_compact)) if to_compact else df,
            to_compact,
            **progress,
        )

    def replace(
        self, df: DataFrame, partitions: Iterable[str] | None = None, **progress: Any
    ) -> None:
        """Drop the given partitions (all by default) and append ``df`` in one atomic commit."""
        current = self._current()
        to_drop = set(current["folders"] if partitions is None else partitions)
        folders = {
            name: paths
            for name, paths in current["folders"].items()
            if name not in to_drop
        }
        for name, folder in self._write(df).items():
            folders[name] = [*folders.get(name, []), folder]
        version = current["version"] + 1
        manifest = {
            "version": version,
            "folders": folders,
            "progress": current["progress"] | progress,
        }
        self._versions.create_text(_version_file(version), json.dumps(manifest))

    def upsert(self, df: DataFrame, key: Sequence[str], **progress: Any) -> None:
        """Upsert by ``key``, rewriting only the affected partitions. A key must not move between partitions."""
        affected_partitions = self.partitions_of(df)
        unchanged = anti_join(self.read(affected_partitions), df, key)
        self.replace(
            unchanged.unionByName(df.select(*self.schema.names)),
            affected_partitions,
            **progress,
        )

    def unseen(
        self, df: DataFrame, key: Sequence[str], partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Return the distinct rows whose key is not in the table yet, scanning only the affected partitions.

        Pass ``partitions`` if they are already known to avoid an extra pass over ``df``.
        """
        return anti_join(
            df.distinct(),
            self.read(self.partitions_of(df) if partitions is None else partitions),
            key,
        )

    def append_unseen(
        self, df: DataFrame, key: Sequence[str], partitions: Iterable[str] | None = None
    ) -> None:
        """Append rows idempotently, skipping duplicates. Rows with the same key must be identical."""
        self.append(self.unseen(df.select(*self.schema.names), key, partitions))

    def superseded_folders(self) -> list[str]:
        """List directories unreferenced by the current version. Those older than all running jobs can be deleted."""
        referenced = {
            folder.split("/")[1]
            for paths in self._current()["folders"].values()
            for folder in paths
        }
        data_folder = Folder(self.spark, f"{self.path}/data")
        return [
            f"{data_folder.path}/{name}"
            for name in data_folder.names()
            if name not in referenced
        ]

    def _current(self) -> dict[str, Any]:
        while self._versions.has(
            next_version_file := _version_file(self._known["version"] + 1)
        ):
            self._known = json.loads(self._versions.read_text(next_version_file))
        return self._known

    def _write(self, df: DataFrame) -> dict[str, str]:
        folder = f"data/{uuid.uuid4().hex}"
        target = f"{self.path}/{folder}"
        conformed = df.to(self.schema)
        if not self._divided:
            conformed.write.parquet(target)
            return {"none": folder}
        partitioned = conformed.withColumn(_PARTITION_COLUMN, self._partition).hint(
            "rebalance", _PARTITION_COLUMN
        )
        if self._order:
            partitioned = partitioned.sortWithinPartitions(
                _PARTITION_COLUMN, *self._order
            )
        partitioned.write.parquet(target, partitionBy=_PARTITION_COLUMN)
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{folder}/{name}"
            for name in Folder(self.spark, target).names()
        }


def _version_file(version: int) -> str:
    return f"{version:012d}.json"
