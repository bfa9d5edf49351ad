"""Versioned outputs that are replaced atomically without deleting data.

Each run writes plain files to the next numbered subdirectory, such as ``dim_stores/000002``, and adds a
completion marker when it finishes. The highest complete version is the current output. An interrupted run leaves
the previous version current, and readers of older versions are unaffected.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from retail_star.sources.folders import Folder

COMPLETION_MARKER = "_COMPLETE"


@contextmanager
def new_edition(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an unused directory under ``path``, which becomes the current version if the block succeeds."""
    version_path = (
        f"{path}/{1 + max(map(int, _list_versions(spark, path)), default=0):06d}"
    )
    yield version_path
    Folder(spark, version_path).create_text(COMPLETION_MARKER, "")


def get_current_version(spark: SparkSession, path: str) -> str:
    for name in reversed(_list_versions(spark, path)):
        if Folder(spark, f"{path}/{name}").has(COMPLETION_MARKER):
            return f"{path}/{name}"
    raise FileNotFoundError(f"{path} holds no complete edition.")


def list_complete_versions(spark: SparkSession, path: str) -> list[str]:
    """Return the paths of all complete versions, oldest first."""
    version_paths = (f"{path}/{name}" for name in _list_versions(spark, path))
    return [
        version_path
        for version_path in version_paths
        if Folder(spark, version_path).has(COMPLETION_MARKER)
    ]


def list_superseded_versions(spark: SparkSession, path: str) -> list[str]:
    """Return the paths of versions older than the current one, complete or not, for a retention job to remove."""
    version_paths = [f"{path}/{name}" for name in _list_versions(spark, path)]
    return version_paths[: version_paths.index(get_current_version(spark, path))]


def _list_versions(spark: SparkSession, path: str) -> list[str]:
    return sorted(filter(str.isdecimal, Folder(spark, path).names()), key=int)
