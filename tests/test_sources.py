from __future__ import annotations

import codecs
import csv
import itertools
from datetime import date
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from retail_star.sources.editions import list_superseded_versions
from retail_star.sources.folders import Folder
from retail_star.sources.stored import StoredTable
from retail_star.sources.tables import (
    SchemaMismatchError,
    read_validated_table,
    read_current_version,
    write_table,
)
from retail_star.sources.workspace import materialize, shared_folder
from tests.support import collect_sorted_rows


def part_files(directory):
    return sorted(directory.glob("part-*.csv"))


def test_write_table_is_atomic_and_retains_old_versions(
    spark, tmp_path, stop_before_commit
):
    first_version = write_table(spark.range(1), str(tmp_path), "ids")
    with stop_before_commit("ids"):
        write_table(spark.range(2), str(tmp_path), "ids")
    assert read_current_version(spark, str(tmp_path), "ids").count() == 1

    write_table(spark.range(3), str(tmp_path), "ids")
    assert (
        read_current_version(spark, str(tmp_path), "ids").count(),
        first_version.count(),
    ) == (3, 1)
    assert list_superseded_versions(spark, f"{tmp_path}/ids") == [
        f"{tmp_path}/ids/000001",
        f"{tmp_path}/ids/000002",
    ]


def test_schema_error_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    pq.write_table(pa.table({"list_pos": ["1"]}), tmp_path / "categories.parquet")
    with pytest.raises(
        SchemaMismatchError,
        match="category should be string but is missing; list_pos should be int",
    ):
        read_validated_table(spark, str(tmp_path), "categories")


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        shared_folder(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3), "ids").inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(stub_session)


class TestStoredTable:
    MONDAY, TUESDAY = date(2024, 3, 4), date(2024, 3, 5)
    SCHEMA = "id int, day date, note string"
    ROWS = [(1, MONDAY, "a"), (2, TUESDAY, "b"), (3, None, "c")]

    @pytest.fixture
    def table(self, spark, tmp_path):
        stored_table = StoredTable(
            spark, str(tmp_path / "notes"), self.SCHEMA, by_date="day"
        )
        stored_table.replace(spark.createDataFrame(self.ROWS, self.SCHEMA), step=1)
        return stored_table

    def test_upsert_rewrites_only_affected_partitions(self, spark, table):
        unaffected_files = set(table.read([str(self.TUESDAY)]).inputFiles())
        table.upsert(
            spark.createDataFrame([(1, self.MONDAY, "x"), (4, None, "y")], self.SCHEMA),
            ["id"],
        )
        assert collect_sorted_rows(table.read().select("id", "note")) == [
            (1, "x"),
            (2, "b"),
            (3, "c"),
            (4, "y"),
        ]
        assert unaffected_files < set(table.read().inputFiles())

    def test_truncating_partitions_preserves_existing_reader_snapshot(self, table):
        snapshot = table.read()
        table.replace(table.read([]), [str(self.MONDAY), "none"])
        assert collect_sorted_rows(table.read()) == self.ROWS[1:2]
        assert collect_sorted_rows(snapshot) == self.ROWS

    def test_interrupted_write_leaves_rows_and_progress_unchanged(
        self, table, stop_before_commit
    ):
        with stop_before_commit("notes"):
            table.append(table.read(), step=2)
        assert collect_sorted_rows(table.read()) == self.ROWS
        assert table.progress() == {"step": 1}

    def test_append_compacts_fragmented_partition(self, spark, table, monkeypatch):
        monkeypatch.setattr("retail_star.sources.stored.MAX_FOLDERS", 2)
        for _ in range(2):
            table.append(spark.createDataFrame(self.ROWS[:1], self.SCHEMA))
        assert collect_sorted_rows(table.read()) == self.ROWS[:1] * 2 + self.ROWS
        assert len(table.read([str(self.MONDAY)]).inputFiles()) == 1
        (superseded_dir,) = table.superseded_folders()
        assert not any(superseded_dir in path for path in table.read().inputFiles())

    def test_existing_version_cannot_be_overwritten(self, spark, table):
        versions_dir = Folder(spark, f"{table.path}/versions")
        with pytest.raises(FileExistsError):
            versions_dir.create_text(versions_dir.names()[-1], "{}")
