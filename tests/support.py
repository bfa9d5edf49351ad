"""Helpers for comparing job results with DuckDB and building small test tables."""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from retail_star.definitions import sql_definition
from retail_star.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
}


def sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = table_path(data_dir, table_name)
        file_pattern = f"{path}/*.parquet" if Path(path).is_dir() else path
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{file_pattern}'"
        )
    return connection


def query_arrow(connection: duckdb.DuckDBPyConnection, sql: str) -> pa.Table:
    return pa.table(connection.sql(sql))


def make_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow input table from tuples. Timestamps may be ISO strings and prices any numeric type."""

    def convert(value, dtype):
        if value is not None and dtype == "timestamp_ntz":
            return datetime.fromisoformat(str(value))
        return (
            Decimal(str(value))
            if value is not None and dtype.startswith("decimal")
            else value
        )

    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    records = [
        {
            column: convert(value, dtype)
            for (column, dtype), value in zip(columns, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    )


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the input tables as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            table_path(str(data_dir), table_name),
        )
    return str(data_dir)


def to_sorted_arrow(table: DataFrame | pa.Table) -> pa.Table:
    """Return an Arrow table sorted by all columns, doubles last. Arrow preserves timezone-naive timestamps."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    fields = sorted(
        arrow_table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return arrow_table.sort_by(
        [(field.name, "ascending") for field in fields], null_placement="at_start"
    )


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in to_sorted_arrow(table).columns)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing doubles with a tolerance."""
    actual = to_sorted_arrow(actual)
    expected = to_sorted_arrow(expected)
    assert _describe_schema(actual) == _describe_schema(
        expected
    ), f"{_describe_schema(actual)} != {_describe_schema(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_col, expected_col in zip(actual.columns, expected.columns):
        if pa.types.is_floating(actual_col.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-7,
                equal_nan=True,
            )
        else:
            matches = pc.fill_null(pc.equal(actual_col, expected_col), True).to_numpy()
        for index in np.flatnonzero(
            ~matches
            | (actual_col.is_null().to_numpy() != expected_col.is_null().to_numpy())
        ):
            raise AssertionError(
                f"{actual.slice(index, 1).to_pylist()} != {expected.slice(index, 1).to_pylist()}"
            )


def assert_matches_sql_definition(
    result_df: DataFrame, job_name: str, data_dir: str
) -> None:
    assert_same_rows(
        result_df, query_arrow(open_tables(data_dir), sql_definition(job_name))
    )


def reference_connected_components(
    nodes: Iterable, edges: Iterable[tuple]
) -> set[frozenset]:
    """Compute connected components in plain Python by merging node sets."""
    components = {node: {node} for node in nodes}
    for u, v in edges:
        if components[u] is not components[v]:
            smaller, larger = sorted([components[u], components[v]], key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(members)
        for members in {
            id(members): members for members in components.values()
        }.values()
    }


def _describe_schema(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).replace("large_", "")) for field in table.schema
    ]
