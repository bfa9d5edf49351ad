"""Corpus table readers and input helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    isnotnull,
    lit,
    make_valid_utf8,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from retail_star.llm.arrays import split_batches
from retail_star.operators.ranking import keep_first
from retail_star.sources.tables import column_names, table_path

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
DOCUMENT_COLUMNS = column_names(DOCUMENT_SCHEMA)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(table_path(data_dir, "documents"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "embeddings")).select(
        "vec_id", "embedding"
    )


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Deduplicate rows by ``key``, for operators that need a unique id to compare or join rows.

    Rows with a null key are dropped. For duplicate keys, only the row with the greatest ``content_column`` value is
    kept. If there are no duplicates, only the keys are shuffled.
    """
    keyed_df = df.withColumn(key, col(key).cast("bigint")).filter(isnotnull(key))
    if keyed_df.groupBy(key).count().filter("count > 1").isEmpty():
        return keyed_df
    return keep_first(
        keyed_df,
        [key],
        [desc_nulls_last(content_column), xxhash64(to_json(struct("*")))],
    )


def map_column(
    df: DataFrame,
    column: str,
    schema: str,
    batch_fn: Callable[[pa.Array], Sequence],
    keep: Sequence[str],
) -> DataFrame:
    """Apply ``batch_fn`` to Arrow batches of ``column``, returning the ``keep`` columns, then those in ``schema``."""
    output_schema = StructType([*df.select(*keep).schema, *StructType.fromDDL(schema)])
    output_columns = output_schema.names

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, column):
            yield pa.record_batch(
                [*(batch[name] for name in keep), *batch_fn(batch[column])],
                output_columns,
            )

    return df.select(*dict.fromkeys([*keep, column])).mapInArrow(
        map_batches, output_schema
    )


def with_valid_text(docs: DataFrame) -> DataFrame:
    """Replace null ``text`` with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    return docs.withColumn("text", make_valid_utf8(coalesce("text", lit(""))))
