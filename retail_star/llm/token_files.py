"""Store a tokenized corpus as compressed binary files with random access to individual documents.

Each version contains :mod:`seekable` files and a Parquet ``manifest`` listing their document ID ranges and token
offsets in the corpus. Every task attempt writes to unique file names, and only files from attempts that Spark
committed are added to the manifest, so failed or duplicate attempts are invisible to readers. Tasks access the
files through ``pyarrow.fs``, which supports mounted file systems, HDFS and common object stores.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, expr, isnull, lit

from retail_star.llm.arrays import (
    BATCH_BYTES,
    offsets_from_lengths,
    find_run_offsets,
    split_batches,
)
from retail_star.llm.corpus import deduplicate_by_id, with_valid_text
from retail_star.llm.seekable import SeekableReader, SeekableWriter
from retail_star.llm.tokenizing import ID_BYTES, library_encoder, cache_per_worker
from retail_star.operators.ordering import (
    with_running_aggregates,
    total_before,
    value_before,
)
from retail_star.session import choose_task_count
from retail_star.sources.editions import get_current_version, new_edition
from retail_star.sources.folders import Folder
from retail_star.sources.workspace import materialize, release

# Roll over to a new file after this many tokens or documents. The document limit bounds the size of its index tables.
FILE_TOKENS, FILE_DOCUMENTS = 1 << 27, 1 << 18

_FILE_SCHEMA = "file string, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint"
_REQUESTS_PER_ROW = 1 << 16


def write_token_files(
    docs_df: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int | None = None,
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Tokenize ``docs_df`` and overwrite the corpus at ``path``, ordered by ``doc_id``.

    ``end_id``, if given, is appended to each document. Null text is treated as empty. Rows with a null ID are
    dropped, and duplicate IDs are written once (see :func:`deduplicate_by_id`). Other columns are ignored.
    Empty input produces a corpus with no token files.
    """
    spark = docs_df.sparkSession
    get_encoder = cache_per_worker(spark, tokenizer_path, library_encoder)
    # Sort before tokenizing, because range partitioning evaluates its input an extra time to sample the boundaries.
    sorted_df = (
        deduplicate_by_id(docs_df.select("doc_id", "text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    with new_edition(spark, path) as version_path:
        uri = Folder(spark, version_path).uri()

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoded_docs = chain.from_iterable(
                zip(
                    batch["doc_id"].to_pylist(),
                    get_encoder().encode(batch["text"], end_id).to_pylist(),
                )
                for batch in split_batches(batches, "text")
            )
            for first_doc in encoded_docs:
                yield _write_file(uri, chain([first_doc], encoded_docs), file_tokens)

        manifest_df = materialize(
            with_valid_text(sorted_df).mapInArrow(write_partition, _FILE_SCHEMA),
            "token-files",
        )
        with_running_aggregates(
            manifest_df, [], ["first_doc_id"], start=total_before("n_tokens")
        ).write.parquet(f"{version_path}/manifest")
        release(manifest_df)


def read_manifest(spark: SparkSession, version_path: str) -> DataFrame:
    return spark.read.schema(f"{_FILE_SCHEMA}, start bigint").parquet(
        f"{version_path}/manifest"
    )


def read_token_files(
    spark: SparkSession, path: str, requested_df: DataFrame | None = None
) -> DataFrame:
    """Read ``doc_id``, ``ids`` and ``start`` (the document's global token offset) from the corpus at ``path``.

    If ``requested_df`` is given, only documents in its ``doc_id`` column are decompressed, once each. Unknown and
    null IDs are ignored. A frame checksum mismatch raises :class:`CorruptFileError`.
    """
    version_path = get_current_version(spark, path)
    uri = Folder(spark, version_path).uri()
    manifest_df = read_manifest(spark, version_path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield from _read_file(uri, **batch.slice(row_index, 1).to_pylist()[0])

    read_plan_df = (
        manifest_df.select("file", "start")
        if requested_df is None
        else _locate(requested_df, manifest_df)
    )
    return read_plan_df.repartition(choose_task_count(spark)).mapInArrow(
        read_partition, "doc_id bigint, start bigint, ids binary"
    )


def _locate(requested_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Match requested IDs to files with a union-based as-of join on ``first_doc_id``, then batch the IDs per file."""
    doc_ids_df = requested_df.select(col("doc_id").cast("bigint")).distinct()
    file_starts_df = manifest_df.selectExpr(
        "first_doc_id AS doc_id", "struct(file, start, last_doc_id) AS head"
    )
    order_by = ["doc_id", isnull("head")]
    combined_df = doc_ids_df.unionByName(file_starts_df, allowMissingColumns=True)
    assigned_df = with_running_aggregates(
        combined_df,
        [],
        order_by,
        holder=value_before("head"),
        place=total_before(lit(1)),
    )
    return (
        assigned_df.filter("head IS NULL AND doc_id <= holder.last_doc_id")
        .groupBy("holder.file", "holder.start", expr(f"place DIV {_REQUESTS_PER_ROW}"))
        .agg(collect_list("doc_id").alias("doc_ids"))
        .select("file", "start", "doc_ids")
    )


def _write_file(
    uri: str, documents: Iterable[tuple[int, bytes]], file_tokens: int
) -> pa.RecordBatch:
    """Write documents to a new file up to the token or document limit, and return its manifest row."""
    fs, folder = FileSystem.from_uri(uri)
    fs.create_dir(folder)
    file_name = f"tokens-{uuid.uuid4().hex}.zst"
    doc_ids = []
    n_tokens = 0
    with fs.open_output_stream(
        f"{folder}/{file_name}", compression=None, buffer_size=BATCH_BYTES
    ) as stream:
        writer = SeekableWriter(stream)
        for doc_id, token_ids in documents:
            writer.add(doc_id, token_ids)
            doc_ids.append(doc_id)
            n_tokens += len(token_ids) // ID_BYTES
            if n_tokens >= file_tokens or len(doc_ids) >= FILE_DOCUMENTS:
                break
        writer.finish()
    file_stats = {
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
        "n_docs": len(doc_ids),
        "n_tokens": n_tokens,
    }
    return pa.RecordBatch.from_pylist([{"file": file_name, **file_stats}])


def _read_file(
    uri: str, file: str, start: int, doc_ids: list[int] | None = None
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    with fs.open_input_file(f"{folder}/{file}") as stream:
        reader = SeekableReader(stream)
        indices = (
            np.arange(len(reader.doc_ids))
            if doc_ids is None
            else np.flatnonzero(np.isin(reader.doc_ids, doc_ids))
        )
        byte_offsets = offsets_from_lengths(np.diff(reader.bounds)[indices])[:-1]
        for batch_start, batch_end in pairwise(
            find_run_offsets(byte_offsets // BATCH_BYTES)
        ):
            batch_indices = indices[batch_start:batch_end]
            token_ids = pa.array(map(reader.read, batch_indices.tolist()), pa.binary())
            token_offsets = start + reader.bounds[batch_indices] // ID_BYTES
            yield pa.record_batch(
                {
                    "doc_id": reader.doc_ids[batch_indices],
                    "start": token_offsets,
                    "ids": token_ids,
                }
            )
