"""Pack documents into training sequences using best-fit decreasing (Ding et al. 2024).

Only documents longer than the context window are split, into full-window chunks and a remainder. Chunks are then
assigned, longest first, to the open window with the least remaining capacity that fits them.

The result depends only on the histogram of chunk lengths. Windows holding the same lengths are interchangeable, so
packing is planned from the histogram for whole ranges of windows at a time, and each chunk's position is derived from
its rank. This gives best-fit decreasing over a corpus of any size, with a plan whose size depends only on the window
size: each length splits at most three ranges of windows, and a window holds under sqrt(2 * window) distinct lengths.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    lit,
    rpad,
    sort_array,
    struct,
    transform,
    when,
)

from retail_star.llm.corpus import deduplicate_by_id
from retail_star.llm.tokenizing import ID_BYTES, count_ids, pack_ids, tokenize
from retail_star.operators.ordering import number_rows
from retail_star.sources.workspace import materialize

WINDOW = 2048


class Placement(NamedTuple):
    """``n_pieces`` equal-length chunks, from ``first_rank``, assigned to consecutive windows, ``per_window`` each."""

    length: int
    first_rank: int
    n_pieces: int
    per_window: int
    first_window: int
    first_offset: int


class OpenWindows:
    """Ranges of open windows indexed by remaining capacity, with a max segment tree for best-fit lookups."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._runs: defaultdict[int, list[range]] = defaultdict(list)

    def add(self, capacity: int, windows: range) -> None:
        if capacity and windows:
            self._runs[capacity].append(windows)
            self._refresh(capacity)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fitting range for ``length`` and return ``(capacity, windows)``, or ``None`` if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        capacity = node - self._leaves
        windows = self._runs[capacity].pop()
        self._refresh(capacity)
        return capacity, windows

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._largest[node] = capacity if self._runs[capacity] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def plan_packing(histogram: Mapping[int, int], window: int) -> list[Placement]:
    """Build a best-fit decreasing plan from a histogram of chunk lengths, with chunks ranked longest first."""
    plan = []
    open_windows = OpenWindows(window)
    rank = 0
    n_windows = 0
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        if not 0 < length <= window:
            raise ValueError(
                f"A piece of {length} ids cannot be placed in a window of {window}."
            )
        while n_remaining:
            if best_fit := open_windows.take_tightest(length):
                capacity, windows = best_fit
            else:
                capacity = window
                windows = range(
                    n_windows, n_windows + max(1, n_remaining // (window // length))
                )
                n_windows = windows.stop
            # A window remains the best fit as long as it can hold another chunk of this length.
            per_window = min(capacity // length, n_remaining)
            used = windows[: n_remaining // per_window]
            n_chunks = per_window * len(used)
            plan.append(
                Placement(
                    length, rank, n_chunks, per_window, used.start, window - capacity
                )
            )
            open_windows.add(capacity - per_window * length, used)
            open_windows.add(capacity, windows[len(used) :])
            rank = rank + n_chunks
            n_remaining = n_remaining - n_chunks
    return plan


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int = WINDOW
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into chunks of at most ``window`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``. A null or empty text yields only ``end_id``.
    Rows with a null id are dropped, and the rest are deduplicated by id (:func:`deduplicate_by_id`). Other columns are
    ignored.
    """
    encoded = tokenize(
        deduplicate_by_id(docs.select("doc_id", "text")), tokenizer_path, end_id
    )
    chunk = f"struct(start, substring(whole, start * {ID_BYTES} + 1, {window * ID_BYTES}) AS ids)"
    # Reading a binary column copies it, so bind it to a lambda variable once instead of reading it for every chunk.
    chunks = f"inline(transform(array(ids), whole -> transform(sequence(0L, last, {window}), start -> {chunk}))[0])"
    chunked = encoded.withColumn("last", count_ids("ids") - 1).selectExpr(
        "doc_id", "last + 1 AS doc_tokens", chunks
    )
    return chunked.select(
        "doc_id", "start", count_ids("ids").alias("length"), "doc_tokens", "ids"
    )


def pack_chunks(chunks: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both zero-based without gaps, to chunks keyed by ``doc_id`` and ``start``.

    Chunks of equal ``length`` are ordered by key, so the result does not depend on partitioning.
    Empty input gives empty output.
    """
    key_cols = ["doc_id", "start"]
    materialized = materialize(chunks.drop("sequence_id", "offset"), "pieces")
    ranked, _ = number_rows(
        materialized.select(*key_cols, "length"), [desc("length"), *key_cols], "rank"
    )
    plan = plan_packing(dict(ranked.groupBy("length").count().collect()), window)
    columns = np.array(plan, np.int64).reshape(-1, len(Placement._fields)).T
    placements = broadcast(
        chunks.sparkSession.createDataFrame(pa.table(list(columns), Placement._fields))
    )
    positions = (
        ranked.join(placements, "length")
        .withColumn("turn", col("rank") - col("first_rank"))
        .filter("turn >= 0 AND turn < n_pieces")
        .selectExpr(
            *key_cols,
            "first_window + turn DIV per_window AS sequence_id",
            "first_offset + turn % per_window * length AS offset",
        )
    )
    return materialized.join(positions, key_cols)


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Return ``ids``, ``n_tokens`` (before padding) and ``pieces`` (for attention masking) for each ``sequence_id``.

    A sequence is padded to ``window`` unless its length is a power of two, which trainers can batch without padding.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    grouped = packed_chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    padded_bytes = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window).cast("int")
        * ID_BYTES
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return grouped.select(
        "sequence_id",
        rpad(concatenated_ids, padded_bytes, lit(pack_ids([pad_id]))).alias("ids"),
        "n_tokens",
        transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )
