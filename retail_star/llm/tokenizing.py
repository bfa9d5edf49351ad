"""Distributed corpus tokenization.

Token IDs are stored in a binary ``ids`` column as little-endian unsigned 32-bit integers, readable with
``numpy.frombuffer(ids, "<u4")``. This is compact, and Spark can slice, concatenate and hash it without a Python UDF.

Words repeat far more often than sentences, so text is split into chunks at word boundaries, and each Python worker
caches the chunks it has encoded.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Callable, Iterable, Sequence
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import call_function, lit, octet_length
from tokenizers import Tokenizer

from retail_star.llm.arrays import byte_view, from_bytes, scatter_parts
from retail_star.llm.corpus import map_column, with_valid_text
from retail_star.llm.plain_words import WordSplitter

ID_BYTES = 4

# Per-worker cache limits: maximum number of chunks and maximum bytes per chunk. A full cache uses about 20 MB.
_KNOWN_CHUNKS, _KNOWN_BYTES = 500_000, 64
_CACHE_SCHEMA = pa.schema({"chunk": pa.string(), "ids": pa.large_binary()})

# Detects tokenizers whose tokens can span word boundaries: they encode this text differently when it is chunked.
_PROBE_TEXT = (
    "Of the  people, it's said:\n\n\t(1 000) naïve  café.\r\n in the end\nA \n"
)

EncodeEach = Callable[[Sequence[str]], Iterable[bytes] | pa.Array]


def bundled_tokenizer(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Give a tokenizer's path, or set TOKENIZER_DIR to the folder that holds {name}."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def cache_per_worker[T](
    spark: SparkSession, tokenizer_path: str, factory: Callable[[str], T]
) -> Callable[[], T]:
    """Return a lazy getter that caches ``factory(file contents)`` per worker. Only the driver needs the file."""
    # Workers reuse broadcast values across tasks, so anything stored in this dict is reused too.
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def get_or_create() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(broadcast.value["definition"])
        return broadcast.value["built"]

    return get_or_create


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def count_ids(ids: Column | str) -> Column:
    return call_function("div", octet_length(ids), lit(ID_BYTES))


def tokenize(
    docs_df: DataFrame,
    tokenizer_path: str,
    end_id: int | None = None,
    keep_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize ``text`` and return ``keep_cols`` plus ``ids``, with ``end_id`` appended if given.

    The IDs match the ``tokenizers`` library's encoding of the full text, without special tokens, truncation or
    padding. Null text is treated as empty. Each input row produces one output row.
    """
    get_encoder = cache_per_worker(
        docs_df.sparkSession, tokenizer_path, library_encoder
    )
    texts_df = with_valid_text(docs_df)
    return map_column(
        texts_df,
        "text",
        "ids binary",
        lambda batch: [get_encoder().encode(batch, end_id)],
        keep_cols,
    )


def library_encoder(definition: str) -> ChunkEncoder:
    # Avoid oversubscribing the CPU: Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    splitter = WordSplitter(tokenizer, json.loads(definition))
    tokenize_word = tokenizer.model.tokenize
    get_id = attrgetter("id")

    def encode_words(words: Sequence[str]) -> pa.Array:
        ids, offsets = [], [0]
        for tokens in map(tokenize_word, words):
            ids += map(get_id, tokens)
            offsets.append(len(ids))
        return from_bytes(np.array(ids, "<u4"), ID_BYTES * np.array(offsets))

    def encode_text(text: str) -> bytes:
        return pack_ids(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )

    def encode_batch(texts: Sequence[str]) -> pa.Array:
        batch = pa.array(texts, pa.string())
        is_plain = splitter.are_plain(batch)
        plain_indices = np.flatnonzero(is_plain)
        fallback_indices = np.flatnonzero(~is_plain)
        return scatter_parts(
            (
                plain_indices,
                splitter.encode_plain(batch.take(plain_indices), encode_words),
            ),
            (
                fallback_indices,
                pa.array(
                    [encode_text(texts[i]) for i in fallback_indices], pa.binary()
                ),
            ),
        )

    return ChunkEncoder(
        encode_batch,
        [token.content for token in tokenizer.get_added_tokens_decoder().values()],
    )


class ChunkEncoder:
    """Apply ``encode_batch`` to distinct word chunks, falling back to whole texts if chunking changes the result.

    The check uses a probe text and the ``added_tokens``, which may contain or consume whitespace.
    """

    def __init__(self, encode_batch: EncodeEach, added_tokens: Iterable[str] = ()):
        self._encode_each = encode_batch
        self._known = pa.RecordBatch.from_pylist([], _CACHE_SCHEMA)
        probe = pa.array([_PROBE_TEXT, *(f"a {token} b" for token in added_tokens)])
        self._by_word = self._encode(probe, by_word=True) == self._encode(
            probe, by_word=False
        )

    def encode(self, texts: pa.Array, end_id: int | None = None) -> pa.Array:
        ids = self._encode(texts, self._by_word)
        if end_id is None:
            return ids
        data, offsets = byte_view(ids)
        terminated_ids = np.insert(data.view("<u4"), offsets[1:] // ID_BYTES, end_id)
        return from_bytes(terminated_ids, offsets + ID_BYTES * np.arange(len(offsets)))

    def _encode(self, texts: pa.Array, by_word: bool) -> pa.Array:
        data, text_offsets = byte_view(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if by_word:
            is_boundary[_word_ends(data)] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = from_bytes(data, chunk_offsets).view(pa.string()).dictionary_encode()
        ids, id_offsets = byte_view(
            self._look_up(chunks.dictionary).take(chunks.indices)
        )
        return from_bytes(ids, id_offsets[np.searchsorted(chunk_offsets, text_offsets)])

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        # Build the hash table from the batch, which has fewer distinct chunks than the cache.
        batch_indices = pc.index_in(self._known["chunk"], chunks)
        hit_indices = batch_indices.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(batch_indices.is_valid())
        miss_indices = np.delete(np.arange(len(chunks)), hit_indices)
        new_chunks = chunks.take(miss_indices)
        new_ids = pa.array(
            self._encode_each(new_chunks.to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )
        if free_slots := _KNOWN_CHUNKS - len(self._known):
            cacheable = pa.record_batch([new_chunks, new_ids], _CACHE_SCHEMA).filter(
                pc.less_equal(pc.binary_length(new_chunks), _KNOWN_BYTES)
            )
            self._known = pa.concat_batches([self._known, cacheable[:free_slots]])
        return scatter_parts((hit_indices, cached_ids), (miss_indices, new_ids))


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return the offsets of ASCII whitespace bytes preceded by a character known not to be whitespace."""
    space_offsets = np.flatnonzero((data == 0x20) | ((data >= 0x09) & (data <= 0x0D)))
    last, second_last, third_last = (
        data.take(space_offsets - lag, mode="clip") for lag in (1, 2, 3)
    )
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2, or three starting with E1, E2 or E3.
    maybe_whitespace = (
        (last <= 0x20)
        | (second_last == 0xC2)
        | ((third_last >= 0xE1) & (third_last <= 0xE3))
    )
    return space_offsets[~maybe_whitespace]
