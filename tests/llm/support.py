"""Small synthetic corpora and simple reference implementations of the operators."""

from __future__ import annotations

import random
from collections import Counter
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from retail_star.definitions import sql_definition
from retail_star.llm.corpus import DOCUMENT_SCHEMA
from retail_star.llm.tokenizing import bundled_tokenizer
from retail_star.sources.tables import table_path
from tests.support import query_arrow, sample_dir

# Synthetic texts written to exercise edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "It's 2024: we'll  pay €1,000.50 now  or\u0085 never!\n\n\n  Indented\r\nline \x1c end ",
    "ΟΔΟΣ İstanbul é ́a ǅ ß 😀👩‍👩‍👧 日本語 のテキスト 　 سلام‌ها",
    "a <|endoftext|> b<|startoftext|><|endoftext|>c <|ENDOFTEXT|> x</w> </w>",
    "\x00\x00 \x00﻿�",
    "a" * 3000,
    "ab " * 1000,
]

# Column names that the operators also use, for testing name collisions.
CLASHING_COLUMNS = """
    bucket count ids kept spans n_bytes rank _rank score start length label digest others path notice license found
    n_words n_tokens tokenizer sequence_id offset row vector word original has_text _found _part
""".split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, some frequent and most rare."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeioué"
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3, 4])))
        for _ in range(n_words)
    ]
    return (
        " ".join(word + ("." if i % 12 == 11 else "") for i, word in enumerate(words))
        + "."
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def make_documents(spark, texts, ids=None):
    """Build a multi-partition ``documents`` DataFrame with nulls in its metadata and extra ``CLASHING_COLUMNS``."""
    ids = range(len(texts)) if ids is None else ids
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(
            [["en", "fr", None][(doc_id or 0) % 3] for doc_id in ids], pa.string()
        ),
        "source": pa.array(
            [["web", None][(doc_id or 0) % 2] for doc_id in ids], pa.string()
        ),
        "n_chars": pa.array(
            [len(text) if text else None for text in texts], pa.int64()
        ),
    }
    df = spark.createDataFrame(pa.table(columns), DOCUMENT_SCHEMA).coalesce(3)
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CLASHING_COLUMNS))


def make_documents_with_bad_ids(spark, texts):
    """Call :func:`make_documents` with extra rows that must be ignored.

    These are an exact duplicate, a null text under an existing ID, and a null ID.
    """
    last_id = len(texts) - 1
    return make_documents(
        spark,
        [*texts, texts[last_id], None, texts[last_id]],
        [*range(len(texts)), last_id, last_id, None],
    )


def load_sample_texts(scale: str = "sf0.001") -> dict[int, str]:
    table = pq.read_table(table_path(sample_dir(scale), "documents"))
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    connection = duckdb.connect()
    for table_name in ("documents", "embeddings"):
        connection.register(table_name, pq.read_table(table_path(data_dir, table_name)))
    return query_arrow(connection, sql_definition(name))


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(bundled_tokenizer(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def unpack(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def repeated_byte_masks(texts, window_size: int) -> list[np.ndarray]:
    """Return a mask per text marking the bytes covered by a window that occurs more than once in the corpus."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[start : start + window_size]
        for data in encoded
        for start in range(len(data) - window_size + 1)
    )
    masks = [np.zeros(len(data), bool) for data in encoded]
    for data, mask in zip(encoded, masks):
        for start in range(len(data) - window_size + 1):
            if window_counts[data[start : start + window_size]] > 1:
                mask[start : start + window_size] = True
    return masks
