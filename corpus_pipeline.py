"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage except the
last returns only the ``documents`` table columns. A null language, source or length is passed through, and empty input
produces empty output. Each stage's docstring describes how it handles null text and null or duplicate ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, isnotnull

from retail_star.llm.corpus import DOCUMENT_COLUMNS, deduplicate_by_id, read_documents
from retail_star.llm.jobs import SEQUENCE_END_ID, WORD_TOKENIZER, train_secret_scanner
from retail_star.llm.near_duplicates import find_near_duplicate_groups
from retail_star.llm.packing import chunk_documents, pack_chunks
from retail_star.llm.quality import score_quality
from retail_star.llm.repeated_spans import remove_repeated_spans
from retail_star.llm.tokenizing import bundled_tokenizer
from retail_star.sources.workspace import materialize, release


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the quality rules. Drops null or empty text and null ids, and deduplicates by id."""
    deduplicated = deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS))
    return deduplicated.join(
        score_quality(deduplicated).filter("NOT kept"), "doc_id", "left_anti"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group.

    Documents with no words are all kept. Drops null ids and deduplicates by id.
    """
    deduplicated = deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS))
    return deduplicated.join(
        find_near_duplicate_groups(deduplicated).filter("NOT kept"),
        "doc_id",
        "left_anti",
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of a repeated span, and drop documents that become empty as a result.

    Null or empty input text is passed through unchanged. Drops null ids and deduplicates by id.
    """
    flagged = docs.select(*DOCUMENT_COLUMNS, isnotnull("text").alias("has_text"))
    cleaned = remove_repeated_spans(flagged, whole_characters=True).filter(
        "n_bytes = 0 OR octet_length(kept) > 0"
    )
    return (
        cleaned.withColumn("text", expr("IF(has_text, string(kept), NULL)"))
        .withColumn("n_chars", expr("IF(size(spans) > 0, length(text), n_chars)"))
        .select(*DOCUMENT_COLUMNS)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials. All rows are kept regardless of id or text, and rows without secrets are unchanged."""
    redacted = train_secret_scanner(docs).redact(
        docs.select(*DOCUMENT_COLUMNS, col("text").alias("original"))
    )
    return redacted.withColumn(
        "n_chars", expr("IF(text != original, length(text), n_chars)")
    ).drop("original")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a packed sequence.

    Null or empty text produces only the end-of-document token. Drops null ids and deduplicates by id.
    """
    chunks = chunk_documents(docs, bundled_tokenizer(WORD_TOKENIZER), SEQUENCE_END_ID)
    return pack_chunks(chunks).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_input = docs
        docs = materialize(stage(spark, docs, sf_dir), name)
        release(stage_input)
    return docs
