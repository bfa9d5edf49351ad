"""Jobs that run the corpus operators on the ``documents`` and ``embeddings`` tables in a data directory.

When an operator's output is as large as the corpus, its job returns sizes and checksums instead, which can be used
to compare two runs or two copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from retail_star.llm.bpe import encode_texts
from retail_star.llm.corpus import read_documents, read_embeddings
from retail_star.llm.licenses import scan_licenses
from retail_star.llm.minhash import MinHashConfig
from retail_star.llm.near_duplicates import find_near_duplicate_groups
from retail_star.llm.packing import WINDOW, chunk_documents, pack_chunks
from retail_star.llm.quality import score_quality
from retail_star.llm.repeated_spans import WIDTH, remove_repeated_spans
from retail_star.llm.search import quantize, search_top_k
from retail_star.llm.secret_scan import SecretScanner, frequent_words
from retail_star.llm.starter_findings import generate_starter_findings
from retail_star.llm.token_counts import TokenLedger, count_tokens
from retail_star.llm.token_files import read_token_files, write_token_files
from retail_star.llm.tokenizing import bundled_tokenizer, count_ids
from retail_star.sources.tables import table_path
from retail_star.sources.workspace import output_folder

__all__ = [
    "bpe_round_trip",
    "document_quality",
    "export_token_files",
    "file_licenses",
    "near_duplicates",
    "nearest_embeddings",
    "packed_pieces",
    "repeated_text",
    "secret_findings",
    "token_totals",
]

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# End-of-document token ids for token files and packed sequences.
FILE_END_ID, SEQUENCE_END_ID = 2, 1


def token_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_id: str | None = None,
    tokenizers: list[str] | None = None,
) -> DataFrame:
    """Reconcile the token ledger with the documents, and return its totals by source, language and tokenizer."""
    ledger = TokenLedger(spark, output_folder(spark, output_dir))
    counts = count_tokens(
        read_documents(spark, data_dir), tokenizers or default_tokenizers()
    )
    ledger.reconcile(batch_id or f"snapshot-{len(ledger.batches()) + 1}", counts)
    return ledger.totals()


def default_tokenizers() -> list[str]:
    return [bundled_tokenizer(BYTE_TOKENIZER), bundled_tokenizer(WORD_TOKENIZER)]


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Assign each document to a near-duplicate group, and flag the document to keep in each group."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), MinHashConfig(shingle_words, percent)
    )


def repeated_text(spark: SparkSession, data_dir: str, width: int = WIDTH) -> DataFrame:
    """Report the amount of duplicated text in each document, and a checksum of the text left after removing it."""
    cleaned = remove_repeated_spans(
        read_documents(spark, data_dir).select("doc_id", "text"), width
    )
    return cleaned.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def file_licenses(
    spark: SparkSession, data_dir: str, path_column: str = "source"
) -> DataFrame:
    """Detect each document's license from its own notice or the nearest license file along its ``path_column`` path."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return scan_licenses(docs.select("doc_id", col(path_column).alias("path"), "text"))


def secret_findings(
    spark: SparkSession, data_dir: str, reviewed_findings: str | None = None
) -> DataFrame:
    """Report the position and random forest prediction for each candidate secret, without exposing its value."""
    docs = read_documents(spark, data_dir)
    return (
        train_secret_scanner(docs, reviewed_findings)
        .find(docs)
        .select("doc_id", "start", "length", "score", "is_secret")
    )


def train_secret_scanner(
    docs: DataFrame, reviewed_findings: str | None = None
) -> SecretScanner:
    """Train a scanner on the starter findings and any reviewed ones in Parquet, using the vocabulary of ``docs``."""
    findings = generate_starter_findings(docs.sparkSession)
    if reviewed_findings:
        findings = findings.union(
            docs.sparkSession.read.parquet(reviewed_findings).select(*findings.columns)
        )
    return SecretScanner.train(findings, frequent_words(docs))


def export_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str | None = None,
    end_id: int = FILE_END_ID,
) -> DataFrame:
    """Write the documents' token ids to seekable compressed files, then read them back and return a summary."""
    path = f"{output_folder(spark, output_dir)}/tokens"
    write_token_files(
        read_documents(spark, data_dir),
        path,
        tokenizer or bundled_tokenizer(BYTE_TOKENIZER),
        end_id,
    )
    return read_token_files(spark, path).select(
        "doc_id",
        "start",
        count_ids("ids").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` other vectors by inner product for each vector whose id is a multiple of ``query_every``."""
    vectors = quantize(read_embeddings(spark, data_dir))
    return search_top_k(vectors.filter(col("vec_id") % query_every == 0), vectors, k)


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    end_id: int = SEQUENCE_END_ID,
    window: int = WINDOW,
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    tokenizer = tokenizer or bundled_tokenizer(WORD_TOKENIZER)
    chunks = chunk_documents(read_documents(spark, data_dir), tokenizer, end_id, window)
    chunk_metadata = chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_chunks(chunk_metadata, window)


def document_quality(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Report each document's text statistics, its probability of being high quality, and whether it is kept."""
    return score_quality(read_documents(spark, data_dir), threshold=threshold).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "p_good",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return checksums of its token ids and decoded text."""
    tokenizer = tokenizer or bundled_tokenizer(WORD_TOKENIZER)
    return encode_texts(
        read_documents(spark, data_dir), tokenizer, decoded="decoded"
    ).select(
        "doc_id",
        count_ids("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
