"""Incrementally maintained token totals by source, language and tokenizer version.

Each corpus change is recorded as a signed ledger entry: an insert adds a document's counts, a delete subtracts its
recorded counts, and an update records the delta. Totals are additive, so a batch only applies its own entries,
without rereading or recounting other documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, map_from_arrays

from retail_star.llm.corpus import map_column, deduplicate_by_id, with_valid_text
from retail_star.llm.tokenizing import ID_BYTES, library_encoder, cache_per_worker
from retail_star.operators.joins import semi_join, anti_join
from retail_star.sources.stored import StoredTable
from retail_star.sources.workspace import materialize, materialize_with_metrics, release

GROUP_COLUMNS = ["source", "lang", "tokenizer"]
MEASURES = ["n_docs", "n_bytes", "n_tokens"]

_SCHEMA = (
    "batch_id string, doc_id bigint, source string, lang string, tokenizer string, "
    "n_docs bigint, n_bytes bigint, n_tokens bigint"
)


def tokenizer_version(path: str) -> str:
    """Return the file stem plus a content hash, so counts from different vocabularies are never summed together."""
    return (
        f"{Path(path).stem}@{hashlib.sha256(Path(path).read_bytes()).hexdigest()[:12]}"
    )


def count_tokens(docs_df: DataFrame, tokenizer_paths: Sequence[str]) -> DataFrame:
    """Return ``source``, ``lang``, ``n_bytes`` and ``n_tokens`` per ``doc_id`` and ``tokenizer``, in one text scan.

    Null text is treated as empty. Rows with a null ID are dropped, and duplicate IDs are counted once
    (see :func:`deduplicate_by_id`). Other columns are ignored.
    """
    spark = docs_df.sparkSession
    encoders = {
        tokenizer_version(path): cache_per_worker(spark, path, library_encoder)
        for path in tokenizer_paths
    }

    def count_batch(texts: pa.Array) -> list[pa.Array]:
        sizes = np.column_stack(
            [
                pc.binary_length(get_encoder().encode(texts))
                for get_encoder in encoders.values()
            ]
        )
        return [
            pc.binary_length(texts).cast(pa.int64()),
            pa.array((sizes // ID_BYTES).tolist()),
        ]

    metadata_cols = ["doc_id", "source", "lang"]
    deduped_df = with_valid_text(
        deduplicate_by_id(docs_df.select(*metadata_cols, "text"))
    )
    counts_df = map_column(
        deduped_df,
        "text",
        "n_bytes bigint, counts array<bigint>",
        count_batch,
        metadata_cols,
    )
    counts_by_version = explode(map_from_arrays(lit(list(encoders)), "counts")).alias(
        "tokenizer", "n_tokens"
    )
    return counts_df.select("*", counts_by_version).select(
        "doc_id", *GROUP_COLUMNS, "n_bytes", "n_tokens"
    )


class TokenLedger:
    """Ledger of token count entries and totals stored in ``folder``. Concurrent writers are not supported.

    A batch's entries, updated totals and ID are committed atomically, so a failed batch can safely be retried.
    Writes are idempotent: replaying a committed batch ID is a no-op and returns ``False``.
    Input counts must follow the output schema of :func:`count_tokens`. Duplicate rows are counted once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        partition_expr = "IF(batch_id IS NULL, 'totals', 'entries')"
        self._table = StoredTable(
            spark, f"{folder}/token_ledger", _SCHEMA, by=partition_expr
        )

    def totals(self) -> DataFrame:
        """Return the totals for each non-empty group. A null source or language is a valid grouping value."""
        return self._table.read(["totals"]).select(*GROUP_COLUMNS, *MEASURES)

    def entries(self) -> DataFrame:
        """Return the signed deltas recorded per batch and document."""
        return self._table.read(["entries"])

    def batches(self) -> list[str]:
        return self._table.progress().get("batches", [])

    def update(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Upsert the documents in ``counts`` and delete those whose ``doc_id`` is in ``deleted``.

        Deletes take precedence over upserts. Deleting an unknown document is a no-op.
        """
        if batch_id in self.batches():
            return False
        empty_df = self._table.read([])
        deletes_df = (
            (empty_df if deleted is None else deleted).select("doc_id").distinct()
        )
        upserts_df = anti_join(
            _to_credit_entries(empty_df if counts is None else counts),
            deletes_df,
            "doc_id",
        )
        changes_df, id_range = materialize_with_metrics(
            upserts_df.unionByName(deletes_df, allowMissingColumns=True),
            "changes",
            low=F.min("doc_id"),
            high=F.max("doc_id"),
        )
        upserts_df = changes_df.filter("n_docs IS NOT NULL")
        deletes_df = changes_df.filter("n_docs IS NULL")
        # When IDs increase over time, the range filter lets the scan skip entries for unrelated documents.
        in_range_df = self.entries().filter(
            col("doc_id").between(id_range["low"], id_range["high"])
        )
        stale_df = semi_join(in_range_df, upserts_df, ["doc_id", "tokenizer"]).union(
            semi_join(in_range_df, deletes_df, "doc_id")
        )
        self._commit(batch_id, upserts_df, stale_df)
        release(changes_df)
        return True

    def reconcile(self, batch_id: str, counts: DataFrame) -> bool:
        """Record the inserts, updates and deletes needed for the ledger to match the ``counts`` snapshot exactly."""
        if batch_id in self.batches():
            return False
        self._commit(batch_id, _to_credit_entries(counts), self.entries())
        return True

    def _commit(
        self, batch_id: str, credits_df: DataFrame, stale_df: DataFrame
    ) -> None:
        debits_df = stale_df.select(
            "doc_id", *GROUP_COLUMNS, *((-col(name)).alias(name) for name in MEASURES)
        )
        entries_df = materialize(
            _sum_net_counts(
                credits_df.unionByName(debits_df), "doc_id", *GROUP_COLUMNS
            ),
            "entries",
        )
        totals_df = _sum_net_counts(
            self.totals().unionByName(entries_df.drop("doc_id")), *GROUP_COLUMNS
        )
        output_df = entries_df.withColumn("batch_id", lit(batch_id)).unionByName(
            totals_df, allowMissingColumns=True
        )
        self._table.replace(output_df, ["totals"], batches=[*self.batches(), batch_id])
        release(entries_df)


def _to_credit_entries(counts_df: DataFrame) -> DataFrame:
    credits_df = counts_df.selectExpr(
        "doc_id", *GROUP_COLUMNS, "1L AS n_docs", "n_bytes", "n_tokens"
    )
    return credits_df.filter("doc_id IS NOT NULL").fillna(0, MEASURES).distinct()


def _sum_net_counts(entries_df: DataFrame, *group_cols: str) -> DataFrame:
    net_df = entries_df.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in MEASURES)
    )
    return net_df.filter(" OR ".join(f"{name} != 0" for name in MEASURES))
