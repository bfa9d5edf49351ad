"""Cluster near-duplicate documents with MinHash LSH.

Documents with identical shingle sets are deduplicated first. Remaining documents that share an LSH bucket are
candidates. They are pruned by the sequential test in :mod:`minhash`, then verified by exact Jaccard similarity.

Candidate pairs are never materialized, because one bucket may hold a large part of the corpus. Instead, documents are
compared in tasks of bounded size, which return only the edges needed to connect them:

1. Each document is assigned a *hub*, the best-connected document in its buckets. A hub's documents are split into
   blocks, and each block is processed together with its hubs. This resolves a near-duplicate group in linear time.
2. If a bucket still has documents that are not known to be connected, they are compared with its other blocks, one
   block at a time. Every candidate pair is therefore either checked or already connected, and no bucket is capped.

Pages generated from one template share buckets without being near duplicates, which would make step 2 quadratic.
For these oversized buckets, the shingles exclusive to each document are counted first. The count gives an upper bound
on its similarity with any other document, and comparisons that cannot reach the threshold are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    octet_length,
    struct,
)

from retail_star.llm.arrays import split_batches
from retail_star.llm.corpus import map_column, deduplicate_by_id
from retail_star.llm.minhash import MinHashConfig, ShingleSets
from retail_star.llm.words import EncodedWords
from retail_star.operators.graphs import connected_components, label_groups
from retail_star.operators.joins import lookup_join, semi_join
from retail_star.operators.ordering import with_running_aggregates, total_before
from retail_star.operators.ranking import keep_first
from retail_star.session import choose_task_count
from retail_star.sources.workspace import materialize, materialize_with_metrics, release

BLOCK_BYTES = 2 << 20

# Per-document overhead for the signature, added to the text size. It also limits the number of documents per block.
_DOCUMENT_BYTES = 1024

# Counting a document's shingles costs about as much as sending it to this many comparison tasks.
_OVERSIZED_BUCKET_BLOCKS = 4


def find_near_duplicate_groups(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept`` for each ``doc_id``.

    Only the document with the smallest id in each group is marked ``kept``. Words are compared after ASCII lowercasing.
    A text shorter than a shingle counts as one shingle; a null text or one without words has none and matches nothing.
    Rows with a null id are dropped, and the rest are deduplicated by id (:func:`deduplicate_by_id`). Other columns are
    ignored, and empty input gives empty output. ``block_bytes`` sets the task size and does not affect the result.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    sketches = materialize(_compute_sketches(texts, config), "sketches")
    non_empty = sketches.filter("n_shingles > 0")
    canonical_ids = non_empty.groupBy("digest").agg(F.min("doc_id").alias("original"))
    canonical_map = materialize(
        lookup_join(sketches.drop("buckets"), canonical_ids, "digest").drop("digest"),
        "copies",
    )
    members = materialize(
        _find_shared_buckets(keep_first(non_empty, ["digest"], ["doc_id"])),
        "bucket-members",
    )
    release(sketches)

    edges = _find_edges(
        texts,
        canonical_map.select("doc_id", "n_shingles"),
        members,
        config,
        block_bytes,
    )
    nodes = edges.selectExpr("stack(2, u, v) AS original").distinct()
    groups = label_groups(
        connected_components(nodes, "original", edges),
        "component",
        "original",
        "smallest",
        "size",
    )
    release(members)
    component_id = coalesce("smallest", "original", "doc_id")
    return lookup_join(canonical_map, groups, "original").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def _compute_sketches(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> list[pa.Array]:
        sets = config.hashed_sets(EncodedWords(pc.ascii_lower(batch)))
        buckets = config.buckets(config.signatures(sets))
        return [
            pa.array(map(len, sets)),
            pa.array(map(xxhash.xxh3_128_digest, sets)),
            pa.array(list(buckets)),
        ]

    return map_column(
        texts,
        "text",
        "n_shingles bigint, digest binary, buckets array<bigint>",
        sketch_batch,
        ["doc_id"],
    )


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``bucket`` and the document's ``centrality`` for buckets with more than one member."""
    keys = sketches.select("doc_id", explode("buckets").alias("bucket"))
    members = lookup_join(
        keys, keys.groupBy("bucket").count().filter("count > 1"), "bucket", "inner"
    )
    return members.select(
        "doc_id",
        "bucket",
        F.sum("count").over(Window.partitionBy("doc_id")).alias("centrality"),
    )


def _find_edges(
    texts: DataFrame,
    shingle_counts: DataFrame,
    members: DataFrame,
    config: MinHashConfig,
    block_bytes: int,
) -> DataFrame:
    doc_bytes = octet_length("text").cast("bigint") + _DOCUMENT_BYTES
    candidates = materialize(
        texts.join(_assign_hubs(members), "doc_id").withColumn("weight", doc_bytes),
        "candidates",
    )
    offsets = with_running_aggregates(
        candidates.drop("text"), [], ["hub", "doc_id"], before=total_before("weight")
    )
    blocks = materialize(
        offsets.selectExpr("doc_id", "hub", f"before DIV {block_bytes} AS block"),
        "blocks",
    )

    def run_comparisons(assignments: DataFrame) -> DataFrame:
        def find_task_edges(documents: pa.Table) -> pa.Table:
            return _link_similar_documents(
                documents.sort_by([("leads", "descending"), ("doc_id", "ascending")]),
                config,
            )

        task_docs = lookup_join(
            assignments, candidates.select("doc_id", "text"), "doc_id", "inner"
        )
        tasks = task_docs.repartition(
            choose_task_count(texts.sparkSession), "low", "high"
        ).groupBy("low", "high")
        return materialize(
            tasks.applyInArrow(find_task_edges, "u bigint, v bigint"), "links"
        )

    intra_block_edges = run_comparisons(_bucket_members_within_blocks(blocks))
    labels = intra_block_edges.groupBy(col("u").alias("doc_id")).agg(
        F.min("v").alias("label")
    )
    labeled = blocks.join(labels, "doc_id", "left").selectExpr(
        "doc_id", "block", "coalesce(label, doc_id) AS label"
    )
    unresolved, metrics = materialize_with_metrics(
        _find_unresolved_buckets(members.join(labeled, "doc_id")),
        "unsettled",
        crowds=bool_or("crowded"),
    )
    eligible = unresolved.withColumn("typical", lit(True))
    if metrics["crowds"]:
        eligible = eligible.filter("NOT crowded").unionByName(
            _prune_by_similarity_bounds(
                unresolved.filter("crowded"), candidates, shingle_counts, config
            )
        )
    cross_block_edges = run_comparisons(_seats_across_blocks(eligible))
    release(candidates, blocks, unresolved)
    return intra_block_edges.union(cross_block_edges)


def _assign_hubs(members: DataFrame) -> DataFrame:
    """Assign each ``doc_id`` a hub in two hops, each to the most central member of the current document's buckets."""
    leaders = members.groupBy("bucket").agg(
        F.max(struct("centrality", "doc_id")).alias("leader")
    )
    hops = (
        lookup_join(members, leaders, "bucket")
        .groupBy("doc_id")
        .agg(F.max("leader")["doc_id"].alias("next"))
    )
    return lookup_join(hops, hops.toDF("next", "hub"), "next").drop("next")


def _bucket_members_within_blocks(blocks: DataFrame) -> DataFrame:
    """Assign each block and its hubs to a task. Hubs are flagged to sort first, so labels agree across blocks."""
    docs_and_hubs = blocks.selectExpr(
        "block", "stack(2, doc_id, false, hub, true) AS (doc_id, leads)"
    )
    assigned = docs_and_hubs.groupBy("block", "doc_id").agg(
        bool_or("leads").alias("leads")
    )
    return assigned.selectExpr(
        "block AS low",
        "block AS high",
        "doc_id",
        "leads",
        "doc_id AS side",
        "doc_id AS label",
    )


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets in which any document's label differs from the leader's (flagged ``stray``)."""
    leader_labels = members.groupBy("bucket").agg(
        F.max(struct("centrality", "label"))["label"].alias("usual")
    )
    mismatched = lookup_join(members, leader_labels, "bucket").filter("label != usual")
    buckets = mismatched.groupBy("bucket", "usual").agg(
        (count_distinct("block") > _OVERSIZED_BUCKET_BLOCKS).alias("crowded")
    )
    unresolved = lookup_join(members, buckets, "bucket", "inner")
    return unresolved.selectExpr(
        "doc_id", "bucket", "block", "label", "label != usual AS stray", "crowded"
    )


def _prune_by_similarity_bounds(
    members: DataFrame,
    texts: DataFrame,
    shingle_counts: DataFrame,
    config: MinHashConfig,
) -> DataFrame:
    """Drop members that share too few shingles to reach the threshold, and add the ``typical`` flag.

    A document's exclusive shingles count towards a pair's union but never its intersection. A document is ``typical``
    if it could reach the threshold with another that has equally many exclusive shingles. In any matching pair, this
    holds for the document with fewer exclusive shingles.
    """
    exclusive = _count_exclusive_shingles(
        semi_join(texts, members.select("doc_id").distinct(), "doc_id"), config
    )

    def can_match_sql(other_exclusive: str) -> str:
        return f"coalesce(100 * (n_shingles - n_own) >= {config.percent} * (n_shingles + {other_exclusive}), true)"

    with_counts = members.join(
        exclusive.join(shingle_counts, "doc_id"), "doc_id", "left"
    )
    return with_counts.filter(can_match_sql("0")).selectExpr(
        *members.columns, f"{can_match_sql('n_own')} AS typical"
    )


def _count_exclusive_shingles(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    """Count the shingles unique to each ``doc_id`` within ``texts`` as ``n_own``, omitting documents with none."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            sets = config.hashed_sets(EncodedWords(pc.ascii_lower(batch["text"])))
            shingles, first_indices, counts = np.unique(
                np.concatenate(sets), return_index=True, return_counts=True
            )
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), list(map(len, sets)))[
                first_indices
            ]
            yield pa.record_batch(
                {
                    "shingle": shingles.view(np.int64),
                    "doc_id": doc_ids,
                    "n_docs": counts,
                }
            )

    partials = texts.select("doc_id", "text").mapInArrow(
        count_shingles, "shingle bigint, doc_id bigint, n_docs bigint"
    )
    totals = partials.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.sum("n_docs").alias("n_docs")
    )
    return materialize(
        totals.filter("n_docs = 1").groupBy("doc_id").agg(count("*").alias("n_own")),
        "own-shingles",
    )


def _seats_across_blocks(members: DataFrame) -> DataFrame:
    """Assign each document to a comparison task for every other block that holds a possible match.

    A new edge requires at least one ``stray`` endpoint and at least one ``typical`` endpoint.
    """
    flags = ["stray", "typical"]
    target_blocks = members.selectExpr("bucket", "block AS host", *flags)
    for flag in flags:
        target_blocks = target_blocks.withColumn(
            flag, expr(f"explode(IF({flag}, array(true, false), array(true)))")
        )
    assigned = lookup_join(
        members, target_blocks.distinct(), ["bucket", *flags], "inner"
    ).filter("block != host")
    task_key = ["least(block, host) AS low", "greatest(block, host) AS high"]
    return assigned.selectExpr(
        *task_key, "doc_id", "false AS leads", "block AS side", "label"
    ).distinct()


def _link_similar_documents(documents: pa.Table, config: MinHashConfig) -> pa.Table:
    """Return edges from labels to their component's first label, skipping pairs with the same ``side`` or ``label``."""
    words = EncodedWords(pc.ascii_lower(documents["text"]))
    signatures = config.signatures(config.hashed_sets(words))
    sets = ShingleSets(words, config)
    buckets = config.buckets(signatures)
    side = documents["side"].to_numpy()
    label = documents["label"].to_numpy()
    _, first_indices, inverse = np.unique(label, return_index=True, return_inverse=True)
    root = first_indices[inverse]
    for i in range(1, len(documents)):
        is_candidate = (
            (buckets[:i] == buckets[i]).any(axis=1)
            & (side[:i] != side[i])
            & (root[:i] != root[i])
        )
        pending = config.promising(signatures, i, np.flatnonzero(is_candidate))
        batch_size = 1
        # Verify the most similar candidate first, since one match lets us skip the rest of its component.
        while len(pending):
            matched_roots = root[[i, *sets.linked(i, pending[:batch_size])]]
            root[np.isin(root, matched_roots)] = matched_roots.min()
            pending = pending[batch_size:][root[pending[batch_size:]] != root[i]]
            batch_size *= 16
    merged = first_indices[root[first_indices] != first_indices]
    return pa.table({"u": label[merged], "v": label[root[merged]]})
