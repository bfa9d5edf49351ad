"""Exact top-k search over integer vectors, pruned by segment statistics (Hwang et al. 2012).

Split two vectors into segments of length n. Within a segment their squared distance is at least n times the summed
squared differences of their means and standard deviations, and the bound tightens as the segments get shorter.
Since ``2 * x·y = |x|² + |y|² - |x - y|²``, this also gives an upper bound on the inner product. A candidate is pruned
at the coarsest resolution at which it cannot beat the query's current k-th best score; the rest are scored exactly.

Both sides are hash-partitioned into blocks of bounded size and each task searches one pair of blocks, so neither
side is broadcast and duplicate vectors do not cause skew.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, explode, lit, pmod, sequence, xxhash64

from retail_star.llm.corpus import deduplicate_by_id
from retail_star.operators.ranking import top_n_per_group
from retail_star.session import choose_task_count

BLOCK_ROWS = 8192

# Weights (a, b) for each metric, where score = a * inner product - b * sum of both squared norms.
METRICS = {"inner_product": (1, 0), "euclidean": (2, 1)}

_QUERIES_PER_STEP = 256
_CANDIDATES_PER_STEP = 1024
_VALUES_PER_STEP = 1 << 19
_NO_SCORE = np.iinfo(np.int64).min
_MAX_SQUARED_LENGTH = 2.0**60

# Upper bounds are padded by this fraction of the product of both norms, well above any floating-point error.
_TOLERANCE = 1e-9


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each component ``x`` of ``embedding`` to ``floor(scale * x)``.

    Drops embeddings that are null or have a null or non-finite component.
    """
    is_finite = (
        "forall(embedding, x -> coalesce(abs(double(x)) < double('Infinity'), false))"
    )
    vector_sql = f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    return (
        embeddings.select("vec_id", "embedding")
        .filter(is_finite)
        .selectExpr("vec_id", vector_sql)
    )


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: str = "inner_product",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to ``k`` best candidates per query.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. The ``euclidean`` score is the
    negated squared distance. A query never matches its own id, and ties go to the smaller id. Shorter vectors are
    zero-padded. Rows with a null id, vector or component are dropped and the rest are deduplicated by id
    (:func:`deduplicate_by_id`). The result is empty if either input is empty. Vectors whose scores could overflow
    raise an error.
    """
    weights = METRICS[metric]
    queries, candidates = _filter_valid_vectors(queries), _filter_valid_vectors(
        candidates
    )
    n_row_blocks, n_col_blocks = (
        max(1, math.ceil(df.count() / block_rows)) for df in (queries, candidates)
    )
    n_tasks = choose_task_count(
        queries.sparkSession, enough=4 * n_row_blocks * n_col_blocks
    )

    def group_by_tile(df: DataFrame, row: Column, column: Column):
        tiled_df = df.select("*", row.alias("row"), column.alias("column"))
        return tiled_df.repartition(n_tasks, "row", "column").groupBy("row", "column")

    def search_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_blocks(
            query_block, candidate_block.sort_by("vec_id"), k, weights
        )

    local_top_k = (
        group_by_tile(
            queries, _hash_block_id(n_row_blocks), _explode_block_ids(n_col_blocks)
        )
        .cogroup(
            group_by_tile(
                candidates,
                _explode_block_ids(n_row_blocks),
                _hash_block_id(n_col_blocks),
            )
        )
        .applyInArrow(search_tile, "query_id bigint, vec_id bigint, score bigint")
    )
    global_top_k = top_n_per_group(
        local_top_k, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return global_top_k.select("query_id", "rank", "vec_id", "score")


def segment_summaries(vectors: np.ndarray) -> list[np.ndarray]:
    """Return summary vectors, from coarse to fine, whose inner products are upper bounds on those of ``vectors``."""
    width = vectors.shape[1]
    slack = np.linalg.norm(vectors.astype(float), axis=1, keepdims=True) * math.sqrt(
        _TOLERANCE
    )
    summaries = []
    for length in [
        *(4**power for power in range(math.ceil(math.log(width, 4)), 0, -1)),
        2,
    ]:
        segments = np.pad(vectors, [(0, 0), (0, -width % length)]).reshape(
            len(vectors), -1, length
        )
        statistics = np.hstack([segments.mean(axis=2), segments.std(axis=2)])
        summaries.append(np.hstack([math.sqrt(length) * statistics, slack]))
    return summaries


class _Block:
    """A block of query or candidate vectors with their segment summaries."""

    def __init__(self, rows: pa.Table, width: int, norm_weight: int):
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = np.zeros((len(rows), width), np.int64)
        value_mask = (
            np.arange(width) < pc.list_value_length(rows["vector"]).to_numpy()[:, None]
        )
        self.vectors[value_mask] = pc.list_flatten(rows["vector"]).to_numpy()
        may_overflow = (
            np.square(self.vectors, dtype=float).sum(axis=1) > _MAX_SQUARED_LENGTH
        )
        if may_overflow.any():
            raise OverflowError(
                f"Scores of vector {self.ids[may_overflow][0]} may not fit 64 bits; use a smaller scale."
            )
        self.penalties = norm_weight * np.square(self.vectors).sum(axis=1)
        self.summaries = segment_summaries(self.vectors)


def _search_blocks(
    query_rows: pa.Table, candidate_rows: pa.Table, k: int, weights: tuple[int, int]
) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if len(query_rows) and len(candidate_rows):
        product_weight, norm_weight = weights
        width = max(
            1,
            *(
                pc.max(pc.list_value_length(rows["vector"])).as_py()
                for rows in (query_rows, candidate_rows)
            ),
        )
        candidates = _Block(candidate_rows, width, norm_weight)
        for start in range(0, len(query_rows), _QUERIES_PER_STEP):
            queries = _Block(
                query_rows.slice(start, _QUERIES_PER_STEP), width, norm_weight
            )
            query_idx, candidate_idx, score = _top_k_pairs(
                queries, candidates, k, product_weight
            )
            results.append(
                [queries.ids[query_idx], candidates.ids[candidate_idx], score]
            )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _top_k_pairs(
    queries: _Block, candidates: _Block, k: int, product_weight: int
) -> np.ndarray:
    """Find each query's top ``k``. Candidates are sorted by id, so a later one must strictly exceed the k-th score."""
    top_k = np.zeros((3, 0), np.int64)
    kth_score = np.full(len(queries.ids), _NO_SCORE)
    batch = slice(0, k + 1)
    while batch.start < len(candidates.ids):
        query_idx, candidate_idx = np.nonzero(
            queries.ids[:, None] != candidates.ids[batch]
        )
        penalty = (
            queries.penalties[query_idx] + candidates.penalties[batch][candidate_idx]
        )
        for query_summary, candidate_summary in zip(
            queries.summaries, candidates.summaries
        ):
            upper_bound = product_weight * _products(
                query_summary, candidate_summary[batch], query_idx, candidate_idx
            )
            keep_mask = upper_bound >= kth_score[query_idx] + penalty + 1
            query_idx = query_idx[keep_mask]
            candidate_idx = candidate_idx[keep_mask]
            penalty = penalty[keep_mask]
        score = (
            product_weight
            * _products(
                queries.vectors, candidates.vectors[batch], query_idx, candidate_idx
            )
            - penalty
        )

        top_k = np.hstack(
            [
                top_k,
                np.stack([query_idx, batch.start + candidate_idx, score])[
                    :, score > kth_score[query_idx]
                ],
            ]
        )
        top_k = top_k[:, np.lexsort([top_k[1], -top_k[2], top_k[0]])]
        rank = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0]) + 1
        kth_score[top_k[0, rank == k]] = top_k[2, rank == k]
        top_k = top_k[:, rank <= k]
        batch = slice(batch.stop, batch.stop + min(batch.stop, _CANDIDATES_PER_STEP))
    return top_k


def _products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute inner products for the given index pairs. A full matrix product is faster when the pairs are dense."""
    if left.dtype == float and 16 * len(rows) > len(left) * len(right):
        return (left @ right.T)[rows, columns]
    n_batches = 1 + len(rows) * left.shape[1] // _VALUES_PER_STEP
    batches = zip(np.array_split(rows, n_batches), np.array_split(columns, n_batches))
    return np.concatenate(
        [
            np.einsum("ij,ij->i", left[left_idx], right[right_idx])
            for left_idx, right_idx in batches
        ]
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select("vec_id", col("vector").cast("array<bigint>"))
    return deduplicate_by_id(
        typed_df.filter("forall(vector, x -> x IS NOT NULL)"), "vec_id", "vector"
    )


def _hash_block_id(n_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))
