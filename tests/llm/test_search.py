from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from retail_star.llm import search
from retail_star.llm.jobs import nearest_embeddings
from retail_star.llm.search import quantize, segment_summaries, search_top_k
from tests.llm.support import run_reference_query
from tests.support import assert_same_rows, collect_sorted_rows, sample_dir


def make_vector_table(vectors):
    return pa.table({"vec_id": np.arange(len(vectors)), "vector": list(vectors)})


@pytest.mark.parametrize("width", [1, 2, 7, 64])
def test_summaries_upper_bound_inner_product_at_every_resolution(width):
    vectors = np.random.default_rng(width).integers(-(10**6), 10**6, (200, width))
    vectors[:50] = vectors[:50, :1]
    for summary in segment_summaries(vectors):
        assert (summary @ summary.T >= vectors @ vectors.T).all()


def test_most_candidates_are_pruned_before_exact_scoring(monkeypatch):
    rng = np.random.default_rng(0)
    scored_counts = []
    original_products = search._products
    vectors = np.repeat(rng.integers(-100, 100, (4000, 8)), 8, axis=1) + rng.integers(
        -5, 5, (4000, 64)
    )

    def products_spy(left, right, rows, columns):
        scored_counts.append(len(rows) if left.dtype == np.int64 else 0)
        return original_products(left, right, rows, columns)

    monkeypatch.setattr(search, "_products", products_spy)
    search._search_blocks(
        make_vector_table(vectors[:100]),
        make_vector_table(vectors),
        5,
        search.METRICS["inner_product"],
    )
    assert sum(scored_counts) < 0.03 * 100 * 4000


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
def test_top_k_matches_brute_force_with_multiple_blocks_and_ties(spark, metric):
    vectors = np.random.default_rng(1).integers(-3, 4, (600, 11))
    vectors[::3] = vectors[0]
    vectors_df = spark.createDataFrame(make_vector_table(vectors)).selectExpr(
        "*", "1 AS row", "2 AS score", "3 AS rank"
    )
    scores = (
        vectors @ vectors.T
        if metric == "inner_product"
        else -np.square(vectors[:, None] - vectors).sum(axis=2)
    )
    expected = []
    for query in range(0, 600, 2):
        neighbors = sorted(
            set(range(600)) - {query},
            key=lambda neighbor: (-scores[query, neighbor], neighbor),
        )
        expected += [
            (query, rank, neighbor, scores[query, neighbor])
            for rank, neighbor in enumerate(neighbors[:4], start=1)
        ]
    assert (
        collect_sorted_rows(
            search_top_k(
                vectors_df.filter("vec_id % 2 = 0"),
                vectors_df,
                4,
                metric,
                block_rows=200,
            )
        )
        == expected
    )


def test_handles_edge_case_vectors(spark):
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, 1.0, 9.0]),
        (None, [1.0, 1.0]),
    ]
    rows += [
        (4, None),
        (5, [None, 1.0]),
        (6, [float("nan"), 1.0]),
        (7, [float("-inf"), 1.0]),
    ]
    vectors_df = quantize(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").coalesce(1)
    )
    queries_df = vectors_df.filter("vec_id IN (0, 4, 5, 6, 7)")
    assert collect_sorted_rows(search_top_k(queries_df, vectors_df, 5)) == [
        (0, 1, 1, 256 * 128),
        (0, 2, 2, 0),
        (0, 3, 3, -256),
    ]
    assert search_top_k(queries_df, vectors_df.limit(0), 5).count() == 0


def test_raises_when_scores_could_overflow():
    large_vectors = make_vector_table(np.full((2, 4), 1 << 40))
    with pytest.raises(OverflowError):
        search._search_blocks(
            large_vectors, large_vectors, 1, search.METRICS["inner_product"]
        )


def test_sample_matches_reference_query(spark):
    data_dir = sample_dir("sf0.01")
    assert_same_rows(
        nearest_embeddings(spark, data_dir),
        run_reference_query("nearest_embeddings", data_dir),
    )
