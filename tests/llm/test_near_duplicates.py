from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from retail_star.llm import near_duplicates as grouping
from retail_star.llm.jobs import near_duplicates
from retail_star.llm.minhash import MinHashConfig
from retail_star.llm.near_duplicates import find_near_duplicate_groups
from retail_star.llm.words import EncodedWords
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_reference_query,
    make_documents,
    apply_random_edits,
    generate_prose,
    make_documents_with_bad_ids,
)
from tests.support import (
    assert_same_rows,
    reference_connected_components,
    collect_sorted_rows,
    sample_dir,
)


def brute_force_near_duplicates(texts):
    word_lists = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in word_lists
    ]
    edges = [
        (u, v)
        for (u, a), (v, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 75 * len(a | b)
    ]
    group_ids = {
        doc_id: min(group)
        for group in reference_connected_components(range(len(texts)), edges)
        for doc_id in group
    }
    return [
        (doc_id, len(shingles), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def make_numbered_words(prefix, n_words):
    return " ".join(f"{prefix}{i}" for i in range(n_words))


def test_groups_spanning_many_blocks_match_brute_force(spark, as_on_a_cluster):
    base_text = generate_prose(1, 150)
    chain_words = generate_prose(2, 700).split()
    boilerplate = generate_prose(3, 60)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(apply_random_edits(base_text, 1 + seed % 9, seed) for seed in range(150)),
        *(" ".join(chain_words[start : start + 100]) for start in range(600, 0, -12)),
        *(
            f"{boilerplate} {generate_prose(seed, 5 + seed % 20)}"
            for seed in range(100, 160)
        ),
        *(
            make_numbered_words(prefix, n)
            for prefix, sizes in {"at": (79, 104), "below": (78, 104)}.items()
            for n in sizes
        ),
        *["Four Words ARE\tfew", "four words are few", "four words are", "É a", "é a"],
        generate_prose(4, 20_000),
        apply_random_edits(generate_prose(4, 20_000), 300, 0),
        *[generate_prose(5, 30)] * 100,
    ]
    assert collect_sorted_rows(
        find_near_duplicate_groups(
            make_documents_with_bad_ids(spark, texts), block_bytes=20_000
        )
    ) == brute_force_near_duplicates(texts)


def test_templated_pages_skip_cross_block_comparisons(spark, monkeypatch):
    texts = [
        f"{generate_prose(1, 200)} {make_numbered_words(f'page{page}x', 40 + page % 60)}"
        for page in range(400)
    ]
    assign_across_blocks = grouping._seats_across_blocks
    assignment_counts = []

    def assignment_spy(members):
        assignment_counts.append(assign_across_blocks(members).count())
        return assign_across_blocks(members)

    monkeypatch.setattr(grouping, "_seats_across_blocks", assignment_spy)
    assert collect_sorted_rows(
        find_near_duplicate_groups(make_documents(spark, texts), block_bytes=20_000)
    ) == brute_force_near_duplicates(texts)
    assert assignment_counts == [0]


def test_finds_near_duplicates_among_templated_pages(spark):
    # With 150 shared shingles, two pages are near-duplicates if their unique words total at most 50.
    unique_word_counts = [10, 25, 25, *range(30, 70)]
    texts = [
        f"{make_numbered_words('frame', 154)} {make_numbered_words(f'page{page}x', n)}"
        for page, n in enumerate(unique_word_counts)
    ]
    texts += [apply_random_edits(text, 2, 0) for text in texts[-3:]]
    assert collect_sorted_rows(
        find_near_duplicate_groups(make_documents(spark, texts), block_bytes=1)
    ) == brute_force_near_duplicates(texts)


def test_sample_matches_reference_query(spark):
    data_dir = sample_dir("sf0.01")
    assert_same_rows(
        near_duplicates(spark, data_dir),
        run_reference_query("near_duplicates", data_dir),
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).count() == 0


def test_minhashes_are_independent_and_estimate_jaccard_similarity():
    config = MinHashConfig()
    texts = [
        make_numbered_words(f"w{pair}x", n_words)
        for pair in range(500)
        for n_words in (79, 104)
    ]
    signatures = config.signatures(config.hashed_sets(EncodedWords(pa.array(texts))))
    match_rates = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(0.75, abs=0.005)
    assert match_rates.std() == pytest.approx(
        math.sqrt(0.75 * 0.25 / signatures.shape[1]), rel=0.15
    )


@pytest.mark.parametrize("miss_probability", [1e-2, 1e-6])
def test_false_negative_rate_at_threshold_is_within_configured_bound(miss_probability):
    config = MinHashConfig(miss_probability=miss_probability)
    batch_pmf = [math.comb(32, m) * 0.75**m * 0.25 ** (32 - m) for m in range(33)]
    unpruned_probs = np.ones(1)
    false_negative_rate = (1 - 0.75**config.band_hashes) ** config.n_bands
    for min_matches in config.least_matches:
        unpruned_probs = np.convolve(unpruned_probs, batch_pmf)
        false_negative_rate += unpruned_probs[:min_matches].sum()
        unpruned_probs[:min_matches] = 0
    assert miss_probability / 10 < false_negative_rate <= miss_probability


def test_candidates_are_pruned_and_ranked_by_similarity():
    rng = np.random.default_rng(0)
    similarities = np.array([1.0, 0.1, 0.3, 0.45, 0.8, 0.97])
    signatures = (rng.random((6, 288)) >= similarities[:, None]).astype(np.uint32)
    assert MinHashConfig().promising(signatures, 0, np.arange(1, 6)).tolist() == [5, 4]
