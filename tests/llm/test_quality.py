from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from retail_star.llm.jobs import document_quality
from retail_star.llm.quality import MAX_RULES, Rule, estimate_accuracies, score_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_reference_query,
    make_documents,
    generate_prose,
)
from tests.support import assert_same_rows, collect_sorted_rows, sample_dir


def reference_quality_metrics(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "c a b c",
        "a a a a",
        "x\n \nx\n \nx \n#<x>",
        generate_prose(1, 400_000),
        "a b c",
    ]
    scored_df = score_quality(make_documents(spark, texts))
    actual = collect_sorted_rows(
        scored_df.select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    )
    assert actual == [
        (doc_id, *reference_quality_metrics(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def test_scoring_agrees_with_reference_query_and_held_out_labels(spark):
    data_dir = sample_dir("sf0.01")
    scored_df = document_quality(spark, data_dir)
    assert_same_rows(
        scored_df.drop("kept", "p_good"),
        run_reference_query("basic_text_measures", data_dir),
    )
    labelled = scored_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    ).toPandas()
    assert not labelled.kept[labelled.base_failed].any()
    base_passed = labelled[~labelled.base_failed]
    assert base_passed.kept[base_passed.quality == 1].mean() > 0.99
    assert (base_passed.kept == (base_passed.quality == 1)).mean() > max(
        0.94, base_passed.quality.mean() + 0.04
    )


def test_tolerates_one_negative_vote_but_rejects_corrupted_text(spark):
    clean_texts = [generate_prose(seed, 200) for seed in range(60)]
    repeated_line_text = "\n".join(
        f"{generate_prose(seed, 40)}\nAgain." for seed in range(100, 108)
    )
    # Deliberately corrupted text.
    corrupted_texts = [
        " | ".join(clean_texts[0].split()),
        "!! ".join(clean_texts[1].upper().split()),
        "$$$ ".join(clean_texts[2].split()),
    ]
    rows = (
        score_quality(
            make_documents(spark, [repeated_line_text, *corrupted_texts, *clean_texts])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert rows[0].votes.repeated_lines == -1
    assert [row.kept for row in rows] == [True, False, False, False] + [True] * len(
        clean_texts
    )


def test_accuracies_are_recovered_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = {"a": 0.95, "b": 0.8, "c": 0.7, "d": 0.55}
    labels = rng.choice([-1, 1], 40_000)
    votes = {
        name: np.where(rng.random(len(labels)) < accuracy, labels, -labels)
        * (rng.random(len(labels)) < 0.7)
        for name, accuracy in accuracies.items()
    }
    rules = {name: Rule(bad=f"{name} < 0", good=f"{name} > 0") for name in votes}
    assert estimate_accuracies(
        spark.createDataFrame(pa.table(votes)), rules
    ) == pytest.approx(accuracies, abs=0.02)


def test_preserves_null_and_duplicate_ids_and_handles_empty_input(spark):
    scored_df = score_quality(
        make_documents(
            spark, [generate_prose(1, 80), generate_prose(1, 80), None], [7, 7, None]
        )
    )
    assert collect_sorted_rows(scored_df.select("doc_id", "kept")) == [
        (None, False),
        (7, True),
        (7, True),
    ]
    assert score_quality(make_documents(spark, [])).count() == 0


def test_rejects_too_many_rules(spark):
    with pytest.raises(ValueError, match="rules"):
        estimate_accuracies(
            spark.range(1), {f"rule_{n}": Rule() for n in range(MAX_RULES + 1)}
        )
