"""Document quality scoring with weak supervision (Ratner et al. 2016).

Each rule is a labeling function that votes good, votes bad or abstains. No labels are needed: expectation-maximisation
estimates each rule's accuracy from the agreement between rules, and the votes are weighted by accuracy to give the
probability that a document is good. This keeps a single noisy rule from rejecting a document outright.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, struct

from retail_star.llm.arrays import byte_view, parent_indices, factorize, segment_sums
from retail_star.llm.corpus import map_column, with_valid_text
from retail_star.llm.words import EncodedWords
from retail_star.sources.workspace import materialize


@dataclass(frozen=True)
class Rule:
    """SQL predicates on the columns of :func:`compute_quality_metrics`. The rule abstains if neither is true."""

    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        return expr(f"CASE WHEN {self.bad} THEN -1 WHEN {self.good} THEN 1 ELSE 0 END")


RULES = {
    "symbols": Rule(bad="n_symbols > 0.1 * n_words"),
    "plain_words": Rule(
        bad="n_plain_words < 0.6 * n_words", good="n_plain_words > 0.9 * n_words"
    ),
    "letters": Rule(bad="n_lettered_words < 0.8 * n_words"),
    "shouting": Rule(bad="n_shouted_words > 0.5 * n_words"),
    "punctuation_runs": Rule(bad="n_noisy_words > 0.1 * n_words"),
    "word_length": Rule(bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    "repeated_phrases": Rule(bad="n_repeat_words > 0.4 * n_words"),
    "repeated_lines": Rule(bad="n_dup_lines > 0.3 * n_lines"),
    "dominant_word": Rule(bad="top_word_count > 0.2 * n_words + 5"),
    "vocabulary": Rule(
        bad="n_distinct_words < 2 * sqrt(n_words) - 2",
        good="n_distinct_words > 4 * sqrt(n_words) AND top_word_count < 0.2 * n_words",
    ),
    "whole_sentences": Rule(
        good="n_sentence_lines > 0.7 * n_lines AND n_noisy_words < 0.1 * n_words"
    ),
}

# Hard filter: documents that are too short or mostly repetition are rejected regardless of the votes.
BASE_FAILURE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Fitting collects one count per vote combination to the driver, up to 3 ** MAX_RULES rows.
MAX_RULES = 13

# A prior of 7 correct votes out of 10 smooths the accuracy estimates of rules that rarely vote.
_PRIOR_RIGHT, _PRIOR_VOTES = 7, 10

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_WORD_PATTERNS = {
    "n_plain_words": r"""^[("'«“¿¡]?\pL[\p{Ll}\p{Lo}\pM'’\x{200C}-]*[)"'»”]?[.,;:!?،؟]?[)"'»”]?$""",
    "n_lettered_words": r"\pL",
    "n_shouted_words": r"^\P{Ll}*\p{Lu}\p{Lu}\P{Ll}*$",
    "n_noisy_words": r"[!?#*$%&|<>~=]{2}|\.\.\.|…",
}
_SENTENCE_END = r"""[.!?؟。][)"'»”]?\s*$"""
_METRIC_COLUMNS = [
    *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
    *(
        "n_lines",
        "n_sentence_lines",
        "n_distinct_words",
        "top_word_count",
        *_WORD_PATTERNS,
    ),
]


def score_quality(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the quality metrics, rule ``votes``, ``p_good``, ``base_failed`` and ``kept`` for each row of ``docs``.

    A document is kept if it does not match :data:`BASE_FAILURE` and ``p_good`` is at least ``threshold``. The default
    threshold accepts ties and documents on which all rules abstain. Null text has no words and is rejected. Each row
    is scored separately, so null or duplicate ``doc_id`` values pass through. Other columns are ignored, and empty
    input gives empty output.
    """
    metrics_df = materialize(compute_quality_metrics(docs), "quality-measures")
    accuracies = estimate_accuracies(metrics_df, rules)
    weighted_votes = (
        rules[name].vote() * math.log(accuracy / (1 - accuracy))
        for name, accuracy in accuracies.items()
    )
    scored_df = metrics_df.select(
        "*",
        struct(*(rule.vote().alias(name) for name, rule in rules.items())).alias(
            "votes"
        ),
        (1 / (1 + exp(-sum(weighted_votes)))).alias("p_good"),
        expr(BASE_FAILURE).alias("base_failed"),
    )
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("p_good") >= threshold)
    )


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and count metrics computed over each document's full text.

    ``word_chars`` counts the code points in words, and ``n_symbols`` counts those in ``#*$%&|<>``. ``n_lines`` counts
    non-blank lines, of which ``n_dup_lines`` duplicate an earlier line. ``n_repeat_words`` counts the words covered
    by a word trigram that occurs more than once in the document.
    """

    def compute_batch_metrics(texts: pa.Array) -> list[np.ndarray]:
        words = EncodedWords(texts)
        counts = _count_words(words) | _count_repeats(words) | _count_lines(texts)
        return [counts[name] for name in _METRIC_COLUMNS]

    schema = ", ".join(f"{name} bigint" for name in _METRIC_COLUMNS)
    return map_column(
        with_valid_text(docs), "text", schema, compute_batch_metrics, keep=["doc_id"]
    )


def estimate_accuracies(
    metrics_df: DataFrame, rules: Mapping[str, Rule], tolerance: float = 1e-9
) -> dict[str, float]:
    """Estimate each rule's accuracy, excluding abstentions, from the votes on all documents.

    Assumes that rules make independent errors and are no worse than chance. The class prior is fixed at 0.5; if it
    were fitted too, the model could explain rules that only vote bad by labeling every document good.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(
            f"Between 1 and {MAX_RULES} rules are needed, not {len(rules)}."
        )
    counts_df = metrics_df.groupBy(
        *(rule.vote().alias(f"vote_{i}") for i, rule in enumerate(rules.values()))
    ).count()
    vote_counts = np.array(sorted(counts_df.collect()), float).reshape(
        -1, len(rules) + 1
    )
    votes = vote_counts[:, :-1]
    n_docs = vote_counts[:, -1]
    accuracy = np.full(len(rules), _PRIOR_RIGHT / _PRIOR_VOTES)
    while True:
        p_good = 1 / (1 + np.exp(-votes @ np.log(accuracy / (1 - accuracy))))
        n_correct = (n_docs * p_good) @ (votes > 0) + (n_docs * (1 - p_good)) @ (
            votes < 0
        )
        new_accuracy = np.maximum(
            0.5, (n_correct + _PRIOR_RIGHT) / (n_docs @ (votes != 0) + _PRIOR_VOTES)
        )
        if np.abs(new_accuracy - accuracy).max() < tolerance:
            return dict(zip(rules, new_accuracy.tolist()))
        accuracy = new_accuracy


def _count_words(words: EncodedWords) -> dict[str, np.ndarray]:
    vocab, (data, bounds) = words.distinct.view(pa.string()), byte_view(words.distinct)
    per_word = {
        "word_chars": pc.utf8_length(vocab),
        "n_symbols": segment_sums(_SYMBOLS[data], bounds),
        **{
            name: pc.match_substring_regex(vocab, pattern)
            for name, pattern in _WORD_PATTERNS.items()
        },
    }
    counts = {
        name: segment_sums(np.asarray(values)[words.codes], words.bounds)
        for name, values in per_word.items()
    }
    return counts | {"n_words": np.diff(words.bounds)}


def _count_repeats(words: EncodedWords) -> dict[str, np.ndarray]:
    doc_idx = parent_indices(words.bounds)
    n_docs = len(words.bounds) - 1
    radix = len(words.distinct)
    unigrams = factorize(doc_idx * radix + words.codes)
    trigrams = factorize(
        factorize(unigrams[:-1] * radix + words.codes[1:])[:-1] * radix
        + words.codes[2:]
    )
    starts = np.flatnonzero(doc_idx[:-2] == doc_idx[2:])
    repeated_starts = starts[np.bincount(trigrams[starts])[trigrams[starts]] > 1]
    is_repeated = np.zeros(len(doc_idx), bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True

    unigram_counts = np.bincount(unigrams)
    unigram_doc_idx = np.zeros_like(unigram_counts)
    max_counts = np.zeros(n_docs, np.int64)
    unigram_doc_idx[unigrams] = doc_idx
    np.maximum.at(max_counts, unigram_doc_idx, unigram_counts)
    return {
        "n_repeat_words": segment_sums(is_repeated, words.bounds),
        "n_distinct_words": np.bincount(unigram_doc_idx, minlength=n_docs),
        "top_word_count": max_counts,
    }


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    doc_lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(doc_lines.flatten(), r"[^\x20\x09-\x0D]")
    lines = doc_lines.flatten().filter(has_word)
    doc_idx = doc_lines.value_parent_indices().filter(has_word).to_numpy()
    _, first_indices = np.unique(
        doc_idx * len(lines) + factorize(lines), return_index=True
    )
    doc_idx_by_metric = {
        "n_lines": doc_idx,
        "n_dup_lines": np.delete(doc_idx, first_indices),
        "n_sentence_lines": doc_idx[
            np.asarray(pc.match_substring_regex(lines, _SENTENCE_END))
        ],
    }
    return {
        name: np.bincount(indices, minlength=len(texts))
        for name, indices in doc_idx_by_metric.items()
    }
