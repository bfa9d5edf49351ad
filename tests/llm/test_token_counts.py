from __future__ import annotations

from collections import Counter

from retail_star.llm.jobs import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    default_tokenizers,
    token_totals,
)
from retail_star.llm.token_counts import TokenLedger, count_tokens, tokenizer_version
from retail_star.llm.tokenizing import bundled_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    reference_token_ids,
    generate_prose,
    load_sample_texts,
    make_documents_with_bad_ids,
)
from tests.support import collect_sorted_rows, sample_dir

TOKENIZER_NAMES = [BYTE_TOKENIZER, WORD_TOKENIZER]


def make_counts_df(spark, *rows):
    df = spark.createDataFrame(
        rows, "doc_id bigint, source string, tokenizer string, n_tokens bigint"
    ).coalesce(1)
    return df.selectExpr(
        "*", "'en' AS lang", "3 * n_tokens AS n_bytes", "'extra' AS n_docs"
    )


def get_ledger_totals(ledger):
    return collect_sorted_rows(
        ledger.totals().select("source", "tokenizer", "n_docs", "n_tokens")
    )


def test_counts_match_reference_on_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 20_000)]
    counts_df = count_tokens(
        make_documents_with_bad_ids(spark, texts), default_tokenizers()
    ).select("doc_id", "tokenizer", "n_tokens")
    versions = {
        name: tokenizer_version(bundled_tokenizer(name)) for name in TOKENIZER_NAMES
    }
    assert collect_sorted_rows(counts_df) == [
        (doc_id, versions[name], len(reference_token_ids(name, text)))
        for doc_id, text in enumerate(texts)
        for name in TOKENIZER_NAMES
    ]


def test_sample_totals_match_reference_and_clear_on_empty_snapshot(spark, tmp_path):
    totals = Counter()
    for row in token_totals(spark, sample_dir("sf0.001"), str(tmp_path)).collect():
        totals[row.tokenizer.split("@")[0] + ".json"] += row.n_tokens
    assert totals == {
        name: sum(
            len(reference_token_ids(name, text))
            for text in load_sample_texts().values()
        )
        for name in TOKENIZER_NAMES
    }
    ledger = TokenLedger(spark, str(tmp_path))
    assert ledger.reconcile(
        "emptied", count_tokens(make_documents(spark, []), default_tokenizers())
    )
    assert get_ledger_totals(ledger) == []


def test_updates_apply_exactly_once_after_failure_before_commit(
    spark, tmp_path, stop_before_commit
):
    ledger = TokenLedger(spark, str(tmp_path))
    initial_df = make_counts_df(
        spark,
        (1, "web", "a", 10),
        (1, "web", "b", 11),
        (2, "web", "a", 20),
        (3, None, "a", 30),
    )
    assert ledger.update("first", initial_df.union(initial_df))
    initial_totals = [(None, "a", 1, 30), ("web", "a", 2, 30), ("web", "b", 1, 11)]

    upserts_df = make_counts_df(
        spark,
        (1, "web", "a", 7),
        (2, "books", "a", 20),
        (4, "web", "a", 40),
        (5, "web", "a", 50),
    )
    deletes_df = spark.sql("VALUES (3L), (5L), (5L), (99L), (NULL)").toDF("doc_id")
    with stop_before_commit("token_ledger"):
        ledger.update("second", upserts_df, deletes_df)
    ledger = TokenLedger(spark, str(tmp_path))
    assert get_ledger_totals(ledger) == initial_totals

    assert ledger.update("second", upserts_df, deletes_df)
    assert not ledger.update("second", upserts_df, deletes_df) and not ledger.reconcile(
        "first", initial_df
    )
    assert get_ledger_totals(ledger) == [
        ("books", "a", 1, 20),
        ("web", "a", 2, 47),
        ("web", "b", 1, 11),
    ]
    entries_df = (
        ledger.entries()
        .filter("batch_id = 'second'")
        .select("doc_id", "n_docs", "n_tokens")
    )
    assert collect_sorted_rows(entries_df) == [
        (1, 0, -3),
        (2, -1, -20),
        (2, 1, 20),
        (3, -1, -30),
        (4, 1, 40),
    ]
