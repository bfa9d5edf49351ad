from __future__ import annotations

import hashlib
from functools import partial

import corpus_pipeline
from retail_star.llm.corpus import DOCUMENT_COLUMNS
from retail_star.llm.jobs import WORD_TOKENIZER
from retail_star.llm.secret_scan import REDACTION
from retail_star.session import run_concurrently
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    reference_token_ids,
    generate_prose,
    unpack,
    make_documents_with_bad_ids,
)


def test_pipeline_applies_all_stages(spark, tmp_path):
    # The token is a fake credential.
    secret_template = f'{generate_prose(1, 80)} token = "{{}}" {generate_prose(2, 80)}'
    repeated_passage = f"[{generate_prose(3, 70)}]"
    clean_texts = [generate_prose(seed, 150) for seed in range(10, 30)]
    retained_texts = [
        *clean_texts,
        f"{generate_prose(4, 90)}1{{}}2 {generate_prose(5, 90)}",
        f"{generate_prose(6, 90)}3{{}}4 {generate_prose(7, 90)}",
    ]
    dropped_texts = [
        None,
        "too short",
        " | ".join(generate_prose(8, 100).split()),
        clean_texts[0],
        apply_random_edits(clean_texts[1], 2, 0),
    ]
    texts = [
        *(text.format(repeated_passage) for text in retained_texts),
        secret_template.format(hashlib.sha1(b"made up").hexdigest()),
        *dropped_texts,
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()
    expected = [
        *(text.format("") for text in retained_texts),
        secret_template.format(REDACTION),
    ]
    assert {row.doc_id: unpack(row.ids) for row in chunks} == {
        doc_id: [*reference_token_ids(WORD_TOKENIZER, text), 1]
        for doc_id, text in enumerate(expected)
    }


def test_stages_handle_edge_case_rows_and_empty_input(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 30_000)]
    docs = make_documents_with_bad_ids(spark, texts)
    all_doc_ids = list(range(len(texts)))

    def run_stage(stage, df):
        return stage(spark, df, "").toArrow()

    tasks = [
        partial(run_stage, stage, df)
        for df in (docs, docs.limit(0))
        for _, stage in corpus_pipeline.STAGES
    ]
    results = run_concurrently(spark, *tasks)
    (filtered, deduplicated, spans_removed, redacted, packed), empty_results = (
        results[:5],
        results[5:],
    )

    assert all(
        result.column_names == DOCUMENT_COLUMNS
        for result in [*results[:4], *empty_results[:4]]
    )
    assert all(result.num_rows == 0 for result in empty_results)
    assert filtered["doc_id"].to_pylist() == all_doc_ids[-1:]
    assert sorted(deduplicated["doc_id"].to_pylist()) == all_doc_ids
    assert spans_removed.sort_by("doc_id")["text"].to_pylist() == [
        *EDGE_CASE_TEXTS[:-2],
        texts[-1],
    ]
    assert redacted.to_pylist() == docs.select(*DOCUMENT_COLUMNS).toArrow().to_pylist()
    assert sorted(set(packed["doc_id"].to_pylist())) == all_doc_ids
