from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

from hypothesis import given, settings
from hypothesis import strategies as st

from retail_star.llm.jobs import WORD_TOKENIZER, packed_pieces
from retail_star.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    plan_packing,
)
from retail_star.llm.tokenizing import bundled_tokenizer, pack_ids
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    reference_token_ids,
    generate_prose,
    load_sample_texts,
    unpack,
    make_documents_with_bad_ids,
)
from tests.support import sample_dir


def reference_best_fit_decreasing(lengths, window_size):
    """Return the sorted token count per window after best-fit decreasing bin packing."""
    fills = []
    for length in sorted(lengths, reverse=True):
        if candidates := [fill for fill in fills if fill + length <= window_size]:
            fills[fills.index(max(candidates))] += length
        else:
            fills.append(length)
    return sorted(fills)


def get_window_fills(placements):
    """Return the sorted token count per window from (window ID, offset, length) tuples, asserting there are no gaps."""
    windows = defaultdict(list)
    for window_id, offset, length in sorted(placements):
        assert offset == sum(windows[window_id])
        windows[window_id].append(length)
    assert list(windows) == list(range(len(windows)))
    return sorted(map(sum, windows.values()))


@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(st.just(size), st.lists(st.integers(1, size)))
    )
)
@settings(max_examples=300, deadline=None, derandomize=True, database=None)
def test_plan_matches_reference_best_fit_decreasing(case):
    window_size, lengths = case[0], case[1] * 3
    plan = plan_packing(Counter(lengths), window_size)
    assert [run.first_rank for run in plan] == list(
        accumulate((run.n_pieces for run in plan), initial=0)
    )[:-1]
    placements = [
        (
            run.first_window + i // run.per_window,
            run.first_offset + i % run.per_window * run.length,
            run.length,
        )
        for run in plan
        for i in range(run.n_pieces)
    ]
    assert get_window_fills(placements) == reference_best_fit_decreasing(
        lengths, window_size
    )


def test_plan_stays_small_for_a_trillion_chunks():
    assert (
        len(
            plan_packing(
                {length: 10**11 // length + length for length in range(1, 2049)}, 2048
            )
        )
        < 20_000
    )


def test_sample_packing_matches_reference(spark, as_on_a_cluster):
    rows = (
        packed_pieces(spark, sample_dir("sf0.001")).orderBy("doc_id", "start").collect()
    )
    encoded = {
        doc_id: [*reference_token_ids(WORD_TOKENIZER, text), 1]
        for doc_id, text in sorted(load_sample_texts().items())
    }
    assert [tuple(row)[:5] for row in rows] == [
        (
            doc_id,
            start,
            len(chunk := ids[start : start + 2048]),
            zlib.crc32(pack_ids(chunk)),
            len(ids),
        )
        for doc_id, ids in encoded.items()
        for start in range(0, len(ids), 2048)
    ]
    fills = get_window_fills((row.sequence_id, row.offset, row.length) for row in rows)
    assert fills == reference_best_fit_decreasing([row.length for row in rows], 2048)
    assert sum(fills) > 0.98 * 2048 * len(fills)


def test_edge_case_documents_can_be_reconstructed_from_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 5000),
        generate_prose(2, 20),
        generate_prose(2, 20),
    ]
    tokenizer = bundled_tokenizer(WORD_TOKENIZER)
    packed_df = pack_chunks(
        chunk_documents(
            make_documents_with_bad_ids(spark, texts), tokenizer, end_id=1, window=100
        ),
        window=100,
    )
    chunks_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(packed_df, pad_id=7, window=100).collect():
        ids = unpack(sequence.ids)
        n_pad_tokens = (
            0 if sequence.n_tokens.bit_count() == 1 else 100 - sequence.n_tokens
        )
        assert ids[sequence.n_tokens :] == [7] * n_pad_tokens
        for chunk in sequence.pieces:
            chunks_by_doc[chunk.doc_id][chunk.start] = ids[
                chunk.offset : chunk.offset + chunk.length
            ]
    reconstructed = {
        doc_id: [token_id for start in sorted(chunks) for token_id in chunks[start]]
        for doc_id, chunks in chunks_by_doc.items()
    }
    assert reconstructed == {
        doc_id: [*reference_token_ids(WORD_TOKENIZER, text), 1]
        for doc_id, text in enumerate(texts)
    }
    assert (
        pack_chunks(
            chunk_documents(make_documents(spark, []), tokenizer, end_id=1)
        ).count()
        == 0
    )
