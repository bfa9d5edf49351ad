from __future__ import annotations

import hashlib
import os
import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from retail_star.llm.anchors import find_anchor_runs
from retail_star.llm.jobs import repeated_text
from retail_star.llm.repeated_spans import remove_repeated_spans
from retail_star.llm.suffix_arrays import lcp_array, merge_runs, suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    generate_prose,
    repeated_byte_masks,
    load_sample_texts,
    make_documents_with_bad_ids,
)
from tests.support import collect_sorted_rows, sample_dir

repetitive_bytes_strategy = st.lists(
    st.sampled_from([b"\x00", b"a", b"\xff", b"ab" * 40, b"a" * 70]), max_size=25
).map(b"".join)
many_examples = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


def expected_cuts(texts, width):
    for text, mask in zip(texts, repeated_byte_masks(texts, width)):
        spans = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        retained_bytes = np.frombuffer((text or "").encode(), np.uint8)[~mask]
        yield len(mask), list(map(tuple, spans.tolist())), retained_bytes.tobytes()


@given(repetitive_bytes_strategy)
@many_examples
def test_suffix_and_lcp_arrays_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    suffix_order = suffix_array(data)
    assert suffix_order.tolist() == expected
    expected_lcp = [
        min(50, len(os.path.commonprefix([text[a:], text[b:]])))
        for a, b in pairwise([len(text), *expected])
    ]
    assert lcp_array(data, suffix_order, 50).tolist() == expected_lcp


@given(
    st.lists(repetitive_bytes_strategy, min_size=1, max_size=4),
    st.sampled_from([2, 7, 30]),
)
@many_examples
def test_every_window_has_content_defined_anchor(texts, width):
    data = b"".join(texts)
    bounds = np.cumsum([0, *map(len, texts)])
    anchor_runs = zip(*find_anchor_runs(np.frombuffer(data, np.uint8), bounds, width))
    window_anchors = [
        (start, anchor)
        for anchor, first, count in anchor_runs
        for start in range(first, first + count)
    ]
    assert [start for start, _ in window_anchors] == [
        offset for a, b in pairwise(bounds) for offset in range(a, b - width + 1)
    ]
    pairs = {(data[start : start + width], anchor) for start, anchor in window_anchors}
    assert len(pairs) == len(dict(pairs))


@given(
    st.lists(
        st.tuples(
            st.integers(0, 2),
            st.sets(st.sampled_from([b"\0\0", b"a\0", b"a ", b"\xffa"]), min_size=1),
        )
    )
)
@many_examples
def test_merge_finds_duplicates_across_runs_within_group(runs):
    runs = sorted(runs, key=lambda run: run[0])
    records = [
        (run, group, string)
        for run, (group, strings) in enumerate(runs)
        for string in sorted(strings)
    ]
    data = np.frombuffer(b"".join(string for *_, string in records), np.uint8)
    run_ids, group_ids = (
        np.array([entry[0] for entry in entries], np.int64)
        for entries in (records, runs)
    )
    keys = [entry[1:] for entry in records]
    expected = [2 * i for i, key in enumerate(keys) if keys.count(key) > 1]
    assert (
        merge_runs(data, 2 * np.arange(len(records)), run_ids, group_ids, 2).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "width, shard_bytes, runs_per_merge",
    [(200, 3000, 8), (12, 9000, 30), (300, 1 << 20, 64)],
)
def test_spans_across_shards_match_brute_force(
    spark, width, shard_bytes, runs_per_merge
):
    rng = random.Random(0)
    passage = generate_prose(1, 70)
    random_text = "".join(rng.choices("abcdefghijklmnop", k=2 * width))
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_prose(seed, seed % 30)} {passage[seed % 7 :]} {generate_prose(-seed, seed % 11)}"
            for seed in range(10, 50)
        ),
        *(apply_random_edits(generate_prose(2, 300), 3, seed) for seed in range(8)),
        *[
            f"1{random_text[:width]}2",
            f"3{random_text[:width]}4",
            f"5{random_text[width + 1 :]}6",
            f"7{random_text[width + 1 :]}8",
        ],
        *[
            random_text[::-1],
            random_text[::-1][: width - 1],
            random_text[::-1][width - 1 : 2 * width - 2],
        ],
        f"{generate_prose(3, 80)} {generate_prose(4, 4000)} {generate_prose(3, 80)}",
        *[generate_prose(5, 60)] * 40,
    ]
    cleaned_df = remove_repeated_spans(
        make_documents_with_bad_ids(spark, texts),
        width,
        False,
        shard_bytes,
        runs_per_merge,
    )
    rows = sorted(cleaned_df.collect(), key=lambda row: row.doc_id)
    assert [(row.n_bytes, row.spans, row.kept) for row in rows] == list(
        expected_cuts(texts, width)
    )
    assert {(row.lang, row.bucket) for row in rows} == {
        ("en", "extra"),
        ("fr", "extra"),
        (None, "extra"),
    }


def test_whole_characters_extends_spans_to_character_boundaries(spark):
    cleaned_df = remove_repeated_spans(
        make_documents(spark, ["1é-same-è2", "3©-same-ê4"]),
        width=6,
        whole_characters=True,
    )
    assert collect_sorted_rows(cleaned_df.select("doc_id", "kept")) == [
        (0, b"12"),
        (1, b"34"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(make_documents(spark, [])).count() == 0


def test_sample_digests_match_reference_with_single_file_scan(spark, capsys):
    doc_ids, texts = zip(*sorted(load_sample_texts().items()))
    result_df = repeated_text(spark, sample_dir("sf0.001"))
    assert sorted(result_df.collect()) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, spans, retained_bytes) in zip(
            doc_ids, expected_cuts(texts, 200)
        )
    ]
    result_df.explain()
    assert capsys.readouterr().out.split("Initial Plan")[0].count("FileScan") == 1
