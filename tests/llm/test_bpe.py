from __future__ import annotations

import hashlib
import json
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer, models, pre_tokenizers

from retail_star.llm.bpe import (
    Decoder,
    PrefixEncoder,
    UnsupportedTokenizerError,
    decode_ids,
    encode_texts,
)
from retail_star.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from retail_star.llm.tokenizing import (
    ChunkEncoder,
    bundled_tokenizer,
    library_encoder,
    pack_ids,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    reference_token_ids,
    library_tokenizer,
    generate_prose,
    load_sample_texts,
    unpack,
)
from tests.support import collect_sorted_rows, sample_dir

both_tokenizers = pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\u0085",
    "́",
    "'s",
    "'",
    "the",
    "aa",
    "<|endoftext|>",
    "é",
    "1",
]
text_strategy = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=12
).map("".join)


@cache
def codec(name):
    tokenizer_json = Path(bundled_tokenizer(name)).read_text()
    return (
        ChunkEncoder(PrefixEncoder(tokenizer_json).encode_each),
        library_encoder(tokenizer_json),
        Decoder(tokenizer_json),
    )


def make_small_tokenizer(merges, **options):
    tokens = [
        *sorted(pre_tokenizers.ByteLevel.alphabet()),
        *dict.fromkeys(left + right for left, right in merges),
    ]
    tokenizer = Tokenizer(
        models.BPE(
            {token: token_id for token_id, token in enumerate(tokens)},
            merges,
            **options,
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    return tokenizer


@both_tokenizers
@given(batch=st.lists(text_strategy, min_size=1, max_size=4))
@settings(max_examples=300, deadline=None, derandomize=True, database=None)
def test_encode_matches_library(name, batch):
    expected = [pack_ids(reference_token_ids(name, text)) for text in batch]
    for encoder in codec(name)[:2]:
        assert encoder.encode(pa.array(batch)).to_pylist() == expected


@both_tokenizers
def test_decode_matches_library(name):
    rng = random.Random(0)
    tokenizer = library_tokenizer(name)
    id_pool = [
        *range(512),
        *rng.sample(range(tokenizer.get_vocab_size()), 500),
        tokenizer.get_vocab_size() - 1,
    ]
    batch = [rng.choices(id_pool, k=rng.randrange(12)) for _ in range(3000)]
    decoded = codec(name)[2].decode(pa.array(map(pack_ids, batch)))
    assert decoded.to_pylist() == [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in batch
    ]


@pytest.mark.parametrize("seed", range(20))
def test_random_merges_with_overlaps_and_unreachable_tokens(seed):
    rng, merges = random.Random(seed), {}
    while len(merges) < 25:
        left, right = rng.choices(
            [token for token in ["a", "b", *merges] if len(token) < 5], k=2
        )
        merges.setdefault(left + right, (left, right))
    tokenizer = make_small_tokenizer(list(merges.values()))
    encoder = PrefixEncoder(tokenizer.to_str())
    for _ in range(200):
        text = "".join(rng.choices("aab", k=rng.randrange(30)))
        assert encoder.encode(text) == tokenizer.encode(text).ids


@pytest.mark.parametrize(
    "merges, added",
    [([("e", "Ġ")], []), ([], ["he en"]), ([], [AddedToken("!", rstrip=True)])],
)
def test_encodes_whole_text_when_tokens_cross_word_boundaries(merges, added):
    tokenizer = make_small_tokenizer(merges)
    tokenizer.add_tokens(added)
    (ids,) = (
        library_encoder(tokenizer.to_str())
        .encode(pa.array(["the end! is near"]))
        .to_pylist()
    )
    assert unpack(ids) == tokenizer.encode("the end! is near").ids


@both_tokenizers
def test_repeated_word_is_encoded_once(name):
    requested_chunks = []

    def encode_each(chunks):
        requested_chunks.extend(chunks)
        return [pack_ids(reference_token_ids(name, chunk)) for chunk in chunks]

    encoder = ChunkEncoder(encode_each, ["<|startoftext|>", "<|endoftext|>"])
    for _ in range(2):
        encoder.encode(pa.array(["so very very very good"]))
    assert requested_chunks.count(" very") == 1


def test_rejects_unsupported_tokenizer_options():
    with pytest.raises(UnsupportedTokenizerError, match="dropout"):
        PrefixEncoder(make_small_tokenizer([("a", "b")], dropout=0.1).to_str())
    with pytest.raises(UnsupportedTokenizerError, match="Metaspace"):
        Decoder(json.dumps({"decoder": {"type": "Metaspace"}}))


@both_tokenizers
def test_round_trip_on_edge_case_rows(spark, name):
    batch = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 30_000),
        generate_prose(2, 10_000).replace(" ", ""),
        "twice",
        "twice",
        "no id",
    ]
    docs = make_documents(spark, batch, [*range(len(batch) - 3), 99, 99, None])
    encoded_df = encode_texts(docs, bundled_tokenizer(name))
    rows = decode_ids(
        encoded_df, bundled_tokenizer(name), keep=["doc_id", "ids"]
    ).collect()
    assert [unpack(row.ids) for row in rows] == [
        reference_token_ids(name, text) for text in batch
    ]
    assert [row.doc_id for row in rows[-3:]] == [99, 99, None]
    if name == BYTE_TOKENIZER:
        assert [row.text for row in rows] == [text or "" for text in batch]
    assert encode_texts(docs.limit(0), bundled_tokenizer(name)).count() == 0


def test_sample_digests_match_reference(spark):
    def compute_digests(text):
        ids = reference_token_ids(WORD_TOKENIZER, text)
        decoded = library_tokenizer(WORD_TOKENIZER).decode(
            ids, skip_special_tokens=False
        )
        return (
            len(ids),
            hashlib.sha256(pack_ids(ids)).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest(),
        )

    expected = [
        (doc_id, *compute_digests(text))
        for doc_id, text in sorted(load_sample_texts().items())
    ]
    assert collect_sorted_rows(bpe_round_trip(spark, sample_dir("sf0.001"))) == expected
