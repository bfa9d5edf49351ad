from __future__ import annotations

import json
import random
import string

import pyarrow as pa
import pytest
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from retail_star.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from retail_star.llm.plain_words import WordSplitter
from retail_star.llm.tokenizing import library_encoder
from tests.llm.support import library_tokenizer, unpack


def make_splitter(tokenizer):
    return WordSplitter(tokenizer, json.loads(tokenizer.to_str()))


def make_split_pre_tokenizer(pattern):
    steps = [
        pre_tokenizers.Split(pattern, "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False),
    ]
    return pre_tokenizers.Sequence(steps)


def generate_delimited_words():
    rng = random.Random(0)
    letters = [
        *filter(str.isalpha, map(chr, range(0x180))),
        *string.ascii_lowercase * 20,
    ]
    segment_specs = [(" \t\n\r", 1, 3), (letters, 1, 5), (string.punctuation, 0, 2)]
    return [
        "".join(
            char
            for alphabet, min_len, max_len in segment_specs
            for char in rng.choices(alphabet, k=rng.randint(min_len, max_len))
        )
        for _ in range(20_000)
    ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_plain_word_splitting_matches_library(name):
    splitter = make_splitter(library_tokenizer(name))
    texts = generate_delimited_words()
    plain_splits = {
        text: words for text in texts if (words := splitter.split_plain(text))
    }
    assert len(plain_splits) > 5000
    assert plain_splits == {text: splitter.split(text) for text in plain_splits}
    assert splitter.are_plain(pa.array(texts)).tolist() == [
        text in plain_splits for text in texts
    ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_batch_encoding_matches_library_before_and_after_cache_fills(name, monkeypatch):
    monkeypatch.setattr("retail_star.llm.tokenizing._KNOWN_CHUNKS", 8000)
    tokenizer = library_tokenizer(name)
    texts = generate_delimited_words()
    encoder = library_encoder(tokenizer.to_str())
    for batch in (texts[:5000], [], texts[:5000], texts[3000:], texts[::-1]):
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(batch, add_special_tokens=False)
        ]
        assert (
            list(map(unpack, encoder.encode(pa.array(batch, pa.string())).to_pylist()))
            == expected
        )


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: tokenizer.add_tokens(["ell"]),
        lambda tokenizer: setattr(
            tokenizer, "normalizer", normalizers.Replace("ll", "y")
        ),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", make_split_pre_tokenizer("ll")
        ),
        lambda tokenizer: setattr(
            tokenizer,
            "pre_tokenizer",
            make_split_pre_tokenizer(Regex(r"\p{L}{3}|\p{L}+")),
        ),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.Whitespace()
        ),
    ],
)
def test_incompatible_tokenizer_skips_fast_path(change):
    tokenizer = Tokenizer.from_str(library_tokenizer(BYTE_TOKENIZER).to_str())
    change(tokenizer)
    assert make_splitter(tokenizer).split_plain(" hello") is None
    (ids,) = (
        library_encoder(tokenizer.to_str())
        .encode(pa.array(["say hello, Nelly"]))
        .to_pylist()
    )
    assert unpack(ids) == tokenizer.encode("say hello, Nelly").ids
