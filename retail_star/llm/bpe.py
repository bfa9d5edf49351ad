"""Linear-time byte-pair encoding (BPE) using dynamic programming over prefixes, and the matching decoder.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*, meaning that
the pair's concatenated text encodes to those two tokens. Each prefix of a word therefore has exactly one possible last
token: the one that ends there and is compatible with the last token of the preceding prefix. An Aho-Corasick automaton
finds the tokens that are suffixes of each prefix, and backtracking from the end of the word recovers the encoding.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Sequence
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from retail_star.llm.arrays import byte_view
from retail_star.llm.corpus import map_column, with_valid_text
from retail_star.llm.plain_words import WordSplitter
from retail_star.llm.tokenizing import (
    ID_BYTES,
    ChunkEncoder,
    cache_per_worker,
    pack_ids,
)

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and all other bytes to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}

# If the vocabulary has an end-of-word suffix, a word's last symbol is shifted by this offset into an unused range.
_WORD_END_SHIFT = 0x200

_PAIR_CACHE_SIZE = 1 << 18


class UnsupportedTokenizerError(ValueError):
    """Raised when a tokenizer is not a plain byte-level BPE, so this module might not reproduce its token ids."""


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str,
    keep: Sequence[str] = ("doc_id",),
    decoded: str | None = None,
) -> DataFrame:
    """Encode the full ``text``, returning the ``keep`` columns and token ``ids`` that match the tokenizers library.

    Special tokens are not added, but any that appear literally in the text are encoded to their ids. If ``decoded``
    is set, the round-tripped text is added under that column name. Null or empty text produces no ids. Each input
    row produces one output row regardless of its ``doc_id``; other columns are ignored.
    """
    get_codec = cache_per_worker(docs.sparkSession, tokenizer_path, _build_codec)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        encoder, decoder = get_codec()
        ids = encoder.encode(texts)
        return [ids, decoder.decode(ids)] if decoded else [ids]

    schema = f"ids binary, {decoded} string" if decoded else "ids binary"
    return map_column(with_valid_text(docs), "text", schema, encode_batch, keep)


def decode_ids(
    encoded: DataFrame, tokenizer_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``ids``, including special tokens, returning the ``keep`` columns and ``text`` (empty for null ids)."""
    get_decoder = cache_per_worker(encoded.sparkSession, tokenizer_path, Decoder)
    return map_column(
        encoded, "ids", "text string", lambda ids: [get_decoder().decode(ids)], keep
    )


class PrefixEncoder:
    """BPE encoder that applies the merges, normalization and pre-tokenization defined in a tokenizer file."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        _require_plain_bpe(config, suffix)
        self.added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.added_tokens, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._splitter = WordSplitter(Tokenizer.from_str(definition), config)

        self._at_word_end = {
            symbol: chr(ord(symbol) + _WORD_END_SHIFT * bool(suffix))
            for symbol in _CHAR_TO_BYTE
        }
        id_to_text = {vocab[symbol]: symbol for symbol in _CHAR_TO_BYTE}
        id_to_text |= {
            vocab[symbol + suffix]: shifted
            for symbol, shifted in self._at_word_end.items()
        }
        self._origins: dict[int, tuple[int, int, int]] = dict.fromkeys(
            id_to_text, (-1, -1, -1)
        )
        self._ranks: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["merges"]):
            left_text, right_text = (
                merge.split(" ") if isinstance(merge, str) else merge
            )
            left, right, token = (
                vocab[left_text],
                vocab[right_text],
                vocab[left_text + right_text],
            )
            if (
                token in self._origins
                or left not in self._origins
                or right not in self._origins
            ):
                raise UnsupportedTokenizerError(
                    f"Merge {rank} does not make a new token from two earlier ones."
                )
            # Skip unreachable tokens, whose own text encodes to a different sequence.
            if (
                left in id_to_text
                and right in id_to_text
                and self._stay_apart(left, right)
            ):
                id_to_text[token] = id_to_text[left] + id_to_text[right]
            self._origins[token], self._ranks[left, right] = (rank, left, right), rank

        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._suffixes = ahocorasick.Automaton()
        for token, token_text in id_to_text.items():
            self._suffixes.add_word(token_text, (token, len(token_text)))
        self._suffixes.make_automaton()

    def encode(self, text: str) -> list[int]:
        if words := self._splitter.split_plain(text):
            return [token for word in words for token in self._encode_word(word)]
        ids = []
        for part in self._around_added.split(text):
            if part in self.added_tokens:
                ids.append(self.added_tokens[part])
            else:
                for word in self._splitter.split(part):
                    ids += self._encode_word(word)
        return ids

    def encode_each(self, texts: Sequence[str]) -> list[bytes]:
        return [pack_ids(self.encode(text)) for text in texts]

    def _encode_word(self, word: str) -> list[int]:
        last_tokens = [None] * len(word)
        is_compatible = self._compatible
        for end, match in self._suffixes.iter(word[:-1] + self._at_word_end[word[-1]]):
            if last_tokens[end] is None:
                token, length = match
                if length > end or is_compatible(last_tokens[end - length][0], token):
                    last_tokens[end] = match
        ids, end = [], len(word) - 1
        while end >= 0:
            token, length = last_tokens[end]
            ids.append(token)
            end -= length
        return ids[::-1]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether two adjacent tokens are compatible.

        Undoes the merges along their boundary, latest first, checking that no cross-boundary merge takes priority.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            (left_rank, _, left_end), (right_rank, right_start, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_end
            elif right_rank >= 0:
                # Merges of equal rank apply left to right, so the cross-boundary merge wins the tie.
                rank_limit, right = right_rank + 1, right_start
            else:
                return True
        return False


class Decoder:
    """Decoder that concatenates token bytes for a byte-level decoder, or joins tokens with spaces if none is set."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._as_bytes = config["decoder"] is not None
        if self._as_bytes and config["decoder"]["type"] != "ByteLevel":
            raise UnsupportedTokenizerError(
                f"A decoder of type {config['decoder']['type']} is not supported."
            )
        vocab = config["model"]["vocab"] | {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        token_bytes = [b""] * (max(vocab.values()) + 1)
        for token, token_id in vocab.items():
            is_byte_level = self._as_bytes and set(token) <= _CHAR_TO_BYTE.keys()
            token_bytes[token_id] = (
                bytes(map(_CHAR_TO_BYTE.get, token))
                if is_byte_level
                else token.encode()
            )
        self._pieces = pa.array(token_bytes)

    def decode(self, ids: pa.Array) -> pa.Array:
        data, offsets = byte_view(ids)
        tokens = pa.LargeListArray.from_arrays(
            offsets // ID_BYTES, self._pieces.take(data.view("<u4"))
        )
        if not self._as_bytes:
            return pc.binary_join(tokens, b" ").view(pa.string())
        return pa.array(
            [
                text.decode(errors="replace")
                for text in pc.binary_join(tokens, b"").to_pylist()
            ]
        )


def _build_codec(definition: str) -> tuple[ChunkEncoder, Decoder]:
    encoder = PrefixEncoder(definition)
    return ChunkEncoder(encoder.encode_each, encoder.added_tokens), Decoder(definition)


def _require_plain_bpe(config: dict, suffix: str) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    step_types = [
        step.get("type") for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    ]
    has_all_bytes = all(
        symbol in model["vocab"] and symbol + suffix in model["vocab"]
        for symbol in _CHAR_TO_BYTE
    )
    if model["type"] != "BPE" or "ByteLevel" not in step_types or not has_all_bytes:
        raise UnsupportedTokenizerError(
            "A byte-level BPE with a token for every byte is needed."
        )
    unsupported = [
        option
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(option)
    ]
    for token in config["added_tokens"]:
        unsupported += [
            option for option in ("single_word", "lstrip", "rstrip") if token[option]
        ]
        if token["normalized"] and config["normalizer"]:
            unsupported.append("normalized")
    if unsupported:
        raise UnsupportedTokenizerError(
            f"The option {unsupported[0]} is not supported."
        )
