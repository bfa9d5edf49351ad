"""Fast path for normalizing and pre-tokenizing plain words.

In the tokenizers library, normalizing and pre-tokenizing a word cost several times as much as applying the merges.
Both are predictable for a run of letters, so the library is called once per letter for its byte-level form and once
per *frame* (the whitespace and punctuation around a word) for its split, and the results are cached.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Cased Latin-1 letters, and punctuation that is never part of a word (which excludes the apostrophe).
_UPPERCASE = "".join(filter(str.isupper, map(chr, range(256))))
_LOWERCASE = f"{_UPPERCASE.lower()}ß"
_SPACES, _MARKS = "\t\n\r ", '!"#$%&()*,-./:;?'

_PLAIN_WORD_PATTERN = re.compile(
    f"([{_SPACES}]{{1,8}})([{_UPPERCASE}]?[{_LOWERCASE}]+|[{_UPPERCASE}]+)([{re.escape(_MARKS)}]{{0,8}})"
)
_PROBES = [
    f" {_LOWERCASE}",
    f"\n\n{_UPPERCASE}?!",
    *(f"\r\n {capital}{capital.lower()})," for capital in _UPPERCASE),
]
_FRAME_CACHE_SIZE = 4096


class WordSplitter:
    """Normalizes and pre-tokenizes text like ``tokenizer``, given its JSON ``config``. Added tokens are not matched."""

    def __init__(self, tokenizer: Tokenizer, config: dict):
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._frame = lru_cache(_FRAME_CACHE_SIZE)(self._split_frame)
        self._predictable = _supports_plain_word_fast_path(config)
        if self._predictable:
            space_prefix = "".join(self.split(" a")).removesuffix("a")
            letters = _UPPERCASE + _LOWERCASE
            self._spellings = {
                ord(char): "".join(self.split(f" {char}")).removeprefix(space_prefix)
                for char in letters
            }
            self._predictable = all(
                self.split_plain(probe) == self.split(probe) for probe in _PROBES
            )

    def split(self, text: str) -> list[str]:
        normalized = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)]

    def split_plain(self, text: str) -> list[str] | None:
        """Fast :meth:`split` for one framed plain word, which never contains an added token. Return None otherwise."""
        if not (match := self._predictable and _PLAIN_WORD_PATTERN.fullmatch(text)):
            return None
        spaces, letters, punctuation = match.groups()
        before, prefix, suffix, after = self._frame(spaces, punctuation)
        return [
            *before,
            f"{prefix}{letters.translate(self._spellings)}{suffix}",
            *after,
        ]

    def are_plain(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean mask of the ``texts`` that :meth:`split_plain` can handle."""
        return (
            np.asarray(
                pc.match_substring_regex(texts, rf"\A{_PLAIN_WORD_PATTERN.pattern}\z"),
                bool,
            )
            & self._predictable
        )

    def encode_plain(
        self, texts: pa.Array, encode_words: Callable[[Sequence[str]], pa.Array]
    ) -> pa.Array:
        """Encode a batch of plain words to token ids with ``encode_words``. Each distinct frame is encoded once."""
        if not len(texts):
            return encode_words([])
        frames = pc.replace_substring_regex(
            texts, f"[{_UPPERCASE}{_LOWERCASE}]+", "a"
        ).dictionary_encode()
        before, prefixes, suffixes, after = zip(
            *(self._frame(*frame.split("a")) for frame in frames.dictionary.to_pylist())
        )
        letters = " ".join(
            pc.ascii_trim(texts, _SPACES + _MARKS).to_numpy(zero_copy_only=False)
        )
        translated = np.array(letters.translate(self._spellings).split(" "), object)
        frame_ids = frames.indices.to_numpy()
        words = (
            np.array(prefixes, object)[frame_ids]
            + translated
            + np.array(suffixes, object)[frame_ids]
        )
        leading_ids, trailing_ids = (
            pa.array(
                [b"".join(encode_words(pre_tokens).to_pylist()) for pre_tokens in side]
            ).take(frame_ids)
            for side in (before, after)
        )
        return pc.binary_join_element_wise(
            leading_ids, encode_words(words), trailing_ids, b""
        )

    def _split_frame(
        self, spaces: str, punctuation: str
    ) -> tuple[list[str], str, str, list[str]]:
        # Byte-level pre-tokens never contain a literal space, so it is a safe delimiter.
        left, _, right = " ".join(self.split(f"{spaces}a{punctuation}")).partition("a")
        (*before, prefix), (suffix, *after) = left.split(" "), right.split(" ")
        return before, prefix, suffix, after


def _supports_plain_word_fast_path(config: dict) -> bool:
    """Return whether the tokenizer is byte-level and none of its steps or added tokens special-case plain words."""

    def get_steps(component: str, sequence_key: str) -> list[dict]:
        return (
            config[component].get(sequence_key, [config[component]])
            if config[component]
            else []
        )

    def is_supported_step(step: dict) -> bool:
        pattern = step.get("pattern", {}).get("Regex", "")
        if step["type"] == "Replace":
            return pattern == r"\s+" and step["content"] == " "
        if step["type"] == "Split":
            return r"\p{L}+" in pattern or r"[\p{L}]+" in pattern
        return step["type"] in ("NFC", "NFKC", "Lowercase", "ByteLevel")

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    plain_characters = set(_UPPERCASE + _LOWERCASE + _SPACES + _MARKS)
    return (
        any(step["type"] == "ByteLevel" for step in pre_tokenizers)
        and all(
            map(
                is_supported_step,
                [*get_steps("normalizer", "normalizers"), *pre_tokenizers],
            )
        )
        and not any(
            set(token["content"]) <= plain_characters
            for token in config["added_tokens"]
        )
    )
