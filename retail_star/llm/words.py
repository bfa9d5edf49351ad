"""Split a batch of texts into words. A word is a maximal sequence of characters other than ASCII whitespace."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from retail_star.llm.arrays import (
    offsets_from_lengths,
    byte_view,
    from_bytes,
    concat_ranges,
)


class EncodedWords:
    """Dictionary-encoded words: ``codes`` indexes ``distinct``, and ``bounds`` holds text offsets into ``codes``."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        data, text_offsets = byte_view(texts)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
        encoded = from_bytes(
            data[in_word], offsets_from_lengths(inclusive_ends + 1 - starts)
        ).dictionary_encode()
        self.distinct = encoded.dictionary
        self.codes = encoded.indices.to_numpy().astype(np.int64)
        self.bounds = np.searchsorted(starts, text_offsets)

    def shingles(self, width: int) -> tuple[Iterator[np.ndarray], np.ndarray]:
        """Return all ``width``-word shingles as one code array per shingle position, plus per-text offsets.

        A text with at least one but fewer than ``width`` words yields one shingle, padded with code ``len(distinct)``.
        """
        n_words = np.diff(self.bounds)
        n_shingles = np.maximum(n_words - width + 1, n_words > 0)
        padded = np.insert(
            self.codes, np.repeat(self.bounds[1:], width - 1), len(self.distinct)
        )
        starts = concat_ranges(
            offsets_from_lengths(n_words + width - 1)[:-1], n_shingles
        )
        return (padded[starts + i] for i in range(width)), offsets_from_lengths(
            n_shingles
        )
