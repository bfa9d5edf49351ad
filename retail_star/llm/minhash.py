"""MinHash signatures of word shingles, and a sequential test for pruning candidate pairs.

The test follows BayesLSH-Lite (Satuluri and Parthasarathy 2012). Two signatures match at each position with a
probability equal to the sets' Jaccard similarity. They are compared a batch at a time, and a pair is pruned as soon
as the posterior probability that it reaches the threshold is negligible.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from retail_star.llm.arrays import (
    offsets_from_lengths,
    parent_indices,
    concat_ranges,
    factorize,
    find_run_offsets,
    segment_sums,
)
from retail_star.llm.words import EncodedWords

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_STEP = 256


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH parameters and hashing for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100. The false negative rate at that threshold is at most ``miss_probability``, split evenly between
    LSH banding and the sequential test. It falls steeply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    miss_probability: float = 1e-6
    band_hashes: int = 5
    batch_hashes: int = 32

    def __post_init__(self):
        if not (0 < self.percent < 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "percent must lie between 0 and 100, and miss_probability between 0 and 1."
            )

    @cached_property
    def n_bands(self) -> int:
        return math.ceil(
            math.log(
                self.miss_probability / 2, 1 - (self.percent / 100) ** self.band_hashes
            )
        )

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum number of matching hashes a pair needs after each batch to avoid being pruned.

        From a uniform prior, m matches in n hashes give a Beta(m + 1, n - m + 1) posterior, whose mass above the
        threshold t equals P(Binomial(n + 1, t) <= m). That is at least 1 - t times the probability that a pair at the
        threshold has so few matches, hence the 1 - t factor in ``alpha``.
        """
        n_batches = math.ceil(self.n_bands * self.band_hashes / self.batch_hashes)
        t = self.percent / 100
        alpha = self.miss_probability / 2 / n_batches * (1 - t)
        min_matches = []
        for n in range(
            self.batch_hashes, (n_batches + 1) * self.batch_hashes, self.batch_hashes
        ):
            log_pmf = (
                math.log(math.comb(n + 1, m))
                + m * math.log(t)
                + (n + 1 - m) * math.log1p(-t)
                for m in range(n)
            )
            min_matches.append(
                sum(
                    posterior < alpha
                    for posterior in accumulate(map(math.exp, log_pmf))
                )
            )
        return min_matches

    def hashed_sets(self, words: EncodedWords) -> list[np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes in ascending order."""
        vocabulary = [*words.distinct.to_numpy(zero_copy_only=False), b""]
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
        codes_by_position, offsets = words.shingles(self.shingle_words)
        hashes = np.zeros(offsets[-1], np.uint64)
        for codes in codes_by_position:
            hashes = _mix(hashes + word_hashes[codes])
        sorted_hashes = (np.sort(hashes[start:end]) for start, end in pairwise(offsets))
        return [values[find_run_offsets(values)[:-1]] for values in sorted_hashes]

    def signatures(self, hashed_sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature row per set: its minimum under each of many permutations of the odd 32-bit integers."""
        n_hashes = len(self.least_matches) * self.batch_hashes
        multipliers = _to_odd_uint32(
            _mix(_mix(np.arange(1, n_hashes + 1, dtype=np.uint64)))
        )
        signatures = np.full((len(hashed_sets), n_hashes), 0xFFFFFFFF, np.uint32)
        for signature, values in zip(signatures, map(_to_odd_uint32, hashed_sets)):
            for start in range(0, len(values), _SHINGLES_PER_STEP):
                permuted = (
                    values[start : start + _SHINGLES_PER_STEP, None] * multipliers
                )
                np.minimum(signature, permuted.min(axis=0), out=signature)
        return signatures

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per signature and band. Sets that share a key are candidate pairs."""
        keys = _mix(np.arange(self.n_bands, dtype=np.uint64))
        for position in range(self.band_hashes):
            keys = _mix(
                keys + signatures[:, position :: self.band_hashes][:, : self.n_bands]
            )
        return keys.view(np.int64)

    def promising(
        self, signatures: np.ndarray, query: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the ``candidates`` that pass the sequential test against ``query``, most similar first."""
        matches = np.zeros(len(candidates), np.int64)
        for batch, min_matches in enumerate(self.least_matches):
            if not len(candidates):
                break
            hashes = signatures[
                :, batch * self.batch_hashes : (batch + 1) * self.batch_hashes
            ]
            matches += (hashes[candidates] == hashes[query]).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates[np.argsort(-matches, kind="stable")]


class ShingleSets:
    """Shingle sets for exact Jaccard comparison. Shingles are dictionary-encoded to rule out hash collisions."""

    def __init__(self, words: EncodedWords, config: MinHashConfig):
        codes_by_position, offsets = words.shingles(config.shingle_words)
        shingle_ids = np.zeros(offsets[-1], np.int64)
        radix = offsets[-1] + 1
        for codes in codes_by_position:
            shingle_ids = factorize(shingle_ids * (len(words.distinct) + 1) + codes)
        text_ids, self._members = np.divmod(
            pa.array(parent_indices(offsets) * radix + shingle_ids).unique().to_numpy(),
            radix,
        )
        self._sizes = np.bincount(text_ids, minlength=len(offsets) - 1)
        self._starts = offsets_from_lengths(self._sizes)
        self._marked = np.zeros(radix, bool)
        self._percent = config.percent

    def linked(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` whose Jaccard similarity with ``query`` meets the threshold."""
        query_shingles = self._members[self._starts[query] : self._starts[query + 1]]
        sizes = self._sizes[candidates]
        self._marked[query_shingles] = True
        n_shared = segment_sums(
            self._marked[self._members[concat_ranges(self._starts[candidates], sizes)]],
            offsets_from_lengths(sizes),
        )
        self._marked[query_shingles] = False
        return candidates[
            100 * n_shared >= self._percent * (len(query_shingles) + sizes - n_shared)
        ]


def _mix(values: np.ndarray) -> np.ndarray:
    product = values * _HASH_MULTIPLIER
    return product ^ (product >> 32)


def _to_odd_uint32(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint32) | 1
