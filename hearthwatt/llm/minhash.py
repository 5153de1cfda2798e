"""Shingling, MinHash signatures and an inverted-index similarity join within a single task.

Posting lists are merged as in Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for
Approximate String Searches" (2008): scan the short lists and binary-search the long ones.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

from hearthwatt.llm.words import (
    TokenizedTexts,
    flag_changes,
    mix64,
    sizes_to_offsets,
    expand_ranges,
)

_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Attributes:
        shingle_words: number of words per shingle.
        similarity: minimum Jaccard similarity for two shingle sets to be near duplicates.
        coordinates: signature length. Longer signatures leave fewer candidate pairs to verify.
        miss_chance: maximum false-negative probability for a pair exactly at ``similarity``. The
            probability drops steeply for more similar pairs.
    """

    shingle_words: int = 5
    similarity: float = 0.75
    coordinates: int = 64
    miss_chance: float = 1e-5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "need shingles of a word or more, and a similarity in (0, 1]"
            )
        if self.least_collisions < 1:
            raise ValueError(
                "too few coordinates for this similarity and chance of a miss"
            )

    @cached_property
    def least_collisions(self) -> int:
        """Collisions required of a candidate pair: the highest count that meets ``miss_chance``."""
        n, p = self.coordinates, self.similarity
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(tail <= self.miss_chance for tail in accumulate(binomial_pmf))

    @cached_property
    def _permutations(self) -> np.ndarray:
        return mix64(np.arange(self.coordinates))[:, None] | np.uint64(1)

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator(10**6)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. A short text yields one shingle."""
        tokens = TokenizedTexts(texts, lower=True)
        sets = []
        shingles = tokens.window_hashes(self.shingle_words)
        for start, count in zip(
            tokens.firsts[:-1].tolist(), tokens.counts.tolist(), strict=True
        ):
            if count >= self.shingle_words:
                doc_shingles = np.sort(
                    shingles[start : start + count - self.shingle_words + 1]
                )
                sets.append(doc_shingles[flag_changes(doc_shingles)])
            else:
                text_hash = xxhash.xxh3_64_intdigest(
                    tokens.hashes[start : start + count]
                )
                sets.append(np.array([text_hash] if count else [], np.uint64))
        return sets

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature. Each key combines a coordinate with its minimum hash."""
        min_hashes = np.full(self.coordinates, np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = (
                self._permutations * shingles[start : start + _SHINGLE_BATCH_SIZE]
            )
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return (min_hashes + self._permutations[:, 0]).view(np.int64)

    def reached(self, overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        """Check the Jaccard threshold exactly, given intersection sizes and summed set sizes."""
        return (
            overlaps * self._ratio.denominator
            >= (size_sums - overlaps) * self._ratio.numerator
        )


class PostingLists:
    """An inverted index from signature (coordinate, value) keys to documents."""

    def __init__(self, signatures: np.ndarray):
        self._documents = len(signatures)
        _, list_ids, self._lengths = np.unique(
            signatures, return_inverse=True, return_counts=True
        )
        self._lists = list_ids.reshape(signatures.shape)
        self._starts = sizes_to_offsets(self._lengths)
        doc_indices = np.arange(self._documents)[:, None]
        self._entries = np.sort(self._lists * self._documents + doc_indices, axis=None)
        self._members = self._entries % self._documents

    def matches(
        self, doc_idx: int, eligible: np.ndarray, min_collisions: int
    ) -> np.ndarray:
        """Return the eligible documents sharing at least ``min_collisions`` lists with ``doc_idx``.

        Any match must appear in the prefix: all but the ``min_collisions - 1`` longest lists. Only
        the prefix is scanned, and the long lists are probed just for the candidates found there.
        Results are sorted by prefix collisions, so the likeliest matches come first.
        """
        list_ids = self._lists[doc_idx]
        list_ids = list_ids[np.argsort(self._lengths[list_ids])]
        prefix = list_ids[: len(list_ids) - min_collisions + 1]
        suffix = list_ids[len(list_ids) - min_collisions + 1 :]
        prefix_docs = self._members[
            expand_ranges(self._starts[prefix], self._lengths[prefix])
        ]
        collisions = np.bincount(prefix_docs, minlength=self._documents) * eligible
        candidates = np.flatnonzero(collisions)

        below_threshold = candidates[collisions[candidates] < min_collisions]
        probe_keys = suffix[:, None] * self._documents + below_threshold
        found_keys = self._entries.take(
            np.searchsorted(self._entries, probe_keys), mode="clip"
        )
        candidates = candidates[np.argsort(-collisions[candidates], kind="stable")]
        collisions[below_threshold] += (found_keys == probe_keys).sum(axis=0)
        return candidates[collisions[candidates] >= min_collisions]


class ShingleOverlapIndex:
    """Computes exact intersection sizes, indexing only shingles that occur in multiple sets."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(shingles) for shingles in sets])
        _, shingle_ids, doc_freqs = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[shingle_ids] > 1
        self._numbers = shingle_ids[is_shared]
        self._starts = sizes_to_offsets(is_shared)[sizes_to_offsets(self.sizes)]
        self._marks = np.zeros(len(doc_freqs), bool)
        self.shared = np.diff(self._starts)

    def common(self, doc_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Count the shingles that ``doc_idx`` has in common with each candidate.

        Every candidate must share at least one shingle with some other document in the index.
        """
        shingle_ids = self._numbers[self._starts[doc_idx] : self._starts[doc_idx + 1]]
        self._marks[shingle_ids] = True
        hits = self._marks[
            self._numbers[
                expand_ranges(self._starts[candidates], self.shared[candidates])
            ]
        ]
        self._marks[shingle_ids] = False
        return np.add.reduceat(
            hits, sizes_to_offsets(self.shared[candidates])[:-1], dtype=np.int64
        )


def merge_clusters(
    config: MinHashConfig,
    texts: pa.Array,
    labels: np.ndarray,
    is_target: np.ndarray | None = None,
) -> np.ndarray:
    """Merge the clusters of near-duplicate texts, keeping the label that is first in ``labels``.

    Texts that already share a label are not compared, so a group of duplicates needs one verified
    match per member instead of one per pair. If the ``is_target`` mask is given, only pairs of a
    target and a non-target text are compared.
    """
    shingle_sets = config.shingle_sets(texts)
    postings = PostingLists(
        np.stack([config.signature(shingles) for shingles in shingle_sets])
    )
    overlap_index = ShingleOverlapIndex(shingle_sets)
    _, first_indices, inverse = np.unique(
        labels, return_index=True, return_inverse=True
    )
    clusters = first_indices[inverse]
    doc_indices = np.arange(len(labels))

    for doc_idx in (
        doc_indices if is_target is None else doc_indices[~is_target]
    ).tolist():
        size_sums = overlap_index.sizes + overlap_index.sizes[doc_idx]
        max_overlaps = np.minimum(overlap_index.shared, overlap_index.shared[doc_idx])
        eligible = (doc_indices < doc_idx if is_target is None else is_target) & (
            clusters != clusters[doc_idx]
        )
        eligible &= (max_overlaps > 0) & config.reached(max_overlaps, size_sums)
        if not eligible.any():
            continue
        pending = postings.matches(doc_idx, eligible, config.least_collisions)
        batch_size = 1
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            verified = batch[
                config.reached(overlap_index.common(doc_idx, batch), size_sums[batch])
            ]
            if len(verified):
                merged = clusters[np.append(verified, doc_idx)]
                clusters[np.isin(clusters, merged)] = merged.min()
                pending = pending[clusters[pending] != clusters[doc_idx]]
            batch_size *= 8
    return labels[clusters]
