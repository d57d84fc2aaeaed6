"""Compute shingle sets, min-max hash signatures and exact Jaccard similarity.

Min-max hashing (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013) keeps both the minimum and
the maximum of a set under each permutation. For two sets, each value collides with probability
equal to their Jaccard similarity, and the two collisions are negatively correlated. A signature
therefore needs half as many permutations as MinHash, and its estimate has slightly lower variance.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from skyledger.llm.batches import offsets, run_starts, struct_array
from skyledger.llm.words import GOLDEN_RATIO_64, TokenizedTexts, mix64

SKETCH_SCHEMA = "n_shingles bigint, digest binary, buckets array<bigint>"
_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class MinMaxHasher:
    """Locality-sensitive hashing (LSH) for near-duplicate detection over `words`-word shingles.

    Texts are near-duplicates if their shingle sets have at least `percent`% Jaccard similarity.
    The defaults miss a pair at exactly 75% with probability (1 - 0.75^4)^40, or 2.5 in 10 million.
    A lower `percent` needs more `bands` or a smaller `band_size`.
    """

    words: int = 5
    percent: int = 75
    bands: int = 40
    band_size: int = 4
    seed: int = 0

    def __post_init__(self):
        if self.bands % 2:
            raise ValueError("Bands come in pairs, one of minima and one of maxima.")

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text shorter than the shingle size yields one shingle, or none if it has no words.
        """
        tokens = TokenizedTexts(texts)
        padding = self.words - 1
        starts = offsets(tokens.counts + padding)
        padded = np.zeros(starts[-1] + padding, np.uint64)
        padded[np.arange(len(tokens.starts)) + padding * tokens.owners()] = (
            tokens.hashes()
        )
        shingles = np.zeros(starts[-1], np.uint64)
        for offset in range(self.words):
            shingles = (
                shingles * GOLDEN_RATIO_64 + padded[offset : offset + len(shingles)]
            )
        shingles = mix64(shingles)
        counts = np.maximum(tokens.counts - padding, tokens.counts > 0)
        sorted_shingles = (
            np.sort(shingles[start : start + count])
            for start, count in zip(starts, counts)
        )
        return [hashes[run_starts(hashes)] for hashes in sorted_shingles]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per non-empty set: its minima under all permutations, then its maxima."""
        num_permutations = self.bands * self.band_size // 2
        counter = np.arange(2 * num_permutations, dtype=np.uint64) + np.uint64(
            (self.seed << 32) + 1
        )
        multipliers, shifts = (
            mix64(counter * GOLDEN_RATIO_64).astype(np.uint32).reshape(2, -1)
        )
        hashes = np.concatenate(sets).astype(np.uint32)
        starts = offsets([len(shingles) for shingles in sets if len(shingles)])[:-1]
        extrema = np.empty((2, num_permutations, len(starts)), np.uint32)
        for i, (multiplier, shift) in enumerate(zip(multipliers | 1, shifts)):
            permuted = hashes * multiplier
            permuted += shift
            np.minimum.reduceat(permuted, starts, out=extrema[0, i])
            np.maximum.reduceat(permuted, starts, out=extrema[1, i])
        return extrema.reshape(2 * num_permutations, len(starts)).T

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each shingle set's size, digest and, if non-empty, one LSH bucket per band."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        signature_bands = self.signatures(sets).reshape(-1, self.bands, self.band_size)
        buckets = np.arange(self.bands, dtype=np.uint64)
        for offset in range(self.band_size):
            buckets = mix64(buckets * GOLDEN_RATIO_64 + signature_bands[:, :, offset])
        bucket_offsets = offsets((sizes > 0) * self.bands).astype(np.int32)
        return struct_array(
            n_shingles=sizes,
            digest=pa.array(
                [hashlib.sha256(shingles).digest()[:16] for shingles in sets]
            ),
            buckets=pa.ListArray.from_arrays(
                bucket_offsets, buckets.ravel().view(np.int64)
            ),
        )

    def are_alike(self, sets: list[np.ndarray], num_probes: int) -> np.ndarray:
        """Compare the first `num_probes` sets with every set using exact Jaccard similarity.

        Returns a boolean matrix marking the pairs that meet the `percent` threshold.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        hashes = np.concatenate(sets)
        order = np.argsort(hashes, kind="stable")
        set_ids = np.repeat(np.arange(len(sets)), sizes)[order]
        starts = run_starts(hashes[order])
        doc_freqs = np.diff(starts, append=len(hashes))

        # Only shingles that a probe shares with another set get a column in the incidence matrix.
        is_shared = (doc_freqs > 1) & (set_ids[starts] < num_probes)
        set_ids = set_ids[np.repeat(is_shared, doc_freqs)]
        doc_freqs = doc_freqs[is_shared]
        columns = np.repeat(np.arange(len(doc_freqs)) % _COLUMN_BATCH_SIZE, doc_freqs)
        intersection_sizes = np.zeros((num_probes, len(sets)))
        for start, stop in pairwise(
            [*offsets(doc_freqs)[:-1:_COLUMN_BATCH_SIZE], len(set_ids)]
        ):
            incidence = np.zeros((len(sets), columns[stop - 1] + 1), np.float32)
            incidence[set_ids[start:stop], columns[start:stop]] = 1
            intersection_sizes += incidence[:num_probes] @ incidence.T
        return 100 * intersection_sizes >= self.percent * (
            sizes[:num_probes, None] + sizes - intersection_sizes
        )
