"""A Bloom filter over a benchmark's word n-grams (windows) that rules out most texts in one pass."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from skyledger.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    GOLDEN_RATIO_64,
    TokenizedTexts,
    mix64,
)

MAX_BYTES = 1 << 27
_PROBES = 12


class WindowPrefilter:
    """Matches every text that shares an n-gram with a benchmark item, plus a few false positives.

    Uses one byte of memory per byte of item text, up to `MAX_BYTES`. At that ratio, the false
    positive rate on prose is below one per million n-grams. A more saturated filter gives more
    false positives, but never a false negative.
    """

    def __init__(self, window: int, item_bytes: int):
        self._window = window
        self._sizes: set[int] = set()
        self._bits = np.zeros(min(item_bytes, MAX_BYTES), np.uint8)

    def add(self, items: pa.Array) -> None:
        words = TokenizedTexts(items, ASCII_NON_ALPHANUMERIC)
        window_sizes = np.minimum(words.counts, self._window)
        self._sizes.update(window_sizes.tolist())
        for size, text_indices, hashes in self._runs(words):
            hashes = hashes[window_sizes[text_indices] == size]
            for _ in range(_PROBES):
                hashes = mix64(hashes + GOLDEN_RATIO_64)
                np.bitwise_or.at(self._bits, *self._byte_and_bit(hashes))

    def passes(self, texts: pa.Array) -> pa.BooleanArray:
        is_candidate = np.zeros(len(texts), bool)
        for _, text_indices, hashes in self._runs(
            TokenizedTexts(texts, ASCII_NON_ALPHANUMERIC)
        ):
            for _ in range(_PROBES):
                hashes = mix64(hashes + GOLDEN_RATIO_64)
                byte_indices, bit_masks = self._byte_and_bit(hashes)
                hits = np.flatnonzero(self._bits[byte_indices] & bit_masks)
                text_indices = text_indices[hits]
                hashes = hashes[hits]
            is_candidate[text_indices] = True
        return pa.array(is_candidate)

    def _runs(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each window size in use, with the text index and hash of every n-gram that long."""
        text_indices = words.owners()
        word_hashes = words.hashes()
        hashes = word_hashes
        for size in range(1, max(self._sizes, default=0) + 1):
            if size in self._sizes:
                in_same_text = np.flatnonzero(
                    text_indices[: len(hashes)] == text_indices[size - 1 :]
                )
                yield size, text_indices[in_same_text], hashes[in_same_text]
            hashes = hashes[:-1] * GOLDEN_RATIO_64 + word_hashes[size:]

    def _byte_and_bit(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        byte_indices = (hashes >> 32) * np.uint64(len(self._bits)) >> 32
        return byte_indices.astype(np.intp), np.uint8(1) << (
            hashes.astype(np.uint8) & 7
        )
