"""Vectorised word tokenization and hashing, without creating a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from skyledger.llm.batches import map_texts, offsets, places, encode_utf8

# Word separator bytes, matched after lowercasing A-Z.
WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


class TokenizedTexts:
    """A batch of texts split into words, with A-Z lowercased. Null texts have no words.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` begins at `data[text_starts[t]]` and contains
    the words from `bounds[t]` to `bounds[t + 1]` (exclusive).
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        encoded = encode_utf8(texts)
        joined = b" ".join([b"", *encoded, b" " * 8]).lower()
        word_mask = joined.translate(
            bytes(code not in separators for code in range(256))
        )
        self.data = np.frombuffer(joined, np.uint8)
        self._in_word = np.frombuffer(word_mask, bool)
        boundaries = np.flatnonzero(self._in_word[1:] != self._in_word[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.text_starts = offsets([len(text) + 1 for text in encoded]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spellings(self) -> pa.BinaryArray:
        word_offsets = offsets(self.ends - self.starts).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(word_offsets),
            pa.py_buffer(self.data[self._in_word]),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.starts), buffers)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in 8-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining_bytes = ends - starts
            chunks = (
                uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(chunks + remaining_bytes.astype(np.uint64) * GOLDEN_RATIO_64)

        hashes = hash_chunks(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        n_extra_chunks = (self.ends[long_words] - self.starts[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_chunks)
        np.add.at(
            hashes,
            word_indices,
            hash_chunks(
                self.starts[word_indices] + 8 * (places(n_extra_chunks) + 1),
                self.ends[word_indices],
            ),
        )
        return hashes


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return map_texts(
        lambda texts: pa.array(TokenizedTexts(texts).counts), "bigint", text
    )
