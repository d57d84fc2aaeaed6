"""Text fingerprints based on prefix sums of polynomial hashes (Karp and Rabin, 1987).

With precomputed prefix sums, any span can be hashed or compared in constant time, and a binary
search finds the longest common extension from any two positions. Lengths and positions are
measured in code points. The hashes resist accidental collisions but not adversarial input.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8

from skyledger.llm.batches import map_texts, offsets, struct_array

# The three largest primes below 2^31, and an arbitrary base for each.
MODULI = (2_147_483_647, 2_147_483_629, 2_147_483_587)
BASES = (1_103_515_245, 1_664_525_011, 1_812_433_253)

_COMPARISON_SCHEMA = (
    "fingerprint string, common_prefix bigint, common_suffix bigint, likeness double"
)


class PrefixHashes:
    """Hash prefix sums over concatenated texts, where text `t` begins at offset `starts[t]`.

    A span's hash is the sum of (code point + 1) * base^offset, modulo each of the `MODULI`. All
    methods are vectorized over arrays of spans.
    """

    def __init__(self, texts: Sequence[str]):
        self.lengths = np.array([len(text) for text in texts])
        self.starts = offsets(self.lengths)[:-1]
        coefficients = np.frombuffer(
            "".join(texts).encode("utf-32-le"), "<u4"
        ) + np.uint64(1)
        self._size = len(coefficients)
        self._powers = [_powers(*pair, self._size + 1) for pair in zip(BASES, MODULI)]
        self._sums = np.zeros((len(MODULI), self._size + 1), np.uint64)
        for sums, powers, modulus in zip(self._sums, self._powers, MODULI):
            np.cumsum(_reduce(coefficients * powers[:-1], modulus), out=sums[1:])

    def span_hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a hash matrix with one row per span and one column per modulus."""
        hashes = []
        for sums, powers, modulus in zip(self._sums, self._powers, MODULI):
            inverse_powers = (
                powers[self._size - starts]
                * pow(int(powers[-1]), -1, modulus)
                % modulus
            )
            span_sums = (sums[starts + lengths] - sums[starts]) % modulus
            hashes.append(span_sums * inverse_powers % modulus)
        return np.column_stack(hashes)

    def spans_equal(
        self, left: np.ndarray, right: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        return (
            self.span_hashes(left, lengths) == self.span_hashes(right, lengths)
        ).all(axis=1)

    def common_extension(
        self,
        left: np.ndarray,
        right: np.ndarray,
        limits: np.ndarray,
        backwards: bool = False,
    ) -> np.ndarray:
        """Count matching code points forwards or `backwards` from two positions, up to `limits`."""
        low, high = np.zeros_like(limits), limits
        while (low < high).any():
            mid = (low + high + 1) // 2
            is_equal = self.spans_equal(
                left - mid * backwards, right - mid * backwards, mid
            )
            low = np.where(is_equal, mid, low)
            high = np.where(is_equal, high, mid - 1)
        return low

    def fingerprints(self) -> list[str]:
        """Encode each full text's length and hashes as 32 hexadecimal digits."""
        components = np.column_stack(
            [self.lengths, self.span_hashes(self.starts, self.lengths)]
        )
        return [row.tobytes().hex() for row in components.astype(">u4")]


def compare_texts(text: Column | str, **others: Column | str) -> Column:
    """Return a struct with the text's `fingerprint` and a named comparison for each of `others`.

    Each comparison holds the other text's `fingerprint`, the `common_prefix` length, the
    `common_suffix` length (excluding that prefix), and `likeness`: the fraction of the longer text
    covered by the prefix and suffix. Null is treated as empty, and two empty texts have likeness 1.
    """
    names = list(others)

    def compare_batch(*columns: pa.Array) -> pa.StructArray:
        hashes = _hash_columns(columns)
        fingerprints = pa.array(hashes.fingerprints())
        text_idx, *other_indices = np.arange(len(fingerprints)).reshape(
            len(columns), -1
        )
        starts = hashes.starts
        ends = hashes.starts + hashes.lengths
        fields = {}
        for name, other_idx in zip(names, other_indices):
            min_length, max_length = np.sort(
                [hashes.lengths[text_idx], hashes.lengths[other_idx]], axis=0
            )
            prefix = hashes.common_extension(
                starts[text_idx], starts[other_idx], min_length
            )
            suffix = hashes.common_extension(
                ends[text_idx], ends[other_idx], min_length - prefix, True
            )
            fields[name] = struct_array(
                fingerprint=fingerprints.take(other_idx),
                common_prefix=prefix,
                common_suffix=suffix,
                likeness=np.where(
                    max_length > 0, (prefix + suffix) / np.maximum(max_length, 1), 1.0
                ),
            )
        return struct_array(fingerprint=fingerprints.take(text_idx), **fields)

    schema = ", ".join(
        ["fingerprint string", *(f"`{n}` struct<{_COMPARISON_SCHEMA}>" for n in names)]
    )
    return map_texts(
        compare_batch, schema, *map(make_valid_utf8, (text, *others.values()))
    )


def fingerprint(text: Column | str) -> Column:
    """Return a deterministic 32-digit hexadecimal fingerprint. Null is treated as empty."""
    return compare_texts(text)["fingerprint"]


def common_extension(
    left: Column | str,
    left_start: Column | str,
    right: Column | str,
    right_start: Column | str,
) -> Column:
    """Count consecutive matching code points from a zero-based start position in each text.

    Two spans are equal if the result is at least their length. Returns 0 if a text is null, or if
    a start position is null or out of bounds.
    """

    def compute_extensions(
        left_texts: pa.Array, right_texts: pa.Array, *positions: pa.Array
    ) -> pa.Array:
        hashes = _hash_columns([left_texts, right_texts])
        lengths = hashes.lengths.reshape(2, -1)
        start_offsets = np.array(
            [column.fill_null(-1).to_numpy() for column in positions]
        )
        start_offsets = np.where(
            start_offsets < 0, lengths, np.minimum(start_offsets, lengths)
        )
        starts = hashes.starts.reshape(2, -1) + start_offsets
        return pa.array(
            hashes.common_extension(*starts, (lengths - start_offsets).min(axis=0))
        )

    texts = map(make_valid_utf8, (left, right))
    return map_texts(compute_extensions, "bigint", *texts, left_start, right_start)


def _hash_columns(columns: Sequence[pa.Array]) -> PrefixHashes:
    return PrefixHashes(
        [text or "" for column in columns for text in column.to_pylist()]
    )


def _powers(base: int, modulus: int, count: int) -> np.ndarray:
    powers, filled = np.ones(count, np.uint64), 1
    while filled < count:
        block_size = min(filled, count - filled)
        powers[filled : filled + block_size] = _reduce(
            powers[:block_size] * pow(base, filled, modulus), modulus
        )
        filled += block_size
    return powers


def _reduce(values: np.ndarray, modulus: int) -> np.ndarray:
    """Compute `values % modulus` in place. NumPy division by a constant is much faster than `%`."""
    values -= values // modulus * modulus
    return values
