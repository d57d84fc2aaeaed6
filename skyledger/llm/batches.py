"""Run NumPy code over text columns in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 19


def iter_slices(*columns: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about `size` bytes of text. Oversized rows are never split."""
    texts = (column for column in columns if not pa.types.is_primitive(column.type))
    row_bytes = sum(
        pc.binary_length(column).fill_null(0).to_numpy() + 16 for column in texts
    )
    slice_ids = (np.cumsum(row_bytes) - row_bytes) // size
    for start, stop in pairwise([*run_starts(slice_ids).tolist(), len(slice_ids)]):
        yield slice(start, stop)


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    *inputs: Column | str,
    size: int = SLICE_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF over slices of text columns and optional numeric columns."""

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = (
            [column[rows] for column in columns]
            for rows in iter_slices(*columns, size=size)
        )
        return pa.concat_arrays([func(*chunk) for chunk in chunks])

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(*inputs)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Encode each string as UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of contiguous segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def places(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, given the sizes of contiguous segments."""
    bounds = offsets(sizes)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum `values` between consecutive `bounds`, which must span the entire array."""
    sums = np.zeros(len(bounds) - 1, np.result_type(values, np.int64))
    non_empty = bounds[1:] > bounds[:-1]
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=sums.dtype)
    return sums
