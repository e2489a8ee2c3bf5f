"""Process text in Python workers as size-bounded Arrow slices with NumPy views."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterlens.functions.columns import ColumnOrName
from rosterlens.llm.documents import to_valid_utf8
from rosterlens.session import register_pickle_by_value

SLICE_BYTES = 1 << 20


def apply_text_udf(
    batch_fn: Callable[..., pa.Array],
    return_type: str,
    text: ColumnOrName,
    *extra_cols: ColumnOrName
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF to slices of about 1 MB, without splitting any text."""
    register_pickle_by_value()

    def apply(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                batch_fn(
                    texts[row_slice], *(array[row_slice] for array in extra_arrays)
                )
                for row_slice in iter_slices(texts)
            ]
        )

    return F.arrow_udf(apply, return_type)(to_valid_utf8(text), *extra_cols)


def iter_slices(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices that each span fewer than ``size`` bytes, excluding their last value."""
    _, offsets = buffers(values)
    split_points = np.flatnonzero(np.diff(offsets[:-1] // size)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(values)])
    )


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous data buffer and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from data and offsets. Inverse of ``buffers``."""
    arrow_buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, arrow_buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment along the last axis. Empty segments sum to zero."""
    sums = np.zeros((*values.shape[:-1], len(offsets) - 1), dtype)
    non_empty_indices = np.flatnonzero(np.diff(offsets))
    sums[..., non_empty_indices] = np.add.reduceat(
        values, offsets[non_empty_indices], axis=-1, dtype=dtype
    )
    return sums
