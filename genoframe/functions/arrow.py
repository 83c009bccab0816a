"""Conversions between Arrow batches and the flat NumPy arrays used by executor-side kernels."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Kernels allocate about twenty 8-byte values per list element, or roughly 20 MB per slice.
MAX_SLICE_ELEMENTS = 2**17


def list_offsets(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the n + 1 offsets that delimit the n rows of a flattened list column."""
    return np.r_[0, pc.list_value_length(lists).fill_null(0).to_numpy().cumsum()]


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and its `list_offsets`."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), list_offsets(lists)


def parent_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent row index of each element in a flattened list column."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of equal values in an ascending array of non-negative integers."""
    return np.r_[np.flatnonzero(np.diff(values, prepend=-1)), len(values)]


def to_lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list column from values and offsets; the inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def replace_elements(lists: pa.Array, replacements: pa.Array) -> pa.ListArray:
    """Replace the flattened elements of a list column, dropping those replaced with null."""
    valid_counts = np.r_[
        0, replacements.is_valid().to_numpy(zero_copy_only=False).cumsum()
    ]
    return to_lists(
        replacements.drop_null().to_numpy(), valid_counts[list_offsets(lists)]
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per matrix row."""
    n_rows, n_cols = matrix.shape
    return to_lists(matrix.ravel(), np.arange(n_rows + 1) * n_cols)


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the raw bytes of a binary column and the n + 1 offsets that delimit its n rows."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, count=len(texts) + 1, offset=8 * texts.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_strings(codes: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string column from ASCII codes and offsets; the inverse of `flatten_bytes`."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(
        codes.astype(np.uint8)
    )
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def key_changes(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """For each row after the first, flag whether its non-null `keys` differ from the last row's."""
    changes = [pc.not_equal(batch[key][1:], batch[key][:-1]) for key in keys]
    return np.any([change.to_numpy(zero_copy_only=False) for change in changes], axis=0)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices, bounding the number of list elements in `column`.

    Each slice holds at most `MAX_SLICE_ELEMENTS` elements plus one more row. Spark puts thousands
    of rows in a batch regardless of how much memory a kernel needs to process their lists.
    """
    for batch in batches:
        boundaries = run_offsets(list_offsets(batch[column])[:-1] // MAX_SLICE_ELEMENTS)
        for start, end in pairwise(boundaries.tolist()):
            yield batch[start:end]


def stream_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Yield (key, slices) per group of a sorted partition, without materializing whole groups."""

    def iter_keyed_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in filter(len, batches):
            boundaries = np.r_[
                0, np.flatnonzero(key_changes(batch, keys)) + 1, len(batch)
            ]
            for start, end in pairwise(boundaries.tolist()):
                yield tuple(batch[key][start].as_py() for key in keys), batch[start:end]

    for key, group in groupby(iter_keyed_slices(), key=itemgetter(0)):
        yield key, map(itemgetter(1), group)
