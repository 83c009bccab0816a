"""Document fingerprinting and positional matching with closed syncmers (Edgar 2021).

A k-mer is a closed syncmer if its minimum-hash substring of length s is at its start or end.
Selection depends only on the k-mer itself, so a passage yields the same anchors in every text
that contains it. About 2 in k - s + 1 k-mers are selected, including at least one of any k - s
consecutive k-mers, so texts with a common substring of 2k - s - 1 code points share an anchor.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoframe.functions.arrow import list_offsets, to_lists
from genoframe.llm.frames import whole_text
from genoframe.llm.texts import (
    SubstringHashes,
    code_points,
    slice_isolating_long_texts,
    map_texts,
    release_memory,
)

ANCHORS_SCHEMA = "array<struct<position: int, hash: long>>"
MATCH_SCHEMA = "likeness double, n_shared long, shift long, n_aligned long"
COMPARISONS_SCHEMA = f"array<struct<digest string, n_anchors long, {MATCH_SCHEMA}>>"

_MATCH_FIELDS = ["likeness", "n_shared", "shift", "n_aligned"]

# The kernels make about a dozen passes over the code points, which is fastest on small arrays.
_PIECE_BYTES = 1 << 16


def fingerprint_documents(documents: DataFrame, k: int = 32, s: int = 8) -> DataFrame:
    """Return the doc_id and `anchors` of each row."""
    return documents.select("doc_id", anchors("text", k, s).alias("anchors"))


def anchors(text: Column | str = "text", k: int = 32, s: int = 8) -> Column:
    """Return the code point position and hash of each closed syncmer in a text, in order.

    A text too short to contain a syncmer, including an empty or null one, gets a single anchor
    covering the whole text.
    """
    kernel, chunked_kernel = _make_anchor_kernels(k, s)
    return map_texts(kernel, ANCHORS_SCHEMA, text, _PIECE_BYTES, chunked_kernel)


def compare_texts(
    text: Column | str, *others: Column | str, k: int = 32, s: int = 8
) -> Column:
    """Fingerprint a row's texts and compare the first with each, without returning the anchors.

    Returns an array with one entry per text, including the first. Each entry holds the `digest` of
    the text's anchors (32 hex digits), n_anchors and the fields of `match_anchors`. Null is treated
    as an empty string. A text that occurs more than once in a batch, even in different rows or
    columns, is fingerprinted only once.
    """
    kernels = _make_anchor_kernels(k, s)

    def compare(*columns: pa.Array) -> pa.Array:
        encoded = pa.concat_arrays(columns).dictionary_encode()
        distinct, text_anchors = encoded.dictionary, []
        for text_slice, is_long in slice_isolating_long_texts(distinct, _PIECE_BYTES):
            text_anchors += _unpack_anchors(kernels[is_long](distinct[text_slice]))
        summaries = [
            (_digest(*unpacked), len(unpacked[0])) for unpacked in text_anchors
        ]

        def build_entry(first: int, other: int) -> tuple:
            n_anchors = summaries[other][1]
            if first == other:
                return *summaries[other], 1.0, n_anchors, 0, n_anchors
            return *summaries[other], *_match_anchor_pair(
                text_anchors[first], text_anchors[other]
            )

        rows = encoded.indices.to_numpy().reshape(len(columns), -1).T.tolist()
        fields = zip(*(build_entry(row[0], other) for row in rows for other in row))
        names = ["digest", "n_anchors", *_MATCH_FIELDS]
        entries = pa.StructArray.from_arrays(
            [pa.array(field) for field in fields], names
        )
        release_memory()
        return to_lists(entries, np.arange(len(rows) + 1) * len(columns))

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter.
    compare_udf = F.arrow_udf(compare, COMPARISONS_SCHEMA).asNondeterministic()
    return compare_udf(*map(whole_text, (text, *others)))


def match_anchors(left: Column | str, right: Column | str) -> Column:
    """Compare two arrays of `anchors`, pairing the n-th occurrences of each hash.

    Returns a struct with these fields, all 0 if no anchors match or either array is null:

    - likeness: the Jaccard similarity of the anchors, from 0 to 1.
    - n_shared: the number of matched pairs.
    - shift: the most common offset from a left anchor to its match (the lowest on ties).
    - n_aligned: the number of pairs at that offset.
    """

    def compare(left_anchors: pa.Array, right_anchors: pa.Array) -> pa.Array:
        columns = zip(
            *map(
                _match_anchor_pair,
                _unpack_anchors(left_anchors),
                _unpack_anchors(right_anchors),
            )
        )
        return pa.StructArray.from_arrays(
            [pa.array(column) for column in columns], _MATCH_FIELDS
        )

    return F.arrow_udf(compare, MATCH_SCHEMA)(left, right)


def _make_anchor_kernels(k: int, s: int) -> tuple[Callable[[pa.Array], pa.Array], ...]:
    """Return the anchor selection kernels for a slice of texts and for one very long text."""
    if not 0 < s < k:
        raise ValueError("s must be positive and less than k")
    return partial(_select_anchors, k=k, s=s), partial(
        _select_anchors_chunked, k=k, s=s
    )


def _select_anchors(texts: pa.Array, k: int, s: int) -> pa.Array:
    points, offsets = code_points(texts)
    content = SubstringHashes(points)
    starts = _syncmer_starts(content, len(points), k, s)
    rows = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + k <= offsets[rows + 1]
    starts, rows = starts[in_bounds], rows[in_bounds]

    unanchored = np.flatnonzero(np.bincount(rows, minlength=len(texts)) == 0)
    insert_at = np.searchsorted(rows, unanchored)
    ends = np.insert(starts + k, insert_at, offsets[unanchored + 1])
    starts = np.insert(starts, insert_at, offsets[unanchored])
    rows = np.insert(rows, insert_at, unanchored)
    flat_anchors = _as_anchors(starts - offsets[rows], content.between(starts, ends))
    return to_lists(flat_anchors, np.searchsorted(rows, np.arange(len(texts) + 1)))


def _select_anchors_chunked(text: pa.Array, k: int, s: int) -> pa.Array:
    full_text, chunk_anchors = text[0].as_py(), []
    for offset in range(0, len(full_text), _PIECE_BYTES):
        points, _ = code_points(
            pa.array([full_text[offset : offset + _PIECE_BYTES + k - 1]])
        )
        content = SubstringHashes(points)
        starts = _syncmer_starts(content, len(points), k, s)
        chunk_anchors.append(
            _as_anchors(offset + starts, content.between(starts, starts + k))
        )
    n_anchors = sum(map(len, chunk_anchors))
    return (
        to_lists(pa.concat_arrays(chunk_anchors), [0, n_anchors])
        if n_anchors
        else _select_anchors(text, k, s)
    )


def _digest(positions: np.ndarray, keys: np.ndarray) -> str:
    hasher = xxhash.xxh3_128(positions.data)
    hasher.update(keys.data)
    return hasher.hexdigest()


def _as_anchors(positions: np.ndarray, hashes: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [positions.astype(np.int32), hashes], ["position", "hash"]
    )


def _syncmer_starts(
    content: SubstringHashes, length: int, k: int, s: int
) -> np.ndarray:
    if length < k:
        return np.zeros(0, np.int64)
    smer_hashes = content.between(slice(0, length - s + 1), slice(s, None)).astype(
        np.int32
    )
    window_min, width = smer_hashes, 1
    while step := min(width, k - s + 1 - width):
        window_min = np.minimum(window_min[:-step], window_min[step:])
        width = width + step
    return np.flatnonzero(
        (window_min == smer_hashes[: len(window_min)])
        | (window_min == smer_hashes[k - s :])
    )


def _unpack_anchors(anchor_lists: pa.Array):
    """Yield each row's anchor positions and keys, with a distinct key per occurrence of a hash."""
    offsets = list_offsets(anchor_lists).tolist()
    positions, hashes = (field.to_numpy() for field in anchor_lists.flatten().flatten())
    for start, end in zip(offsets, offsets[1:]):
        order = start + np.argsort(hashes[start:end], kind="stable")
        sorted_hashes = hashes[order]
        occurrence = np.arange(end - start) - np.searchsorted(
            sorted_hashes, sorted_hashes
        )
        yield positions[order], (sorted_hashes >> 1) + occurrence


def _match_anchor_pair(left: tuple, right: tuple) -> tuple[float, int, int, int]:
    (left_positions, left_keys), (right_positions, right_keys) = left, right
    _, left_idx, right_idx = np.intersect1d(
        left_keys, right_keys, True, return_indices=True
    )
    if not len(left_idx):
        return 0.0, 0, 0, 0
    shifts, counts = np.unique(
        right_positions[right_idx] - left_positions[left_idx], return_counts=True
    )
    jaccard = len(left_idx) / (len(left_keys) + len(right_keys) - len(left_idx))
    return jaccard, len(left_idx), int(shifts[counts.argmax()]), int(counts.max())
