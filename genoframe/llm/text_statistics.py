"""Language-agnostic statistics for distinguishing natural prose from low-quality text."""

import re
import string
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from genoframe.functions.arrow import flatten_bytes, list_offsets, parent_row_indices
from genoframe.llm.texts import iter_text_chunks, segment_sums, split_words

# Bytes outside these classes are lowercase letters or part of non-ASCII characters.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t\r\v\f",
    "line_breaks": "\n",
    "full_stops": ".",
    "inner_marks": ",;:'\"()-",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
}
STATISTIC_NAMES = (
    *_BYTE_CLASSES,
    "log_words",
    "brevity",
    "log_word_length",
    "short_words",
    "repeated_words",
    "repeated_lines",
)

_LINE_BREAK = re.compile(rb"\n")


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of `STATISTIC_NAMES` values per text. Fractions are 0 for an empty text."""
    words = split_words(texts)
    duplicate_fractions = _duplicate_fraction(*words), _duplicate_fraction(
        *_split_lines(texts)
    )
    return np.column_stack(
        [
            *_statistics_from_totals(_count_text_totals(texts, *words)),
            *duplicate_fractions,
        ]
    )


def long_text_statistics(text: pa.Array) -> np.ndarray:
    """Compute `text_statistics` for a single long text, one chunk at a time."""
    totals = sum(
        _count_text_totals(chunk, *split_words(chunk))
        for chunk in iter_text_chunks(text)
    )
    words = (split_words(chunk)[0] for chunk in iter_text_chunks(text))
    lines = (_split_lines(chunk)[0] for chunk in iter_text_chunks(text, _LINE_BREAK))
    return np.column_stack(
        [
            *_statistics_from_totals(totals),
            *map(_chunked_duplicate_fraction, (words, lines)),
        ]
    )


def _split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    return lines.flatten(), list_offsets(lines)


def _count_text_totals(
    texts: pa.Array, words: pa.Array, offsets: np.ndarray
) -> np.ndarray:
    """Count each text's words, code points in words, short words and bytes per class."""
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    sums = (
        segment_sums(values, offsets)
        for values in (lengths, (lengths <= 3).astype(np.int64))
    )
    return np.column_stack([np.diff(offsets), *sums, _class_counts(texts)])


def _statistics_from_totals(totals: np.ndarray) -> list[np.ndarray]:
    (n_words, n_code_points, n_short_words), class_counts = (
        totals[:, :3].T,
        totals[:, 3:],
    )
    return [
        class_counts[:, 1:] / np.maximum(class_counts.sum(axis=1, keepdims=True), 1),
        np.log1p(n_words),
        1 / np.sqrt(1 + n_words),
        np.log1p(n_code_points / np.maximum(n_words, 1)),
        n_short_words / np.maximum(n_words, 1),
    ]


def _class_counts(texts: pa.Array) -> np.ndarray:
    """Count each text's bytes per class, with unclassified bytes in the first column."""
    class_lookup = np.zeros(256, np.uint8)
    n_classes = len(_BYTE_CLASSES) + 1
    for class_id, chars in enumerate(_BYTE_CLASSES.values(), 1):
        class_lookup[list(chars.encode())] = class_id
    data, offsets = flatten_bytes(texts)
    bins = np.repeat(
        np.arange(len(texts)) * n_classes, np.diff(offsets)
    ) + class_lookup.take(data)
    return np.bincount(bins, minlength=len(texts) * n_classes).reshape(-1, n_classes)


def _duplicate_fraction(items: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's word or line bytes that duplicate an earlier item."""
    encoded = items.dictionary_encode()
    sizes = pc.binary_length(encoded.dictionary).to_numpy().astype(np.int64)
    packed_keys = np.sort(
        parent_row_indices(offsets) << 32 | encoded.indices.to_numpy()
    )
    sizes = sizes[packed_keys & 0xFFFFFFFF]
    duplicate_bytes = segment_sums(
        sizes * (np.diff(packed_keys, prepend=-1) == 0), offsets
    )
    return duplicate_bytes / np.maximum(segment_sums(sizes, offsets), 1)


def _chunked_duplicate_fraction(runs: Iterable[pa.Array]) -> float:
    """Compute `_duplicate_fraction` for a single text from chunks of its words or lines."""
    n_bytes, seen = 0, []
    for chunk in runs:
        n_bytes += pc.sum(pc.binary_length(chunk), min_count=0).as_py()
        seen.append(chunk.unique())
    n_unique_bytes = pc.sum(
        pc.binary_length(pa.chunked_array(seen).unique()), min_count=0
    ).as_py()
    return (n_bytes - n_unique_bytes) / max(n_bytes, 1)
