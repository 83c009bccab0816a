"""Words, terms and substring hashes of many texts at once, for use inside tasks."""

import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from genoframe.functions.arrow import flatten_bytes, list_offsets, parent_row_indices
from genoframe.llm.frames import whole_text

# Kernels see about this much text at a time, which bounds their memory and suits the CPU's cache.
PIECE_BYTES = 1 << 19

# A text of more bytes than this is too long to be a kernel's piece, and is taken in parts.
LONG_BYTES = 1 << 21

# An odd 64-bit number, so that it has an inverse modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15

_WHITE_SPACE = re.compile(rb"\s")


def pieces(texts: pa.Array, n_bytes: int = PIECE_BYTES) -> Iterator[slice]:
    """Consecutive runs of whole texts, each of about `n_bytes` unless one text is longer."""
    _, offsets = flatten_bytes(texts)
    goals = np.linspace(
        0, offsets[-1], max(1, round(offsets[-1] / n_bytes)), endpoint=False
    )
    cuts = np.unique(np.r_[np.searchsorted(offsets, goals), len(texts)])
    return starmap(slice, pairwise(cuts.tolist()))


def slice_isolating_long_texts(
    texts: pa.Array, n_bytes: int = PIECE_BYTES
) -> Iterator[tuple[slice, bool]]:
    """The `pieces`, with each text of over `LONG_BYTES` as one of its own, and whether it is."""
    is_long = pc.binary_length(texts).to_numpy() > LONG_BYTES
    for piece in pieces(texts, n_bytes):
        rows = piece.start + np.flatnonzero(is_long[piece])
        cuts = sorted({piece.start, *rows.tolist(), *(rows + 1).tolist(), piece.stop})
        yield from (
            (slice(first, end), bool(is_long[first])) for first, end in pairwise(cuts)
        )


def iter_text_chunks(
    text: pa.Array, after: re.Pattern = _WHITE_SPACE
) -> Iterator[pa.Array]:
    """A lone text as `cut_long` cuts it, each part in an array of its own."""
    parts, _ = chunk_long_texts(text, PIECE_BYTES, after)
    return (parts[place : place + 1] for place in range(len(parts)))


def chunk_long_texts(
    texts: pa.Array, n_bytes: int, after: re.Pattern = _WHITE_SPACE
) -> tuple[pa.Array, np.ndarray]:
    """The texts in parts of about `n_bytes` at most, and the offsets that delimit each text's.

    Parts share the texts' memory. They end `after` a match, by default so that no word is cut.
    """
    data, offsets = flatten_bytes(texts)
    cuts = []
    for row in np.flatnonzero(np.diff(offsets) > n_bytes):
        done, end = offsets[row : row + 2].tolist()
        while space := after.search(data.data, done + n_bytes, end - 1):
            cuts.append(done := space.end())
    buffers = map(
        pa.py_buffer, (np.sort(np.r_[offsets, np.array(cuts, np.int64)]), data)
    )
    parts = pa.LargeStringArray.from_buffers(len(texts) + len(cuts), *buffers)
    return parts, np.arange(len(offsets)) + np.searchsorted(cuts, offsets)


def extract_in_slices(
    items_of: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """The items and offsets that `items_of` finds word by word, shown one piece at a time."""
    parts, firsts = chunk_long_texts(texts, PIECE_BYTES)
    items, offsets = zip(
        *(items_of(parts[piece]) for piece in pieces(parts, PIECE_BYTES))
    )
    counts = np.concatenate([np.diff(own) for own in offsets])
    return np.concatenate(items), np.r_[0, np.cumsum(counts)][firsts]


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column | str = "text",
    n_bytes: int = PIECE_BYTES,
    of_long: Callable[[pa.Array], pa.Array] | None = None,
) -> Column:
    """The column that `kernel` computes, a piece at a time, from whole texts without nulls.

    A kernel that cannot take a very long text names another, `of_long`, which gets each alone.
    """
    kernels = {False: kernel, True: of_long or kernel}

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            kernels[is_long](texts[piece])
            for piece, is_long in slice_isolating_long_texts(texts, n_bytes)
        ]
        release_memory()
        return pa.concat_arrays(results)

    # Marked so that the optimizer does not evaluate it a second time for a filter.
    return F.arrow_udf(apply, result_type).asNondeterministic()(whole_text(text))


def release_memory() -> None:
    """Give back what Arrow has freed, which a reused worker would otherwise keep for good."""
    pa.default_memory_pool().release_unused()


def rebatch_by_group(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The batches of a partition that is sorted by an integer `key`, recut between groups."""
    held = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group or (held and held[-1][key][-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch[:last_group]])
            held = []
        held.append(batch[last_group:])
    if held:
        yield pa.Table.from_batches(held)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all the ranges with these starts and lengths, one range after another."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the values between each two consecutive offsets; 0 where there are none."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled])
    return sums


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All runs of anything but ASCII white space, and the offsets that assign them to the texts."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), np.r_[0, np.cumsum(is_word)][list_offsets(lists)]


def lookup_indices(distinct: pa.Array, known: pa.Array) -> np.ndarray:
    """The place of each of a few distinct values among many known ones, or -1."""
    # Arrow hashes the value set anew in each call, so that had better be the smaller side.
    numbers = pc.index_in(known, distinct).fill_null(-1).to_numpy()
    places = np.full(len(distinct) + 1, -1)
    places[numbers] = np.arange(len(known))
    return places[:-1]


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts, and the offsets that delimit each text's."""
    wide = str(flatten_bytes(texts)[0].data, "utf-8").encode("utf-32-le")
    return np.frombuffer(wide, "<u4"), code_point_offsets(texts)


def code_point_offsets(texts: pa.Array) -> np.ndarray:
    """The number of code points before each text, and at last that of all."""
    return np.r_[0, np.cumsum(pc.utf8_length(texts).to_numpy())]


def with_suffix(texts: pa.Array, suffix: str) -> pa.Array:
    """Every text with `suffix` appended."""
    return pc.binary_join_element_wise(texts, *pa.array(["", suffix], texts.type))


class SubstringHashes:
    """64-bit polynomial hashes of any stretches of a sequence, which depend on content alone."""

    def __init__(self, symbols: np.ndarray):
        powers = np.cumprod(np.full(len(symbols) + 1, _HASH_BASE, np.uint64))
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(powers[:-1] * (symbols + np.uint32(1)), out=self._sums[1:])
        self._inverses = powers[::-1] * np.uint64(
            pow(_HASH_BASE, -len(powers), 1 << 64)
        )

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """The hash of each stretch from a start up to its end, as a signed number."""
        hashes = (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(_HASH_BASE)
        hashes ^= hashes >> np.uint64(29)
        return hashes.view(np.int64)


@dataclass(frozen=True)
class Terms:
    """The runs of letters, marks and digits in some texts, compared without regard to case.

    `starts` and `ends` count code points through all texts. Text i begins at `origins[i]` and has
    the terms from `offsets[i]` up to `offsets[i + 1]`.
    """

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray
    content: SubstringHashes

    @classmethod
    def of(cls, texts: pa.Array) -> "Terms":
        """Find the terms of texts without nulls."""
        points, origins = code_points(with_suffix(texts, " "))
        folding = np.bincount(points).astype(bool).astype(np.uint32)
        for point in np.flatnonzero(folding).tolist():
            belongs = unicodedata.category(chr(point))[0] in "LMN"
            folding[point] = ord(chr(point).lower()[0]) if belongs else 0
        folded = folding[points]
        edges = np.flatnonzero(np.diff(folded > 0, prepend=False))
        starts, ends = edges[::2], edges[1::2]
        return cls(
            starts,
            ends,
            np.searchsorted(starts, origins),
            origins,
            SubstringHashes(folded),
        )

    def hashes(self, stem: int | None = None) -> np.ndarray:
        """A hash of each term, or of its first `stem` code points."""
        ends = self.ends if stem is None else np.minimum(self.ends, self.starts + stem)
        return self.content.between(self.starts, ends)


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each of the texts' `Terms`, and the offsets that delimit each text's."""

    def of_parts(parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        terms = Terms.of(parts)
        return terms.hashes(), terms.offsets

    return extract_in_slices(of_parts, texts)


def term_spans(
    texts: pa.Array, is_wanted: Callable[[np.ndarray], np.ndarray] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """A row of hash, start and end for each of the texts' `Terms`, and each text's offsets.

    Places count code points through all texts, which begin at their `text_origins`. A test of
    hashes, `is_wanted`, leaves the other terms out as each piece is done.
    """
    n_done = 0

    def of_parts(parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        nonlocal n_done
        terms = Terms.of(parts)
        hashes = terms.hashes()
        kept = (
            np.flatnonzero(is_wanted(hashes)) if is_wanted else np.arange(len(hashes))
        )
        offsets = np.searchsorted(kept, terms.offsets)
        # `Terms` counts a space after every part.
        shift = n_done - parent_row_indices(offsets)
        n_done += terms.origins[-1] - len(parts)
        fields = [hashes[kept], terms.starts[kept] + shift, terms.ends[kept] + shift]
        return np.column_stack(fields), offsets

    return extract_in_slices(of_parts, texts)
