"""Word n-gram counting within tasks, and the compressed format used to shuffle the counts."""

import re
import string
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from genoframe.functions.arrow import flatten_bytes, run_offsets
from genoframe.llm.texts import pieces, concat_ranges, with_suffix

# Segment delimiters and word delimiters, respectively.
BREAKS, BLANKS = b".,;:!?\n\v\f\r", b" \t"

HASH_BITS = 31

_SPACE, _BREAK = b" \n"
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + BREAKS + BLANKS,
    string.ascii_lowercase.encode() + b"\n" * len(BREAKS) + b" " * len(BLANKS),
)
_WORD_END = re.compile(b"[%s]" % re.escape(BREAKS + BLANKS))


class Grams(NamedTuple):
    """N-grams of `order` words, stored in `spellings` with a trailing space after each word.

    Each n-gram has two `counts`: total occurrences, and occurrences at the end of a segment.
    """

    order: int
    spellings: pa.Array
    counts: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence["Grams"]) -> "Grams":
        """Concatenate the n-grams of all parts in order."""
        if len(parts) == 1:
            return parts[0]
        _, spellings, counts = zip(*parts)
        return cls(parts[0].order, pa.concat_arrays(spellings), np.concatenate(counts))

    @classmethod
    def unpacked(cls, order: int, batch: pa.RecordBatch) -> "Grams":
        """Deserialize the n-grams from rows produced by `packed`."""
        decompress = zstandard.ZstdDecompressor().decompress
        data, counts = (
            map(decompress, batch[c].to_pylist()) for c in ("spellings", "counts")
        )
        spellings = _split_ngrams(
            np.frombuffer(b"".join(data), np.uint8), max(order, 1)
        )
        count_arrays = [
            np.frombuffer(blob, f"<u{blob[0]}", offset=1) for blob in counts
        ]
        flat_counts = np.concatenate(
            [np.zeros(0, np.int64), *count_arrays], dtype=np.int64
        )
        return cls(order, spellings, flat_counts.reshape(-1, 2))

    def packed(self, buckets: np.ndarray) -> pa.RecordBatch:
        """Serialize to one compressed row per bucket. `buckets` must be in ascending order."""
        data, offsets = flatten_bytes(self.spellings)
        width = np.min_scalar_type(self.counts.max()).itemsize
        header = bytes([width])
        counts = self.counts.astype(f"<u{width}")
        bounds = run_offsets(buckets)
        compress = zstandard.ZstdCompressor(level=1).compress
        columns = {
            "bucket": buckets[bounds[:-1]],
            "spellings": [
                compress(data[a:b]) for a, b in pairwise(offsets[bounds].tolist())
            ],
            "counts": [
                compress(header + counts[a:b].tobytes())
                for a, b in pairwise(bounds.tolist())
            ],
        }
        return pa.record_batch(columns)

    def merged(self) -> tuple["Grams", np.ndarray]:
        """Sort by hash and sum adjacent duplicates, returning the n-grams and their hashes.

        This is much faster than a hash table. It misses the few duplicates separated by a hash
        collision, which is harmless because `frequent` performs the final exact aggregation.
        """
        keys = np.sort(
            _full_hashes(self.spellings) << 32 | np.arange(len(self.spellings))
        )
        hashes, indices = keys >> 32, keys & 0xFFFFFFFF
        dupes = 1 + np.flatnonzero(hashes[1:] == hashes[:-1])
        are_equal = pc.equal(
            *(self.spellings.take(indices[dupes - lag]) for lag in (0, 1))
        )
        dupes = dupes[are_equal.to_numpy(zero_copy_only=False)]
        deduped = self.take(np.delete(indices, dupes))
        _scatter_add(
            deduped.counts,
            dupes - np.arange(1, len(dupes) + 1),
            self.counts[indices[dupes]],
        )
        return deduped, np.delete(hashes, dupes)

    def frequent(self, min_count: int) -> "Grams":
        """Return the distinct n-grams that occur at least `min_count` times, with exact counts."""
        slots = _prefix_suffix_hashes(self.spellings) * len(self.spellings) >> HASH_BITS
        is_frequent_slot = np.bincount(slots, self.counts[:, 0]) >= min_count
        candidates = self.take(np.flatnonzero(is_frequent_slot[slots])).distinct()
        return candidates.take(np.flatnonzero(candidates.counts[:, 0] >= min_count))

    def distinct(self) -> "Grams":
        """Deduplicate the n-grams and sum their counts. This is fast when cardinality is low."""
        encoded = self.spellings.dictionary_encode()
        totals = np.zeros((len(encoded.dictionary), 2), np.int64)
        _scatter_add(totals, encoded.indices.to_numpy(), self.counts)
        return Grams(self.order, encoded.dictionary, totals)

    def take(self, indices: np.ndarray) -> "Grams":
        """Select the n-grams at the given indices."""
        return Grams(
            self.order, self.spellings.take(indices), self.counts.take(indices, axis=0)
        )

    def flow(self) -> "Grams":
        """Return the counts that these n-grams contribute to their (n-1)-grams.

        Each n-gram is an edge from its prefix to its suffix, and the prefix gets its full count.
        The suffix gets only segment-final occurrences, as the rest are the prefix of another edge.
        """
        if self.order == 1:
            n_words = np.array([[self.counts[:, 0].sum(), 0]])
            return Grams(0, pa.array([b" "], pa.large_binary()), n_words)
        data, offsets = flatten_bytes(self.spellings)
        word_ends = 1 + np.flatnonzero(data == _SPACE).reshape(-1, self.order)
        final_idx = np.flatnonzero(self.counts[:, 1])
        lower_order = self.order - 1
        prefixes = Grams(
            lower_order,
            _parts(data, offsets[:-1], word_ends[:, -2]),
            self.counts * [1, 0],
        )
        suffixes = _parts(data, word_ends[final_idx, 0], word_ends[final_idx, -1])
        nodes = Grams.joined(
            [prefixes, Grams(lower_order, suffixes, self.counts[final_idx][:, [1, 1]])]
        )
        return nodes if lower_order > 1 else nodes.distinct()


def extract_longest_ngrams(
    texts: pa.Array, order: int, chunk_bytes: int
) -> Iterator[Grams]:
    """Yield every n-gram of `order` words within a segment, and every shorter segment in full.

    A-Z are lowercased. Input is read in chunks of about `chunk_bytes`, even within one long text.
    A segment that spans chunks carries over its trailing words, which begin its next n-gram.
    """
    data = flatten_bytes(with_suffix(texts, "\n"))[0].data
    offset = 0
    carryover = b""
    while offset < len(data):
        end = _WORD_END.search(data, min(offset + chunk_bytes, len(data) - 1)).end()
        words, bounds = _tokenize(
            (carryover + data[offset:end]).translate(_NORMALIZATION_TABLE)
        )
        sizes = np.diff(bounds)
        stops = np.r_[bounds[1:], len(words)]
        n_remaining = np.repeat(stops, stops - bounds) - np.arange(len(words))
        starts = np.flatnonzero(n_remaining >= order)
        is_final = (n_remaining[starts] == order) & (starts < bounds[-1])
        yield _count_ngrams(words, starts, order, is_final)
        for size in range(1, order):
            yield _count_ngrams(words, bounds[:-1][sizes == size], size, True)
        carryover = b"".join(
            words[max(bounds[-1], len(words) - order + 1) :].to_pylist()
        )
        offset = end


def _tokenize(normalized: bytes) -> tuple[pa.Array, np.ndarray]:
    """Return the words and the word offsets that delimit each complete segment."""
    codes = np.frombuffer(normalized, np.uint8)
    in_word = (codes != _SPACE) & (codes != _BREAK)
    ends = 1 + np.flatnonzero(in_word[:-1] & ~in_word[1:])
    bounds = np.unique(
        np.r_[0, np.searchsorted(ends, np.flatnonzero(codes == _BREAK), "right")]
    )
    delimited = codes.copy()
    delimited[ends], in_word[ends] = _SPACE, True
    return _split_ngrams(delimited[in_word], 1), bounds


def _count_ngrams(
    words: pa.Array, starts: np.ndarray, order: int, is_final: np.ndarray | bool
) -> Grams:
    counts = np.ones((len(starts), 2), np.int64)
    counts[:, 1] = is_final
    return Grams(order, _gather_word_runs(words, starts, order), counts)


def _scatter_add(totals: np.ndarray, rows: np.ndarray, counts: np.ndarray) -> None:
    for column, increments in zip(totals.T, counts.T):
        np.add.at(column, rows, increments)


def _full_hashes(ngrams: pa.Array) -> np.ndarray:
    """Hash the full text of each n-gram to `HASH_BITS` bits, reading eight bytes at a time."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for chunk in pieces(ngrams, 1 << 17):
        data, offsets = flatten_bytes(ngrams[chunk])
        lengths = np.diff(offsets)
        n_blocks = (lengths + 7) >> 3
        block_offsets = concat_ranges(0 * n_blocks, n_blocks) << 3
        ends = np.cumsum(n_blocks)
        blocks = _uint64_windows(data)[
            np.repeat(offsets[:-1], n_blocks) + block_offsets
        ]
        blocks[ends - 1] <<= (8 * (-lengths & 7)).view(np.uint64)
        sums = np.cumsum(
            _mix_bits(blocks) * (block_offsets * block_offsets + 1).view(np.uint64)
        )[ends - 1]
        hashes[chunk] = _mix_bits(np.diff(sums, prepend=np.uint64(0)))
    return (hashes >> np.uint64(64 - HASH_BITS)).view(np.int64)


def _prefix_suffix_hashes(ngrams: pa.Array) -> np.ndarray:
    """Hash only the first and last eight bytes of each n-gram to `HASH_BITS` bits."""
    data, offsets = flatten_bytes(ngrams)
    windows = _uint64_windows(data)
    pad_bits = (64 - 8 * np.diff(offsets)).clip(min=0).view(np.uint64)
    prefix = windows[offsets[:-1]]
    suffix = windows[np.maximum(offsets[1:] - 8, offsets[:-1])]
    hashes = _mix_bits(_mix_bits(prefix << pad_bits) + (suffix << pad_bits))
    return (hashes >> np.uint64(64 - HASH_BITS)).view(np.int64)


def _uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded eight-byte window at each offset as a little-endian uint64."""
    return np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(7, np.uint8)), strides=(1,)
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)


def _gather_word_runs(words: pa.Array, starts: np.ndarray, order: int) -> pa.Array:
    data, offsets = flatten_bytes(
        words.take((starts[:, None] + np.arange(order)).ravel())
    )
    return _to_binary_array(data, offsets[::order])


def _parts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract the byte ranges [start, end), which must be ascending and non-overlapping."""
    offsets = np.append(np.column_stack([starts, ends]), len(data))
    return _to_binary_array(data, offsets).take(np.arange(0, 2 * len(starts), 2))


def _split_ngrams(data: np.ndarray, order: int) -> pa.Array:
    return _to_binary_array(
        data, np.r_[0, 1 + np.flatnonzero(data == _SPACE)[order - 1 :: order]]
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
