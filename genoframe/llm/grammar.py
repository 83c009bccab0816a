"""Re-Pair grammar compression (Larsson and Moffat 2000) for one shard of token ids.

Frequent pairs of adjacent symbols are repeatedly replaced with new symbols. Each pass replaces all
frequent pairs at once. Overlaps are resolved in favor of the more frequent pair, as they would be
with sequential replacement. Compression stops when no pair is frequent enough to justify a rule.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# Storing a rule takes three integers, so a pair must occur at least this often to save space.
MIN_OCCURRENCES = 4

# Larger shards, which only arise from very long documents, are compressed and expanded in blocks.
BLOCK_IDS = 1 << 22

# Odd 64-bit hash multiplier, used to break ties between equally frequent pairs pseudo-randomly.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar whose compressed `sequence` expands to a shard of token ids.

    Symbols below `n_terminals` are token ids, and symbol n_terminals + r is the pair `rules[r]`.
    `lengths[r]` is the number of ids that rule r expands to.
    """

    n_terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> "Grammar":
        """Compress `ids` into a grammar, building separate rules for each block."""
        n_terminals = int(ids.max(initial=0)) + 1
        blocks, n_rules = [], 0
        for block in np.split(ids, range(BLOCK_IDS, len(ids), BLOCK_IDS)):
            grammar = cls._of_block(block, n_terminals)
            for symbols in (grammar.rules, grammar.sequence):
                symbols += (symbols >= n_terminals) * np.int32(n_rules)
            blocks.append((grammar.rules, grammar.lengths, grammar.sequence))
            n_rules += len(grammar.rules)
        return cls(n_terminals, *map(np.concatenate, zip(*blocks)))

    @classmethod
    def _of_block(cls, ids: np.ndarray, n_terminals: int) -> "Grammar":
        sequence = ids.astype(np.int32)
        rules = [np.zeros((0, 2), np.int32)]
        lengths = np.ones(n_terminals, np.int32)
        source_idx = np.arange(len(ids), dtype=np.int32)
        output = np.full(len(ids), -1, np.int32)
        is_active = source_idx < len(ids) - 1
        while is_active.any():
            overlapping = _find_overlapping_pairs(sequence, is_active)
            is_active[overlapping] = False
            pairs, ranks = _rank_frequent_pairs(
                sequence, np.flatnonzero(is_active), len(lengths)
            )
            pairs, positions, rule_ids = _select_rule_pairs(pairs, ranks)
            sequence[positions] = len(lengths) + rule_ids
            rules.append(pairs)
            lengths = np.r_[lengths, lengths[pairs[:, 0]] + lengths[pairs[:, 1]]]

            # Merging symbols never makes an infrequent pair frequent, so a symbol between two
            # infrequent pairs is final and can be excluded from later passes.
            is_active = ranks > 0
            is_active[overlapping] = is_active[overlapping - 1]
            is_active[positions] = is_active[positions + 1]
            is_pending = is_active | np.r_[False, is_active[:-1]]
            is_final = ~is_pending
            is_pending[positions + 1] = is_final[positions + 1] = False
            finalized = np.flatnonzero(is_final)
            pending = np.flatnonzero(is_pending)
            output[source_idx[finalized]] = sequence[finalized]
            sequence = sequence[pending]
            source_idx = source_idx[pending]
            is_active = is_active[pending]
        output[source_idx] = sequence
        return cls(
            n_terminals,
            np.concatenate(rules),
            lengths[n_terminals:],
            output[output >= 0],
        )

    def expand(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Decompress the ids in [start, end), expanding only symbols that overlap the range."""
        lengths = np.r_[np.ones(self.n_terminals, np.int32), self.lengths]
        offsets = np.r_[0, np.cumsum(lengths[self.sequence])]
        start, end = np.clip(
            [start, offsets[-1] if end is None else end], 0, offsets[-1]
        )
        if end <= start:
            return np.zeros(0, np.int32)
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, end)
        ids = np.zeros(offsets[last] - offsets[first], np.int32)
        block_starts = np.searchsorted(
            offsets, range(offsets[first], offsets[last], BLOCK_IDS)
        )
        for low, high in pairwise([*block_starts, last]):
            positions = offsets[low:high] - offsets[first]
            ids[positions] = self.sequence[low:high]
            while len(positions := positions[ids[positions] >= self.n_terminals]):
                left, right = self.rules.take(
                    ids[positions] - self.n_terminals, axis=0
                ).T
                right_positions = positions + lengths[left]
                ids[positions], ids[right_positions] = left, right
                positions = np.r_[positions, right_positions]
        return ids[start - offsets[first] : end - offsets[first]]


def _find_overlapping_pairs(sequence: np.ndarray, is_active: np.ndarray) -> np.ndarray:
    """Locate every second pair in a run of equal symbols, as each overlaps the previous pair."""
    repeats = np.flatnonzero((sequence[:-1] == sequence[1:]) & is_active[:-1])
    run_starts = np.maximum.accumulate(
        np.where(np.diff(repeats, prepend=-2) > 1, repeats, 0)
    )
    return repeats[(repeats - run_starts) % 2 == 1]


def _rank_frequent_pairs(
    sequence: np.ndarray, starts: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the frequent pairs at `starts` by ascending count, and each position's rank, or 0."""
    keys = sequence[starts].astype(np.int64) * n_symbols + sequence[starts + 1]
    positions, sorted_keys = _sort_by_key(starts, keys)
    run_starts = np.flatnonzero(np.r_[True, sorted_keys[1:] != sorted_keys[:-1]])
    counts = np.diff(run_starts, append=len(keys))
    frequent = np.flatnonzero(counts >= MIN_OCCURRENCES)
    # Break ties by hash: in id order, a run of ascending ids would shrink by only two pairs a pass.
    hashes = sorted_keys[run_starts[frequent]].view(np.uint64) * _HASH_MULTIPLIER
    hashes = (hashes ^ hashes >> 32) * _HASH_MULTIPLIER >> 32
    frequent = frequent[
        np.argsort(counts[frequent] << 32 | hashes.view(np.int64), kind="stable")
    ]

    pair_ranks = np.zeros(len(run_starts), np.int32)
    ranks = np.zeros(len(sequence), np.int32)
    pair_ranks[frequent] = np.arange(1, len(frequent) + 1)
    ranks[positions] = np.repeat(pair_ranks, counts)
    return (
        np.column_stack(np.divmod(sorted_keys[run_starts[frequent]], n_symbols)).astype(
            np.int32
        ),
        ranks,
    )


def _select_rule_pairs(pairs: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the pairs that become rules, the positions to replace, and the rule index for each."""
    positions = _resolve_overlaps(ranks)
    pair_ids = ranks[positions] - 1
    is_frequent = np.bincount(pair_ids, minlength=len(pairs)) >= MIN_OCCURRENCES
    selected = np.flatnonzero(is_frequent[pair_ids])
    return (
        pairs[is_frequent],
        positions[selected],
        (np.cumsum(is_frequent) - 1)[pair_ids[selected]],
    )


def _sort_by_key(
    positions: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort ascending `positions` and their keys by key, bit-packing them for speed if they fit."""
    position_bits = int(positions[-1]).bit_length()
    if int(keys.max()).bit_length() + position_bits > 63:
        order = np.argsort(keys)
        return positions[order], keys[order]
    packed = keys << position_bits | positions
    packed.sort()
    return packed & ((1 << position_bits) - 1), packed >> position_bits


def _resolve_overlaps(ranks: np.ndarray) -> np.ndarray:
    """Return the positions of non-overlapping frequent pairs, chosen greedily by descending rank.

    These are the local maxima of `ranks` and every second position descending from them.
    """
    blocked_left = _is_odd_in_run(np.r_[False, ranks[1:] < ranks[:-1]])
    blocked_right = _is_odd_in_run(np.r_[False, (ranks[:-1] < ranks[1:])[::-1]])[::-1]
    return np.flatnonzero((ranks > 0) & ~(blocked_left | blocked_right))


def _is_odd_in_run(mask: np.ndarray) -> np.ndarray:
    """Flag positions preceded, inclusively, by an odd-length run of True, using a doubling scan."""
    is_odd, stride = mask.copy(), 1
    while mask.any():
        is_odd[stride:] ^= mask[stride:] & is_odd[:-stride]
        mask = np.r_[np.zeros_like(mask[:stride]), mask[stride:] & mask[:-stride]]
        stride *= 2
    return is_odd
