"""Language-model scoring with context-tree weighting (Willems, Shtarkov and Tjalkens 1995).

Each byte is modeled as eight binary decisions. A tree node represents the bits decided so far
together with the d preceding bytes, and predicts the next bit using the Krichevsky-Trofimov (KT)
estimate of its training counts. Its weighted probability is the average of its own estimate and the
product of its children's weighted probabilities, which use one more byte of context. The ratio of
the two terms gives the node's mixing weight (`trust`), which blends the estimates of all depths.

Scoring does not update the trained tree. Byte 0xFF, which never occurs in UTF-8, pads the start of
a text and marks its end, so the probabilities of all texts sum to 1.

An n-gram is a byte plus its context, encoded as a big-endian integer. A node uses the same encoding
with the last byte replaced by a 1 followed by the bits decided so far. Subtrees are independent,
and each is weighted in a single task. A context with too many n-grams for one task is split into
its children and becomes part of the trunk (the upper levels of the tree). The trunk is a DataFrame
that is weighted level by level and then joined to the subtrees below it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoframe.functions.arrow import flatten_bytes
from genoframe.llm.lookups import Lookup, sum_lookup_values, count_keys
from genoframe.llm.texts import PIECE_BYTES, concat_ranges, rebatch_by_group
from genoframe.operators.groups import hint_join_by_size
from genoframe.sources.folders import stored

# Maximum n-grams per subtree. A full-depth context is never split and has at most 256.
MAX_SUBTREE_GRAMS = 1 << 16

_BOUNDARY_BYTE = 0xFF
_NODE_SCHEMA = "depth long, node long, zeros double, ones double, log_weighted double, trust double"
_WEIGHT_COLUMNS = ("zeros", "ones", "log_weighted", "trust")


def score_documents(
    documents: DataFrame, train_filter: Column | None = None, depth: int = 5
) -> DataFrame:
    """Return doc_id, code length in `bits`, n_bytes and bits_per_byte for each row.

    The end marker counts as a byte, so an empty text has the code length of the marker alone.
    """
    totals = sum_lookup_values(
        documents, fit_context_tree(documents, train_filter, depth)
    )
    return totals.withColumn("bits_per_byte", F.col("bits") / F.col("n_bytes"))


def fit_context_tree(
    documents: DataFrame, train_filter: Column | None = None, depth: int = 5
) -> Lookup:
    """Train on rows matching `train_filter` (default: all) and score the n-grams of every row.

    Summing the returned lookup gives `bits` and `n_bytes`. Duplicate rows are counted each time.
    With no training rows, every byte has a code length of eight bits.
    """
    if not 1 <= depth <= 5:
        raise ValueError("depth must be between 1 and 5 bytes")
    ngram_fn = partial(_extract_ngrams, depth=depth)
    long_text_fn = partial(_iter_long_text_ngrams, depth=depth)
    is_training = F.lit(True) if train_filter is None else train_filter
    ngrams = stored(
        count_keys(documents, ngram_fn, "long", is_training, long_text_fn),
        "gram-counts",
    )
    ngrams, max_root_depth = _assign_subtrees(ngrams, depth)

    def compute_root_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for root_depth, rows in _iter_subtree_batches(batches):
            for nodes, bits in _iter_bit_decisions(rows["key"].to_numpy()):
                leaves = _Level.of_leaves(depth, nodes, bits, rows["n"].to_numpy())
                yield leaves.up_to(root_depth)[-1].to_rows()

    def compute_code_lengths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for root_depth, table in _iter_subtree_batches(batches):
            trunk_levels = [
                _Level.of_rows(d, table) for d in reversed(range(root_depth))
            ]
            rows = table.filter(pc.is_valid(table["key"]))
            n_bits = np.zeros(len(rows))
            for nodes, bits in _iter_bit_decisions(rows["key"].to_numpy()):
                subtree_levels = _Level.of_leaves(
                    depth, nodes, bits, rows["n"].to_numpy()
                ).up_to(root_depth)
                probability = 0.0
                for level in subtree_levels + trunk_levels:
                    probability = level.mix(nodes, bits, probability)
                n_bits -= np.log2(probability)
            yield from rows.select(["key", "uses"]).append_column(
                "bits", [n_bits]
            ).to_batches()

    roots = stored(
        _partition_by_subtree(ngrams).mapInArrow(compute_root_weights, _NODE_SCHEMA),
        "subtree-tops",
    )
    combined = ngrams.unionByName(
        _compute_ancestor_weights(roots, max_root_depth), allowMissingColumns=True
    )
    code_lengths = _partition_by_subtree(combined).mapInArrow(
        compute_code_lengths, "key long, uses long, bits double"
    )
    return Lookup(
        ngram_fn, stored(code_lengths, "code-lengths"), "n_bytes", long_text_fn
    )


def _assign_subtrees(ngrams: DataFrame, depth: int) -> tuple[DataFrame, int]:
    """Add a `subtree` column holding each n-gram's shortest context within the size limit.

    Also return the maximum depth of a subtree root.
    """
    contexts = [_context_key("key", F.lit(length)) for length in range(1, depth + 1)]
    length = F.col("subtree").bitwiseAND(0xFF)
    exploded = ngrams.select(F.explode(F.array(contexts)).alias("subtree")).filter(
        length < depth
    )
    oversized = (
        exploded.groupBy("subtree").count().filter(F.col("count") > MAX_SUBTREE_GRAMS)
    )
    oversized = stored(oversized, "crowded-contexts")
    n_oversized, max_length = oversized.agg(
        F.count("*"), F.zeroifnull(F.max(length))
    ).first()
    ngrams = ngrams.withColumn("subtree", contexts[0])
    for longer_context in contexts[1 : max_length + 1]:
        subtree = F.when(F.isnull("count"), F.col("subtree")).otherwise(longer_context)
        ngrams = ngrams.join(
            hint_join_by_size(oversized, n_oversized), "subtree", "left"
        )
        ngrams = ngrams.withColumn("subtree", subtree).drop("count")
    return ngrams, max_length + 1


def _compute_ancestor_weights(roots: DataFrame, max_root_depth: int) -> DataFrame:
    """Compute trunk weights from the subtree roots and return each `subtree`'s ancestor nodes."""

    def compute_weights(
        batches: Iterator[pa.RecordBatch], depth: int
    ) -> Iterator[pa.RecordBatch]:
        for sums in filter(len, batches):
            yield _Level.gathered(
                depth, *(column.to_numpy() for column in sums.columns)
            ).to_rows()

    levels = []
    for depth in reversed(range(max_root_depth)):
        children = reduce(
            DataFrame.union, levels[-1:], roots.filter(F.col("depth") == depth + 1)
        )
        sums = children.groupBy(F.col("node").bitwiseAND(_depth_mask(depth))).sum(
            *_WEIGHT_COLUMNS[:3]
        )
        weighted = sums.toDF("node", *_WEIGHT_COLUMNS[:3]).mapInArrow(
            partial(compute_weights, depth=depth), _NODE_SCHEMA
        )
        levels.append(stored(weighted, "trunk"))
    trunk = reduce(DataFrame.union, levels)
    return (
        roots.withColumn("subtree", _context_key("node", F.col("depth")))
        .selectExpr("subtree", "node", "explode(sequence(0, depth - 1)) AS depth")
        .withColumn("node", _truncate_context("node", F.col("depth")))
        .join(hint_join_by_size(trunk, 2 * trunk.count()), ["depth", "node"])
    )


def _truncate_context(node: str, depth: Column) -> Column:
    """Truncate the context of a node or n-gram to `depth` bytes."""
    n_bits = (8 * depth + 8).cast("int")
    return F.col(node).bitwiseAND(
        F.call_function("shiftleft", F.expr("1L"), n_bits) - 1
    )


def _context_key(node: str, length: Column) -> Column:
    """Encode the last `length` context bytes of a node or n-gram, with `length` as the low byte."""
    return _truncate_context(node, length).bitwiseAND(~0xFF).bitwiseOR(length)


def _partition_by_subtree(df: DataFrame) -> DataFrame:
    return df.repartition("subtree").sortWithinPartitions("subtree")


def _iter_subtree_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Table]]:
    """Yield (root depth, rows) for batches of complete subtrees with the same root depth."""
    for rows in rebatch_by_group(batches, "subtree"):
        root_depths = rows["subtree"].to_numpy() & 0xFF
        yield from (
            (d, rows.filter(root_depths == d)) for d in np.unique(root_depths).tolist()
        )


@dataclass(frozen=True)
class _Level:
    """The sorted `nodes` at one tree depth, with their counts and natural log probabilities."""

    depth: int
    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    trust: np.ndarray

    @classmethod
    def of_leaves(
        cls, depth: int, nodes: np.ndarray, bits: np.ndarray, n: np.ndarray
    ) -> "_Level":
        return cls.gathered(depth, nodes, n * (1 - bits), n * bits)

    @classmethod
    def gathered(cls, depth: int, nodes: np.ndarray, *summands: np.ndarray) -> "_Level":
        """Sum zero counts, one counts and (except for leaves) child log probabilities by node."""
        nodes, inverse = np.unique(nodes & _depth_mask(depth), return_inverse=True)
        zeros, ones, *log_children = (
            np.bincount(inverse, summand) for summand in summands
        )
        log_kt = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
        log_kt -= _log_gamma(zeros + ones + 1) + math.log(math.pi)
        if not log_children:
            return cls(depth, nodes, zeros, ones, log_kt, np.ones(len(nodes)))
        log_total = np.logaddexp(log_kt, log_children[0])
        mixing_weight = np.exp(log_kt - log_total)
        return cls(depth, nodes, zeros, ones, log_total - math.log(2), mixing_weight)

    @classmethod
    def of_rows(cls, depth: int, rows: pa.Table) -> "_Level":
        """Build the level at `depth` from `to_rows` output, deduplicating by node."""
        level_rows = rows.filter(pc.equal(rows["depth"], depth))
        nodes, first_indices = np.unique(
            level_rows["node"].to_numpy(), return_index=True
        )
        return cls(
            depth,
            nodes,
            *(level_rows[name].to_numpy()[first_indices] for name in _WEIGHT_COLUMNS)
        )

    def to_rows(self) -> pa.RecordBatch:
        """Return one row per node, matching `_NODE_SCHEMA`."""
        keys = {"depth": np.full(len(self.nodes), self.depth), "node": self.nodes}
        return pa.record_batch(
            keys | {name: getattr(self, name) for name in _WEIGHT_COLUMNS}
        )

    def up_to(self, depth: int) -> list["_Level"]:
        """Return this level and its ancestor levels, up to and including `depth`."""
        if self.depth == depth:
            return [self]
        parent = self.gathered(
            self.depth - 1, self.nodes, self.zeros, self.ones, self.log_weighted
        )
        return [self, *parent.up_to(depth)]

    def mix(
        self, nodes: np.ndarray, bits: np.ndarray, child_prob: np.ndarray | float
    ) -> np.ndarray:
        """Return each bit's probability, mixing this level's estimate with the deeper levels'."""
        indices = np.searchsorted(self.nodes, nodes & _depth_mask(self.depth))
        zeros = self.zeros[indices]
        ones = self.ones[indices]
        mixing_weight = self.trust[indices]
        estimate = (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
        return mixing_weight * estimate + (1 - mixing_weight) * child_prob


def _extract_ngrams(texts: pa.Array, depth: int) -> tuple[pa.Array, np.ndarray]:
    """Return the n-gram for every byte and end marker, along with per-text offsets."""
    data, offsets = flatten_bytes(texts)
    row_indices = np.arange(len(offsets))
    # Pad each text boundary with eight bytes, so any 8-byte window can be read as one integer.
    padded = np.insert(data, np.repeat(offsets, 8), _BOUNDARY_BYTE)
    windows = np.ndarray(len(padded) - 7, ">i8", padded, strides=(1,))
    is_ngram = np.ones(len(windows), bool)
    is_ngram[0] = False
    is_ngram[
        concat_ranges(offsets[1:] + 8 * row_indices[1:] - 6, np.full(len(texts), 7))
    ] = False
    return pa.array((windows & _depth_mask(depth))[is_ngram]), offsets + row_indices


def _iter_long_text_ngrams(text: pa.Array, depth: int) -> Iterator[pa.Array]:
    """Run `_extract_ngrams` on a single text in chunks that overlap to preserve context."""
    data, _ = flatten_bytes(text)
    for start in range(0, len(data) + 1, PIECE_BYTES):
        overlap = min(start, depth)
        chunk = pa.array([data[start - overlap : start + PIECE_BYTES].tobytes()])
        yield _extract_ngrams(chunk, depth)[0][overlap : overlap + PIECE_BYTES]


def _iter_bit_decisions(ngrams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of the eight bit positions, yield every n-gram's leaf node and bit value."""
    for shift in range(8):
        yield ngrams & ~0xFF | (ngrams & 0xFF | 0x100) >> (
            shift + 1
        ), ngrams >> shift & 1


def _depth_mask(depth: int) -> int:
    return (1 << 8 * (depth + 1)) - 1


def _log_gamma(values: np.ndarray) -> np.ndarray:
    encoded = pa.array(values, pa.float64()).dictionary_encode()
    results = np.array([math.lgamma(value) for value in encoded.dictionary.to_pylist()])
    return results[encoded.indices.to_numpy()]
