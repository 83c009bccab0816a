"""Near-duplicate clustering of SimHash fingerprints with pivot-based distance filtering.

By the triangle inequality, if two fingerprints are within Hamming distance r, their distances to
any third fingerprint differ by at most r. Each fingerprint's distance to a set of reference
fingerprints (pivots) is precomputed. A candidate pair is pruned if its distances to any pivot
differ by more than r, and the remaining pairs are verified by exact Hamming distance.

Comparing all pairs in a corpus would be quadratic, so fingerprints are partitioned into tiles that
fit in a task: two matching fingerprints agree on all but at most r bands of bits, so they share
the tile keyed by the equal bands. Large clusters of near-duplicates agree on most bits and skew
the buckets, so these are re-banded on the bits that vary within them. No matching pair is missed.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genoframe.functions.arrow import flatten_bytes
from genoframe.llm.frames import unused_column_name
from genoframe.llm.texts import (
    map_texts,
    iter_text_chunks,
    concat_ranges,
    segment_sums,
    split_words,
    rebatch_by_group,
    with_suffix,
)
from genoframe.operators.components import find_connected_components
from genoframe.operators.groups import (
    join_group_aggregate,
    hint_join_by_size,
    deduplicate,
)
from genoframe.sources.folders import stored

HASH_SEED = 42

# Target fingerprints per bucket. Oversized buckets are split into chunks of about CHUNK_SIZE.
TYPICAL_BUCKET = 128
CHUNK_SIZE = 512

# Buckets with more chunks than this are re-banded, if that at least halves their candidate pairs.
MAX_CHUNKS = 16


def fingerprint(text: Column | str = "text", shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of the ASCII-lowercased text, as a signed long.

    A bit is set if it is set in the XXH64 hash of more than half of the space-joined shingles,
    counting duplicates. A text with fewer than `shingle_words` words forms a single shingle, and
    a text with no words hashes to 0.
    """

    def simhash(texts: pa.Array) -> pa.Array:
        return _pack_majority_bits(
            _bit_vote_margins(*split_words(pc.ascii_lower(texts)), shingle_words)
        )

    def simhash_chunked(text: pa.Array) -> pa.Array:
        margins = []
        words = pa.array([], pa.large_string())
        for chunk in iter_text_chunks(text):
            words = pa.concat_arrays([words, split_words(pc.ascii_lower(chunk))[0]])
            if len(words) >= shingle_words:
                margins.append(
                    _bit_vote_margins(words, np.array([0, len(words)]), shingle_words)
                )
                words = words[len(words) - shingle_words + 1 :]
        margins = margins or [
            _bit_vote_margins(words, np.array([0, len(words)]), shingle_words)
        ]
        return _pack_majority_bits(sum(margins))

    return map_texts(simhash, "long", text, of_long=simhash_chunked)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    n_pivots: int = 32,
) -> DataFrame:
    """Cluster near-duplicates, returning doc_id, fingerprint, root and component_id per row.

    Two rows are connected if their fingerprints differ in at most `max_distance` bits; texts with
    no words get no special treatment. Within each connected component, `root` is the minimum
    fingerprint and `component_id` is the minimum doc_id (null only if every doc_id is null).
    """
    fingerprints = documents.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    fingerprints = stored(fingerprints, "fingerprints")
    distinct = stored(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")),
        "classes",
    )
    edges = stored(
        spanning_links(distinct.select("fingerprint"), max_distance, n_pivots), "links"
    )
    roots = find_connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_roots = distinct.join(roots, "fingerprint", "left")
    with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    component_ids = with_roots.groupBy("root").agg(F.min("first").alias("component_id"))
    labeled = join_group_aggregate(with_roots, component_ids, ["root"]).drop("first")
    return join_group_aggregate(fingerprints, labeled, ["fingerprint"])


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per `near_duplicate_groups` group, choosing the lowest doc_id.

    This also holds for duplicate rows and null doc_ids, which can only be identified by their text.
    """
    members = near_duplicate_groups(documents, shingle_words, max_distance)
    members = stored(members, "members")
    has_min_id = F.col("doc_id").eqNullSafe(F.col("component_id"))
    id_flags = members.groupBy("doc_id").agg(
        F.bool_or(has_min_id).alias("stays"),
        ((F.count("*") > 1) | F.isnull("doc_id")).alias("is_unclear"),
    )
    id_flags = stored(id_flags.filter("is_unclear OR NOT stays"), "contested-ids")
    join_key = unused_column_name(documents)
    null_safe_id = F.struct("doc_id")
    excluded_ids = hint_join_by_size(
        id_flags.select(null_safe_id.alias(join_key)), id_flags.count()
    )
    unambiguous = documents.join(
        excluded_ids, null_safe_id == F.col(join_key), "left_anti"
    )

    ambiguous_ids = id_flags.filter("stays").select(null_safe_id.alias(join_key))
    if ambiguous_ids.isEmpty():
        return unambiguous
    canonical = members.filter(has_min_id).groupBy("root")
    canonical = canonical.agg(
        F.min(F.array("doc_id", "fingerprint")).alias(join_key)
    ).select(join_key)
    resolved = (
        documents.join(ambiguous_ids, null_safe_id == F.col(join_key), "left_semi")
        .withColumn(join_key, F.array("doc_id", fingerprint("text", shingle_words)))
        .join(canonical, join_key, "left_semi")
        .select(
            join_key,
            F.struct(*(f"`{name}`" for name in documents.columns)).alias("row"),
        )
    )
    return unambiguous.union(deduplicate(resolved, join_key).select("row.*"))


def spanning_links(
    fingerprints: DataFrame, max_distance: int, n_pivots: int = 32
) -> DataFrame:
    """Return (low, high) edges between distinct fingerprints.

    The edges form the same connected components as the full set of pairs within `max_distance`.
    """
    if not 0 <= max_distance <= 15:
        raise ValueError("max_distance must be between 0 and 15")
    pivots = np.random.default_rng(HASH_SEED).integers(0, 1 << 64, n_pivots, np.uint64)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_group(batches, "tile"):
            values, nodes = np.unique(
                table["fingerprint"].to_numpy(), return_inverse=True
            )
            roots = np.arange(len(values))
            bits = values[nodes].view(np.uint64)
            for left, right in _close_pairs(
                table["tile"].to_numpy(), bits, pivots, max_distance
            ):
                roots = _union_components(roots, nodes[left], nodes[right])
            has_parent = roots != np.arange(len(values))
            yield pa.record_batch(
                {"low": values[roots[has_parent]], "high": values[has_parent]}
            )

    tiles = (
        _assign_tiles(fingerprints, max_distance)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiles.mapInArrow(find_edges, "low long, high long").distinct()


def _assign_tiles(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Explode each fingerprint into one row per tile it belongs to."""
    masks = _band_masks(fingerprints.count(), max_distance)
    keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    buckets = fingerprints.select(
        "fingerprint", F.explode(F.array(*keys)).alias("bucket")
    )
    return _split_buckets_into_tiles(buckets, max_distance)


def _split_buckets_into_tiles(buckets: DataFrame, max_distance: int) -> DataFrame:
    """Split buckets into bounded-size tiles so that every matching pair shares a tile."""
    oversized = buckets.groupBy("bucket").agg(
        F.ceil(F.count("*") / CHUNK_SIZE).alias("n_chunks")
    )
    oversized = stored(oversized.filter("n_chunks > 2"), "crowded-buckets")
    is_skewed = F.col("n_chunks") > MAX_CHUNKS
    n_oversized, n_skewed = oversized.agg(F.count("*"), F.count_if(is_skewed)).first()
    with_sizes = buckets.join(
        hint_join_by_size(oversized, n_oversized), "bucket", "left"
    )
    if not n_skewed:
        return _build_chunk_pair_tiles(with_sizes)

    rebanded = stored(
        _reband_buckets(with_sizes.filter(is_skewed), n_skewed, max_distance),
        "finer-buckets",
    )
    sizes = rebanded.groupBy("bucket", "finer").count()
    n_members = F.sum("count") / (max_distance + 1)
    pair_ratios = sizes.groupBy("bucket").agg(
        (F.sum(F.pow("count", 2)) / n_members**2).alias("pairs")
    )
    splittable = hint_join_by_size(
        stored(pair_ratios.filter("pairs <= 0.5"), "eased-buckets"), n_skewed
    )
    sub_buckets = rebanded.join(splittable, "bucket", "left_semi").selectExpr(
        "fingerprint", "finer AS bucket"
    )
    remaining = with_sizes.join(splittable, "bucket", "left_anti")
    return _build_chunk_pair_tiles(remaining).union(
        _split_buckets_into_tiles(sub_buckets, max_distance)
    )


def _reband_buckets(members: DataFrame, n_buckets: int, max_distance: int) -> DataFrame:
    """Assign each member to one sub-bucket (`finer`) per band.

    Bits are distributed round-robin across the bands, highest variance first.
    """
    n_bands = max_distance + 1
    bit_rank = F.row_number().over(Window.partitionBy("bucket").orderBy("bias", "bit"))
    masks = (
        members.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .groupBy("bucket", "bit")
        .agg(F.abs(F.sum(2 * F.getbit("fingerprint", "bit") - 1)).alias("bias"))
        .withColumn("band", bit_rank % n_bands)
        .groupBy("bucket", "band")
        .agg(F.expr("bit_or(shiftleft(1L, bit)) AS mask"))
    )
    banded = members.join(hint_join_by_size(masks, n_buckets * n_bands), "bucket")
    sub_bucket = F.xxhash64(
        "bucket", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    return banded.select("fingerprint", "bucket", sub_bucket.alias("finer"))


def _build_chunk_pair_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per pair of chunks in a bucket, or a single tile if n_chunks is null."""
    chunked = (
        members.fillna({"n_chunks": 2})
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), "n_chunks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_chunks") - 1)))
        .filter("own != other")
    )
    tile = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    return chunked.select(tile.alias("tile"), "fingerprint")


def _band_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that any two matching fingerprints are equal under at least one.

    Larger inputs get more and wider masks, to keep bucket sizes near `TYPICAL_BUCKET`.
    """
    needed_bits = math.log2(max(n_fingerprints / TYPICAL_BUCKET, 1))
    n_equal = next(
        (n for n in (1, 2, 3) if 64 * n / (n + max_distance) >= needed_bits), 4
    )
    n_bands = n_equal + max_distance
    bits = np.int64(1) << np.arange(64)
    bands = [int(bits[band::n_bands].sum()) for band in range(n_bands)]
    return [sum(equal_bands) for equal_bands in combinations(bands, n_equal)]


def _close_pairs(
    tiles: np.ndarray, bits: np.ndarray, pivots: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs within `max_distance` in each tile, in batches no larger than the input.

    Rows are sorted by distance to the first pivot, so the pairs it would prune are never generated.
    """
    distances = np.bitwise_count(pivots[:, None] ^ bits).astype(np.int8)
    order = np.lexsort((distances[0], tiles))
    sort_keys = (
        np.unique(tiles, return_inverse=True)[1][order] * 128 + distances[0][order]
    )
    ends = np.searchsorted(sort_keys, sort_keys + max_distance, "right")
    rows = np.arange(len(order))
    for step in range(1, (ends - rows).max()):
        rows = rows[rows + step < ends[rows]]
        left, right = order[rows], order[rows + step]
        differences = np.abs(
            distances.take(left, axis=1) - distances.take(right, axis=1)
        )
        is_candidate = differences.max(axis=0) <= max_distance
        left = left[is_candidate]
        right = right[is_candidate]
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        yield left[is_match], right[is_match]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the given node pairs and return each node's root, the lowest node in its component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _bit_vote_margins(
    words: pa.Array, offsets: np.ndarray, shingle_words: int
) -> np.ndarray:
    """Count shingle hashes with the bit set minus those without, per bit and word sequence."""
    word_bytes, word_starts = flatten_bytes(with_suffix(words, " "))
    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    starts = concat_ranges(offsets[:-1], n_shingles)
    ends = np.minimum(starts + shingle_words, np.repeat(offsets[1:], n_shingles))
    data = word_bytes.tobytes()
    digest = xxhash.xxh64_intdigest
    spans = zip(word_starts[starts].tolist(), (word_starts[ends] - 1).tolist())
    hashes = np.array(
        [digest(data[start:end], HASH_SEED) for start, end in spans], np.uint64
    )
    shingle_offsets = np.r_[0, np.cumsum(n_shingles)]
    votes = [
        segment_sums(hashes.view(np.int64) >> bit & 1, shingle_offsets)
        for bit in range(64)
    ]
    return 2 * np.array(votes) - n_shingles


def _pack_majority_bits(margins: np.ndarray) -> pa.Array:
    return pa.array(np.bitwise_or.reduce((margins > 0) << np.arange(64)[:, None]))
