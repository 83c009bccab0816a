"""Linkage disequilibrium (LD): find and prune nearby variants with correlated genotypes."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoframe.functions.arrays import list_length
from genoframe.functions.arrow import (
    flatten_lists,
    parent_row_indices,
    run_offsets,
    stream_groups,
)
from genoframe.functions.contigs import position_bin
from genoframe.functions.genotypes import dosage
from genoframe.operators.groups import join_group_aggregate, deduplicate
from genoframe.sources.folders import checkpointed

# Tiles with more records than this are split into chunks, which are compared pairwise.
CHUNK_RECORDS = 512

_MISSING_DOSAGE = -1
_REMOVED, _OPEN, _KEPT = -1, 0, 1
_CHUNK_PAIR_KEYS = ("contig", "tile", "low", "high")
_LINKED_PAIRS_SCHEMA = """contig string, variant_a string, pos_a bigint, variant_b string, pos_b bigint,
    n_samples bigint, r2 double"""


@dataclass(frozen=True)
class LinkageConfig:
    """Distance and correlation thresholds for treating two variants as linked."""

    max_distance: int = 2000
    min_r2: float = 0.5


DEFAULT_LINKAGE_CONFIG = LinkageConfig()


def filter_biallelic(variants: DataFrame) -> DataFrame:
    """Keep records with exactly one alternate, so that all dosages count the same allele."""
    return variants.filter(list_length("alternate_bases") == 1)


def find_linked_pairs(
    variants: DataFrame, rules: LinkageConfig = DEFAULT_LINKAGE_CONFIG
) -> DataFrame:
    """Find linked pairs of distinct records, with variant_a ordered first by position, then id.

    r2 is the squared correlation of dosages over the n_samples with a complete first call in both
    records. It is computed with matrix products within genomic tiles, so only linked pairs are
    materialized as rows.
    """
    tile_width = 4 * max(rules.max_distance, 1)
    home_tile = position_bin("start_pos", tile_width)
    # Each pair is compared in the tile of its later record, so the earlier one is replicated there.
    tiles = F.explode(
        F.sequence(
            home_tile, position_bin(F.col("start_pos") + rules.max_distance, tile_width)
        )
    )
    loci = variants.select("variant_id", "contig", "start_pos").distinct()
    chunk_counts = (
        loci.withColumn("tile", tiles)
        .groupBy("contig", "tile")
        .agg(F.ceil(F.count("*") / CHUNK_RECORDS).alias("n_chunks"))
        .filter(F.col("n_chunks") > 1)
    )
    tiled = _extract_dosages(variants).withColumn("tile", tiles)
    chunked = (
        join_group_aggregate(tiled, chunk_counts, ["contig", "tile"], "left")
        .fillna({"n_chunks": 1})
        .withColumn("is_home", F.col("tile") == home_tile)
        .withColumn("chunk", F.pmod(F.xxhash64("variant_id"), "n_chunks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_chunks") - 1)))
        .withColumns(
            {"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")}
        )
    )

    def correlate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, slices in stream_groups(batches, _CHUNK_PAIR_KEYS):
            yield _correlate(pa.concat_batches(list(slices)), rules)

    return (
        chunked.repartition(*_CHUNK_PAIR_KEYS)
        .sortWithinPartitions(*_CHUNK_PAIR_KEYS, "start_pos", "variant_id")
        .mapInArrow(correlate_partition, _LINKED_PAIRS_SCHEMA)
    )


def prune_linked_variants(
    variants: DataFrame, rules: LinkageConfig = DEFAULT_LINKAGE_CONFIG
) -> DataFrame:
    """Flag each distinct record as `kept`, or set `removed_by` to its earliest linked kept record.

    The result matches a sequential greedy scan of each contig that keeps a record unless it is
    linked to an earlier kept one.
    """
    links = checkpointed(find_linked_pairs(variants, rules).drop("n_samples", "r2"))
    removed_by = (
        links.join(
            _find_pruned_variants(links, rules.max_distance), "variant_a", "left_anti"
        )
        .groupBy(F.col("variant_b").alias("variant_id"))
        .agg(F.min(F.struct("pos_a", "variant_a"))["variant_a"].alias("removed_by"))
    )
    return (
        variants.select("variant_id")
        .distinct()
        .join(removed_by, "variant_id", "left")
        .select("variant_id", F.col("removed_by").isNull().alias("kept"), "removed_by")
    )


def _extract_dosages(variants: DataFrame) -> DataFrame:
    def encode_dosage(genotype: Column) -> Column:
        return F.coalesce(dosage(genotype), F.lit(_MISSING_DOSAGE))

    records = variants.select(
        "variant_id",
        "contig",
        "start_pos",
        F.col("calls.callset_id").alias("callset_ids"),
        F.transform("calls.genotype", encode_dosage).alias("dosages"),
    )
    return deduplicate(records, "variant_id")


def _build_dosage_matrix(records: pa.RecordBatch) -> np.ndarray:
    """Build a records-by-samples dosage matrix from each sample's first call in a record."""
    samples = pc.list_flatten(records["callset_ids"]).dictionary_encode()
    dosages, offsets = flatten_lists(records["dosages"])
    matrix = np.full((len(records), len(samples.dictionary)), float(_MISSING_DOSAGE))
    flat_indices = (
        parent_row_indices(offsets) * matrix.shape[1] + samples.indices.to_numpy()
    )
    flat_indices, first_call_indices = np.unique(flat_indices, return_index=True)
    matrix.flat[flat_indices] = dosages[first_call_indices]
    return matrix


def _correlate(records: pa.RecordBatch, rules: LinkageConfig) -> pa.RecordBatch:
    """Find linked pairs of sorted records, within one chunk or between two chunks."""
    pos, chunk, other_chunk, is_home = (
        np.asarray(records[name]) for name in ("start_pos", "chunk", "other", "is_home")
    )
    is_candidate = (
        is_home
        & (other_chunk[:, None] == chunk)
        & (pos - pos[:, None] <= rules.max_distance)
    )

    dosages = _build_dosage_matrix(records)
    called_mask = (dosages != _MISSING_DOSAGE).astype(float)
    x = dosages.clip(min=0)
    n = called_mask @ called_mask.T
    sums = x @ called_mask.T
    variance = n * ((x * x) @ called_mask.T) - sums * sums
    covariance = n * (x @ x.T) - sums * sums.T
    variance_product = variance * variance.T
    r2 = covariance * covariance / variance_product.clip(min=1)
    a, b = np.nonzero(
        np.triu(is_candidate, 1) & (variance_product > 0) & (r2 >= rules.min_r2 - 1e-9)
    )

    # The moments are exact but their products can round, so recheck borderline pairs with fractions.
    is_linked = r2[a, b] >= rules.min_r2 + 1e-9
    for pair in np.flatnonzero(~is_linked):
        i, j = a[pair], b[pair]
        exact_r2 = Fraction(
            int(covariance[i, j]) ** 2, int(variance[i, j]) * int(variance[j, i])
        )
        is_linked[pair] = exact_r2 >= Fraction(str(rules.min_r2))
    a, b = a[is_linked], b[is_linked]
    return pa.record_batch(
        {
            "contig": records["contig"].take(a),
            "variant_a": records["variant_id"].take(a),
            "pos_a": pos[a],
            "variant_b": records["variant_id"].take(b),
            "pos_b": pos[b],
            "n_samples": n[a, b].astype(np.int64),
            "r2": r2[a, b],
        }
    )


def _find_pruned_variants(links: DataFrame, max_distance: int) -> DataFrame:
    """Return the ids of the records removed by greedy pruning, as variant_a.

    A record with no earlier link is always kept, so the records linked to it are removed up front
    with joins. The remaining links are range-partitioned and scanned in parallel. Only records that
    depend on an earlier partition stay unresolved, and the next pass scans just their links.
    """
    sort_keys = ["contig", "pos_b", "variant_b"]
    root_links = links.join(
        links.selectExpr("variant_b AS variant_a"), "variant_a", "left_anti"
    )
    removed = newly_removed = checkpointed(
        root_links.selectExpr("variant_b AS variant_a").distinct()
    )
    links = links.join(removed.toDF("variant_b"), "variant_b", "left_anti")
    while True:
        links = checkpointed(links.join(newly_removed, "variant_a", "left_anti"))
        if links.isEmpty():
            return removed
        pending = links.selectExpr(
            "variant_b AS variant_a", "true AS a_waits"
        ).distinct()
        statuses = checkpointed(
            join_group_aggregate(links, pending, ["variant_a"], "left")
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(
                partial(_prune_greedily, max_distance=max_distance),
                "variant_id string, fate bigint",
            )
        )
        newly_removed = statuses.filter(F.col("fate") == _REMOVED).selectExpr(
            "variant_id AS variant_a"
        )
        unresolved = statuses.filter(F.col("fate") == _OPEN).selectExpr(
            "variant_id AS variant_b"
        )
        removed = removed.union(newly_removed)
        links = links.join(unresolved, "variant_b", "left_semi")


def _prune_greedily(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Assign a status to each sorted link's variant_b, buffering only those within `max_distance`."""
    for _, slices in stream_groups(batches, ["contig"]):
        buffered_ids = pa.array([], pa.string())
        positions = np.zeros(0, int)
        buffered_statuses = np.zeros(0, int)
        for links in slices:
            all_ids = pa.concat_arrays(
                [buffered_ids, links["variant_b"], links["variant_a"]]
            )
            encoded_ids = all_ids.dictionary_encode()
            b_idx, a_idx = encoded_ids.indices.to_numpy()[len(buffered_ids) :].reshape(
                2, -1
            )
            n_visited = b_idx[-1] + 1

            statuses = np.full(len(encoded_ids.dictionary), _KEPT)
            statuses[
                a_idx[np.asarray(links["a_waits"].is_valid()) & (a_idx >= n_visited)]
            ] = _OPEN
            statuses[: len(buffered_statuses)] = buffered_statuses
            for start, end in pairwise(run_offsets(b_idx).tolist()):
                statuses[b_idx[start]] = min(
                    statuses[b_idx[start]], -statuses[a_idx[start:end]].max()
                )

            positions = np.r_[positions, np.zeros(n_visited - len(buffered_ids), int)]
            positions[b_idx] = links["pos_b"].to_numpy()
            n_evicted = np.searchsorted(positions, positions[-1] - max_distance)
            yield pa.record_batch(
                {
                    "variant_id": encoded_ids.dictionary[:n_evicted],
                    "fate": statuses[:n_evicted],
                }
            )
            buffered_ids = encoded_ids.dictionary[n_evicted:n_visited]
            buffered_statuses = statuses[n_evicted:n_visited]
            positions = positions[n_evicted:]
        yield pa.record_batch({"variant_id": buffered_ids, "fate": buffered_statuses})
