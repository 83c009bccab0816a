"""Detection of related and duplicate samples in cohorts too large for all-pairs comparison."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoframe.functions.arrow import stream_groups
from genoframe.operators import groups
from genoframe.operators.carriers import explode_carrier_calls
from genoframe.operators.components import find_connected_components
from genoframe.operators.groups import (
    join_group_aggregate,
    hint_shuffle_join,
    hint_join_by_size,
    collect_small_groups,
)
from genoframe.sources.folders import checkpointed

SAMPLE_PAIR_KEYS = ("callset_a", "callset_b")

# Probability of missing a pair exactly at the Jaccard threshold. It falls steeply above that.
LSH_FALSE_NEGATIVE_RATE = 1e-4

# Number of hash values a task holds in memory at once while computing a MinHash signature.
_MINHASH_BATCH_CELLS = 1 << 18


def get_carried_sites(variants: DataFrame, callsets: DataFrame) -> DataFrame:
    """Return the distinct (site_key, callset_id) carrier pairs for the samples in `callsets`."""
    calls = explode_carrier_calls(variants).join(callsets, "callset_id", "left_semi")
    return calls.select("site_key", "callset_id").distinct()


def count_shared_rare_sites(carried: DataFrame, max_carriers: int) -> DataFrame:
    """Count the `shared` sites with at most `max_carriers` carriers per callset_a < callset_b pair.

    Common sites say little about kinship, and excluding them keeps the cost linear in the number
    of calls.
    """
    rare_sites = collect_small_groups(carried, "site_key", "callset_id", max_carriers)
    subsequent_members = F.slice("members", F.col("place") + 2, max_carriers)
    return (
        rare_sites.select(F.sort_array("members").alias("members"))
        .select("members", F.posexplode("members").alias("place", "callset_a"))
        .select("callset_a", F.explode(subsequent_members).alias("callset_b"))
        .groupBy(*SAMPLE_PAIR_KEYS)
        .agg(F.count("*").alias("shared"))
    )


def find_related_groups(related_pairs: DataFrame, callsets: DataFrame) -> DataFrame:
    """Return each sample's connected component in `related_pairs` and its direct relative count.

    The group_id is the group's lowest callset_id. A sample without relatives is a singleton group.
    """
    related_pairs = checkpointed(related_pairs.select(*SAMPLE_PAIR_KEYS))
    components = find_connected_components(related_pairs).toDF("callset_id", "group_id")
    degrees = (
        related_pairs.select(F.explode(F.array(*SAMPLE_PAIR_KEYS)).alias("callset_id"))
        .groupBy("callset_id")
        .agg(F.count("*").alias("n_related"))
    )
    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    grouped = (
        callsets.join(components, "callset_id", "left")
        .join(degrees, "callset_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "callset_id"))
    )
    return (
        join_group_aggregate(grouped, group_sizes, ["group_id"], "left")
        .fillna({"group_size": 1, "n_related": 0})
        .select("callset_id", "group_id", "group_size", "n_related")
    )


def near_duplicates(carried: DataFrame, min_jaccard: float) -> DataFrame:
    """Return the pairs callset_a < callset_b with a site Jaccard index of at least `min_jaccard`.

    Samples with identical sites are deduplicated to one representative for the search, and its
    pairs are then expanded to the whole group. Pairs from `duplicate_candidates` are verified
    site by site, so `shared` and `jaccard` are exact.
    """
    carried = checkpointed(carried)
    members = checkpointed(group_identical_samples(carried))
    representatives = members.filter("callset_id = leader")
    deduplicated = carried.join(
        hint_join_by_size(representatives, representatives.count()),
        "callset_id",
        "left_semi",
    )
    cross_group_pairs = _verify_candidate_pairs(
        deduplicated.select("site_key", "callset_id"), min_jaccard
    )
    within_group_pairs = representatives.filter("n_members > 1").selectExpr(
        "callset_id", "leader", "size", "1D"
    )
    return _expand_to_member_pairs(cross_group_pairs.union(within_group_pairs), members)


def group_identical_samples(carried: DataFrame) -> DataFrame:
    """Group samples with identical sites, comparing their site sets by a 128-bit digest.

    Returns each sample's site count (`size`) with its group's n_members and `leader`, the lowest
    callset_id in the group.
    """
    digest_halves = (
        F.bit_xor(F.xxhash64(F.lit(n), "site_key")).alias(f"half{n}") for n in (0, 1)
    )
    samples = carried.groupBy("callset_id").agg(
        F.count("*").alias("size"), *digest_halves
    )
    samples = samples.selectExpr(
        "callset_id", "size", "struct(size, half0, half1) AS digest"
    )
    digest_groups = samples.groupBy("digest").agg(
        F.min("callset_id").alias("leader"), F.count("*").alias("n_members")
    )
    return join_group_aggregate(samples, digest_groups, ["digest"]).drop("digest")


def duplicate_candidates(carried: DataFrame, min_jaccard: float) -> DataFrame:
    """Return the pairs whose MinHash signatures match in an LSH band, with their `both_sizes`.

    Band length grows with the cohort, so that per band a sample collides with about one other at
    half the threshold similarity. The number of bands is chosen to meet `LSH_FALSE_NEGATIVE_RATE`.
    Identical samples always collide.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError(f"min_jaccard must be in (0, 1], got {min_jaccard}")
    n_samples = carried.select("callset_id").distinct().count()
    band_length = math.ceil(math.log(max(n_samples, 2), 2 / min_jaccard))
    n_bands = math.ceil(-math.log(LSH_FALSE_NEGATIVE_RATE) / min_jaccard**band_length)
    buckets = checkpointed(_compute_lsh_buckets(carried, n_bands, band_length))
    sizes = F.col("a.size"), F.col("b.size")
    return (
        buckets.alias("a")
        .join(hint_shuffle_join(buckets.alias("b")), "bucket")
        .filter("a.callset_id < b.callset_id")
        .filter(F.least(*sizes) / F.greatest(*sizes) >= min_jaccard)
        .selectExpr("a.callset_id", "b.callset_id", "a.size + b.size")
        .toDF(*SAMPLE_PAIR_KEYS, "both_sizes")
        .distinct()
    )


def _expand_to_member_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand pairs of representatives to all member pairs, salting the joins to limit fan-out."""
    n_salts = F.ceil(F.col("n_members") / groups.FAN_OUT)
    salt = F.pmod(F.xxhash64("callset_id"), n_salts).alias("chunk")
    salted_members = members.select("leader", salt, "callset_id")
    salted_keys = salted_members.drop("callset_id").distinct()
    for side in SAMPLE_PAIR_KEYS:
        pairs = pairs.join(salted_keys.toDF(side, "chunk"), side)
        pairs = pairs.join(
            hint_shuffle_join(salted_members.toDF(side, "chunk", f"of_{side}")),
            [side, "chunk"],
        )
        pairs = pairs.drop("chunk")
    member_ids = [F.col(f"of_{side}") for side in SAMPLE_PAIR_KEYS]
    return (
        pairs.filter(
            (F.col("callset_a") != F.col("callset_b")) | (member_ids[0] < member_ids[1])
        )
        .select(F.least(*member_ids), F.greatest(*member_ids), "shared", "jaccard")
        .toDF(*SAMPLE_PAIR_KEYS, "shared", "jaccard")
    )


def _verify_candidate_pairs(carried: DataFrame, min_jaccard: float) -> DataFrame:
    sites_a, sites_b = (carried.toDF("site_key", side) for side in SAMPLE_PAIR_KEYS)
    jaccard = F.col("shared") / (F.col("both_sizes") - F.col("shared"))
    return (
        duplicate_candidates(carried, min_jaccard)
        .join(hint_shuffle_join(sites_a), "callset_a")
        .join(hint_shuffle_join(sites_b), ["callset_b", "site_key"])
        .groupBy(*SAMPLE_PAIR_KEYS, "both_sizes")
        .agg(F.count("*").alias("shared"))
        .select(*SAMPLE_PAIR_KEYS, "shared", jaccard.alias("jaccard"))
        .filter(F.col("jaccard") >= min_jaccard)
    )


def _compute_lsh_buckets(
    carried: DataFrame, n_bands: int, band_length: int
) -> DataFrame:
    """Return one row per sample and band, with the site count (`size`) and the LSH `bucket`."""

    def compute_band_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Multiplying by an odd number permutes the 64-bit hashes.
        multipliers = (
            np.random.default_rng(0).integers(1 << 63, size=(n_bands, band_length)) | 1
        )
        chunk_size = max(1, _MINHASH_BATCH_CELLS // multipliers.size)
        for (callset_id,), slices in stream_groups(batches, ["callset_id"]):
            signature = np.full(multipliers.shape, np.iinfo(np.int64).max)
            n_sites = 0
            for sites in slices:
                hashes = sites["hash"].to_numpy()[:, None, None]
                n_sites = n_sites + len(sites)
                for start in range(0, len(hashes), chunk_size):
                    signature = np.minimum(
                        signature,
                        (hashes[start : start + chunk_size] * multipliers).min(axis=0),
                    )
            buckets = (signature * multipliers).sum(axis=1)
            yield pa.record_batch(
                {"callset_id": [callset_id], "size": [n_sites], "bucket": [buckets]}
            )

    site_hashes = carried.select("callset_id", F.xxhash64("site_key").alias("hash"))
    sorted_hashes = site_hashes.repartition("callset_id").sortWithinPartitions(
        "callset_id"
    )
    band_hashes = sorted_hashes.mapInArrow(
        compute_band_hashes, "callset_id string, size bigint, bucket array<bigint>"
    )
    return band_hashes.withColumn("bucket", F.explode("bucket"))
