"""Admixture: the proportion of each sample's genome that comes from each ancestral population.

Population allele frequencies are estimated from the samples with a reported population. Each sample
is modelled as a mixture of those frequencies, with non-negative proportions that sum to 1. The
maximum-likelihood proportions are found by a constrained Newton's method (Alexander et al. 2009).

Genotypes are materialized once as tiles, each covering a batch of sites and a block of samples.
Each iteration sums the gradient and Hessian of every sample's log likelihood over the tiles, then
solves a small quadratic program per sample exactly. Iteration continues until all samples have
converged, which takes about ten passes.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoframe.functions.arrays import list_length
from genoframe.functions.arrow import flatten_lists, stream_groups
from genoframe.functions.genotypes import count_alleles, first_call_per_sample
from genoframe.functions.variants import is_variant_by_alternates, site_key
from genoframe.operators.carriers import SampleIndex
from genoframe.operators.groups import hint_shuffle_join, hint_join_by_size, sum_vectors
from genoframe.sources.folders import checkpointed

TILE_SAMPLES, TILE_SITES = 512, 256

# Sites per tile are reduced if one row of tiles across all blocks would exceed this many cells (32 MB).
_STRIP_CELLS = 2**22

# Each sample's Hessian has n_populations ** 2 values, so this caps a block's Hessians at 64 MB.
MAX_POPULATIONS = 128
MAX_PASSES = 100

# Convergence tolerances for a step's largest proportion change and its predicted likelihood gain.
SHARE_TOLERANCE, GAIN_TOLERANCE = 1e-3, 1e-2

_SAMPLE_LISTS = ("called", "alternates", "references")
_RESULT_SCHEMA = (
    "callset_id string, population string, proportion double, n_entries bigint"
)
_STATE_SCHEMA = """block bigint, shares array<double>, accepted array<double>, fits array<double>,
    n_entries array<bigint>, has_settled boolean"""


def estimate_admixture(
    variants: DataFrame, callsets: DataFrame, carriers_only: Sequence[str] = ()
) -> DataFrame:
    """Return the `proportion` for each sample and reported population, with the sample's n_entries.

    A sample's entries at a site are the called alleles of its first call in the lowest variant_id.
    In the variant sets named in `carriers_only`, a sample without a call at one of the set's sites
    is treated as having two reference alleles. A population with k alternates among n entries has
    allele frequency (k + 0.5) / (n + 1). Proportions are null for samples without entries, and the
    result is empty if no populations are reported.
    """
    population_counts = (
        callsets.dropna(subset="population").groupBy("population").count()
    )
    sizes = dict(sorted(population_counts.take(MAX_POPULATIONS + 1)))
    populations = list(sizes)
    if len(populations) > MAX_POPULATIONS:
        raise ValueError(f"more than {MAX_POPULATIONS} populations are reported")
    if not populations:
        return callsets.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    samples = _index_samples_by_population(callsets, populations)
    block_size = min(samples.size, TILE_SAMPLES)
    join_keys = {
        "block": F.expr(f"sample_idx DIV {block_size}"),
        "member": F.col("sample_idx") % block_size,
    }
    entries = _entries(
        variants.filter(is_variant_by_alternates()), samples, carriers_only
    )
    tiles = checkpointed(
        _build_tiles(entries, list(sizes.values()), samples.size, block_size)
    )
    fitted = _fit(tiles, block_size, len(populations), samples.size)

    def unpack_sample(n_entries: Column, member_idx: Column) -> Column:
        shares = F.slice("shares", member_idx * len(populations) + 1, len(populations))
        return F.struct(member_idx, n_entries, F.when(n_entries > 0, shares))

    unpacked = F.inline(F.transform("n_entries", unpack_sample)).alias(
        "member", "n_entries", "shares"
    )
    return (
        samples.frame.withColumns(join_keys)
        .join(fitted.select("block", unpacked), list(join_keys), "left")
        .select("callset_id", "shares", "n_entries", F.posexplode(F.lit(populations)))
        .select("callset_id", "col", F.get("shares", "pos"), F.zeroifnull("n_entries"))
        .toDF("callset_id", "population", "proportion", "n_entries")
    )


def optimize_proportions(
    start: np.ndarray, gradient: np.ndarray, neg_hessian: np.ndarray
) -> np.ndarray:
    """Return the proportions start + d that maximize gradient'd - d'neg_hessian d / 2.

    Uses the active-set method to keep the proportions non-negative and summing to 1.
    """
    scale = max(np.trace(neg_hessian), 1.0)
    # A small ridge term preserves the proportions of populations that the data cannot distinguish.
    gradient = gradient / scale
    neg_hessian = neg_hessian / scale + 1e-11 * np.eye(len(start))
    shares, is_free = start.copy(), start > 0
    for _ in range(50 * len(start)):
        residual = gradient - neg_hessian @ (shares - start)
        step = np.zeros(len(start))
        kkt_matrix = np.pad(
            neg_hessian[np.ix_(is_free, is_free)], (0, 1), constant_values=1
        )
        kkt_matrix[-1, -1] = 0
        *step[is_free], multiplier = np.linalg.solve(
            kkt_matrix, np.r_[residual[is_free], 0]
        )
        step_limits = np.divide(
            shares, -step, out=np.full(len(start), np.inf), where=step < 0
        )
        shares = (shares + min(step_limits.min(), 1) * step).clip(min=0)
        gains = np.where(is_free, 0, residual - neg_hessian @ step - multiplier)
        if step_limits.min() < 1:
            shares[step_limits.argmin()], is_free[step_limits.argmin()] = 0, False
        elif gains.max() > 1e-13:
            is_free[gains.argmax()] = True
        else:
            return shares / shares.sum()
    raise ArithmeticError("the constrained Newton step was not found")


def _index_samples_by_population(
    callsets: DataFrame, populations: Sequence[str]
) -> SampleIndex:
    """Index the samples in population order, with samples that have no population last."""
    rank = F.array_position(F.lit(populations), F.col("population"))
    sort_key = F.format_string(
        "%03d%s", F.coalesce(rank, F.lit(len(populations) + 1)), "callset_id"
    )
    with_sort_key = callsets.select(
        "callset_id", "variant_set_id", sort_key.alias("order")
    )
    samples = SampleIndex.of(with_sort_key, "order")
    # Fall back to a join if ids are duplicated, since only a join finds every index of an id.
    is_unique = samples.ids is not None and len(samples.ids.unique()) == samples.size
    return samples if is_unique else replace(samples, ids=None)


def _entries(
    variants: DataFrame, samples: SampleIndex, carriers_only: Sequence[str]
) -> DataFrame:
    """Return each record's `called` samples, and its samples repeated per alternate or reference.

    The reference calls implied by a carriers-only variant set form one extra record per site, with
    a null variant_id.
    """

    def repeat_callset_ids(count_fn: Callable[[Column], Column]) -> Column:
        def repeat_callset_id(call: Column) -> Column:
            return F.array_repeat(call["callset_id"], count_fn(call["genotype"]))

        return F.flatten(F.transform("calls", repeat_callset_id))

    def count_references(genotype: Column) -> Column:
        return list_length(genotype) - list_length(F.array_remove(genotype, 0))

    records = variants.withColumn("site_key", site_key())
    explicit_calls = records.withColumn("calls", first_call_per_sample()).select(
        "site_key",
        "variant_id",
        F.col("calls.callset_id").alias("called"),
        repeat_callset_ids(lambda genotype: count_alleles(genotype, 1)).alias(
            "alternates"
        ),
        repeat_callset_ids(count_references).alias("references"),
    )
    is_carriers_only = F.col("variant_set_id").isin(list(carriers_only))
    set_samples = samples.frame.filter(is_carriers_only).groupBy("variant_set_id")
    set_samples = set_samples.agg(F.collect_set("callset_id").alias("called"))
    implied_calls = (
        records.filter(is_carriers_only)
        .select("site_key", "variant_set_id")
        .distinct()
        .join(
            hint_join_by_size(samples.encode(set_samples, "called"), samples.size),
            "variant_set_id",
        )
        .select("site_key", "called", F.concat("called", "called").alias("references"))
    )
    return samples.encode(explicit_calls, *_SAMPLE_LISTS).unionByName(
        implied_calls, allowMissingColumns=True
    )


def _build_tiles(
    entries: DataFrame, sizes: Sequence[int], n_samples: int, block_size: int
) -> DataFrame:
    """Return one row per tile: its block, per-site `frequencies` and per-sample allele `counts`.

    `sizes` are the population sizes. Counts use the smallest dtype that fits the tile's maximum.
    """
    n_blocks = math.ceil(n_samples / block_size)
    bounds = np.cumsum([0, *sizes])
    n_sites = max(1, min(TILE_SITES, _STRIP_CELLS // n_samples))

    def tile_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sites = _site_counts(batches, n_blocks * block_size)
        while site_batch := list(islice(sites, n_sites)):
            counts = np.stack(site_batch, axis=1)
            n_alt, n_ref = np.add.reduceat(
                counts[:, :, : bounds[-1]], bounds[:-1], axis=2
            )
            frequencies = (n_alt + 0.5) / (n_alt + n_ref + 1)
            for block, tile in enumerate(np.split(counts, n_blocks, axis=2)):
                if (has_calls := tile.any(axis=(0, 2))).any():
                    count_bytes = (
                        tile[:, has_calls]
                        .astype(np.min_scalar_type(tile.max()))
                        .tobytes()
                    )
                    yield _single_row_batch(
                        block=block,
                        frequencies=frequencies[has_calls].tobytes(),
                        counts=count_bytes,
                    )

    tiles = (
        entries.repartition("site_key")
        .sortWithinPartitions("site_key", F.asc_nulls_last("variant_id"))
        .mapInArrow(tile_partition, "block bigint, frequencies binary, counts binary")
    )
    # Sort by block so that each task can pre-aggregate its tiles before the shuffle.
    return tiles.sortWithinPartitions("block") if n_blocks > 1 else tiles


def _site_counts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    """Yield per-site alternate and reference counts, using the first record that calls each sample."""

    def iter_records(batch: pa.RecordBatch) -> Iterator[tuple]:
        sample_lists = [flatten_lists(batch[name]) for name in _SAMPLE_LISTS]
        for row, site in enumerate(batch["site_key"].to_pylist()):
            yield site, *(
                values[offsets[row] : offsets[row + 1]]
                for values, offsets in sample_lists
            )

    for _, site_records in groupby(
        chain.from_iterable(map(iter_records, batches)), key=itemgetter(0)
    ):
        counts = np.zeros((2, size), np.int32)
        is_uncalled = np.ones(size, bool)
        for _, called, *samples_by_allele in site_records:
            for allele_counts, sample_indices in zip(counts, samples_by_allele):
                allele_counts += (
                    np.bincount(sample_indices, minlength=size) * is_uncalled
                )
            is_uncalled[called] = False
        yield counts


def _fit(
    tiles: DataFrame, block_size: int, n_populations: int, n_samples: int
) -> DataFrame:
    """Iterate to convergence and return each block's `shares` and n_entries, flattened by sample."""

    def compute_tile_derivatives(tile: pa.StructScalar) -> np.ndarray:
        frequencies = np.frombuffer(tile["frequencies"].as_py()).reshape(
            -1, n_populations
        )
        count_bytes = tile["counts"].as_py()
        counts = np.frombuffer(
            count_bytes, f"u{len(count_bytes) // (2 * len(frequencies) * block_size)}"
        )
        return _derivatives(
            frequencies,
            counts.reshape(-1, block_size),
            _matrix(tile["shares"], block_size),
        )

    def sum_derivatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (block,), slices in stream_groups(batches, ["block"]):
            yield _single_row_batch(
                block=block,
                sums=sum(map(compute_tile_derivatives, _iter_rows(slices))).ravel(),
            )

    def update_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            inputs = (
                _matrix(row[name], block_size)
                for name in ("shares", "accepted", "fits", "sums")
            )
            *updated, converged = map(np.array, zip(*map(_update_proportions, *inputs)))
            columns = zip(
                ("shares", "accepted", "fits", "n_entries"), map(np.ravel, updated)
            )
            yield _single_row_batch(
                block=row["block"], **dict(columns), has_settled=bool(converged.all())
            )

    uniform = F.array_repeat(F.lit(1 / n_populations), block_size * n_populations)
    initial_cols = {
        "shares": uniform,
        "accepted": uniform,
        "fits": F.array_repeat(F.lit(-math.inf), block_size),
    }
    state = checkpointed(tiles.select("block").distinct().withColumns(initial_cols))
    for _ in range(MAX_PASSES):
        shares = hint_join_by_size(
            state.select("block", "shares"), n_samples * n_populations
        )
        sums = tiles.join(shares, "block").mapInArrow(
            sum_derivatives, "block bigint, sums array<double>"
        )
        state_with_sums = state.join(
            hint_shuffle_join(sum_vectors(sums, ["block"], "sums")), "block"
        )
        state = checkpointed(state_with_sums.mapInArrow(update_state, _STATE_SCHEMA))
        if state.filter("NOT has_settled").isEmpty():
            return state
    raise ArithmeticError(f"the shares have not settled in {MAX_PASSES} passes")


def _derivatives(
    frequencies: np.ndarray, counts: np.ndarray, shares: np.ndarray
) -> np.ndarray:
    """Return each sample's entry count, log likelihood, gradient and flattened negative Hessian."""
    allele_probs = np.vstack([frequencies, 1 - frequencies])
    mixture_probs = allele_probs @ shares.T
    outer_products = (allele_probs[:, :, None] * allele_probs[:, None, :]).reshape(
        len(allele_probs), -1
    )
    totals = counts.sum(axis=0), (counts * np.log(mixture_probs)).sum(axis=0)
    gradients = (counts / mixture_probs).T @ allele_probs
    neg_hessians = (counts / mixture_probs**2).T @ outer_products
    return np.column_stack([*totals, gradients, neg_hessians])


def _update_proportions(
    tried: np.ndarray, accepted: np.ndarray, best_fit: np.ndarray, sums: np.ndarray
) -> tuple:
    """Take one Newton step for a sample, or backtrack if its log likelihood decreased.

    Returns the next proportions, the best proportions so far, their log likelihood, n_entries and
    whether the sample has converged.
    """
    (n_entries, log_likelihood), gradient, neg_hessian = np.split(
        sums, [2, 2 + len(tried)]
    )
    if log_likelihood < best_fit[0] - 1e-10 * n_entries:
        return (tried + accepted) / 2, accepted, best_fit[0], int(n_entries), False
    neg_hessian = neg_hessian.reshape(len(tried), -1)
    step = optimize_proportions(tried, gradient, neg_hessian) - tried
    max_change = np.abs(step).max()
    has_converged = (
        max_change <= SHARE_TOLERANCE and step @ neg_hessian @ step <= GAIN_TOLERANCE
    )
    # Damp large steps, because a proportion that is wrongly set to 0 takes many passes to recover.
    return (
        tried + (0.9 if max_change > 0.05 else 1) * step,
        tried,
        log_likelihood,
        int(n_entries),
        has_converged,
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _single_row_batch(**values: object) -> pa.RecordBatch:
    return pa.record_batch({name: [value] for name, value in values.items()})


def _matrix(values: pa.ListScalar, n_rows: int) -> np.ndarray:
    return values.values.to_numpy().reshape(n_rows, -1)
