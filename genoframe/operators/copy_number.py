"""Tumor copy-number segmentation from depth and allele balance against the matched normal.

Spark aggregates the reads to one row per window, with estimates of the tumor's total and minor
copy numbers. For each tumor and contig (at most contig_length / window rows), integer copy numbers
are then fitted to these estimates, with a penalty for each run of abnormal copy number. Dynamic
programming finds the exact minimum-cost fit.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genoframe.functions.contigs import MEGABASE, position_bin
from genoframe.functions.reads import is_well_mapped
from genoframe.operators import bases
from genoframe.operators.depth import filter_reads_on_contigs
from genoframe.operators.groups import cross_join_catalog, deduplicate
from genoframe.operators.tumor_normal import SIDE_PREFIXES, unpivot_pairs

CHROMOSOME_KEYS = ("tumor_set_id", "contig")

# Total and minor copy numbers of a normal diploid region.
NORMAL_COPIES = (2, 1)

_SEGMENTS_SCHEMA = "array<struct<start_pos: long, end_pos: long, total_copies: int, minor_copies: int>>"
_SEGMENT_ARROW_TYPE = pa.struct(
    dict.fromkeys(["start_pos", "end_pos"], pa.int64())
    | dict.fromkeys(["total_copies", "minor_copies"], pa.int32())
)


@dataclass(frozen=True)
class SegmentationConfig:
    """Window size, coverage thresholds and penalty for copy-number segmentation."""

    window: int = MEGABASE
    # Minimum passing bases in the normal, per window and per heterozygous position respectively.
    min_window_bases: int = 1000
    min_depth: int = 10
    # An abnormal run is only called if it reduces the total deviation by this many copies.
    penalty: float = 2.0


DEFAULT_SEGMENTATION_CONFIG = SegmentationConfig()


def segment_copy_number(
    reads: DataFrame,
    pairs: DataFrame,
    contigs: DataFrame,
    config: SegmentationConfig = DEFAULT_SEGMENTATION_CONFIG,
) -> DataFrame:
    """Return segments of total_copies and minor_copies that tile each listed contig, per tumor.

    Adjacent segments differ in copy number. Copy numbers are null where
    `estimate_window_copy_numbers` returns no window.
    """

    @F.arrow_udf(_SEGMENTS_SCHEMA)
    def segment_udf(window_lists: pa.Array, lengths: pa.Array) -> pa.Array:
        chromosomes = zip(window_lists.to_pylist(), lengths.to_pylist())
        segments = [
            list(_segment_chromosome(windows or [], length, config))
            for windows, length in chromosomes
        ]
        return pa.array(segments, pa.list_(_SEGMENT_ARROW_TYPE))

    sorted_windows = F.sort_array(
        F.collect_list(F.struct("bin", "total", "minor"))
    ).alias("windows")
    estimates = (
        estimate_window_copy_numbers(reads, pairs, contigs, config)
        .groupBy(*CHROMOSOME_KEYS)
        .agg(sorted_windows)
    )
    return (
        cross_join_catalog(pairs, contigs, "contig")
        .join(estimates, list(CHROMOSOME_KEYS), "left")
        .select(
            *CHROMOSOME_KEYS, F.inline_outer(segment_udf("windows", "contig_length"))
        )
    )


def estimate_window_copy_numbers(
    reads: DataFrame,
    pairs: DataFrame,
    contigs: DataFrame,
    config: SegmentationConfig = DEFAULT_SEGMENTATION_CONFIG,
) -> DataFrame:
    """Estimate `total` and `minor` copy numbers per tumor, contig and `bin` from distinct reads.

    A window is included if the normal has enough bases in it and the tumor has any on its contig.
    `total` is the tumor/normal depth ratio, scaled so that each tumor's median positive value is
    2. `minor` is derived from the tumor's minor allele fraction at positions where the normal is
    heterozygous, and is null if there are none.
    """

    def tumor_allele_count(allele_index: int) -> Column:
        base_position = F.position(
            F.substring("normal_alleles", allele_index, 1), F.col("bases")
        )
        is_informative = (F.length("normal_alleles") == 2) & (
            F.col("normal_depth") >= config.min_depth
        )
        return F.when(is_informative, F.get("tumor_counts", base_position - 1))

    roles = unpivot_pairs(pairs)
    tumor_normal_reads = reads.filter(is_well_mapped()).join(
        roles, "read_group_set_id", "left_semi"
    )
    distinct_reads = deduplicate(
        filter_reads_on_contigs(tumor_normal_reads, contigs), "read_id"
    )
    base_counts = bases.tally_reads(distinct_reads).join(roles, "read_group_set_id")
    # These window functions see one row per bin, so partition size is bounded by genome length
    # regardless of sequencing depth.
    contig_tumor_bases = F.sum("tumor").over(Window.partitionBy(*CHROMOSOME_KEYS))
    median_ratio = F.median(F.nullifzero("ratio")).over(
        Window.partitionBy("tumor_set_id")
    )
    return (
        bases.call_alleles(base_counts, keys=CHROMOSOME_KEYS, sides=SIDE_PREFIXES)
        .join(contigs, "contig")
        .filter("pos < contig_length")
        .groupBy(*CHROMOSOME_KEYS, position_bin("pos", config.window).alias("bin"))
        .agg(
            F.sum("normal_depth").alias("normal"),
            F.sum("tumor_depth").alias("tumor"),
            F.sum(F.least(tumor_allele_count(1), tumor_allele_count(2))).alias("rarer"),
            F.sum(tumor_allele_count(1) + tumor_allele_count(2)).alias("both"),
        )
        .withColumns(
            {"on_contig": contig_tumor_bases, "ratio": F.try_divide("tumor", "normal")}
        )
        .filter(
            (F.col("on_contig") > 0)
            & (F.col("normal") >= max(config.min_window_bases, 1))
        )
        .withColumn("total", F.zeroifnull(2 * F.col("ratio") / median_ratio))
        .withColumn("minor", F.col("total") * F.try_divide("rarer", "both"))
        .select(*CHROMOSOME_KEYS, "bin", "total", "minor")
    )


def fit_copy_numbers(estimates: np.ndarray, penalty: float) -> np.ndarray:
    """Fit integer total and minor copy numbers to per-window estimates, which may be NaN.

    Minimises the sum of absolute deviations plus `penalty` per run of constant, abnormal copy
    number.
    """
    states = _get_candidate_copy_numbers(estimates)
    entry_costs = np.where((states == NORMAL_COPIES).all(axis=1), 0, penalty)
    costs = np.full(len(states), np.inf)
    run_starts = np.zeros(len(states), int)
    min_cost, backpointers = 0.0, []
    for window_index, estimate in enumerate(estimates):
        run_starts[min_cost + entry_costs < costs] = window_index
        costs = np.minimum(costs, min_cost + entry_costs) + np.nansum(
            np.abs(states - estimate), axis=1
        )
        min_cost = costs.min()
        backpointers.append((run_starts[costs.argmin()], states[costs.argmin()]))

    copy_numbers = np.zeros(estimates.shape, int)
    end = len(estimates)
    while end:
        start, state = backpointers[end - 1]
        copy_numbers[start:end], end = state, start
    return copy_numbers


def _get_candidate_copy_numbers(estimates: np.ndarray) -> np.ndarray:
    """Return the candidate (total, minor) states for the fit.

    A run's optimal copy numbers are either adjacent to one of its estimates or have a minor copy
    number of half the total, so no other states need to be searched.
    """

    def integer_candidates(values: np.ndarray) -> np.ndarray:
        valid_values = values[~np.isnan(values)]
        return np.unique(
            np.r_[0, np.floor(valid_values), np.ceil(valid_values)]
        ).astype(int)

    minors = integer_candidates(np.r_[estimates[:, 1], estimates[:, 0] / 2])
    totals = np.union1d(integer_candidates(estimates[:, 0]), 2 * minors)
    grid = np.stack(np.meshgrid(totals, minors[::-1], indexing="ij"), axis=-1).reshape(
        -1, 2
    )
    # Ties are broken by order: the normal state first, then the most balanced.
    return np.vstack([NORMAL_COPIES, grid[2 * grid[:, 1] <= grid[:, 0]]])


def _segment_chromosome(
    windows: list[dict], length: int, config: SegmentationConfig
) -> Iterator[tuple]:
    """Yield the segments of one chromosome. During fitting, runs span missing windows."""
    estimates = np.array(
        [(window["total"], window["minor"]) for window in windows], float
    ).reshape(-1, 2)
    copy_numbers = [[None, None]] * -(-length // config.window)
    for window, fitted in zip(
        windows, fit_copy_numbers(estimates, config.penalty).tolist()
    ):
        copy_numbers[window["bin"]] = fitted
    start = 0
    for state, run in groupby(copy_numbers):
        end = min(start + len(list(run)) * config.window, length)
        yield start, end, *state
        start = end
