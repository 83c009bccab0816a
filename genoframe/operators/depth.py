"""Read depth and coverage.

Depth is computed from read start and end positions, so the cost scales with the number of reads
rather than the number of bases. Each read is assumed to cover one position per base; see
`alignments` for CIGAR-aware depth.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genoframe.functions.contigs import MEGABASE
from genoframe.functions.reads import is_mapped, read_end, read_length
from genoframe.operators.intervals import (
    split_ranges_by_bin,
    compute_depth_runs,
    merge_runs_across_tiles,
    merge_adjacent_runs,
    overlap_join,
    range_length,
)

TRACK_KEYS = ("read_group_set_id", "contig")


def get_read_spans(reads: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each mapped read's read group set, contig, start_pos, end_pos and `extra_columns`."""
    return reads.filter(is_mapped()).select(
        *extra_columns,
        *TRACK_KEYS,
        F.col("pos").alias("start_pos"),
        read_end().alias("end_pos")
    )


def compute_read_depth_runs(reads: DataFrame) -> DataFrame:
    """Compute runs of constant, non-zero depth per read group set and contig.

    Adjacent runs may have the same depth.
    """
    return compute_depth_runs(get_read_spans(reads), TRACK_KEYS)


def merge_equal_depth_runs(runs: DataFrame) -> DataFrame:
    """Merge adjacent runs of equal depth in the output of `compute_read_depth_runs`."""
    return merge_runs_across_tiles(runs, [*TRACK_KEYS, "depth"])


def clip_to_contigs(runs: DataFrame, contigs: DataFrame) -> DataFrame:
    """Clip runs to the bounds of the listed contigs, dropping runs that fall outside them."""
    return (
        runs.join(contigs, "contig")
        .withColumn("end_pos", F.least("end_pos", "contig_length"))
        .filter(range_length() > 0)
        .drop("contig_length")
    )


def filter_reads_on_contigs(reads: DataFrame, contigs: DataFrame) -> DataFrame:
    """Keep reads that start before the end of a listed contig."""
    in_bounds_reads = reads.join(contigs, "contig").filter(
        F.col("pos") < F.col("contig_length")
    )
    return in_bounds_reads.drop("contig_length")


def count_sequenced_bases(reads: DataFrame) -> DataFrame:
    """Count reads (n_reads) and bases (n_bases) per read group set and contig."""
    return reads.groupBy(*TRACK_KEYS).agg(
        F.count("*").alias("n_reads"), F.sum(read_length()).alias("n_bases")
    )


def compute_contig_totals(runs: DataFrame, contigs: DataFrame) -> DataFrame:
    """Compute n_bases and n_covered positions per read group set and listed contig.

    n_bases includes bases past the end of the contig; n_covered only counts positions within it.
    """
    clipped_length = F.greatest(
        F.least("end_pos", "contig_length") - F.col("start_pos"), F.lit(0)
    )
    return (
        runs.join(contigs, "contig")
        .groupBy(*TRACK_KEYS)
        .agg(
            F.sum(range_length() * F.col("depth")).alias("n_bases"),
            F.sum(clipped_length).alias("n_covered"),
        )
    )


def compute_bin_coverage(spans: DataFrame, bin_width: int = MEGABASE) -> DataFrame:
    """Count the reads and bases overlapping each bin, per read group set and contig."""
    return (
        split_ranges_by_bin(spans, bin_width)
        .groupBy(*TRACK_KEYS, "bin")
        .agg(F.count("*").alias("n_reads"), F.sum(range_length()).alias("n_bases"))
    )


def count_positions_by_depth(runs: DataFrame) -> DataFrame:
    """Count positions (n_positions) per read group set and depth.

    The result stays small: a set needs at least d * d / 2 bases to produce d rows.
    """
    return runs.groupBy("read_group_set_id", "depth").agg(
        F.sum(range_length()).alias("n_positions")
    )


def compute_genome_depth_histogram(
    runs: DataFrame, read_group_sets: DataFrame, contigs: DataFrame
) -> DataFrame:
    """Compute a genome-wide depth histogram, including depth 0, for each listed read group set.

    n_positions counts positions at exactly that depth, and n_at_least those at or above it.
    """
    genome_size = contigs.agg(F.sum("contig_length")).first()[0] or 0
    read_group_sets = read_group_sets.select("read_group_set_id")
    covered = count_positions_by_depth(clip_to_contigs(runs, contigs)).join(
        read_group_sets, "read_group_set_id"
    )
    uncovered = read_group_sets.withColumns(
        {"depth": F.lit(0), "n_positions": F.lit(0)}
    )
    depth_desc_window = Window.partitionBy("read_group_set_id").orderBy(F.desc("depth"))
    is_covered = F.col("depth") > 0
    n_covered = F.col("n_covered")
    return (
        covered.unionByName(uncovered)
        .withColumn("n_covered", F.sum("n_positions").over(depth_desc_window))
        .select(
            "read_group_set_id",
            "depth",
            F.when(is_covered, F.col("n_positions"))
            .otherwise(genome_size - n_covered)
            .alias("n_positions"),
            F.when(is_covered, n_covered).otherwise(genome_size).alias("n_at_least"),
        )
        .filter(F.col("n_positions") > 0)
    )


def compute_depth_percentiles(runs: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute nearest-rank depth percentiles over the covered positions of each read group set."""
    set_window = Window.partitionBy("read_group_set_id")
    return (
        count_positions_by_depth(runs)
        .withColumns(
            {
                "n_up_to": F.sum("n_positions").over(set_window.orderBy("depth")),
                "n_positions": F.sum("n_positions").over(set_window),
            }
        )
        .withColumn("percentile", F.explode(F.lit(list(percentiles))))
        .filter(F.col("n_up_to") * 100 >= F.col("n_positions") * F.col("percentile"))
        .groupBy("read_group_set_id", "percentile", "n_positions")
        .agg(F.min("depth").alias("depth"))
    )


def compute_gene_depths(
    runs: DataFrame, genes: DataFrame, depth_threshold: int
) -> DataFrame:
    """Compute mean and maximum depth for each gene and each read group set that covers it.

    n_covered counts covered positions, and n_deep those at or above `depth_threshold`.
    """
    gene_ranges = genes.select("gene_id", "contig", "start_pos", "end_pos")
    overlap_length = F.col("overlap_end") - F.col("overlap_start")
    gene_length = F.max(F.col("range_end") - F.col("range_start"))
    return (
        overlap_join(runs, gene_ranges, ["contig"])
        .groupBy("gene_id", "read_group_set_id")
        .agg(
            (F.sum(overlap_length * F.col("depth")) / gene_length).alias("mean_depth"),
            F.max("depth").alias("max_depth"),
            F.sum(overlap_length).alias("n_covered"),
            F.sum(
                F.when(F.col("depth") >= depth_threshold, overlap_length).otherwise(0)
            ).alias("n_deep"),
        )
    )


def find_low_coverage_intervals(
    reads: DataFrame, regions: DataFrame, min_depth: int
) -> DataFrame:
    """Find the maximal intervals below `min_depth` per region_id, with their n_uncovered positions.

    `regions` must have region_id, read_group_set_id, contig, start_pos and end_pos columns.
    """
    # Include the regions in the sweep so that zero-coverage intervals also produce runs.
    is_region = F.col("region_id").isNotNull()
    spans = get_read_spans(reads).unionByName(regions, allowMissingColumns=True)
    weights = {"depth": (~is_region).cast("int"), "n_regions": is_region.cast("int")}
    low_depth_runs = compute_depth_runs(spans, TRACK_KEYS, weights).filter(
        (F.col("n_regions") > 0) & (F.col("depth") < min_depth)
    )
    clipped_runs = (
        overlap_join(low_depth_runs, regions, TRACK_KEYS)
        .selectExpr(
            "region_id", "overlap_start AS start_pos", "overlap_end AS end_pos", "depth"
        )
        .withColumn(
            "n_uncovered", F.when(F.col("depth") == 0, range_length()).otherwise(0)
        )
    )
    return merge_adjacent_runs(clipped_runs, ["region_id"], sums=["n_uncovered"])
