"""Depth and breadth of read coverage across the genome. Rows are not deduplicated.

With `store`, a plan reads only the bins it needs from the `reads_binned_store` output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoframe.functions.reads import MIN_MAPPING_QUALITY, is_well_mapped
from genoframe.operators import alignments, depth
from genoframe.operators.depth import TRACK_KEYS
from genoframe.operators.groups import cross_join_catalog
from genoframe.operators.intervals import explode_positions
from genoframe.operators.regions import Region, to_read_region_columns
from genoframe.plans.defaults import REPORT_CONTIG
from genoframe.sources.folders import checkpointed, new_output_path
from genoframe.sources.tables import Tables
from genoframe.sources.text import write_depth_lines
from genoframe.stores.read_store import fetch_reads

# Minimum depth at which a heterozygous position is unlikely to be missed.
SUFFICIENT_DEPTH = 10


def coverage_report(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = (),
    contig: str = REPORT_CONTIG,
    store: str | None = None,
) -> DataFrame:
    """Return each listed set's mean coverage of one chromosome (sequenced bases / contig length).

    Reads that start in [1, contig_length) are counted in full. An unlisted contig returns no rows.
    """
    tables = Tables(spark, data_dir)
    region = _get_chromosome_region(tables, contig)
    reads = fetch_reads(tables, store, region, sets).filter(region.holds_read())
    totals = depth.count_sequenced_bases(reads)
    read_group_sets = tables.of_sets("read_group_sets", *sets).filter(
        F.lit(region.end > 0)
    )
    return (
        read_group_sets.join(totals, "read_group_set_id", "left")
        .select("read_group_set_id", "n_reads", "n_bases")
        .fillna(0)
        .withColumn("coverage", F.try_divide("n_bases", F.lit(region.end)))
    )


def depth_report(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = (),
    contig: str = REPORT_CONTIG,
    store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write each set's per-base depth along one chromosome as sorted text, and read it back.

    Reads that start in [1, contig_length) are counted in full. Uncovered positions are omitted.
    """
    tables = Tables(spark, data_dir)
    region = _get_chromosome_region(tables, contig)
    reads = fetch_reads(tables, store, region, sets).filter(region.holds_read())
    # Checkpoint because range partitioning samples its input, which would recompute the depth runs.
    runs = checkpointed(depth.compute_read_depth_runs(reads).drop("contig"))
    partitioned_runs = runs.repartitionByRange("read_group_set_id", "start_pos")
    return write_depth_lines(
        partitioned_runs, output or new_output_path(spark, "depth"), contig
    )


def read_depth(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = (),
    store: str | None = None,
) -> DataFrame:
    """Return each set's depth at every covered position, on all contigs."""
    runs = depth.compute_read_depth_runs(
        fetch_reads(Tables(spark, data_dir), store, sets=sets)
    )
    return explode_positions(runs).select(*TRACK_KEYS, "pos", "depth")


def cigar_depth(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = (),
    store: str | None = None,
) -> DataFrame:
    """Return CIGAR-aware per-base depth and the number of reads with a deletion at each position."""
    runs = alignments.aligned_depth_runs(
        fetch_reads(Tables(spark, data_dir), store, sets=sets)
    )
    return explode_positions(runs).select(*TRACK_KEYS, "pos", "depth", "n_deleted")


def depth_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = (),
    store: str | None = None,
) -> DataFrame:
    """Return each set's depth as a compact track of maximal constant-depth intervals."""
    reads = fetch_reads(Tables(spark, data_dir), store, sets=sets)
    return depth.merge_equal_depth_runs(depth.compute_read_depth_runs(reads))


def genome_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = (),
    store: str | None = None,
) -> DataFrame:
    """Return each listed set's mean coverage and breadth of coverage for every listed contig."""
    tables = Tables(spark, data_dir)
    contigs = tables["contigs"]
    reads = fetch_reads(tables, store, sets=sets)
    runs = depth.compute_read_depth_runs(depth.filter_reads_on_contigs(reads, contigs))
    return (
        cross_join_catalog(tables.of_sets("read_group_sets", *sets), contigs, "contig")
        .join(depth.compute_contig_totals(runs, contigs), list(TRACK_KEYS), "left")
        .fillna(0)
        .select(
            *TRACK_KEYS,
            "n_bases",
            (F.col("n_bases") / F.col("contig_length")).alias("coverage"),
            "n_covered",
            (F.col("n_covered") / F.col("contig_length")).alias("breadth"),
        )
    )


def depth_histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = (),
    store: str | None = None,
) -> DataFrame:
    """Count the genome positions at each depth for each listed set, including depth 0."""
    tables = Tables(spark, data_dir)
    runs = depth.compute_read_depth_runs(fetch_reads(tables, store, sets=sets))
    return depth.compute_genome_depth_histogram(
        runs, tables.of_sets("read_group_sets", *sets), tables["contigs"]
    )


def approx_depth_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = (),
    percentiles: Sequence[int] = (10, 50, 90, 99),
    store: str | None = None,
) -> DataFrame:
    """Return each set's depth percentiles over its covered positions.

    The result is exact: it uses the depth histogram, which is smaller than a quantile sketch.
    """
    runs = depth.compute_read_depth_runs(
        fetch_reads(Tables(spark, data_dir), store, sets=sets)
    )
    return depth.compute_depth_percentiles(runs, percentiles)


def gene_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = (),
    min_mapping_quality: int = MIN_MAPPING_QUALITY,
    min_depth: int = SUFFICIENT_DEPTH,
    store: str | None = None,
) -> DataFrame:
    """Compute the depth and breadth of each set's well-mapped reads over every gene they overlap."""
    tables = Tables(spark, data_dir)
    genes = tables["gene_regions"]
    reads = fetch_reads(tables, store, genes, sets, reaching=True)
    runs = depth.compute_read_depth_runs(
        reads.filter(is_well_mapped(min_mapping_quality))
    )
    return depth.compute_gene_depths(runs, genes, min_depth)


def coverage_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    min_depth: int = SUFFICIENT_DEPTH,
    store: str | None = None,
) -> DataFrame:
    """Find the intervals in each listed set's scan regions where depth is below `min_depth`."""
    tables = Tables(spark, data_dir)
    regions = to_read_region_columns(tables["scan_regions"]).join(
        tables["read_group_sets"], "read_group_set_id", "left_semi"
    )
    reads = fetch_reads(tables, store, regions, reaching=True)
    gaps = depth.find_low_coverage_intervals(reads, regions, min_depth)
    return gaps.withColumnsRenamed({"start_pos": "gap_start", "end_pos": "gap_end"})


def _get_chromosome_region(tables: Tables, contig: str) -> Region:
    """Return the range of read start positions for a chromosome; empty for an unlisted contig."""
    contig_row = tables["contigs"].filter(F.col("contig") == contig).first()
    return Region(contig, 1, contig_row.contig_length if contig_row else 0)
