"""Allele calling from reads, and comparison of tumors with their matched normals.

Unless a plan states otherwise, base i of a read maps to the read's position + i and rows are not
deduplicated. With `store`, reads are loaded from the output of `reads_binned_store` or
`reads_ingest`.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoframe.functions.contigs import MEGABASE
from genoframe.functions.reads import MIN_MAPPING_QUALITY, is_well_mapped
from genoframe.operators import alignments, bases, tumor_normal
from genoframe.operators.bases import (
    DEFAULT_CALLING_CONFIG,
    LOCUS_KEYS,
    AlleleCallingConfig,
)
from genoframe.operators.copy_number import (
    DEFAULT_SEGMENTATION_CONFIG,
    SegmentationConfig,
    segment_copy_number,
)
from genoframe.operators.regions import Region
from genoframe.plans.defaults import DIFF_REGION
from genoframe.sources.folders import checkpointed, new_output_path
from genoframe.sources.reads import flatten_reads
from genoframe.sources.tables import Tables
from genoframe.sources.text import write_difference_lines
from genoframe.stores.cohort_store import open_cohort_tables
from genoframe.stores.read_store import fetch_reads

_SHARED_BASE_COLUMNS = (
    "tumor_set_id",
    "contig",
    "pos",
    "base",
    "tumor_frequency",
    "normal_frequency",
)
_DIFFERENCE_COLUMNS = (
    "tumor_set_id",
    "contig",
    "pos",
    "normal_alleles",
    "tumor_alleles",
    "normal_depth",
    "tumor_depth",
)


def read_bases(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = (),
    rules: AlleleCallingConfig = DEFAULT_CALLING_CONFIG,
    store: str | None = None,
) -> DataFrame:
    """List every base that passes the quality filters, to trace a call back to its reads."""
    return bases.extract_passing_bases(
        fetch_reads(Tables(spark, data_dir), store, sets=sets), rules
    )


def base_frequencies(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = (),
    rules: AlleleCallingConfig = DEFAULT_CALLING_CONFIG,
    store: str | None = None,
) -> DataFrame:
    """Return each base's frequency per set and position, and whether it is called as an allele."""
    base_counts = bases.tally_reads(
        fetch_reads(Tables(spark, data_dir), store, sets=sets), rules
    )
    return bases.compute_base_frequencies(base_counts, rules)


def allele_calls(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = (),
    rules: AlleleCallingConfig = DEFAULT_CALLING_CONFIG,
    store: str | None = None,
) -> DataFrame:
    """Call each set's alleles, such as A or AG, at every position it covers."""
    base_counts = bases.tally_reads(
        fetch_reads(Tables(spark, data_dir), store, sets=sets), rules
    )
    return bases.call_alleles(base_counts, rules).select(
        *LOCUS_KEYS, "depth", "alleles"
    )


def indel_evidence(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = (),
    min_mapping_quality: int = MIN_MAPPING_QUALITY,
    store: str | None = None,
) -> DataFrame:
    """Return insertions and deletions, with the distinct reads that support and span each."""
    reads = fetch_reads(Tables(spark, data_dir), store, sets=sets)
    return alignments.indel_events(reads.filter(is_well_mapped(min_mapping_quality)))


def tumor_normal_diff(
    spark: SparkSession,
    data_dir: str,
    *,
    pairs: Mapping[str, str] | None = None,
    region: Region = DIFF_REGION,
    rules: AlleleCallingConfig = DEFAULT_CALLING_CONFIG,
    store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the positions where tumor and normal alleles differ as sorted text, and read it back.

    `pairs` maps tumors to their normals and defaults to the pairs in read_group_sets. Reads that
    start in `region` are counted in full. Positions covered by only one of the two sets are
    excluded. With `store`, only the region's bins are read from the `reads_binned_store` output.
    """
    tables = Tables(spark, data_dir)
    if pairs:
        pairs_df = _create_pairs_df(spark, pairs)
        sets = [*pairs, *pairs.values()]
    else:
        pairs_df, sets = tables.tumor_normal_pairs(), []
    reads = fetch_reads(tables, store, region, sets)
    comparison = tumor_normal.compare_reads(
        reads.filter(region.holds_read()), pairs_df, rules
    )
    # Checkpoint because range partitioning samples its input, which would recompute the comparison.
    differences = checkpointed(
        comparison.filter("differs").select(*_DIFFERENCE_COLUMNS)
    )
    stored_differences = write_difference_lines(
        differences.repartitionByRange("tumor_set_id", "pos"),
        output or new_output_path(spark, "differences"),
        region.contig,
    )
    return stored_differences.join(pairs_df, "tumor_set_id").select(
        *tumor_normal.PAIR_KEYS, "pos", "normal_alleles", "tumor_alleles"
    )


def tumor_normal_join(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: AlleleCallingConfig = DEFAULT_CALLING_CONFIG,
    store: str | None = None,
) -> DataFrame:
    """Join tumor and normal base frequencies at the positions covered by both."""
    paired_bases = tumor_normal.explode_compared_bases(
        _compare_genomes(Tables(spark, data_dir), store, rules)
    )
    return paired_bases.select(*_SHARED_BASE_COLUMNS)


def discordant_positions(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: AlleleCallingConfig = DEFAULT_CALLING_CONFIG,
    store: str | None = None,
) -> DataFrame:
    """Find all positions in the genome where a tumor's alleles differ from its matched normal's."""
    comparison = _compare_genomes(Tables(spark, data_dir), store, rules)
    return comparison.filter("differs").select(*_DIFFERENCE_COLUMNS)


def cigar_tumor_normal_diff(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: AlleleCallingConfig = DEFAULT_CALLING_CONFIG,
    store: str | None = None,
) -> DataFrame:
    """Find tumor/normal differences using CIGAR-aware positions, so indels cause no false positives."""
    tables = Tables(spark, data_dir)
    blocks = alignments.aligned_blocks(fetch_reads(tables, store))
    comparison = tumor_normal.compare_reads(blocks, tables.tumor_normal_pairs(), rules)
    return comparison.filter("differs").select(*_DIFFERENCE_COLUMNS)


def recurrent_differences(
    spark: SparkSession,
    data_dir: str,
    *,
    min_patients: int = 2,
    rules: AlleleCallingConfig = DEFAULT_CALLING_CONFIG,
    store: str | None = None,
) -> DataFrame:
    """Find the positions where tumor and normal differ in at least `min_patients` patients."""
    comparison = _compare_genomes(Tables(spark, data_dir), store, rules)
    return tumor_normal.compute_recurrence(comparison).filter(
        F.col("n_patients") >= min_patients
    )


def gene_difference_burden(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: AlleleCallingConfig = DEFAULT_CALLING_CONFIG,
    store: str | None = None,
) -> DataFrame:
    """Count each tumor's differences per gene, relative to the number of comparable positions.

    With a binned `store`, only bins with reads that overlap a gene are scanned.
    """
    tables = Tables(spark, data_dir)
    genes = tables["gene_regions"]
    reads = fetch_reads(tables, store, genes, reaching=True)
    comparison = tumor_normal.compare_reads(reads, tables.tumor_normal_pairs(), rules)
    return tumor_normal.compute_burden_by_gene(comparison, genes)


def novel_tumor_alleles(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: AlleleCallingConfig = DEFAULT_CALLING_CONFIG,
    read_store: str | None = None,
    variant_store: str | None = None,
) -> DataFrame:
    """List the alleles gained by tumors that are not known germline variants in any cohort."""
    tables = open_cohort_tables(spark, data_dir, variant_store)
    comparison = _compare_genomes(tables, read_store, rules)
    return tumor_normal.find_novel_alleles(comparison, tables.variants()).select(
        *_SHARED_BASE_COLUMNS
    )


def tumor_normal_depth_ratio(
    spark: SparkSession,
    data_dir: str,
    *,
    bin_width: int = MEGABASE,
    min_mapping_quality: int = MIN_MAPPING_QUALITY,
    store: str | None = None,
) -> DataFrame:
    """Compute the tumor/normal coverage ratio per bin, as a signal of copy number gain or loss."""
    tables = Tables(spark, data_dir)
    reads = fetch_reads(tables, store).filter(is_well_mapped(min_mapping_quality))
    ratios = tumor_normal.compute_depth_ratios(
        reads, tables.tumor_normal_pairs(), bin_width
    )
    return ratios.select(
        "tumor_set_id", "contig", "bin", "tumor_bases", "normal_bases", "ratio"
    )


def copy_number_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: SegmentationConfig = DEFAULT_SEGMENTATION_CONFIG,
    store: str | None = None,
) -> DataFrame:
    """Segment each tumor's genome into intervals of constant copy number and allele balance.

    Probe reads are included if the probe_reads table exists.
    """
    tables = Tables(spark, data_dir)
    reads = fetch_reads(tables, store)
    if tables.has("probe_reads"):
        reads = reads.unionByName(flatten_reads(tables["probe_reads"]))
    return segment_copy_number(
        reads, tables.tumor_normal_pairs(), tables["contigs"], rules
    )


def _compare_genomes(
    tables: Tables, store: str | None, rules: AlleleCallingConfig
) -> DataFrame:
    reads = fetch_reads(tables, store)
    return tumor_normal.compare_reads(reads, tables.tumor_normal_pairs(), rules)


def _create_pairs_df(spark: SparkSession, pairs: Mapping[str, str]) -> DataFrame:
    return spark.createDataFrame(
        pa.table([list(pairs), list(pairs.values())], tumor_normal.PAIR_KEYS)
    )
