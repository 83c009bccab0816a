"""Region queries over reads, and pileups at loci.

With `store`, a plan reads only the bins it needs from the `reads_binned_store` output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoframe.functions.reads import MIN_MAPPING_QUALITY, is_mapped, is_well_mapped
from genoframe.operators import pileups
from genoframe.operators.depth import TRACK_KEYS
from genoframe.operators.intervals import points_to_ranges
from genoframe.operators.regions import (
    Locus,
    Region,
    RegionLists,
    filter_reads_by_region_lists,
    filter_reads_by_regions,
)
from genoframe.plans.defaults import CORIANDER_SNP
from genoframe.sources.tables import Tables
from genoframe.stores.read_store import fetch_reads


def reads_region_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    regions: RegionLists | None = None,
    store: str | None = None,
) -> DataFrame:
    """Return the reads that start in their set's `regions`, which default to its scan_regions.

    Duplicate rows are preserved.
    """
    tables = Tables(spark, data_dir)
    if regions is None:
        scan_regions = tables["scan_regions"]
        reads = filter_reads_by_regions(
            fetch_reads(tables, store, scan_regions), scan_regions
        )
    else:
        reads = filter_reads_by_region_lists(
            fetch_reads(tables, store, regions), regions
        )
    return reads.select(
        "read_id", *TRACK_KEYS, "pos", "mapping_quality", "aligned_sequence"
    )


def reads_genome_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = (),
    min_mapping_quality: int = MIN_MAPPING_QUALITY,
    store: str | None = None,
) -> DataFrame:
    """Summarize each set's mapped reads per contig, including X, Y and unlisted contigs."""
    reads = fetch_reads(Tables(spark, data_dir), store, sets=sets).filter(is_mapped())
    return reads.groupBy(*TRACK_KEYS).agg(
        F.count("*").alias("n_reads"),
        F.count_if(is_well_mapped(min_mapping_quality)).alias("n_passing"),
        F.avg("mapping_quality").alias("mean_mapping_quality"),
        F.min("pos").alias("first_pos"),
        F.max("pos").alias("last_pos"),
    )


def pileup_report(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = (),
    locus: Locus = CORIANDER_SNP,
    flank: int = 1000,
    store: str | None = None,
) -> DataFrame:
    """Render each set's text pileup at one locus, with every read's base quality at that locus.

    Reads that start more than `flank` positions before the locus are not searched.
    """
    search_region = Region(locus.contig, max(locus.pos - flank, 0), locus.pos + 1)
    reads = fetch_reads(Tables(spark, data_dir), store, search_region, sets)
    covering_reads = pileups.get_reads_at_locus(reads, locus, flank)
    lines = pileups.render_pileups(covering_reads).drop("contig", "locus")
    return lines.orderBy("read_group_set_id", "line_no")


def pileup_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = (),
    store: str | None = None,
) -> DataFrame:
    """Render each set's text pileup at every position of the SNP panel, for manual review."""
    return pileups.render_pileups(
        _load_panel_reads(Tables(spark, data_dir), store, sets)
    )


def panel_pileups(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = (),
    store: str | None = None,
) -> DataFrame:
    """List the distinct reads covering each locus of the SNP panel, with their base and quality."""
    tables = Tables(spark, data_dir)
    loci = tables["snp_loci"]
    base_columns = ["read_offset", "base", "quality"]
    covering_reads = _load_panel_reads(tables, store, sets)
    distinct_reads = covering_reads.select(
        "read_id", *pileups.PILEUP_KEYS, "pos", *base_columns
    ).distinct()
    return (
        pileups.with_indents(distinct_reads)
        .join(loci.withColumnRenamed("pos", "locus"), ["contig", "locus"])
        .select("locus_id", "read_id", "read_group_set_id", *base_columns, "indent")
    )


def _load_panel_reads(
    tables: Tables, store: str | None, sets: Sequence[str]
) -> DataFrame:
    loci = tables["snp_loci"]
    reads = fetch_reads(tables, store, points_to_ranges(loci), sets, reaching=True)
    return pileups.get_reads_at_loci(reads, loci)
