"""Pileups: the reads that cover a locus, aligned by reference position."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoframe.functions.reads import is_mapped, is_well_mapped, read_end
from genoframe.operators.bases import (
    DEFAULT_CALLING_CONFIG,
    LOCUS_KEYS,
    AlleleCallingConfig,
)
from genoframe.operators.depth import TRACK_KEYS
from genoframe.operators.groups import join_group_aggregate, add_row_index, deduplicate
from genoframe.operators.intervals import points_to_ranges, overlap_join
from genoframe.operators.regions import Locus, Region

PILEUP_KEYS = (*TRACK_KEYS, "locus")


def get_reads_at_locus(reads: DataFrame, locus: Locus, flank: int) -> DataFrame:
    """Like `get_reads_at_loci` for one locus, scanning back at most `flank` positions."""
    scan_region = Region(locus.contig, locus.pos - flank, locus.pos + 1)
    pileup_reads = reads.filter(scan_region.holds_read() & (read_end() > locus.pos))
    return _with_base_at_locus(
        pileup_reads.withColumn("locus", F.lit(locus.pos).cast("long"))
    )


def get_reads_at_loci(reads: DataFrame, loci: DataFrame) -> DataFrame:
    """Return one row per read and distinct (contig, pos) in `loci` that the read covers.

    Adds that position as `locus`, along with the read_offset, base and quality at it.
    """
    positions = points_to_ranges(loci.select("contig", "pos").distinct())
    read_ranges = reads.filter(is_mapped()).withColumns(
        {"start_pos": F.col("pos"), "end_pos": read_end()}
    )
    pileup_reads = overlap_join(read_ranges, positions, ["contig"])
    return _with_base_at_locus(
        pileup_reads.select(*reads.columns, F.col("range_start").alias("locus"))
    )


def get_passing_bases_at_loci(
    reads: DataFrame,
    loci: DataFrame,
    config: AlleleCallingConfig = DEFAULT_CALLING_CONFIG,
) -> DataFrame:
    """Return the set, contig, pos and base of each distinct read at the given loci.

    Only bases that pass the mapping and base quality thresholds are kept. Supports streaming input.
    """
    bases = (
        get_reads_at_loci(
            reads.filter(is_well_mapped(config.min_mapping_quality)), loci
        )
        .filter(F.col("quality") >= config.min_base_quality)
        .select("read_id", *TRACK_KEYS, F.col("locus").alias("pos"), "base")
    )
    return deduplicate(bases, "read_id", "pos")


def count_bases(bases: DataFrame) -> DataFrame:
    """Aggregate `get_passing_bases_at_loci` output into n_bases per set, position and base."""
    return bases.groupBy(*LOCUS_KEYS, "base").agg(F.count("*").alias("n_bases"))


def compute_pileup_origins(pileup_reads: DataFrame) -> DataFrame:
    """Return the leftmost read start (`origin`) and n_reads per set and locus."""
    return pileup_reads.groupBy(*PILEUP_KEYS).agg(
        F.min("pos").alias("origin"), F.count("*").alias("n_reads")
    )


def with_indents(pileup_reads: DataFrame) -> DataFrame:
    """Add `indent`, the offset of each read's start from the origin of its pileup."""
    with_origins = join_group_aggregate(
        pileup_reads, compute_pileup_origins(pileup_reads), PILEUP_KEYS
    )
    return with_origins.select(
        *pileup_reads.columns, (F.col("pos") - F.col("origin")).alias("indent")
    )


def render_pileups(pileup_reads: DataFrame) -> DataFrame:
    """Render each pileup as text, in rows of set, contig, locus, line_no, read_id and line.

    Marker lines above and below point at the locus. Each read's base quality at the locus is
    inserted after that base:

           v
        ACGT(33) A
          GT(07) ACC
           ^
    """
    annotated = pileup_reads.select(
        *PILEUP_KEYS, "pos", "read_id", _annotated_sequence().alias("text")
    )
    indexed_reads = add_row_index(
        annotated, [*PILEUP_KEYS, "pos", "read_id"], "row"
    ).frame
    pileups = indexed_reads.groupBy(*PILEUP_KEYS).agg(
        F.min("pos").alias("origin"),
        F.min("row").alias("first_row"),
        F.count("*").alias("n_reads"),
    )
    read_lines = join_group_aggregate(indexed_reads, pileups, PILEUP_KEYS).withColumn(
        "line_no", F.col("row") - F.col("first_row") + 1
    )
    marker_lines = pileups.selectExpr(
        "*", "locus AS pos", "stack(2, 0L, 'v', n_reads + 1, '^') AS (line_no, text)"
    )
    indent = F.repeat(F.lit(" "), (F.col("pos") - F.col("origin")).cast("int"))
    return read_lines.unionByName(marker_lines, allowMissingColumns=True).select(
        *PILEUP_KEYS, "line_no", "read_id", F.concat(indent, "text").alias("line")
    )


def _with_base_at_locus(pileup_reads: DataFrame) -> DataFrame:
    offset = F.col("locus") - F.col("pos")
    return pileup_reads.withColumns(
        {
            "read_offset": offset,
            "base": F.substring("aligned_sequence", offset.cast("int") + 1, 1),
            "quality": F.get("aligned_quality", offset.cast("int")),
        }
    )


def _annotated_sequence() -> Column:
    quality = F.col("quality")
    quality_label = F.when(quality.isNull(), "(??) ").otherwise(
        F.format_string("(%02d) ", quality)
    )
    return F.overlay(
        "aligned_sequence", quality_label, F.col("read_offset").cast("int") + 2, 0
    )
