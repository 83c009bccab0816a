"""CIGAR-aware operators that account for clips, insertions, deletions and skips in reads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoframe.functions.arrays import list_sum
from genoframe.functions.reads import (
    ALIGNED_OPERATIONS,
    QUERY_CONSUMING_OPERATIONS,
    REFERENCE_CONSUMING_OPERATIONS,
    has_unknown_operation,
    is_mapped,
    read_length,
    sequence_bytes,
    cigar_unit_lengths,
    cigar_unit_offsets,
)
from genoframe.operators.depth import TRACK_KEYS
from genoframe.operators.intervals import with_depth_at_points, compute_depth_runs


def filter_valid_cigar(reads: DataFrame) -> DataFrame:
    """Return the mapped reads that have a sequence and only known CIGAR operations."""
    has_valid_cigar = ~has_unknown_operation(F.col("cigar_units"))
    return reads.filter(is_mapped() & (read_length() > 0) & has_valid_cigar)


def explode_cigar_units(reads: DataFrame, **offsets: Sequence[str]) -> DataFrame:
    """Return one row per CIGAR unit with its operation, operation_length and start `pos`.

    Each keyword argument adds a column with the total length of the given operations before
    the unit.
    """
    offsets = {"_advance": REFERENCE_CONSUMING_OPERATIONS, **offsets}
    other_columns = reads.drop("cigar_units").columns
    units = F.arrays_zip(
        "cigar_units.operation", "cigar_units.operation_length", *offsets
    )
    return (
        reads.withColumns(
            {
                name: cigar_unit_offsets(operations)
                for name, operations in offsets.items()
            }
        )
        .select(*other_columns, F.inline(units))
        .withColumn("pos", F.col("pos") + F.col("_advance"))
        .drop("_advance")
    )


def aligned_depth_runs(reads: DataFrame) -> DataFrame:
    """Compute coverage runs, counting aligned bases as `depth` and deletions as n_deleted."""
    units = explode_cigar_units(
        filter_valid_cigar(reads).select(*TRACK_KEYS, "pos", "cigar_units")
    )
    is_aligned = F.col("operation").isin(*ALIGNED_OPERATIONS)
    is_deletion = F.col("operation") == "DELETE"
    intervals = units.filter(is_aligned | is_deletion).withColumns(
        {"start_pos": F.col("pos"), "end_pos": F.col("pos") + F.col("operation_length")}
    )
    weights = {"depth": is_aligned.cast("int"), "n_deleted": is_deletion.cast("int")}
    return compute_depth_runs(intervals, TRACK_KEYS, weights)


def aligned_blocks(reads: DataFrame, *extra: str) -> DataFrame:
    """Split reads into gapless aligned blocks for use with operators that ignore the CIGAR.

    Inserted and clipped bases are dropped, as are reads whose CIGAR does not match the sequence
    length.
    """
    valid_reads = filter_valid_cigar(reads).filter(
        list_sum(cigar_unit_lengths(QUERY_CONSUMING_OPERATIONS)) == read_length()
    )
    required_columns = [
        *TRACK_KEYS,
        "pos",
        "mapping_quality",
        "cigar_units",
        sequence_bytes(),
        "aligned_quality",
    ]
    units = explode_cigar_units(
        valid_reads.select(*extra, *required_columns),
        first_base=QUERY_CONSUMING_OPERATIONS,
    )
    start = F.col("first_base").cast("int") + 1
    length = F.col("operation_length").cast("int")
    return units.filter(F.col("operation").isin(*ALIGNED_OPERATIONS)).select(
        *extra,
        *TRACK_KEYS,
        "pos",
        "mapping_quality",
        F.substring("aligned_sequence", start, length)
        .cast("string")
        .alias("aligned_sequence"),
        F.slice("aligned_quality", start, length).alias("aligned_quality"),
    )


def indel_events(reads: DataFrame) -> DataFrame:
    """Return each indel with counts of the distinct reads that support it and span its start."""
    distinct_reads = (
        filter_valid_cigar(reads)
        .select("read_id", *TRACK_KEYS, "pos", "cigar_units")
        .distinct()
    )
    read_spans = distinct_reads.select(
        *TRACK_KEYS,
        F.col("pos").alias("start_pos"),
        (
            F.col("pos") + list_sum(cigar_unit_lengths(REFERENCE_CONSUMING_OPERATIONS))
        ).alias("end_pos"),
    )
    indel_operations = ["INSERT", "DELETE"]
    events = (
        explode_cigar_units(
            distinct_reads.filter(
                F.arrays_overlap("cigar_units.operation", F.lit(indel_operations))
            )
        )
        .filter(F.col("operation").isin(indel_operations))
        .withColumnsRenamed({"operation": "kind", "operation_length": "indel_length"})
        .groupBy(*TRACK_KEYS, "pos", "kind", "indel_length")
        .agg(F.count_distinct("read_id").alias("n_supporting"))
    )
    return with_depth_at_points(events, read_spans, TRACK_KEYS).withColumnRenamed(
        "depth", "n_spanning"
    )
