"""Column expressions for flattened reads and their CIGAR alignment operations."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from genoframe.functions.arrow import flatten_lists, parent_row_indices, to_lists

# Minimum Phred scores for alignments and bases. Q30 is an error rate of 1 in 1,000.
MIN_MAPPING_QUALITY = 30
MIN_BASE_QUALITY = 30

# Maps each alignment operation to its SAM CIGAR code.
CIGAR_LETTERS = {
    "ALIGNMENT_MATCH": "M",
    "CLIP_HARD": "H",
    "CLIP_SOFT": "S",
    "DELETE": "D",
    "INSERT": "I",
    "PAD": "P",
    "SEQUENCE_MATCH": "=",
    "SEQUENCE_MISMATCH": "X",
    "SKIP": "N",
}
ALIGNED_OPERATIONS = ("ALIGNMENT_MATCH", "SEQUENCE_MATCH", "SEQUENCE_MISMATCH")
REFERENCE_CONSUMING_OPERATIONS = (*ALIGNED_OPERATIONS, "DELETE", "SKIP")
QUERY_CONSUMING_OPERATIONS = (*ALIGNED_OPERATIONS, "INSERT", "CLIP_SOFT")


def is_mapped() -> Column:
    """Check whether a read has both a contig and a position."""
    return F.col("contig").isNotNull() & F.col("pos").isNotNull()


def is_well_mapped(min_mapping_quality: int = MIN_MAPPING_QUALITY) -> Column:
    """Check whether a read is mapped with at least the given mapping quality; null if unknown."""
    return is_mapped() & (F.col("mapping_quality") >= min_mapping_quality)


def read_length() -> Column:
    """Return the number of bases, or 0 for a null sequence. Bases are ASCII, so one byte each."""
    return F.coalesce(F.octet_length("aligned_sequence"), F.lit(0))


def sequence_bytes() -> Column:
    """Cast the sequence to binary, which can be sliced by offset without a scan from the start."""
    return F.col("aligned_sequence").cast("binary").alias("aligned_sequence")


def read_end() -> Column:
    """Return the exclusive end position assuming an ungapped alignment, ignoring the CIGAR."""
    return F.col("pos") + read_length()


def has_unknown_operation(units: Column) -> Column:
    """Check whether any CIGAR unit has an operation that is not in `CIGAR_LETTERS`."""
    has_unknown = F.exists(
        units["operation"], lambda operation: _cigar_letter(operation).isNull()
    )
    return F.coalesce(has_unknown, F.lit(False))


def cigar_string(units: Column) -> Column:
    """Format CIGAR units as a string like 2S8M; empty for no units, null for unknown operations."""

    def format_unit(unit: Column) -> Column:
        return F.concat(
            unit["operation_length"].cast("string"), _cigar_letter(unit["operation"])
        )

    return F.when(
        ~has_unknown_operation(units), F.concat_ws("", F.transform(units, format_unit))
    )


def cigar_unit_lengths(operations: Sequence[str]) -> Column:
    """Return the length of each CIGAR unit, or 0 if its operation is not in `operations`."""
    return F.transform(
        "cigar_units",
        lambda unit: F.when(
            unit["operation"].isin(*operations), unit["operation_length"]
        ).otherwise(0),
    )


def cigar_unit_offsets(operations: Sequence[str]) -> Column:
    """Return, for each CIGAR unit, the total length of the preceding units in `operations`.

    A prefix sum built with `aggregate` copies its array at every step, which is quadratic for
    long reads with thousands of units. This Arrow UDF runs in linear time.
    """
    return F.arrow_udf(_exclusive_prefix_sums, "array<bigint>")(
        cigar_unit_lengths(operations)
    )


def _cigar_letter(operation: Column) -> Column:
    entries = ",".join(f"{name}:{letter}" for name, letter in CIGAR_LETTERS.items())
    return F.try_element_at(F.str_to_map(F.lit(entries)), operation)


def _exclusive_prefix_sums(lists: pa.Array) -> pa.Array:
    values, offsets = flatten_lists(lists)
    prefix_sums = np.r_[0, values.cumsum()]
    return to_lists(
        prefix_sums[:-1] - prefix_sums[offsets[parent_row_indices(offsets)]], offsets
    )
