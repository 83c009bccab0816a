"""Conversion between source reads with nested alignments and the flat reads used by operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from genoframe.functions.reads import cigar_string
from genoframe.sources.schemas import ALIGNED_READS_SCHEMA, CIGAR_UNITS_TYPE, INFO_TYPE

FLAT_READS_SCHEMA = f"""
    read_id string, read_group_set_id string, fragment_name string, fragment_length int,
    contig string, pos bigint, mapping_quality int, cigar string, cigar_units {CIGAR_UNITS_TYPE},
    aligned_sequence string, aligned_quality array<int>, mate_contig string, mate_pos bigint,
    info {INFO_TYPE}"""


def flatten_reads(nested_reads: DataFrame) -> DataFrame:
    """Flatten reads to `FLAT_READS_SCHEMA`, leaving contig names unchanged.

    A missing alignment or mate yields nulls, as do fields absent from the input schema.
    Unused columns add no cost, since Spark prunes them from the scan.
    """
    full_schema = StructType.fromDDL(ALIGNED_READS_SCHEMA)
    if nested_reads.schema != full_schema:
        nested_reads = nested_reads.to(full_schema)
    cigar_units = F.col("alignment.cigar")
    return nested_reads.select(
        "read_id",
        "read_group_set_id",
        "fragment_name",
        "fragment_length",
        F.col("alignment.position.reference_name").alias("contig"),
        F.col("alignment.position.position").alias("pos"),
        "alignment.mapping_quality",
        F.when(F.col("alignment").isNotNull(), cigar_string(cigar_units)).alias(
            "cigar"
        ),
        cigar_units.alias("cigar_units"),
        "aligned_sequence",
        "aligned_quality",
        F.col("next_mate_position.reference_name").alias("mate_contig"),
        F.col("next_mate_position.position").alias("mate_pos"),
        "info",
    )


def nest_reads(reads: DataFrame) -> DataFrame:
    """Invert `flatten_reads`. An alignment or position whose fields are all null becomes null."""

    def struct_or_null(*fields: Column | str) -> Column:
        return F.when(F.greatest(*map(F.isnotnull, fields)), F.struct(*fields))

    read_struct = F.struct(
        "read_id",
        "read_group_set_id",
        "fragment_name",
        "fragment_length",
        "aligned_sequence",
        "aligned_quality",
        struct_or_null(
            struct_or_null("contig", "pos"), "mapping_quality", "cigar_units"
        ),
        struct_or_null("mate_contig", "mate_pos"),
        "info",
    )
    return reads.select(
        read_struct.cast(f"struct<{ALIGNED_READS_SCHEMA}>").alias("read")
    ).select("read.*")
