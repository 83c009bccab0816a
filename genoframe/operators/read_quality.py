"""Read quality control. Rows with the same read_id are duplicate records of one read."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoframe.functions.arrays import list_length, list_sum
from genoframe.functions.reads import (
    QUERY_CONSUMING_OPERATIONS,
    has_unknown_operation,
    is_mapped,
    is_well_mapped,
    read_end,
    read_length,
    cigar_unit_lengths,
)
from genoframe.operators.bases import DEFAULT_CALLING_CONFIG, AlleleCallingConfig
from genoframe.operators.groups import join_group_aggregate

PLACEMENT_KEYS = ("contig", "pos", "mate_contig", "mate_pos")

# 2^15 HyperLogLog registers give a standard error of 0.6%.
SKETCH_BITS = 15


def audit_reads(reads: DataFrame, contigs: DataFrame) -> DataFrame:
    """Count the rows, distinct reads and distinct reads failing each quality check, per set."""
    length = read_length()
    has_unknown_op = has_unknown_operation(F.col("cigar_units"))
    cigar_length = list_sum(cigar_unit_lengths(QUERY_CONSUMING_OPERATIONS))
    defects = {
        "n_unmapped": ~is_mapped(),
        "n_unknown_contig": is_mapped() & F.col("contig_length").isNull(),
        "n_past_end": read_end() > F.col("contig_length"),
        "n_no_sequence": length == 0,
        "n_quality_mismatch": list_length("aligned_quality") != length,
        "n_unknown_operation": has_unknown_op,
        "n_cigar_mismatch": is_mapped()
        & (length > 0)
        & ~has_unknown_op
        & (cigar_length != length),
    }
    return (
        reads.join(contigs, "contig", "left")
        .withColumns(defects)
        .groupBy("read_group_set_id", "read_id", *defects)
        .agg(F.count("*").alias("n_copies"))
        .groupBy("read_group_set_id")
        .agg(
            F.sum("n_copies").alias("n_rows"),
            F.count("*").alias("n_reads"),
            *(F.count_if(defect).alias(defect) for defect in defects),
        )
    )


def compute_cycle_qualities(
    reads: DataFrame, config: AlleleCallingConfig = DEFAULT_CALLING_CONFIG
) -> DataFrame:
    """Return the total, scored and passing base counts and mean quality per set and base_index."""
    quality = F.get("aligned_quality", "base_index")
    is_passing = F.col("well_mapped") & (quality >= config.min_base_quality)
    return (
        reads.filter(read_length() > 0)
        .select(
            "read_group_set_id",
            "aligned_quality",
            is_well_mapped(config.min_mapping_quality).alias("well_mapped"),
            F.explode(F.sequence(F.lit(0), read_length() - 1)).alias("base_index"),
        )
        .groupBy("read_group_set_id", "base_index")
        .agg(
            F.count("*").alias("n_bases"),
            F.count(quality).alias("n_scored"),
            F.avg(quality).alias("mean_quality"),
            F.count_if(is_passing).alias("n_passing"),
        )
    )


def pair_mates(reads: DataFrame) -> DataFrame:
    """Return n_reads and status per set and fragment, plus position and span for proper pairs."""
    mapped_contig = F.when(is_mapped(), F.col("contig"))
    fragments = (
        reads.filter(F.col("fragment_name").isNotNull() & (read_length() > 0))
        .withColumn("end_pos", read_end())
        .select(
            "read_id", "read_group_set_id", "fragment_name", "contig", "pos", "end_pos"
        )
        .distinct()
        .groupBy("read_group_set_id", "fragment_name")
        .agg(
            F.count("*").alias("n_reads"),
            F.count(mapped_contig).alias("n_mapped"),
            F.min(mapped_contig).alias("contig"),
            F.max(mapped_contig).alias("other_contig"),
            F.min("pos").alias("start_pos"),
            (F.max("end_pos") - F.min("pos")).alias("span"),
        )
    )
    status = (
        F.when(F.col("n_reads") == 1, "single")
        .when(F.col("n_reads") > 2, "multiple")
        .when(F.col("n_mapped") == 0, "unmapped")
        .when(F.col("n_mapped") == 1, "half_mapped")
        .when(F.col("contig") != F.col("other_contig"), "split")
        .otherwise("paired")
    )
    is_paired = F.col("status") == "paired"
    return fragments.withColumn("status", status).select(
        "read_group_set_id",
        "fragment_name",
        "n_reads",
        "status",
        *(
            F.when(is_paired, F.col(name)).alias(name)
            for name in ("contig", "start_pos", "span")
        ),
    )


def find_pcr_duplicates(reads: DataFrame) -> DataFrame:
    """Return the PCR duplicate reads, each with its group's kept_read_id and group_size.

    Reads are grouped by set, alignment position and mate position. Each group keeps the read with
    the highest sum of base qualities, with ties broken by the lowest read_id.
    """
    group_keys = ["read_group_set_id", *PLACEMENT_KEYS]
    scored_reads = (
        reads.filter(is_mapped() & (read_length() > 0) & F.col("read_id").isNotNull())
        .select("read_id", *group_keys, (-list_sum("aligned_quality")).alias("rank"))
        .distinct()
    )
    groups = scored_reads.groupBy(*group_keys).agg(
        F.min(F.struct("rank", "read_id"))["read_id"].alias("kept_read_id"),
        F.count("*").alias("group_size"),
    )
    return (
        join_group_aggregate(
            scored_reads, groups.filter(F.col("group_size") > 1), group_keys
        )
        .filter(F.col("read_id") != F.col("kept_read_id"))
        .select("read_id", "read_group_set_id", "kept_read_id", "group_size")
    )


def estimate_library_complexity(reads: DataFrame) -> DataFrame:
    """Count the mapped rows (n_reads) and approximate distinct n_placements per set."""
    sketch = F.hll_sketch_agg(F.xxhash64(*PLACEMENT_KEYS), SKETCH_BITS)
    return (
        reads.filter(is_mapped())
        .groupBy("read_group_set_id")
        .agg(
            F.count("*").alias("n_reads"),
            F.least(F.count("*"), F.hll_sketch_estimate(sketch)).alias("n_placements"),
        )
    )
