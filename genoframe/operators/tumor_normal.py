"""Compare tumors with their matched normals.

`pairs` has one row per tumor: tumor_set_id and normal_set_id. Tumors may share a normal, whose
reads are still counted only once. Both sides are combined in one aggregation to avoid a self-join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoframe.functions.contigs import MEGABASE, position_bin, normalized_contig
from genoframe.functions.reads import read_length
from genoframe.operators import bases
from genoframe.operators.bases import DEFAULT_CALLING_CONFIG, AlleleCallingConfig
from genoframe.operators.groups import join_group_aggregate
from genoframe.operators.intervals import point_join, range_length

PAIR_KEYS = ("tumor_set_id", "normal_set_id")
SIDE_PREFIXES = ("normal_", "tumor_")


def compare_reads(
    reads: DataFrame,
    pairs: DataFrame,
    config: AlleleCallingConfig = DEFAULT_CALLING_CONFIG,
) -> DataFrame:
    """Run `compare_base_counts` on the quality-filtered bases of each pair's reads."""
    pair_reads = reads.join(unpivot_pairs(pairs), "read_group_set_id", "left_semi")
    return compare_base_counts(bases.tally_reads(pair_reads, config), pairs, config)


def compare_base_counts(
    base_counts: DataFrame,
    pairs: DataFrame,
    config: AlleleCallingConfig = DEFAULT_CALLING_CONFIG,
) -> DataFrame:
    """Return one row per pair and position covered by both sides, flagging allele mismatches.

    The flag is `differs`. The columns of `bases.call_alleles` appear twice, prefixed with normal_
    and tumor_.
    """
    counts_by_side = base_counts.join(unpivot_pairs(pairs), "read_group_set_id")
    return (
        bases.call_alleles(
            counts_by_side, config, [*PAIR_KEYS, "contig"], SIDE_PREFIXES
        )
        .filter((F.col("normal_depth") > 0) & (F.col("tumor_depth") > 0))
        .withColumn("differs", F.col("normal_alleles") != F.col("tumor_alleles"))
    )


def explode_compared_bases(comparisons: DataFrame) -> DataFrame:
    """Explode compared positions to one row per base, with each side's frequency and `called` flag."""
    base_rows = bases.explode_bases(comparisons, "tumor_").withColumnRenamed(
        "n_bases", "tumor_bases"
    )
    for side in SIDE_PREFIXES:
        base_rows = base_rows.withColumns(
            {
                f"{side}frequency": F.get(f"{side}counts", "place")
                / F.col(f"{side}depth"),
                f"{side}called": F.contains(f"{side}alleles", "base"),
            }
        )
    return base_rows


def compute_recurrence(comparisons: DataFrame) -> DataFrame:
    """Count the compared pairs, differing pairs and differing patients (normals) per position."""
    differing_patient = F.when(F.col("differs"), F.col("normal_set_id"))
    return comparisons.groupBy("contig", "pos").agg(
        F.count("*").alias("n_compared"),
        F.count_if("differs").alias("n_differing"),
        F.count_distinct(differing_patient).alias("n_patients"),
    )


def compute_burden_by_gene(comparisons: DataFrame, genes: DataFrame) -> DataFrame:
    """Count compared and differing positions per gene and tumor, with the rate per megabase."""
    gene_ranges = genes.select("gene_id", "contig", "start_pos", "end_pos")
    return (
        point_join(comparisons, "pos", gene_ranges, ["contig"])
        .groupBy("gene_id", "tumor_set_id")
        .agg(
            F.count("*").alias("n_compared"), F.count_if("differs").alias("n_differing")
        )
        .withColumn(
            "per_megabase", MEGABASE * F.col("n_differing") / F.col("n_compared")
        )
    )


def find_novel_alleles(comparisons: DataFrame, variants: DataFrame) -> DataFrame:
    """Find bases called in a tumor but not in its normal that match no known single-base variant."""
    known_alleles = variants.filter(range_length() == 1).select(
        F.col("contig").alias("numbered_contig"),
        F.col("start_pos").alias("pos"),
        F.explode("alternate_bases").alias("base"),
    )
    return (
        explode_compared_bases(comparisons.filter("differs"))
        .filter(F.col("tumor_called") & ~F.col("normal_called"))
        .withColumn("numbered_contig", normalized_contig("contig"))
        .join(known_alleles.distinct(), known_alleles.columns, "left_anti")
        .drop("numbered_contig")
    )


def compute_depth_ratios(
    reads: DataFrame, pairs: DataFrame, bin_width: int = MEGABASE
) -> DataFrame:
    """Compute each side's base count and the tumor-to-normal `ratio` per pair, contig and bin.

    Each count is normalized by its side's total number of bases before taking the ratio.
    """
    bins = (
        reads.filter(read_length() > 0)
        .join(unpivot_pairs(pairs), "read_group_set_id")
        .groupBy("tumor_set_id", "contig", position_bin("pos", bin_width).alias("bin"))
        .agg(
            F.sum(read_length() * F.col("side")).alias("tumor_bases"),
            F.sum(read_length() * (1 - F.col("side"))).alias("normal_bases"),
        )
    )
    totals = bins.groupBy("tumor_set_id").agg(
        *(F.sum(f"{side}bases").alias(f"{side}total") for side in SIDE_PREFIXES)
    )
    normal_fraction, tumor_fraction = (
        F.try_divide(f"{side}bases", f"{side}total") for side in SIDE_PREFIXES
    )
    return join_group_aggregate(bins, totals, ["tumor_set_id"]).select(
        *bins.columns, F.try_divide(tumor_fraction, normal_fraction).alias("ratio")
    )


def unpivot_pairs(pairs: DataFrame) -> DataFrame:
    """Unpivot each pair into two read_group_set_id rows: the normal (side 0) and the tumor (side 1)."""
    set_ids = F.array("normal_set_id", "tumor_set_id")
    return pairs.select(
        *PAIR_KEYS, F.posexplode(set_ids).alias("side", "read_group_set_id")
    )
