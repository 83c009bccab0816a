"""Genotype calling for sequenced samples at known SNPs.

A base of quality q has error probability e = 10^(-q/10), split evenly among the other three bases.
A genotype's likelihood is the product, over the bases that match the reference or alternate
allele, of the mean probability of observing that base given each of the genotype's two alleles.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from genoframe.functions.contigs import normalized_contig
from genoframe.functions.reads import is_well_mapped
from genoframe.operators.alignments import aligned_blocks
from genoframe.operators.depth import TRACK_KEYS
from genoframe.operators.groups import join_group_aggregate, deduplicate
from genoframe.operators.linkage import filter_biallelic
from genoframe.operators.pileups import get_reads_at_loci
from genoframe.sources.folders import checkpointed
from genoframe.sources.schemas import VARIANT_RECORDS_SCHEMA

SNP_KEYS = ("contig", "start_pos", "reference_bases", "alternate")
GENOTYPES = ("0/0", "0/1", "1/1")


def get_distinct_snps(variants: DataFrame) -> DataFrame:
    """Return the distinct biallelic SNPs with ACGT alleles, using the `SNP_KEYS` columns."""
    snps = (
        filter_biallelic(variants)
        .withColumn("alternate", F.get("alternate_bases", 0))
        .select(*SNP_KEYS)
    )
    reference = F.col("reference_bases")
    alternate = F.col("alternate")
    is_snp = (
        reference.isin(*"ACGT") & alternate.isin(*"ACGT") & (reference != alternate)
    )
    return snps.filter(is_snp).distinct()


def call_genotypes(
    reads: DataFrame, snps: DataFrame, min_mapping_quality: int, min_base_quality: int
) -> DataFrame:
    """Call a genotype for each read group set and SNP with passing bases.

    Returns n_ref, n_alt, log10 `likelihoods` and the maximum-likelihood `genotype` (the first on a
    tie). genotype_quality is ten times the difference between the two highest log10 likelihoods.
    Bases are positioned using the CIGAR on normalised contigs, and duplicates are counted once.
    """
    snps = checkpointed(snps)
    normalized_reads = reads.withColumn("contig", normalized_contig("contig"))
    blocks = aligned_blocks(
        normalized_reads.filter(is_well_mapped(min_mapping_quality)), "read_id"
    )
    bases = (
        get_reads_at_loci(blocks, snps.selectExpr("contig", "start_pos AS pos"))
        .filter(F.col("quality") >= max(min_base_quality, 1))
        .selectExpr("read_id", *TRACK_KEYS, "locus AS start_pos", "base", "quality")
    )
    base_counts = (
        deduplicate(bases, "read_id", "start_pos").groupBy(*bases.columns[1:]).count()
    )

    error_prob = F.pow(10, -F.col("quality") / 10)
    log_match = F.log1p(-error_prob) / math.log(10)
    log_mismatch = -F.col("quality") / 10 - math.log10(3)
    is_ref = F.col("base") == F.col("reference_bases")
    is_alt = F.col("base") == F.col("alternate")
    base_log_likelihoods = [
        F.when(is_ref, log_match).otherwise(log_mismatch),
        F.log10(1 / 2 - error_prob / 3),
        F.when(is_alt, log_match).otherwise(log_mismatch),
    ]
    sorted_likelihoods = F.sort_array("likelihoods", asc=False)
    best_index = F.array_position("likelihoods", sorted_likelihoods[0]).cast("int")
    return (
        join_group_aggregate(base_counts, snps, ["contig", "start_pos"])
        .filter(is_ref | is_alt)
        .groupBy("read_group_set_id", *SNP_KEYS)
        .agg(
            F.sum(is_ref.cast("int") * F.col("count")).alias("n_ref"),
            F.sum(is_alt.cast("int") * F.col("count")).alias("n_alt"),
            F.array(
                [F.sum(term * F.col("count")) for term in base_log_likelihoods]
            ).alias("likelihoods"),
        )
        .withColumn("genotype", F.element_at(F.lit(list(GENOTYPES)), best_index))
        .withColumn(
            "genotype_quality", 10 * (sorted_likelihoods[0] - sorted_likelihoods[1])
        )
    )


def calls_to_cohort(calls: DataFrame, cohort_id: str) -> tuple[DataFrame, DataFrame]:
    """Convert `call_genotypes` output to raw variant records (one per SNP) and their callsets."""
    callset_columns = [
        F.col("read_group_set_id").alias(name)
        for name in ("callset_id", "callset_name")
    ]
    call = F.struct(
        *callset_columns,
        F.split("genotype", "/").cast("array<int>").alias("genotype"),
        F.col("likelihoods").alias("genotype_likelihood"),
    )
    variant_set_id = F.lit(cohort_id).alias("variant_set_id")
    sites = calls.groupBy(*SNP_KEYS).agg(
        F.sort_array(F.collect_list(call)).alias("calls")
    )
    records = sites.select(
        F.concat_ws(":", F.lit(cohort_id), *SNP_KEYS).alias("variant_id"),
        variant_set_id,
        F.col("contig").alias("reference_name"),
        "start_pos",
        (F.col("start_pos") + 1).alias("end_pos"),
        "reference_bases",
        F.array("alternate").alias("alternate_bases"),
        "calls",
    )
    callsets = calls.select(
        *callset_columns, variant_set_id, F.lit(None).cast("string").alias("population")
    )
    return records.to(StructType.fromDDL(VARIANT_RECORDS_SCHEMA)), callsets.distinct()
