"""Sample identity checks: concordance between two measurements of the same individual."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoframe.functions.arrays import list_length
from genoframe.functions.genotypes import genotype_calls, is_complete
from genoframe.functions.variants import is_variant_by_alternates
from genoframe.operators.bases import (
    DEFAULT_CALLING_CONFIG,
    LOCUS_KEYS,
    AlleleCallingConfig,
    call_alleles,
    pack_base_counts,
)
from genoframe.operators.carriers import explode_calls
from genoframe.operators.groups import hint_shuffle_join
from genoframe.operators.pileups import count_bases, get_passing_bases_at_loci


def compute_read_concordance(
    reads: DataFrame,
    variants: DataFrame,
    read_group_sets: DataFrame,
    min_depth: int,
    config: AlleleCallingConfig = DEFAULT_CALLING_CONFIG,
) -> DataFrame:
    """Compute concordance between reads and SNP calls for each read group set with a callset_id.

    Calls at biallelic SNPs are compared where the set has at least `min_depth` passing bases. A
    call is concordant if the alleles called from those bases exactly match the genotype's alleles.
    Duplicate rows are counted once.
    """
    set_to_callset = read_group_sets.select("read_group_set_id", "callset_id").dropna()
    snps = variants.filter(
        (F.length("reference_bases") == 1)
        & (list_length("alternate_bases") == 1)
        & (F.length(F.get("alternate_bases", 0)) == 1)
    )
    genotype_bases = F.transform("genotype", lambda allele: F.get("letters", allele))
    expected = (
        snps.select(
            "variant_id",
            "contig",
            F.col("start_pos").alias("pos"),
            F.array_prepend("alternate_bases", F.col("reference_bases")).alias(
                "letters"
            ),
            F.posexplode(genotype_calls()).alias("call_index", "call"),
        )
        .select("*", "call.*")
        .filter(is_complete("genotype") & (F.array_max("genotype") <= 1))
        .join(set_to_callset, "callset_id")
        .withColumn(
            "expected", F.concat_ws("", F.sort_array(F.array_distinct(genotype_bases)))
        )
        .select("variant_id", "call_index", *LOCUS_KEYS, "expected")
        .distinct()
    )
    loci = snps.select("contig", F.col("start_pos").alias("pos"))
    observed = call_alleles(
        pack_base_counts(count_bases(get_passing_bases_at_loci(reads, loci, config))),
        config,
    )
    counts = (
        expected.join(
            hint_shuffle_join(observed.filter(F.col("depth") >= min_depth)),
            list(LOCUS_KEYS),
        )
        .groupBy("read_group_set_id")
        .agg(
            F.count("*").alias("n_compared"),
            F.count_if(F.col("alleles") == F.col("expected")).alias("n_agreeing"),
        )
    )
    return (
        set_to_callset.join(counts, "read_group_set_id", "left")
        .fillna(0)
        .withColumn("concordance", F.try_divide("n_agreeing", "n_compared"))
    )


def find_same_name_pairs(callsets: DataFrame) -> DataFrame:
    """Return pairs (callset_a < callset_b) of samples that share a name across cohorts."""
    a, b = callsets.alias("a"), callsets.alias("b")
    return (
        a.join(b, "callset_name")
        .filter("a.callset_id < b.callset_id AND a.variant_set_id <> b.variant_set_id")
        .selectExpr("a.callset_id AS callset_a", "b.callset_id AS callset_b")
    )


def compute_genotype_concordance(variants: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each sample pair, count the sites genotyped in both samples and those that match.

    A sample is genotyped at a site if all its complete calls there agree, ignoring allele order.
    """
    paired_callsets = pairs.select(
        F.explode(F.array("callset_a", "callset_b")).alias("callset_id")
    )
    genotypes = (
        explode_calls(variants.filter(is_variant_by_alternates()))
        .join(paired_callsets.distinct(), "callset_id", "left_semi")
        .filter(is_complete("genotype"))
        .withColumn("genotype", F.sort_array("genotype"))
        .groupBy("site_key", "callset_id")
        .agg(F.min("genotype").alias("genotype"), F.max("genotype").alias("highest"))
        .filter(F.col("genotype") == F.col("highest"))
    )
    genotypes_a = genotypes.selectExpr(
        "site_key", "callset_id AS callset_a", "genotype AS genotype_a"
    )
    genotypes_b = genotypes.selectExpr(
        "site_key", "callset_id AS callset_b", "genotype AS genotype_b"
    )
    counts = (
        genotypes_a.join(pairs, "callset_a")
        .join(hint_shuffle_join(genotypes_b), ["site_key", "callset_b"])
        .groupBy("callset_a", "callset_b")
        .agg(
            F.count("*").alias("n_compared"),
            F.count_if(F.col("genotype_a") == F.col("genotype_b")).alias("n_equal"),
        )
    )
    return (
        pairs.join(counts, ["callset_a", "callset_b"], "left")
        .fillna(0)
        .withColumn("concordance", F.try_divide("n_equal", "n_compared"))
    )
