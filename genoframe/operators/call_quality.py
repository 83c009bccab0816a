"""Quality control of variant records and calls. Rows that share a variant_id are duplicates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genoframe.functions.arrays import list_length
from genoframe.functions.contigs import normalized_contig
from genoframe.functions.genotypes import (
    call_count,
    genotype_calls,
    is_carrier,
    is_complete,
)
from genoframe.functions.variants import is_variant_by_alternates
from genoframe.operators.groups import drop_rare_duplicates


def audit_contig_names(records: DataFrame, contigs: DataFrame) -> DataFrame:
    """Report the normalised contig, status, n_records and n_calls per set and raw contig name."""
    status = (
        F.when(F.col("contig").isNull(), "dropped")
        .when(F.col("contig_length").isNotNull(), "known")
        .otherwise("unknown")
    )
    return (
        records.groupBy("variant_set_id", "reference_name")
        .agg(F.count("*").alias("n_records"), F.sum(call_count()).alias("n_calls"))
        .withColumn("contig", normalized_contig("reference_name"))
        .join(contigs, "contig", "left")
        .withColumn("status", status)
        .select(
            "variant_set_id",
            "reference_name",
            "contig",
            "status",
            "n_records",
            "n_calls",
        )
    )


def audit_calls(records: DataFrame, callsets: DataFrame) -> DataFrame:
    """Validate the calls of deduplicated records, returning one row per call and `problem`."""
    has_duplicate_samples = (
        list_length(F.array_distinct("calls.callset_id")) < call_count()
    )
    calls = (
        records.select(
            "variant_id",
            "variant_set_id",
            list_length("alternate_bases").alias("highest_allele"),
            has_duplicate_samples.alias("has_repeats"),
            genotype_calls().alias("calls"),
        )
        .select("*", F.posexplode_outer("calls").alias("call_index", "call"))
        .select("*", "call.*")
        .dropna(subset="call_index")
        .join(
            callsets.selectExpr("callset_id", "variant_set_id AS own_set"),
            "callset_id",
            "left",
        )
    )
    min_allele = F.array_min("genotype")
    max_allele = F.array_max("genotype")
    checks = {
        "unknown_sample": F.col("own_set").isNull(),
        "wrong_set": F.col("own_set") != F.col("variant_set_id"),
        "empty_genotype": list_length("genotype") == 0,
        "bad_allele": (min_allele < -1) | (max_allele > F.col("highest_allele")),
    }
    # Only shuffle calls that fail a check or belong to a record with duplicate samples.
    flagged_calls = (
        calls.withColumns(checks)
        .filter(F.greatest("has_repeats", *checks))
        .select("variant_id", "call_index", "variant_set_id", "callset_id", *checks)
        .distinct()
    )
    first_call_index = F.min("call_index").over(
        Window.partitionBy("variant_id", "callset_id")
    )
    problems = F.array(
        [F.when(F.col(name), name) for name in (*checks, "repeated_sample")]
    )
    return (
        flagged_calls.withColumn(
            "repeated_sample", F.col("call_index") > first_call_index
        )
        .withColumn("problem", F.explode(problems))
        .dropna(subset="problem")
        .select("variant_id", "call_index", "problem", "variant_set_id", "callset_id")
    )


def count_genotypes(variants: DataFrame, callsets: DataFrame) -> DataFrame:
    """Return genotype counts, private variant count and call_rate for each sample in `callsets`.

    Variants are deduplicated by variant_id before counting.
    """
    carriers = F.filter("calls", lambda call: is_carrier(call["genotype"]))[
        "callset_id"
    ]
    has_single_carrier = F.array_min("carriers") == F.array_max("carriers")
    carrier_call_index = F.array_position("calls.callset_id", F.get("carriers", 0)) - 1
    records = variants.filter(is_variant_by_alternates()).withColumn(
        "calls", genotype_calls()
    )
    calls = (
        drop_rare_duplicates(records, "variant_id")
        .withColumn("carriers", carriers)
        .select(
            "calls",
            F.when(has_single_carrier, carrier_call_index).alias("private_index"),
        )
        .select("private_index", F.posexplode("calls").alias("call_index", "call"))
        .select("*", "call.*")
    )
    min_allele = F.array_min("genotype")
    max_allele = F.array_max("genotype")
    counts = calls.groupBy("callset_id").agg(
        F.count("*").alias("n_calls"),
        (F.count("*") - F.count_if(is_complete("genotype"))).alias("n_incomplete"),
        F.count_if((min_allele == 0) & (max_allele == 0)).alias("n_hom_ref"),
        F.count_if((min_allele >= 0) & (min_allele < max_allele)).alias("n_het"),
        F.count_if((min_allele > 0) & (min_allele == max_allele)).alias("n_hom_alt"),
        F.count_if(F.col("call_index") == F.col("private_index")).alias("n_private"),
    )
    return (
        callsets.select("callset_id")
        .join(counts, "callset_id", "left")
        .fillna(0)
        .withColumn("call_rate", 1 - F.try_divide("n_incomplete", "n_calls"))
    )
