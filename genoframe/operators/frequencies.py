"""Allele frequencies computed from genotype calls."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genoframe.functions.arrays import empty_if_null, list_length, list_sum
from genoframe.functions.genotypes import genotype_calls
from genoframe.functions.variants import is_variant_by_alternates
from genoframe.operators.groups import hint_shuffle_join


def with_allele_counts(variants: DataFrame) -> DataFrame:
    """Add `allele_counts` (one per alternate) and `allele_number` (total valid called alleles)."""

    def count_occurrences(allele: Column) -> Column:
        return F.size("entries") - F.size(F.array_remove("entries", allele))

    n_alternates = list_length("alternate_bases")
    return (
        variants.withColumn(
            "entries", empty_if_null(F.flatten(F.array_compact("calls.genotype")))
        )
        .withColumn(
            "counts", F.transform(F.sequence(F.lit(0), n_alternates), count_occurrences)
        )
        .withColumn("allele_number", list_sum("counts"))
        .withColumn(
            "allele_counts", F.slice("counts", 2, n_alternates).cast("array<bigint>")
        )
        .drop("entries", "counts")
    )


def refresh_af_annotation(variants: DataFrame) -> DataFrame:
    """Set each record's INFO AF to its observed frequencies, or remove it if there are none."""
    allele_number = F.col("allele_number")
    observed_af = F.transform(
        "allele_counts", lambda count: (count / allele_number).cast("string")
    )
    info_without_af = F.map_filter("info", lambda key, _: key != "AF")
    info_with_af = F.map_concat(
        F.coalesce(info_without_af, F.create_map()),
        F.create_map(F.lit("AF"), observed_af),
    )
    info = F.when(
        is_variant_by_alternates() & (allele_number > 0), info_with_af
    ).otherwise(info_without_af)
    return (
        with_allele_counts(variants).withColumn("info", info).select(variants.columns)
    )


def compute_alternate_frequencies(variants: DataFrame) -> DataFrame:
    """Compute allele_count, allele_number and af per record and alternate (1-based alt_index)."""
    alternates = F.arrays_zip("alternate_bases", "allele_counts")
    return (
        with_allele_counts(variants)
        .select(
            "variant_id",
            "allele_number",
            F.posexplode(alternates).alias("place", "allele"),
        )
        .select(
            "variant_id",
            (F.col("place") + 1).alias("alt_index"),
            F.col("allele.alternate_bases").alias("alternate"),
            F.col("allele.allele_counts").alias("allele_count"),
            "allele_number",
            F.try_divide("allele.allele_counts", "allele_number").alias("af"),
        )
    )


def compute_population_frequencies(
    variants: DataFrame, callsets: DataFrame
) -> DataFrame:
    """Compute allele frequencies per distinct variant and reported population.

    `af` is the frequency in that population, and `other_af` in all other populations combined.
    """
    variants = variants.filter(is_variant_by_alternates())
    population_labels = callsets.select("callset_id", "population").dropna()
    totals = (
        variants.select("variant_id", F.inline(genotype_calls()))
        .join(population_labels, "callset_id")
        .select("variant_id", "population", F.explode("genotype").alias("allele"))
        .filter(F.col("allele") >= 0)
        .groupBy("variant_id", "population")
        .agg(
            F.count_if(F.col("allele") > 0).alias("n_alternate"),
            F.count("*").alias("n_called"),
        )
    )
    # Duplicate records contribute equal counts, so dividing by the number of duplicates avoids
    # shuffling the calls to deduplicate them.
    duplicate_counts = variants.groupBy("variant_id").agg(
        F.count("*").alias("n_copies")
    )
    counts = totals.join(hint_shuffle_join(duplicate_counts), "variant_id").selectExpr(
        "variant_id",
        "population",
        "n_alternate DIV n_copies AS allele_count",
        "n_called DIV n_copies AS allele_number",
    )

    def leave_one_out_sum(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy("variant_id")) - F.col(column)

    return counts.withColumns(
        {
            "af": F.col("allele_count") / F.col("allele_number"),
            "other_af": F.try_divide(
                leave_one_out_sum("allele_count"), leave_one_out_sum("allele_number")
            ),
        }
    )
