"""Population differentiation: Hudson's Fst as a ratio of sums (Bhatia et al. 2013).

Nearby variants are in linkage disequilibrium, so standard errors are estimated with a
leave-one-out jackknife over genomic blocks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genoframe.functions.contigs import MEGABASE, position_bin
from genoframe.functions.genotypes import count_alleles, first_call_per_sample
from genoframe.functions.variants import is_variant_by_alternates
from genoframe.operators.groups import hint_join_by_size, drop_rare_duplicates

_POPULATION_PAIR_KEYS = ("variant_set_id", "population_a", "population_b")
_RECORD_KEYS = ("variant_id", "variant_set_id", "contig", "block")


def compute_pairwise_fst(
    variants: DataFrame, callsets: DataFrame, block_width: int = MEGABASE
) -> DataFrame:
    """Compute n_records, n_blocks, fst and standard_error per variant set and population pair.

    Uses the reported populations. A distinct record contributes to a pair if both populations have
    at least two called alleles and these are not all reference or all alternate across the pair.
    Only each sample's first call is used. The standard error is null if there is only one block.
    """

    def sampling_variance(side: str) -> Column:
        return F.col(f"{side}.p") * (1 - F.col(f"{side}.p")) / (F.col(f"{side}.n") - 1)

    def leave_one_out_sum(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy(*_POPULATION_PAIR_KEYS)) - F.col(
            column
        )

    p_a, p_b = F.col("a.p"), F.col("b.p")
    numerator = (
        (p_a - p_b) * (p_a - p_b) - sampling_variance("a") - sampling_variance("b")
    )
    population_columns = [
        F.col(f"{side}.population").alias(f"population_{side}") for side in "ab"
    ]
    block_sums = (
        _compute_population_frequencies(variants, callsets, block_width)
        .withColumn("a", F.explode("populations"))
        .withColumn("b", F.explode("populations"))
        .withColumn("diversity", p_a * (1 - p_b) + p_b * (1 - p_a))
        .filter("a.population < b.population AND diversity > 0")
        .groupBy("variant_set_id", *population_columns, "contig", "block")
        .agg(
            F.count("*").alias("n"),
            F.sum(numerator).alias("excess"),
            F.expr("sum(diversity) total"),
        )
    )
    return (
        block_sums.withColumn(
            "without",
            F.try_divide(leave_one_out_sum("excess"), leave_one_out_sum("total")),
        )
        .groupBy(*_POPULATION_PAIR_KEYS)
        .agg(
            F.sum("n").alias("n_records"),
            F.count("*").alias("n_blocks"),
            (F.sum("excess") / F.sum("total")).alias("fst"),
            F.sqrt((F.count("*") - 1) * F.var_pop("without")).alias("standard_error"),
        )
    )


def _compute_population_frequencies(
    variants: DataFrame, callsets: DataFrame, block_width: int
) -> DataFrame:
    """Collect each record's `populations` with n > 1 called alleles and alternate frequency p.

    Calls are aggregated map-side, so a task holds per-record sums rather than per-call state.
    """
    population_labels = (
        callsets.select("callset_id", "variant_set_id", "population")
        .dropna()
        .distinct()
    )
    records = variants.filter(is_variant_by_alternates()).withColumns(
        {
            "block": position_bin("start_pos", block_width),
            "calls": first_call_per_sample(),
        }
    )
    allele_counts = {
        "n": count_alleles("genotype", 0),
        "k": count_alleles("genotype", 1),
    }
    return (
        drop_rare_duplicates(records.select(*_RECORD_KEYS, "calls"), "variant_id")
        .select(*_RECORD_KEYS, F.inline_outer("calls"))
        .join(
            hint_join_by_size(population_labels, population_labels.count()),
            ["callset_id", "variant_set_id"],
        )
        .withColumns(allele_counts)
        .groupBy(*_RECORD_KEYS, "population")
        .agg(F.sum("n").alias("n"), F.try_divide(F.sum("k"), F.sum("n")).alias("p"))
        .filter("n > 1")
        .groupBy(*_RECORD_KEYS)
        .agg(F.collect_list(F.struct("population", "n", "p")).alias("populations"))
    )
