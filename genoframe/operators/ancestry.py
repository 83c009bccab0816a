"""Predict a sample's population from its genotypes.

The model is naive Bayes under Hardy-Weinberg proportions, with each population described by its
allele frequencies. Training only needs counts, so a single aggregation covers the full model and
every cross-validation fold.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genoframe.functions.genotypes import dosage
from genoframe.operators.carriers import explode_carrier_calls
from genoframe.operators.groups import (
    cross_join_catalog,
    add_row_index,
    hint_shuffle_join,
)
from genoframe.sources.folders import checkpointed

# Rare sites are mostly family-specific and would count the same relatedness many times. Each site's
# log-likelihood is therefore weighted by n^2 / (n^2 + h^2) for n carriers. This constant is h, the
# carrier count at which the weight is 0.5.
HALF_WEIGHT_CARRIERS = 20

# Pseudocount, in alleles, that shrinks each population's frequencies towards the cohort's.
PRIOR_ALLELES = 8.0

# The `held_out` value of the model trained on all labels.
NO_FOLD = 0

_CLASS_COLUMNS = ["held_out", "predicted"]


def sample_dosages(variants: DataFrame, callsets: DataFrame) -> DataFrame:
    """Return the `dosage` (1 or 2) per site_key and carrier in `callsets`. Absent pairs mean 0."""
    diploid_dosage = F.when(dosage("genotype") >= 2, 2).otherwise(1)
    return (
        explode_carrier_calls(variants)
        .join(callsets, "callset_id", "left_semi")
        .groupBy("site_key", "callset_id")
        .agg(F.max(diploid_dosage).alias("dosage"))
    )


def assign_folds(callsets: DataFrame, n_folds: int) -> DataFrame:
    """Add `fold`, assigned round-robin from 1 to `n_folds`, or null for unlabelled samples."""
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, got {n_folds}")
    is_labelled = F.col("population").isNotNull()
    indexed = add_row_index(
        callsets, [~is_labelled, F.xxhash64("callset_id"), "callset_id"], "fold"
    )
    fold = F.when(is_labelled, F.col("fold") % n_folds + 1).cast("int")
    return indexed.frame.withColumn("fold", fold)


@dataclass(frozen=True)
class AncestryModel:
    """Linear log-likelihood model, `baseline + sum(weight * dosage)`, for each `held_out` fold.

    `baselines` has held_out, predicted and baseline; `weights` has site_key, held_out, predicted
    and weight. Each fold's model is trained without that fold's labels.
    """

    baselines: DataFrame
    weights: DataFrame

    @classmethod
    def learn(
        cls, dosages: DataFrame, samples: DataFrame, n_folds: int
    ) -> "AncestryModel":
        """Train on the outputs of `sample_dosages` and `assign_folds`."""
        labelled = samples.dropna(subset="fold").selectExpr(
            "callset_id", "fold", "population AS predicted", "1 AS n_samples"
        )
        class_sizes = _sum_out_of_fold(labelled, "n_samples", n_folds)
        cohort_frequency = F.col("n_alleles") / (2 * samples.count() + 1)
        site_weight = 1 / (1 + (HALF_WEIGHT_CARRIERS / F.col("n_carriers")) ** 2)
        sites = (
            dosages.groupBy("site_key")
            .agg(F.count("*").alias("n_carriers"), F.sum("dosage").alias("n_alleles"))
            .select(
                "site_key",
                cohort_frequency.alias("overall"),
                site_weight.alias("trust"),
            )
        )
        labelled_dosages = dosages.join(labelled, "callset_id")
        allele_counts = _sum_out_of_fold(
            labelled_dosages, "dosage", n_folds, "site_key"
        )
        smoothed_count = F.coalesce("dosage", F.lit(0)) + PRIOR_ALLELES * F.col(
            "overall"
        )
        frequency = smoothed_count / (2 * F.col("n_samples") + PRIOR_ALLELES)
        frequencies = checkpointed(
            cross_join_catalog(sites, class_sizes, "predicted")
            .join(
                hint_shuffle_join(allele_counts), ["site_key", *_CLASS_COLUMNS], "left"
            )
            .select("site_key", *_CLASS_COLUMNS, "trust", frequency.alias("frequency"))
        )

        ref_log_prob = F.col("trust") * F.log1p(-F.col("frequency"))
        hom_ref_scores = frequencies.groupBy(*_CLASS_COLUMNS).agg(
            F.sum(2 * ref_log_prob).alias("no_alleles")
        )
        baseline = (F.log("n_samples") + F.coalesce("no_alleles", F.lit(0.0))).alias(
            "baseline"
        )
        weight = (F.col("trust") * F.log("frequency") - ref_log_prob).alias("weight")
        return cls(
            checkpointed(
                class_sizes.join(hom_ref_scores, _CLASS_COLUMNS, "left").select(
                    *_CLASS_COLUMNS, baseline
                )
            ),
            frequencies.select("site_key", *_CLASS_COLUMNS, weight),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AncestryModel":
        """Load a model written by `save`."""
        return cls(
            spark.read.parquet(f"{path}/baselines"),
            spark.read.parquet(f"{path}/weights"),
        )

    def save(self, path: str) -> None:
        """Write the model trained on all labels to Parquet, omitting the per-fold models."""
        is_full_model = F.col("held_out") == NO_FOLD
        self.baselines.filter(is_full_model).write.parquet(f"{path}/baselines")
        self.weights.filter(is_full_model).write.parquet(f"{path}/weights")

    def predict(self, dosages: DataFrame, samples: DataFrame) -> DataFrame:
        """Add the most likely population (`predicted`) and its posterior (`confidence`).

        A sample that has a `fold` is scored by the model that held it out.
        """
        fold = F.col("fold") if "fold" in samples.columns else F.lit(None)
        sample_folds = samples.select(
            "callset_id", F.coalesce(fold, F.lit(NO_FOLD)).alias("held_out")
        )
        evidence = (
            dosages.join(sample_folds, "callset_id")
            .join(hint_shuffle_join(self.weights), ["site_key", "held_out"])
            .groupBy("callset_id", "predicted")
            .agg(F.sum(F.col("weight") * F.col("dosage")).alias("evidence"))
        )
        score = F.round(F.col("baseline") + F.coalesce("evidence", F.lit(0.0)), 6)
        predictions = (
            sample_folds.join(self.baselines, "held_out")
            .join(hint_shuffle_join(evidence), ["callset_id", "predicted"], "left")
            .withColumn(
                "deficit", F.max(score).over(Window.partitionBy("callset_id")) - score
            )
            .groupBy("callset_id")
            .agg(
                F.min(F.struct("deficit", "predicted"))["predicted"].alias("predicted"),
                F.round(1 / F.sum(F.exp(-F.col("deficit"))), 6).alias("confidence"),
            )
        )
        return samples.join(predictions, "callset_id", "left")


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return n_samples and the cross-validated accuracy for each reported population."""
    is_correct = F.col("predicted").eqNullSafe(F.col("population"))
    return (
        predictions.dropna(subset="fold")
        .groupBy("population")
        .agg(
            F.count("*").alias("n_samples"),
            F.avg(is_correct.cast("double")).alias("accuracy"),
        )
    )


def _sum_out_of_fold(
    df: DataFrame, value_column: str, n_folds: int, *keys: str
) -> DataFrame:
    """Sum `value_column` over the training folds, per `keys`, population and held-out fold."""
    return (
        df.groupBy(*keys, "predicted", "fold")
        .agg(F.sum(value_column).alias(value_column))
        .withColumn("held_out", F.explode(F.sequence(F.lit(NO_FOLD), F.lit(n_folds))))
        .filter(F.col("held_out") != F.col("fold"))
        .groupBy(*keys, *_CLASS_COLUMNS)
        .agg(F.sum(value_column).alias(value_column))
    )
