"""Cohort quality control: filter out samples with low call rates, then unreliable variants.

A sample counts as genotyped in a record of its own cohort if its first call in that record has
two valid alleles.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoframe.functions.arrays import empty_if_null, list_length
from genoframe.functions.genotypes import dosage, first_call_per_sample
from genoframe.functions.statistics import hardy_weinberg_p
from genoframe.operators import groups
from genoframe.operators.groups import (
    join_group_aggregate,
    hint_shuffle_join,
    hint_join_by_size,
)
from genoframe.sources.folders import checkpointed, stored

PASS = "pass"
GENOTYPE_COUNT_COLUMNS = ("n_hom_ref", "n_het", "n_hom_alt")

_SAMPLE_KEYS = ["variant_set_id", "callset_id"]

# These columns fully determine a record's QC status.
_COUNT_COLUMNS = ["n_samples", *GENOTYPE_COUNT_COLUMNS]


@dataclass(frozen=True)
class ScreeningConfig:
    """Minimum thresholds for samples and variants to pass QC."""

    min_sample_call_rate: float = 0.95
    min_variant_call_rate: float = 0.95
    min_minor_frequency: float = 0.01
    min_hwe_p: float = 1e-6


DEFAULT_SCREENING_CONFIG = ScreeningConfig()


@dataclass(frozen=True)
class Screening:
    """Distinct `records` with the QC `status` per sample (`samples`) and per record (`verdicts`).

    Records are stored with their genotype counts, which serve as the join key for their status.
    There are far fewer distinct counts than records, so the join avoids shuffling the records.
    """

    records: DataFrame
    samples: DataFrame
    verdicts: DataFrame

    @classmethod
    def of(
        cls, records: DataFrame, callsets: DataFrame, config: ScreeningConfig
    ) -> "Screening":
        """Screen each cohort independently, in two passes over the calls."""
        samples = checkpointed(
            _screen_samples(records, callsets, config.min_sample_call_rate)
        )
        passing_samples = samples.filter(F.col("status") == PASS)
        records_with_counts = stored(
            _with_genotype_counts(records, passing_samples), "records"
        )
        return cls(
            records_with_counts,
            samples,
            checkpointed(_screen_variants(records_with_counts, config)),
        )

    def passing_records(self) -> DataFrame:
        """Return the records that pass QC, keeping only the calls of passing samples."""
        passing_indices = F.array_except(_array_indices("calls"), "foreign")
        calls = F.transform(passing_indices, lambda index: F.get("calls", index))
        passing = self._records_where(F.col("status") == PASS)
        return passing.withColumn("calls", calls).drop("foreign", "status")

    def failing_records(self) -> DataFrame:
        """Return the records that fail QC, unchanged apart from an added `reason` column."""
        failing = self._records_where(F.col("status") != PASS)
        return failing.drop("foreign").withColumnRenamed("status", "reason")

    def _records_where(self, status_filter: Column) -> DataFrame:
        statuses = checkpointed(
            self.verdicts.filter(status_filter)
            .select(*_COUNT_COLUMNS, "status")
            .distinct()
        )
        return self.records.join(
            hint_join_by_size(statuses, statuses.count()), _COUNT_COLUMNS
        ).drop(*_COUNT_COLUMNS)


def _screen_samples(
    records: DataFrame, callsets: DataFrame, min_call_rate: float
) -> DataFrame:
    genotyped_counts = (
        _explode_call_dosages(records)
        .groupBy(*_SAMPLE_KEYS)
        .agg(F.count("dosage").alias("n_typed"))
    )
    record_counts = records.groupBy("variant_set_id").agg(
        F.count("*").alias("n_records")
    )
    call_rate = F.zeroifnull("n_typed") / F.col("n_records")
    status = F.when(call_rate < min_call_rate, "low_call_rate").otherwise(PASS)
    return (
        callsets.join(genotyped_counts, _SAMPLE_KEYS, "left")
        .join(record_counts, "variant_set_id", "left")
        .select(*callsets.columns, call_rate.alias("call_rate"), status.alias("status"))
    )


def _with_genotype_counts(records: DataFrame, staying: DataFrame) -> DataFrame:
    """Add n_samples, the genotype counts and `foreign`, the indices of excluded samples' calls.

    `staying` holds the samples that passed QC. All other samples are excluded.
    """
    n_rows, n_distinct = staying.agg(
        F.count("*"), F.count_distinct(*_SAMPLE_KEYS)
    ).first()
    count_fn = (
        _count_genotypes_inline
        if n_distinct == n_rows <= groups.CATALOG_ROWS
        else _count_genotypes_by_join
    )
    cohort_sizes = staying.groupBy("variant_set_id").agg(
        F.count("*").alias("n_samples")
    )
    return (
        count_fn(records, staying)
        .join(hint_join_by_size(cohort_sizes, n_rows), "variant_set_id", "left")
        .fillna({"n_samples": 0})
        .select(*records.columns, *_COUNT_COLUMNS, "foreign")
    )


def _count_genotypes_inline(records: DataFrame, staying: DataFrame) -> DataFrame:
    """Count genotypes within each record, using a small broadcast list of distinct passing samples."""

    def is_excluded(callset_id: Column) -> Column:
        return callset_id.isNull() | F.array_contains("going", callset_id)

    def dosage_if_included(call: Column) -> Column:
        return F.when(
            ~is_excluded(call["callset_id"]), _dosage_if_genotyped(call["genotype"])
        )

    def count_dosage(n: int) -> Column:
        return list_length("dosages") - list_length(F.array_remove("dosages", n))

    members = staying.groupBy("variant_set_id").agg(
        F.collect_list("callset_id").alias("members")
    )
    excluded_ids = F.array_compact(
        F.array_except("calls.callset_id", empty_if_null("members"))
    )
    indices = F.transform(
        "calls.callset_id",
        lambda callset_id, index: F.when(is_excluded(callset_id), index),
    )
    arrays = {
        "dosages": F.transform(first_call_per_sample(), dosage_if_included),
        "foreign": F.array_compact(indices),
    }
    return (
        records.join(F.broadcast(members), "variant_set_id", "left")
        .withColumns(
            {"going": excluded_ids, "n_alternates": list_length("alternate_bases")}
        )
        .withColumns(arrays)
        .withColumns(
            {
                name: count_dosage(n).cast("long")
                for n, name in enumerate(GENOTYPE_COUNT_COLUMNS)
            }
        )
    )


def _count_genotypes_by_join(records: DataFrame, staying: DataFrame) -> DataFrame:
    """Count genotypes for an arbitrary list of samples, at the cost of one shuffle of the records."""
    members = hint_join_by_size(
        staying.select(*_SAMPLE_KEYS, F.lit(True).alias("stays")), staying.count()
    )
    included_dosage = F.when(F.col("stays"), F.col("dosage"))
    counts = (
        _explode_call_dosages(records)
        .join(members, _SAMPLE_KEYS, "left")
        .groupBy("variant_id")
        .agg(
            *(
                F.count_if(included_dosage == n).alias(name)
                for n, name in enumerate(GENOTYPE_COUNT_COLUMNS)
            ),
            F.collect_list(F.when(F.isnull("stays"), F.col("place"))).alias("foreign"),
        )
    )
    return join_group_aggregate(records, hint_shuffle_join(counts), ["variant_id"])


def _screen_variants(
    records_with_counts: DataFrame, config: ScreeningConfig
) -> DataFrame:
    n_genotyped = F.expr(" + ".join(GENOTYPE_COUNT_COLUMNS))
    call_rate = F.try_divide(n_genotyped, "n_samples")
    minor_frequency = F.try_divide(
        2 * F.least("n_hom_ref", "n_hom_alt") + F.col("n_het"), 2 * n_genotyped
    )
    status = (
        F.when(
            (n_genotyped == 0) | (call_rate < config.min_variant_call_rate),
            "low_call_rate",
        )
        .when(minor_frequency < config.min_minor_frequency, "rare")
        .when(F.col("hwe_p") < config.min_hwe_p, "disequilibrium")
        .otherwise(PASS)
    )
    return (
        records_with_counts.select("variant_id", "variant_set_id", *_COUNT_COLUMNS)
        .withColumn("hwe_p", hardy_weinberg_p(*GENOTYPE_COUNT_COLUMNS))
        .withColumn("status", status)
    )


def _explode_call_dosages(records: DataFrame) -> DataFrame:
    """Return one row per call with its array index (`place`), callset_id and `dosage`.

    The dosage is null unless the call is its sample's first and has a valid genotype. A record
    without calls yields one row with null call fields.
    """
    by_sample = F.sort_array(
        F.arrays_zip("calls.callset_id", "place", "calls.genotype")
    )
    # After sorting, a call is a duplicate if and only if the previous call has the same callset_id.
    previous_ids = F.array_prepend("by_sample.callset_id", None).alias("before")
    calls = (
        records.withColumn("place", _array_indices("calls.callset_id"))
        .withColumns(
            {"by_sample": by_sample, "n_alternates": list_length("alternate_bases")}
        )
        .select(
            "*",
            F.inline_outer(F.arrays_zip("by_sample", previous_ids)).alias(
                "call", "before"
            ),
        )
    )
    is_first = ~F.col("call.callset_id").eqNullSafe(F.col("before"))
    call_dosage = F.when(is_first, _dosage_if_genotyped(F.col("call.genotype"))).alias(
        "dosage"
    )
    return calls.select(
        "variant_id", "variant_set_id", "call.callset_id", "call.place", call_dosage
    )


def _dosage_if_genotyped(genotype: Column) -> Column:
    is_genotyped = (F.size(genotype) == 2) & (
        F.array_max(genotype) <= F.col("n_alternates")
    )
    return F.when(is_genotyped, dosage(genotype))


def _array_indices(array_col: str) -> Column:
    return F.transform(array_col, lambda _, index: index)
