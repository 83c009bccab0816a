"""Column expressions for genotypes.

A genotype is an array of alleles: 0 for the reference, n for the n-th alternate, -1 for a no-call.
Predicates return null for a null or empty genotype, which filters and `count_if` treat as false.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from genoframe.functions.arrays import empty_if_null, list_length

GenotypePredicate = Callable[[Column], Column]


def is_carrier(genotype: Column | str) -> Column:
    """Check whether any allele is an alternate."""
    return F.array_max(genotype) > 0


def is_nonzero(genotype: Column | str) -> Column:
    """Check whether any allele is non-reference, including no-calls."""
    return (F.array_max(genotype) > 0) | (F.array_min(genotype) < 0)


def is_complete(genotype: Column | str) -> Column:
    """Check whether every allele was called."""
    return F.array_min(genotype) >= 0


def is_homozygous_reference(genotype: Column | str) -> Column:
    """Check whether every allele is the reference."""
    return ~is_nonzero(genotype)


def dosage(genotype: Column | str) -> Column:
    """Return the number of alternate alleles, or null unless the genotype is fully called."""
    return F.when(is_complete(genotype), F.size(F.array_remove(genotype, 0)))


def count_alleles(genotype: Column | str, min_allele: int) -> Column:
    """Count alleles >= `min_allele`. Pass 0 for called alleles or 1 for alternate alleles."""
    return list_length(F.filter(genotype, lambda allele: allele >= min_allele))


def genotype_calls() -> Column:
    """Project a record's calls to (callset_id, genotype) so the Parquet scan prunes the rest."""
    return F.arrays_zip("calls.callset_id", "calls.genotype")


def first_call_per_sample() -> Column:
    """Deduplicate `genotype_calls`, keeping each sample's first call. Order is not guaranteed."""

    def null_if_duplicate(call: Column, prev_id: Column) -> Column:
        projected = F.struct(
            call["callset_id"].alias("callset_id"), call["genotype"].alias("genotype")
        )
        return F.when(
            call.isNotNull() & ~call["callset_id"].eqNullSafe(prev_id), projected
        )

    ids = F.col("calls.callset_id")
    indices = F.transform(ids, lambda _, index: index)
    sorted_calls = F.sort_array(
        F.arrays_zip("calls.callset_id", indices, "calls.genotype")
    )
    deduped = F.zip_with(
        sorted_calls, F.array_prepend(F.sort_array(ids), None), null_if_duplicate
    )
    # Only records with a duplicate or null callset_id need to be sorted.
    ids_valid = F.size(
        F.array_except(ids, F.array(F.lit(None).cast("string")))
    ) == F.size(ids)
    return F.when(ids_valid, genotype_calls()).otherwise(F.array_compact(deduped))


def call_count() -> Column:
    """Return the number of calls in a record."""
    return list_length("calls.callset_id")


def carrier_ids(predicate: GenotypePredicate = is_carrier) -> Column:
    """Return the callset_id of each call whose genotype matches `predicate`, in stored order."""
    matching_calls = F.filter(
        genotype_calls(), lambda call: predicate(call["genotype"])
    )
    return empty_if_null(matching_calls["callset_id"])


def dataset_from_callset_id(callset_id: Column | str) -> Column:
    """Extract a sample's dataset, which is the part of its id before the first hyphen."""
    return F.substring_index(callset_id, "-", 1)
