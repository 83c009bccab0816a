"""Join and merge the variant records of multiple cohorts by site."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoframe.functions.arrays import list_sum
from genoframe.functions.genotypes import (
    GenotypePredicate,
    call_count,
    carrier_ids,
    is_carrier,
)
from genoframe.functions.variants import site, site_key
from genoframe.operators.carriers import CarrierMatrix, SampleIndex
from genoframe.operators.groups import (
    join_group_aggregate,
    hint_shuffle_join,
    collect_small_groups,
)

# Sites with more records than this in both cohorts are hot keys and skip the many-to-many join.
_HOT_SITE_THRESHOLD = 4


def to_carrier_records(
    variants: DataFrame,
    predicate: GenotypePredicate = is_carrier,
    extra: Sequence[Column | str] = (),
) -> DataFrame:
    """Select the columns needed to match cohorts: ids, site, n_calls and the `carriers` array."""
    return variants.select(
        *extra,
        "variant_id",
        "variant_set_id",
        site().alias("site"),
        site_key().alias("site_key"),
        call_count().alias("n_calls"),
        carrier_ids(predicate).alias("carriers"),
    )


def join_cohorts(records: DataFrame, left_set: str, right_set: str) -> DataFrame:
    """Inner join two cohorts on site, summing n_calls and concatenating carriers, left first."""
    left = records.filter(F.col("variant_set_id") == left_set).alias("left")
    right = records.filter(F.col("variant_set_id") == right_set).alias("right")
    return left.join(hint_shuffle_join(right), "site").select(
        F.col("left.variant_id").alias("left_variant_id"),
        F.col("right.variant_id").alias("right_variant_id"),
        "site",
        (F.col("left.n_calls") + F.col("right.n_calls")).alias("n_calls"),
        F.concat("left.carriers", "right.carriers").alias("carriers"),
    )


def merge_cohorts(records: DataFrame, n_cohorts: int) -> DataFrame:
    """Merge the carrier records of each site that has exactly `n_cohorts` records.

    This counts records, not distinct cohorts, so check n_sets to see if every cohort has the site.
    """
    packed_records = records.withColumn(
        "record", F.struct("variant_set_id", "n_calls", "carriers")
    )
    return (
        collect_small_groups(packed_records, "site", "record", n_cohorts)
        .filter(F.size("members") == n_cohorts)
        .select(
            "site",
            F.size(F.array_distinct("members.variant_set_id")).alias("n_sets"),
            list_sum("members.n_calls").cast("int").alias("n_calls"),
            F.flatten("members.carriers").alias("carriers"),
        )
    )


def build_combined_matrix(
    records: DataFrame, set_ids: Sequence[str], samples: SampleIndex
) -> CarrierMatrix:
    """Build a carrier matrix from a single cohort, a join of two, or a merge of three or more."""
    if not set_ids or len(set(set_ids)) < len(set_ids):
        raise ValueError(f"expected one or more different sets, got {list(set_ids)}")
    if len(set_ids) == 2:
        return _build_joined_matrix(records, *set_ids, samples)
    combined = records if len(set_ids) == 1 else merge_cohorts(records, len(set_ids))
    return CarrierMatrix.from_lists(combined, samples)


def count_site_memberships(variants: DataFrame) -> DataFrame:
    """Count sites, rows and sites duplicated within a cohort, per exact combination of cohorts."""
    membership = F.concat_ws(",", F.sort_array(F.collect_list("variant_set_id")))
    return (
        variants.groupBy(site().alias("site"), "variant_set_id")
        .agg(F.count("*").alias("n_rows"))
        .groupBy("site")
        .agg(
            membership.alias("membership"),
            F.sum("n_rows").alias("n_rows"),
            (F.max("n_rows") > 1).alias("is_doubled"),
        )
        .groupBy("membership")
        .agg(
            F.count("*").alias("n_sites"),
            F.sum("n_rows").alias("n_rows"),
            F.count_if("is_doubled").alias("n_doubled_sites"),
        )
    )


def _build_joined_matrix(
    records: DataFrame, left_set: str, right_set: str, samples: SampleIndex
) -> CarrierMatrix:
    """Build a matrix with the same similarities as `join_cohorts` and size linear in the input."""
    is_left = F.col("variant_set_id") == left_set
    n_left = F.col("n_left")
    n_right = F.col("n_right")
    hot_sites = (
        records.groupBy("site")
        .agg(F.count_if(is_left).alias("n_left"), F.count_if(~is_left).alias("n_right"))
        .filter(F.least(n_left, n_right) > _HOT_SITE_THRESHOLD)
    )
    if hot_sites.isEmpty():
        return CarrierMatrix.from_lists(
            join_cohorts(records, left_set, right_set), samples
        )

    # Summed over all pairs of left rows x and right rows y, whose totals are X and Y,
    #   (x + y)(x + y)' = n_right * sum(xx') + n_left * sum(yy') + (X + Y)(X + Y)' - XX' - YY',
    # so a hot site needs only its own records and three totals, each with a weight.
    with_counts = join_group_aggregate(records, hot_sites, ["site"], "left")
    non_hot_pairs = join_cohorts(
        with_counts.filter(n_left.isNull()), left_set, right_set
    )
    hot_records = with_counts.filter(n_left.isNotNull())
    carrier_lists = non_hot_pairs.select("carriers", F.lit(1).alias("weight")).union(
        hot_records.select("carriers", F.when(is_left, n_right).otherwise(n_left))
    )
    side_key = F.concat("site_key", is_left.cast("string").cast("binary"))
    weighted_keys = F.stack(F.lit(2), "site_key", F.lit(1), side_key, F.lit(-1)).alias(
        "row_key", "weight"
    )
    total_entries = hot_records.select("carriers", weighted_keys).withColumn(
        "callset_id", F.explode("carriers")
    )
    return CarrierMatrix.from_lists(carrier_lists, samples).stacked(
        CarrierMatrix.from_counts(total_entries, samples)
    )
