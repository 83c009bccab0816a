"""Plans that match cohorts on the site key: contig, range, reference and ordered alternates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoframe.functions.arrays import joined
from genoframe.functions.genotypes import call_count, carrier_ids
from genoframe.functions.variants import is_variant_by_alternates
from genoframe.operators import cohorts, concordance
from genoframe.operators.frequencies import with_allele_counts
from genoframe.operators.harmonization import SOURCE_RECORDS, harmonize
from genoframe.plans.defaults import COHORTS, PANEL, STUDY
from genoframe.sources.folders import new_output_path, write_and_reload
from genoframe.sources.variants import normalize_contigs
from genoframe.stores.cohort_store import open_cohort_tables


def cohort_join(
    spark: SparkSession,
    data_dir: str,
    *,
    left_set: str = PANEL,
    right_set: str = STUDY,
    store: str | None = None,
) -> DataFrame:
    """Join two cohorts on site and combine the calls of every matching pair of rows."""
    variants = open_cohort_tables(spark, data_dir, store).variants(left_set, right_set)
    return cohorts.join_cohorts(
        cohorts.to_carrier_records(variants), left_set, right_set
    ).select(
        "left_variant_id",
        "right_variant_id",
        "site.contig",
        "site.start_pos",
        "site.end_pos",
        "n_calls",
        joined(F.col("carriers")).alias("carriers"),
    )


def cohort_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = COHORTS,
    store: str | None = None,
) -> DataFrame:
    """Merge cohorts into one record per site whose row count equals the number of cohorts."""
    records = cohorts.to_carrier_records(
        open_cohort_tables(spark, data_dir, store).variants(*sets)
    )
    return cohorts.merge_cohorts(records, len(sets)).select(
        "site.contig",
        "site.start_pos",
        "site.end_pos",
        "site.reference_bases",
        joined(F.col("site.alternate_bases")).alias("alternates"),
        "n_sets",
        "n_calls",
        joined(F.sort_array("carriers")).alias("carriers"),
    )


def cohort_harmonization(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = (),
    store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Split multi-allelic records, merge each cohort's duplicate sites, and list the alleles.

    Writes a table with the variant_records schema to `output`, with one record per cohort and
    alternate allele, so cohorts can be joined without dropping or duplicating variants. Reference
    blocks are left unchanged.
    """
    records = open_cohort_tables(spark, data_dir, store).of_sets(
        "variant_records", *sets
    )
    harmonized = write_and_reload(
        harmonize(records), output or new_output_path(spark, "harmonized")
    )
    return with_allele_counts(
        normalize_contigs(harmonized).filter(is_variant_by_alternates())
    ).select(
        "variant_set_id",
        "contig",
        "start_pos",
        "end_pos",
        "reference_bases",
        F.get("alternate_bases", 0).alias("alternate"),
        F.col("info")[SOURCE_RECORDS][0].cast("long").alias("n_records"),
        call_count().cast("long").alias("n_calls"),
        F.get("allele_counts", 0).alias("allele_count"),
        "allele_number",
        joined(F.sort_array(carrier_ids())).alias("carriers"),
    )


def cohort_site_overlap(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = (),
    store: str | None = None,
) -> DataFrame:
    """Count variant sites per combination of cohorts, to show what a join on site would drop."""
    variants = open_cohort_tables(spark, data_dir, store).variants(*sets)
    return cohorts.count_site_memberships(variants.filter(is_variant_by_alternates()))


def cross_cohort_concordance(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Compute genotype concordance for individuals sequenced in two cohorts."""
    tables = open_cohort_tables(spark, data_dir, store)
    sample_pairs = concordance.find_same_name_pairs(tables.callsets())
    return concordance.compute_genotype_concordance(tables.variants(), sample_pairs)
