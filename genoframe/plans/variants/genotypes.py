"""Plans for samples, genotype calls, allele frequencies and linkage disequilibrium (LD)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoframe.functions.arrays import joined
from genoframe.functions.contigs import is_numbered_contig
from genoframe.functions.genotypes import (
    carrier_ids,
    dataset_from_callset_id,
    is_carrier,
    is_nonzero,
)
from genoframe.functions.variants import annotated_frequency, frequency_at_least
from genoframe.operators import call_quality, frequencies, linkage, panels
from genoframe.operators.carriers import SampleIndex, explode_calls
from genoframe.operators.groups import add_row_index, drop_rare_duplicates
from genoframe.operators.linkage import DEFAULT_LINKAGE_CONFIG, LinkageConfig
from genoframe.plans.defaults import CLINIC, COMMON_FREQUENCY, PANEL
from genoframe.sources.folders import new_output_path, write_and_reload
from genoframe.sources.tables import Tables
from genoframe.stores.cohort_store import open_cohort_tables


def callset_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every sample, biobank included, a dense index in ID order and a dataset label."""
    tables = Tables(spark, data_dir)
    callsets = tables["callsets"]
    biobank_only = tables["biobank_callsets"].join(callsets, "callset_id", "left_anti")
    samples = callsets.unionByName(biobank_only).drop("population")
    indexed_samples = add_row_index(samples, ["callset_id"], "sample_idx").frame
    return indexed_samples.withColumn("dataset", dataset_from_callset_id("callset_id"))


def call_variation_flags(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = (),
    store: str | None = None,
) -> DataFrame:
    """Return every call of a sample in callsets, with its sample index and a carrier flag."""
    tables = open_cohort_tables(spark, data_dir, store)
    sample_lookup = SampleIndex.of(tables.callsets()).lookup("callset_id", "sample_idx")
    return (
        explode_calls(tables.variants(*sets), "variant_id")
        .join(sample_lookup, "callset_id")
        .withColumn("has_variation", F.coalesce(is_carrier("genotype"), F.lit(False)))
        .select("variant_id", "callset_id", "sample_idx", "has_variation")
    )


def variant_carriers(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Return the sample indexes of each record's carriers, excluding and including no-calls.

    Records are dropped if the samples in callsets have only reference alleles there.
    """
    tables = open_cohort_tables(spark, data_dir, store)
    predicates = {"carriers": is_carrier, "nonzero_carriers": is_nonzero}
    carrier_lists = tables.variants().select(
        "variant_id",
        "contig",
        "start_pos",
        *(carrier_ids(predicate).alias(name) for name, predicate in predicates.items()),
    )
    return (
        SampleIndex.of(tables.callsets())
        .encode(carrier_lists, *predicates)
        .filter(F.size("nonzero_carriers") > 0)
        .withColumns({name: joined(F.sort_array(name)) for name in predicates})
    )


def allele_frequency_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = (),
    min_af: float = COMMON_FREQUENCY,
    store: str | None = None,
) -> DataFrame:
    """Keep records whose first AF annotation is valid and at least `min_af`."""
    return (
        open_cohort_tables(spark, data_dir, store)
        .variants(*sets)
        .filter(frequency_at_least(min_af))
        .withColumn("af", annotated_frequency())
        .select("variant_id", "variant_set_id", "contig", "start_pos", "af")
    )


def allele_frequency_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Deduplicate records and recompute each one's allele frequencies from its calls.

    The records are written to `output` with only their AF annotation changed. The returned
    frequency of each alternate allele is computed from that output.
    """
    tables = open_cohort_tables(spark, data_dir, store)
    records = tables["variant_records"].filter(is_numbered_contig("reference_name"))
    refreshed = frequencies.refresh_af_annotation(
        drop_rare_duplicates(records, "variant_id")
    )
    stored = write_and_reload(
        refreshed, output or new_output_path(spark, "refreshed-records")
    )
    return frequencies.compute_alternate_frequencies(stored)


def population_allele_frequencies(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Compute each variant's frequency per reported population, pooling all other populations."""
    tables = open_cohort_tables(spark, data_dir, store)
    return frequencies.compute_population_frequencies(
        tables.variants(), tables.callsets()
    )


def linked_variant_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    cohort: str = PANEL,
    rules: LinkageConfig = DEFAULT_LINKAGE_CONFIG,
    store: str | None = None,
) -> DataFrame:
    """Find nearby biallelic variants in high LD, which sample similarity would double-count."""
    variants = linkage.filter_biallelic(
        open_cohort_tables(spark, data_dir, store).variants(cohort)
    )
    return linkage.find_linked_pairs(variants, rules).selectExpr(
        "variant_a", "variant_b", "pos_b - pos_a AS distance", "n_samples", "r2"
    )


def linkage_pruning(
    spark: SparkSession,
    data_dir: str,
    *,
    cohort: str = PANEL,
    rules: LinkageConfig = DEFAULT_LINKAGE_CONFIG,
    store: str | None = None,
) -> DataFrame:
    """Prune a cohort's biallelic variants so that no nearby pair is in high LD."""
    variants = linkage.filter_biallelic(
        open_cohort_tables(spark, data_dir, store).variants(cohort)
    )
    return linkage.prune_linked_variants(variants, rules)


def sample_call_stats(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Count each sample's genotypes by type, for sample QC before a population analysis."""
    tables = open_cohort_tables(spark, data_dir, store)
    return call_quality.count_genotypes(tables.variants(), tables.callsets())


def reference_block_fill(
    spark: SparkSession,
    data_dir: str,
    *,
    cohort: str = CLINIC,
    store: str | None = None,
) -> DataFrame:
    """Fill in a carriers-only cohort's genotypes, distinguishing reference from missing calls."""
    tables = open_cohort_tables(spark, data_dir, store)
    return panels.fill_from_reference_blocks(
        tables.variants(cohort), tables.callsets(cohort)
    )


def call_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls with unknown, wrong-cohort or duplicate samples, or empty or invalid genotypes."""
    tables = Tables(spark, data_dir)
    return call_quality.audit_calls(tables["variant_records"], tables.callsets())


def contig_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each raw contig name is normalized and how many records and calls are dropped."""
    tables = Tables(spark, data_dir)
    records = tables["variant_records"].unionByName(tables["biobank_variants"])
    return call_quality.audit_contig_names(records, tables["contigs"])
