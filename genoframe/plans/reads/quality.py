"""Quality control of sequenced specimens, using the source reads or those saved in `store`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from genoframe.operators import concordance, read_quality
from genoframe.operators.bases import DEFAULT_CALLING_CONFIG, AlleleCallingConfig
from genoframe.sources.tables import Tables
from genoframe.stores.cohort_store import open_cohort_tables
from genoframe.stores.read_store import fetch_reads


def read_integrity_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = (),
    store: str | None = None,
) -> DataFrame:
    """Count each set's reads that are duplicated, unmapped, outside the genome or inconsistent."""
    tables = Tables(spark, data_dir)
    return read_quality.audit_reads(
        fetch_reads(tables, store, sets=sets), tables["contigs"]
    )


def quality_by_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = (),
    rules: AlleleCallingConfig = DEFAULT_CALLING_CONFIG,
    store: str | None = None,
) -> DataFrame:
    """Summarize base quality per set and sequencing cycle, and count bases that pass the filters."""
    reads = fetch_reads(Tables(spark, data_dir), store, sets=sets)
    return read_quality.compute_cycle_qualities(reads, rules)


def mate_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = (),
    store: str | None = None,
) -> DataFrame:
    """Pair the mates of each fragment, compute its span, and flag singletons and split pairs."""
    return read_quality.pair_mates(
        fetch_reads(Tables(spark, data_dir), store, sets=sets)
    )


def duplicate_reads(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = (),
    store: str | None = None,
) -> DataFrame:
    """Mark PCR duplicates, which inflate depth, and identify the representative read for each."""
    return read_quality.find_pcr_duplicates(
        fetch_reads(Tables(spark, data_dir), store, sets=sets)
    )


def approx_library_complexity(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = (),
    store: str | None = None,
) -> DataFrame:
    """Estimate each set's number of distinct alignment positions, to assess sequencing saturation."""
    return read_quality.estimate_library_complexity(
        fetch_reads(Tables(spark, data_dir), store, sets=sets)
    )


def read_genotype_concordance(
    spark: SparkSession,
    data_dir: str,
    *,
    min_depth: int = 8,
    rules: AlleleCallingConfig = DEFAULT_CALLING_CONFIG,
    read_store: str | None = None,
    variant_store: str | None = None,
) -> DataFrame:
    """Detect sample swaps by comparing each set's reads with its expected donor's genotypes."""
    tables = open_cohort_tables(spark, data_dir, variant_store)
    reads = fetch_reads(tables, read_store)
    return concordance.compute_read_concordance(
        reads, tables.variants(), tables["read_group_sets"], min_depth, rules
    )
