"""Plans for the stages of a genetic study: genotyping, quality control and association testing.

The first two write variant_records and callsets, so their `output` can be used as another plan's
`data_dir`.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoframe.functions.arrays import joined
from genoframe.functions.contigs import is_numbered_contig
from genoframe.functions.reads import MIN_BASE_QUALITY, MIN_MAPPING_QUALITY
from genoframe.functions.variants import is_variant_by_alternates
from genoframe.operators import genotyping
from genoframe.operators.association import associations
from genoframe.operators.groups import drop_rare_duplicates
from genoframe.operators.screening import (
    DEFAULT_SCREENING_CONFIG,
    GENOTYPE_COUNT_COLUMNS,
    PASS,
    Screening,
    ScreeningConfig,
)
from genoframe.plans.defaults import PANEL, STUDY
from genoframe.session import run_concurrently
from genoframe.sources.folders import checkpointed, new_output_path, write_and_reload
from genoframe.sources.tables import Tables
from genoframe.stores.cohort_store import open_cohort_tables
from genoframe.stores.read_store import fetch_reads


def read_genotyping(
    spark: SparkSession,
    data_dir: str,
    *,
    cohort: str = "genotyped",
    min_mapping_quality: int = MIN_MAPPING_QUALITY,
    min_base_quality: int = MIN_BASE_QUALITY,
    read_store: str | None = None,
    variant_store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Genotype every read group set at the known SNPs, and write the calls as a new `cohort`."""
    tables = open_cohort_tables(spark, data_dir, variant_store)
    reads = fetch_reads(tables, read_store)
    snps = genotyping.get_distinct_snps(tables.variants())
    calls = checkpointed(
        genotyping.call_genotypes(reads, snps, min_mapping_quality, min_base_quality)
    )
    records, callsets = genotyping.calls_to_cohort(calls, cohort)
    _write_tables(spark, output, variant_records=records, callsets=callsets)
    return calls.drop("likelihoods")


def cohort_quality_control(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = (PANEL, STUDY),
    rules: ScreeningConfig = DEFAULT_SCREENING_CONFIG,
    store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Apply sample QC, then variant QC, and return each variant's status.

    QC runs on deduplicated records that have alternates. Failing samples and records are written
    with a reason to removed_callsets and removed_records, alongside the tables of passing rows.
    """
    tables = open_cohort_tables(spark, data_dir, store)
    records = tables.of_sets("variant_records", *sets)
    records = records.filter(
        is_numbered_contig("reference_name") & is_variant_by_alternates()
    )
    records = drop_rare_duplicates(records, "variant_id")
    callsets = tables.callsets(*sets)
    screening = Screening.of(records, callsets, rules)
    passes_qc = F.col("status") == PASS
    _write_tables(
        spark,
        output,
        variant_records=screening.passing_records(),
        removed_records=screening.failing_records(),
        callsets=screening.samples.filter(passes_qc).select(callsets.columns),
        removed_callsets=screening.samples.filter(~passes_qc).withColumnRenamed(
            "status", "reason"
        ),
    )
    return screening.verdicts.select(
        "variant_id",
        "variant_set_id",
        "n_samples",
        *GENOTYPE_COUNT_COLUMNS,
        "hwe_p",
        "status",
    )


def cohort_association(
    spark: SparkSession,
    data_dir: str,
    *,
    panel: str = PANEL,
    cohort: str = STUDY,
    k: int = 2,
    store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run an ancestry-adjusted association test on each variant shared by a cohort and a panel.

    The cohort provides the cases and the panel the controls. Ancestry is modeled by their top `k`
    principal coordinates. The result is also written to `output`.
    """
    tables = open_cohort_tables(spark, data_dir, store)
    test_results = associations(
        tables.variants(panel, cohort), tables.callsets(panel, cohort), cohort, k
    )
    report = test_results.select(
        *(
            f"site.{name}"
            for name in ("contig", "start_pos", "end_pos", "reference_bases")
        ),
        joined(F.col("site.alternate_bases")).alias("alternates"),
        F.col("n_controls").alias(f"n_{panel}"),
        F.col("n_cases").alias(f"n_{cohort}"),
        "chi_square",
        "p_value",
    )
    return write_and_reload(report, output or new_output_path(spark, "associations"))


def _write_tables(spark: SparkSession, output: str | None, **tables: DataFrame) -> None:
    target = Tables(spark, output or new_output_path(spark, "cohort"))
    writes = (
        partial(df.write.parquet, target.path(name)) for name, df in tables.items()
    )
    run_concurrently(spark, *writes)
