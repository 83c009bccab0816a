"""Backfills that run each streaming job until all available source data is processed.

The source table is read in at least `n_batches` micro-batches. The job's tables and checkpoint are
stored under `output`; rerun with the same `output` to resume or to process new files. Rows are
deduplicated by ID however late the duplicate arrives, and results are independent of arrival order
and batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession

from genoframe.functions.contigs import MEGABASE
from genoframe.operators.bases import DEFAULT_CALLING_CONFIG, AlleleCallingConfig
from genoframe.plans.defaults import PANEL, STUDY
from genoframe.sources.deliveries import read_table_stream
from genoframe.sources.folders import Folder, new_output_path
from genoframe.sources.tables import Tables
from genoframe.streaming.cohorts import CohortMatcher, SimilarityTracker
from genoframe.streaming.feed import FeedMetricsTracker, FeedUpserter
from genoframe.streaming.job import StreamJob
from genoframe.streaming.reads import CoverageTracker, TumorNormalTracker


def stream_variant_upsert(
    spark: SparkSession, data_dir: str, *, n_batches: int = 3, output: str | None = None
) -> DataFrame:
    """Upsert the variant feed into a table holding the latest version of each record."""
    job = FeedUpserter(_resolve_output_folder(spark, output))
    return _run_backfill(
        job, Tables(spark, data_dir), "variant_feed", n_batches
    ).selectExpr(
        "variant_id",
        "line_id",
        "variant_set_id",
        "contig",
        "start_pos",
        "end_pos",
        "created",
        "n_calls",
        "n_lines AS n_versions",
    )


def stream_feed_stats(
    spark: SparkSession, data_dir: str, *, n_batches: int = 3, output: str | None = None
) -> DataFrame:
    """Maintain hourly counts of feed lines: read, rejected, mismatched and accepted."""
    job = FeedMetricsTracker(_resolve_output_folder(spark, output))
    return _run_backfill(job, Tables(spark, data_dir), "variant_feed", n_batches)


def stream_bin_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    bin_width: int = MEGABASE,
    n_batches: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Track each read group set's coverage per bin as reads arrive."""
    job = CoverageTracker(_resolve_output_folder(spark, output), bin_width)
    return _run_backfill(job, Tables(spark, data_dir), "aligned_reads", n_batches)


def stream_tumor_normal_watch(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: AlleleCallingConfig = DEFAULT_CALLING_CONFIG,
    n_batches: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Monitor the SNP panel for tumor/normal allele differences as reads arrive."""
    tables = Tables(spark, data_dir)
    loci = tables["snp_loci"]
    pairs = tables.tumor_normal_pairs()
    job = TumorNormalTracker(_resolve_output_folder(spark, output), loci, pairs, rules)
    return _run_backfill(job, tables, "aligned_reads", n_batches)


def stream_cohort_match(
    spark: SparkSession,
    data_dir: str,
    *,
    left_set: str = PANEL,
    right_set: str = STUDY,
    n_batches: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Incrementally join two cohorts on site as records arrive for either one."""
    job = CohortMatcher(_resolve_output_folder(spark, output), left_set, right_set)
    return _run_backfill(job, Tables(spark, data_dir), "variant_records", n_batches)


def stream_similarity(
    spark: SparkSession, data_dir: str, *, n_batches: int = 3, output: str | None = None
) -> DataFrame:
    """Update the shared-variant count of each sample pair as records arrive."""
    tables = Tables(spark, data_dir)
    job = SimilarityTracker(_resolve_output_folder(spark, output), tables.callsets())
    return _run_backfill(job, tables, "variant_records", n_batches)


def _resolve_output_folder(spark: SparkSession, output: str | None) -> Folder:
    return Folder(spark, output or new_output_path(spark, "stream"))


def _run_backfill(
    job: StreamJob, tables: Tables, table_name: str, n_batches: int
) -> DataFrame:
    stream = read_table_stream(
        tables.path(table_name), job.input_schema, job.folder, n_batches
    )
    job.start(stream, availableNow=True).awaitTermination()
    return job.result()
