"""Sample similarity based on shared variants. Zygosity and unlisted samples are ignored."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoframe.operators import cohorts, similarity, sketches
from genoframe.operators.carriers import CarrierMatrix, SampleIndex
from genoframe.plans.defaults import COHORTS, PANEL
from genoframe.sources.folders import checkpointed, new_output_path
from genoframe.sources.tables import Tables
from genoframe.stores.cohort_store import open_cohort_tables

log = logging.getLogger(__name__)


def similarity_dense(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = COHORTS,
    store: str | None = None,
) -> DataFrame:
    """Return the dense similarity matrix of site-matched cohorts, including zeros and the diagonal."""
    strips, samples = _build_full_similarity_matrix(
        open_cohort_tables(spark, data_dir, store), sets
    )
    return similarity.with_callset_ids(
        similarity.strips_to_cells(strips, samples), samples
    )


def similarity_sparse(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = (),
    store: str | None = None,
) -> DataFrame:
    """Return the non-zero similarities over all rows, without matching sites across cohorts."""
    tables = open_cohort_tables(spark, data_dir, store)
    records = cohorts.to_carrier_records(tables.variants(*sets))
    matrix = CarrierMatrix.from_lists(records, SampleIndex.of(tables.callsets(*sets)))
    return similarity.compute_nonzero_similarities(matrix)


def similarity_row_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = COHORTS,
    store: str | None = None,
) -> DataFrame:
    """Return each sample's diagonal entry, row sum and row mean, to detect similarity outliers."""
    matrix = _build_cohort_matrix(open_cohort_tables(spark, data_dir, store), sets)
    samples = matrix.samples.frame.selectExpr("sample_idx AS i", "callset_id")
    return (
        samples.join(similarity.compute_marginals(matrix), "i", "left")
        .fillna(0)
        .withColumn("row_mean", F.col("row_sum") / matrix.samples.size)
        .select("callset_id", "diagonal", "row_sum", "row_mean")
    )


def similarity_centered(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = (PANEL,),
    store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Return every cell of the double-centered similarity matrix, with its uncentered row sum.

    Each matrix row is also written to `output` as one vector in callset_id order.
    """
    strips, samples = _build_full_similarity_matrix(
        open_cohort_tables(spark, data_dir, store), sets
    )
    strips = checkpointed(strips)
    summary = similarity.compute_row_statistics(strips, samples).agg(
        F.sum("row_sum").alias("total"),
        F.count_if(F.col("row_sum") > 0).alias("n_nonzero"),
    )
    total, n_nonzero = summary.fillna(0).first()
    grand_mean = total / max(samples.size, 1) ** 2
    log.info(
        "Grand mean: %g, non-zero rows: %d of %d", grand_mean, n_nonzero, samples.size
    )

    cells = similarity.double_center(strips, samples, total)
    vectors = similarity.collect_row_vectors(cells, "centered").withColumnRenamed(
        "i", "sample_idx"
    )
    labelled = vectors.join(samples.lookup("sample_idx", "callset_id"), "sample_idx")
    labelled.write.parquet(output or new_output_path(spark, "centered-rows"))
    return similarity.with_callset_ids(cells, samples)


def nearest_samples(
    spark: SparkSession,
    data_dir: str,
    *,
    n_neighbors: int = 5,
    store: str | None = None,
) -> DataFrame:
    """Rank each sample's nearest neighbors across all cohorts, to detect relatives and duplicates."""
    tables = open_cohort_tables(spark, data_dir, store)
    matrix = CarrierMatrix.of_sites(
        tables.variants(), SampleIndex.of(tables.callsets())
    )
    return similarity.find_nearest_neighbors(matrix, n_neighbors).selectExpr(
        "callset_a AS callset_id",
        "neighbor_rank",
        "callset_b AS neighbor_id",
        "shared",
        "jaccard",
    )


def approx_similarity(
    spark: SparkSession,
    data_dir: str,
    *,
    sketch_size: int = 2048,
    store: str | None = None,
) -> DataFrame:
    """Estimate the Jaccard index of every sample pair from small per-sample sketches."""
    tables = open_cohort_tables(spark, data_dir, store)
    samples = SampleIndex.of(tables.callsets())
    return sketches.estimate_jaccard(tables.variants(), samples, sketch_size)


def _build_cohort_matrix(tables: Tables, sets: Sequence[str]) -> CarrierMatrix:
    samples = SampleIndex.of(tables.callsets(*sets))
    return cohorts.build_combined_matrix(
        cohorts.to_carrier_records(tables.variants(*sets)), sets, samples
    )


def _build_full_similarity_matrix(
    tables: Tables, sets: Sequence[str]
) -> tuple[DataFrame, SampleIndex]:
    matrix = _build_cohort_matrix(tables, sets)
    strips = similarity.compute_similarity_strips(matrix)
    return similarity.fill_zero_strips(strips, matrix.samples), matrix.samples
