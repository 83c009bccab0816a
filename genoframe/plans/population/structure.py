"""Population structure analyses. Duplicate records and calls are counted once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoframe.functions.contigs import MEGABASE
from genoframe.operators.admixture import estimate_admixture
from genoframe.operators.carriers import (
    CarrierMatrix,
    SampleIndex,
    explode_carrier_calls,
    collect_distinct_carriers,
)
from genoframe.operators.clustering import cluster_samples
from genoframe.operators.differentiation import compute_pairwise_fst
from genoframe.operators.groups import cross_join_catalog
from genoframe.operators.ordination import (
    Ordination,
    component_columns,
    compute_explained_variance,
    remove_outliers,
)
from genoframe.operators.projection import SiteAxes, compute_row_loadings
from genoframe.plans.defaults import CLINIC, PANEL, STUDY
from genoframe.sources.folders import new_output_path
from genoframe.sources.tables import Tables
from genoframe.sources.variants import normalize_contigs
from genoframe.stores.cohort_store import open_cohort_tables


def pcoa_variance_explained(
    spark: SparkSession, data_dir: str, *, k: int = 10, store: str | None = None
) -> DataFrame:
    """Return the variance explained by each cohort's top `k` axes, to choose how many to use."""
    tables = open_cohort_tables(spark, data_dir, store)
    samples = SampleIndex.of(tables.callsets())
    variants = tables.variants().withColumnRenamed("variant_set_id", "part")
    matrix = CarrierMatrix.from_lists(
        collect_distinct_carriers(variants, "part"), samples
    )
    axes = Ordination(matrix).axes(
        k, samples.frame.withColumnRenamed("variant_set_id", "part")
    )
    return compute_explained_variance(axes).withColumnRenamed("part", "variant_set_id")


def pcoa_by_contig(
    spark: SparkSession,
    data_dir: str,
    *,
    cohort: str = PANEL,
    k: int = 2,
    store: str | None = None,
) -> DataFrame:
    """Run PCoA per listed contig, to check that a cohort's structure is consistent genome-wide."""
    tables = open_cohort_tables(spark, data_dir, store)
    samples = SampleIndex.of(tables.callsets(cohort))
    contigs = tables["contigs"].selectExpr("contig AS part")
    variants = tables.variants(cohort).withColumnRenamed("contig", "part")
    records = collect_distinct_carriers(variants, "part").join(
        contigs, "part", "left_semi"
    )
    samples_by_contig = cross_join_catalog(samples.frame, contigs, "part")
    axes = Ordination(CarrierMatrix.from_lists(records, samples)).axes(
        k, samples_by_contig
    )
    components = F.posexplode(F.arrays_zip("eigenvalues", "coordinates")).alias(
        "place", "axis"
    )
    return (
        axes.select("part", "callset_id", components)
        .selectExpr(
            "part AS contig",
            "callset_id",
            "place + 1 AS component",
            "axis.eigenvalues AS eigenvalue",
            "axis.coordinates AS coordinate",
        )
        .filter(F.col("eigenvalue") > 1e-6)
    )


def pcoa_projection(
    spark: SparkSession,
    data_dir: str,
    *,
    panel: str = PANEL,
    cohort: str = STUDY,
    k: int = 2,
    store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Fit axes on a reference panel only, save them to `output`, and project a cohort onto them.

    Only sites with a record in both sets are used. The panel's own samples are also projected.
    """
    tables = open_cohort_tables(spark, data_dir, store)
    path = output or new_output_path(spark, "axes")
    matrix = CarrierMatrix.of_sites(
        tables.variants(panel), SampleIndex.of(tables.callsets(panel))
    )
    SiteAxes.learn(matrix, tables.variants(cohort), k).save(path)
    model = SiteAxes.load(spark, path)
    projected = model.place(
        tables.variants(panel, cohort), tables.callsets(panel, cohort), k
    )
    return projected.select("callset_id", "variant_set_id", *component_columns(k))


def pcoa_site_loadings(
    spark: SparkSession,
    data_dir: str,
    *,
    cohort: str = PANEL,
    k: int = 2,
    store: str | None = None,
) -> DataFrame:
    """Return the loadings on a cohort's top principal coordinates for each variant with carriers."""
    tables = open_cohort_tables(spark, data_dir, store)
    variants = tables.variants(cohort).withColumnRenamed("variant_id", "row_key")
    samples = SampleIndex.of(tables.callsets(cohort))
    matrix = CarrierMatrix.from_presence(
        explode_carrier_calls(variants, "row_key"), samples
    )
    return compute_row_loadings(matrix, k).select(
        F.col("row_key").alias("variant_id"),
        "n_carriers",
        *component_columns(k, "loadings", "loading"),
    )


def pcoa_outlier_removal(
    spark: SparkSession,
    data_dir: str,
    *,
    cohort: str = PANEL,
    n_components: int = 5,
    max_deviations: float = 4.0,
    max_passes: int = 5,
    store: str | None = None,
) -> DataFrame:
    """Iteratively remove outliers on the top axes and compute coordinates for the other samples."""
    ordination = _build_ordination(open_cohort_tables(spark, data_dir, store), cohort)
    return remove_outliers(ordination, n_components, max_deviations, max_passes).select(
        "callset_id",
        F.col("removed_in").alias("removed_in_round"),
        *component_columns(2),
    )


def population_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    cohort: str = PANEL,
    n_clusters: int = 4,
    store: str | None = None,
) -> DataFrame:
    """Infer populations without labels by clustering samples on two principal coordinates."""
    axes = _build_ordination(open_cohort_tables(spark, data_dir, store), cohort).axes(2)
    return cluster_samples(axes.select("callset_id", *component_columns(2)), n_clusters)


def population_differentiation(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = (PANEL, STUDY),
    block_width: int = MEGABASE,
    store: str | None = None,
) -> DataFrame:
    """Compute pairwise genetic distance (Fst) between the reported populations of each cohort.

    Fst and its standard error indicate whether the groups in a PCoA plot differ significantly.
    """
    tables = open_cohort_tables(spark, data_dir, store)
    return compute_pairwise_fst(
        tables.variants(*sets), tables.callsets(*sets), block_width
    )


def admixture_proportions(
    spark: SparkSession,
    data_dir: str,
    *,
    carriers_only: Sequence[str] = (CLINIC,),
    n_clusters: int | None = None,
    store: str | None = None,
) -> DataFrame:
    """Estimate the proportion of each sample's genome derived from each ancestral population.

    The ancestries are all reported populations or, with `n_clusters`, that many clusters of the
    samples on their principal coordinates. The admixed cohort is included if its tables exist.
    In the `carriers_only` sets, a sample without a call is assumed to match the reference.
    """
    tables = open_cohort_tables(spark, data_dir, store)
    variants = normalize_contigs(tables.extended("variant_records", "admixed_variants"))
    callsets = tables.extended("callsets", "admixed_callsets")
    if n_clusters is not None:
        axes = Ordination(
            CarrierMatrix.of_sites(variants, SampleIndex.of(callsets))
        ).axes(2)
        points = axes.select("callset_id", "variant_set_id", *component_columns(2))
        label = F.format_string("cluster %d", "cluster_no")
        callsets = cluster_samples(points, n_clusters).withColumn("population", label)
    return estimate_admixture(variants, callsets, carriers_only)


def _build_ordination(tables: Tables, cohort: str) -> Ordination:
    records = collect_distinct_carriers(tables.variants(cohort))
    return Ordination(
        CarrierMatrix.from_lists(records, SampleIndex.of(tables.callsets(cohort)))
    )
