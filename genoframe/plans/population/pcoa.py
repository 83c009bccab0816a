"""Principal coordinate analysis (PCoA) jobs: compute sample coordinates from cohort variants.

A single cohort is used row by row, two are joined on variant site, and more are merged. Every
listed sample gets coordinates, even if it carries no variants; calls from unknown samples are
counted and ignored.

With `store`, records and samples are loaded from the output of `cohort_store` or `variants_ingest`,
and results and metrics match those of the source tables. The same applies to `snapshot`, which is
created first if its directory is missing or empty. Calls are read once, for both the matrix and the
logged metrics.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genoframe.functions.contigs import MEGABASE, normalized_contig
from genoframe.functions.genotypes import (
    GenotypePredicate,
    dataset_from_callset_id,
    is_carrier,
    is_nonzero,
)
from genoframe.functions.variants import frequency_at_least
from genoframe.operators import cohorts, linkage
from genoframe.operators.carriers import CarrierMatrix, SampleIndex
from genoframe.operators.groups import deduplicate
from genoframe.operators.linkage import DEFAULT_LINKAGE_CONFIG, LinkageConfig
from genoframe.operators.ordination import Ordination, component_columns
from genoframe.operators.regions import Region, RegionLists, VariantScan
from genoframe.plans.defaults import BRCA1, COHORTS, COMMON_FREQUENCY, PANEL, STUDY
from genoframe.session import run_concurrently
from genoframe.sources.folders import checkpointed, new_output_path
from genoframe.sources.tables import Tables
from genoframe.sources.text import write_tab_separated
from genoframe.sources.variants import normalize_contigs
from genoframe.stores.cohort_store import Cohorts, open_cohorts

log = logging.getLogger(__name__)


def population_pcoa(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = COHORTS,
    regions: RegionLists | None = None,
    all_contigs: bool = False,
    min_af: float | None = None,
    k: int = 2,
    bin_width: int = MEGABASE,
    store: str | None = None,
    snapshot: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compute `k` principal coordinates for the samples of several cohorts, sorted by name.

    Each set is filtered to its `regions`, which default to its rows in scan_regions; `all_contigs`
    overrides both. With `min_af`, only records with at least that annotated allele frequency are
    used. The coordinates are also written to `<output>-pca.tsv` as name, pc1 to pck and dataset.
    """
    source = open_cohorts(Tables(spark, data_dir), sets, store, snapshot)
    samples = SampleIndex.of(source.callsets())
    scan = _reduce_to_carrier_records(
        _scan(source, regions, all_contigs), samples, min_af
    )
    matrix = cohorts.build_combined_matrix(
        scan.records.filter("is_used"), sets, samples
    )
    return _publish_coordinates(_place(matrix, scan, k, bin_width), k, output)


def two_cohort_pcoa(
    spark: SparkSession,
    data_dir: str,
    *,
    left_set: str = PANEL,
    right_set: str = STUDY,
    regions: RegionLists | None = None,
    all_contigs: bool = True,
    min_af: float = COMMON_FREQUENCY,
    k: int = 2,
    bin_width: int = MEGABASE,
    store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run genome-wide PCoA on a reference panel and a study cohort joined on common variants."""
    return population_pcoa(
        spark,
        data_dir,
        sets=(left_set, right_set),
        regions=regions,
        all_contigs=all_contigs,
        min_af=min_af,
        k=k,
        bin_width=bin_width,
        store=store,
        output=output,
    )


def gene_pcoa(
    spark: SparkSession,
    data_dir: str,
    *,
    cohort: str = PANEL,
    region: Region = BRCA1,
    k: int = 2,
    bin_width: int = MEGABASE,
    store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run PCoA on one cohort using the variants of a single gene."""
    return population_pcoa(
        spark,
        data_dir,
        sets=[cohort],
        regions={cohort: [region]},
        k=k,
        bin_width=bin_width,
        store=store,
        output=output,
    )


def snapshot_pcoa(
    spark: SparkSession,
    data_dir: str,
    *,
    cohort: str = STUDY,
    snapshot: str | None = None,
    min_af: float | None = None,
    k: int = 2,
    output: str | None = None,
) -> DataFrame:
    """Run PCoA on one cohort from a snapshot of its variants.

    If the path contains a snapshot, a cohort store or an ingested table, no source table is read.
    If the directory is missing or empty, a snapshot with no allele frequency filter is written
    first. Any other directory is rejected.
    """
    return population_pcoa(
        spark,
        data_dir,
        sets=[cohort],
        all_contigs=True,
        min_af=min_af,
        k=k,
        snapshot=snapshot or new_output_path(spark, "snapshot"),
        output=output,
    )


def pruned_pcoa(
    spark: SparkSession,
    data_dir: str,
    *,
    cohort: str = PANEL,
    min_af: float | None = None,
    rules: LinkageConfig = DEFAULT_LINKAGE_CONFIG,
    k: int = 2,
    bin_width: int = MEGABASE,
    store: str | None = None,
    snapshot: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run PCoA on a cohort's biallelic variants after linkage disequilibrium (LD) pruning.

    Pruning prevents a block of correlated variants from dominating an axis, but requires an extra
    pass over the calls. Rows and calls are deduplicated.
    """
    source = open_cohorts(Tables(spark, data_dir), [cohort], store, snapshot)
    samples = SampleIndex.of(source.callsets())
    genome_scan = source.scan()
    candidates = linkage.filter_biallelic(
        normalize_contigs(genome_scan.records)
    ).filter(_is_common(min_af))
    pruning_results, scan = run_concurrently(
        spark,
        lambda: checkpointed(linkage.prune_linked_variants(candidates, rules)),
        lambda: _reduce_to_carrier_records(genome_scan, samples, min_af),
    )
    n_candidates, n_retained = pruning_results.agg(
        F.count("*"), F.count_if("kept")
    ).first()
    log.info("Records taken: %d, kept by pruning: %d", n_candidates, n_retained)
    records = scan.records.select(
        "variant_id", F.array_distinct("carriers").alias("carriers")
    )
    retained = deduplicate(records, "variant_id").join(
        pruning_results.filter("kept"), "variant_id"
    )
    return _publish_coordinates(
        _place(CarrierMatrix.from_lists(retained, samples), scan, k, bin_width),
        k,
        output,
    )


def single_cohort_pcoa(
    spark: SparkSession,
    data_dir: str,
    *,
    cohort: str = PANEL,
    regions: Sequence[Region] = (),
    k: int = 2,
    store: str | None = None,
    snapshot: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compute `k` coordinates for each sample of one cohort, also counting no-calls as carriers.

    Without `regions` the whole genome is used. Callset IDs and their coordinates are also written
    to `output` as TSV, sorted by ID.
    """
    source = open_cohorts(Tables(spark, data_dir), [cohort], store, snapshot)
    samples = SampleIndex.of(source.callsets())
    scan = _reduce_to_carrier_records(
        _scan(source, {cohort: regions}, not regions), samples, test=is_nonzero
    )
    axes = _place(
        CarrierMatrix.from_lists(scan.records.filter("is_used"), samples), scan, k
    )
    coordinates = axes.select("callset_id", *component_columns(k)).orderBy("callset_id")
    write_tab_separated(coordinates, output or new_output_path(spark, "coordinates"))
    return (
        axes.select(
            "callset_id", F.posexplode("coordinates").alias("component", "coordinate")
        )
        .withColumn("component", F.col("component") + 1)
        .orderBy("callset_id", "component")
    )


def _scan(
    source: Cohorts, regions: RegionLists | None, all_contigs: bool
) -> VariantScan:
    if all_contigs:
        return source.scan()
    if regions is None:
        return source.scan(
            source.tables["scan_regions"].filter(F.col("set_id").isin(*source.sets))
        )
    if set(regions) != set(source.sets):
        raise ValueError(
            f"regions are given for {sorted(regions)}, not for {sorted(source.sets)}"
        )
    return source.scan(regions)


def _is_common(min_af: float | None) -> Column:
    return F.lit(True) if min_af is None else frequency_at_least(min_af)


def _reduce_to_carrier_records(
    scan: VariantScan,
    samples: SampleIndex,
    min_af: float | None = None,
    test: GenotypePredicate = is_carrier,
) -> VariantScan:
    """Checkpoint the scan as carrier records with an is_used flag and an n_unknown call count."""
    is_used = F.col("contig").isNotNull() & _is_common(min_af)
    normalized = scan.records.withColumn("contig", normalized_contig("reference_name"))
    called_ids = F.when(is_used, F.col("calls.callset_id")).alias("called")
    extra_columns = [
        "reference_name",
        "start_pos",
        is_used.alias("is_used"),
        called_ids,
    ]
    records = cohorts.to_carrier_records(normalized, test, extra_columns)
    records = records.withColumn(
        "carriers", F.when(F.col("is_used"), F.col("carriers"))
    )
    return replace(
        scan, records=checkpointed(samples.with_unknown_calls(records, "called"))
    )


def _place(
    matrix: CarrierMatrix, scan: VariantScan, k: int, bin_width: int = MEGABASE
) -> DataFrame:
    """Compute the coordinates, check the row count against the sample count, and log scan metrics."""
    axes, totals, n_unknown = run_concurrently(
        scan.records.sparkSession,
        lambda: Ordination(matrix).axes(k),
        lambda: scan.totals(bin_width),
        lambda: scan.records.agg(F.sum("n_unknown")).first()[0] or 0,
    )
    n_rows, n_nonzero = axes.agg(F.count("*"), F.count_if("carries")).first()
    if n_rows != matrix.samples.size:
        raise RuntimeError(f"{matrix.samples.size} samples were given {n_rows} places")
    log.info("Matrix size: %d, non-zero rows: %d", n_rows, n_nonzero)
    log.info("Calls of unknown samples, ignored: %d", n_unknown)
    log.info(
        "Bins scanned: %(n_bins)d, bases requested: %(bases_requested)d, "
        "records read: %(n_read)d, on usable contigs: %(n_kept)d",
        totals,
    )
    return axes


def _publish_coordinates(axes: DataFrame, k: int, output: str | None) -> DataFrame:
    labelled = axes.withColumn("dataset", dataset_from_callset_id("callset_id"))
    prefix = output or new_output_path(axes.sparkSession, "coordinates")
    write_tab_separated(
        labelled.select("callset_name", *component_columns(k), "dataset"),
        f"{prefix}-pca.tsv",
    )
    coordinates = labelled.select(
        "callset_id", "callset_name", "dataset", *component_columns(k)
    )
    return coordinates.orderBy("callset_name", "callset_id")
