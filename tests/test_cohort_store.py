"""Test that jobs return the same rows and reports from saved cohorts, without source variants."""

import logging
import re
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from genoframe.operators.regions import Region
from genoframe.plans.catalog import discover_plans
from genoframe.plans.population import pcoa
from genoframe.plans.variants import search, storage
from genoframe.sources.tables import Tables
from genoframe.stores import cohort_store
from genoframe.stores.cohort_store import open_cohorts
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    collect_tuples,
)
from tests.support.rows import read, record

PANEL_JOBS = ["snp_panel_report", "gene_panel_report", "variants_overlap_scan"]
JOBS_WITH_SQL = """
    variants_genome_scan call_variation_flags variant_carriers allele_frequency_filter
    allele_frequency_refresh population_allele_frequencies linked_variant_pairs sample_call_stats
    reference_block_fill cohort_join cohort_merge cohort_harmonization cohort_site_overlap
    cross_cohort_concordance cohort_quality_control similarity_dense similarity_sparse
    similarity_row_stats similarity_centered nearest_samples population_differentiation
""".split()
OTHER_JOBS = """
    linkage_pruning approx_similarity pcoa_variance_explained pcoa_by_contig pcoa_projection
    pcoa_site_loadings pcoa_outlier_removal population_clusters cohort_association
""".split()


@pytest.fixture(scope="module")
def saved(spark, awkward, tmp_path_factory):
    """Create a directory with only region tables, an `ingested` table and its derived `store`."""
    data_dir = str(tmp_path_factory.mktemp("saved"))
    for name in ("scan_regions", "gene_regions", "snp_loci", "contigs"):
        shutil.copy(f"{awkward}/{name}.parquet", data_dir)
    ingested_dir = f"{data_dir}/ingested"
    storage.variants_ingest(spark, awkward, output=ingested_dir)
    bins_df = storage.cohort_store(
        spark, data_dir, source=ingested_dir, output=f"{data_dir}/store"
    )
    assert_matches_sql(bins_df, "cohort_store", awkward)
    return data_dir


@pytest.fixture
def reported(caplog):
    """Provide a function that runs a PCoA job and returns its rows and logged report lines."""

    def run(job, *args, **kwargs):
        caplog.clear()
        with caplog.at_level(logging.INFO, pcoa.__name__):
            return collect_tuples(job(*args, **kwargs)), caplog.messages[-3:]

    return run


@pytest.mark.parametrize("layout", ["ingested", "store"])
@pytest.mark.parametrize(
    "name",
    ["snp_report", "gene_report", "variant_sites", "multi_set_scan", "scan_stats"],
)
def test_searches_match_sql_for_each_layout(spark, awkward, saved, layout, name):
    assert_matches_sql(
        discover_plans()[name](spark, saved, store=f"{saved}/{layout}"), name, awkward
    )


@pytest.mark.parametrize("name", PANEL_JOBS + JOBS_WITH_SQL)
def test_jobs_on_store_match_sql_on_source(spark, awkward, saved, name):
    assert_matches_sql(
        discover_plans()[name](spark, saved, store=f"{saved}/store"), name, awkward
    )


@pytest.mark.parametrize("name", OTHER_JOBS)
def test_other_jobs_on_ingested_table_match_source_results(spark, awkward, saved, name):
    def to_rounded_arrow(df):
        double_cols = [column for column, dtype in df.dtypes if dtype == "double"]
        return df.withColumns(
            {column: F.round(column, 7) for column in double_cols}
        ).toArrow()

    job = discover_plans()[name]
    expected = to_rounded_arrow(job(spark, awkward))
    assert_same_rows(
        to_rounded_arrow(job(spark, saved, store=f"{saved}/ingested")), expected
    )


def test_jobs_reject_snapshot_missing_required_set(spark, awkward, tmp_path):
    open_cohorts(Tables(spark, awkward), ["study"], snapshot=str(tmp_path))
    for name in ("cohort_join", "similarity_dense", "pcoa_projection"):
        with pytest.raises(ValueError, match="lacks.*atlas"):
            discover_plans()[name](spark, awkward, store=str(tmp_path))


def test_panel_jobs_prune_bins_whose_records_cannot_overlap(spark, tables_of, tmp_path):
    starts = {"block": 5, "before": 150, "inside": 305, "after": 450}
    records = [
        record(name, start, {"a": [1]}, end_pos=320 if name == "block" else start + 1)
        for name, start in starts.items()
    ]
    source_dir = tables_of(
        variant_records=records,
        callsets=[("a", None, "atlas")],
        snp_loci=[(1, "1", 305), (2, "X", 305)],
        gene_regions=[(1, "g", "1", 300, 310)],
        scan_regions=[(1, "atlas", "1", 300, 310)],
    )
    open_cohorts(Tables(spark, source_dir)).save_store(str(tmp_path), bin_width=100)
    for name, bins in zip(PANEL_JOBS, (["0", "3"], ["3"], ["0", "3"])):
        result_df = discover_plans()[name](spark, source_dir, store=str(tmp_path))
        assert (
            sorted(re.findall(r"/bin=(\d+)/", " ".join(result_df.inputFiles()))) == bins
        )
        assert_matches_sql(result_df, name, source_dir)


def test_cohort_job_prunes_set_partitions_and_unused_call_fields(
    spark, saved, configure
):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    plan = get_executed_plan(
        discover_plans()["cohort_merge"](spark, saved, store=f"{saved}/store")
    )
    assert re.search(r"PartitionFilters: \[[^\]]*variant_set_id", plan)
    assert "genotype_likelihood" not in plan


@pytest.mark.parametrize("job", [pcoa.population_pcoa, pcoa.gene_pcoa])
def test_coordinates_and_reports_from_store_match_source(
    spark, awkward, saved, reported, job
):
    assert reported(job, spark, saved, store=f"{saved}/store") == reported(
        job, spark, awkward
    )


def test_snapshot_run_reports_dropped_rows(spark, awkward, tmp_path, reported):
    run_args = pcoa.single_cohort_pcoa, spark, awkward
    rows, report = reported(*run_args, snapshot=str(tmp_path))
    n_read = Tables(spark, awkward).of_sets("variant_records", "atlas").count()
    assert (
        f"read: {n_read}," in report[-1]
        and f"usable contigs: {n_read}" not in report[-1]
    )
    assert reported(*run_args) == (rows, report)


def test_accepts_ingested_table_as_snapshot_and_rejects_other_paths(
    spark, awkward, saved
):
    paths_before = sorted(Path(saved).rglob("*"))
    snapshot_df = pcoa.snapshot_pcoa(spark, saved, snapshot=f"{saved}/ingested")
    expected_df = pcoa.population_pcoa(spark, awkward, sets=["study"], all_contigs=True)
    assert collect_tuples(snapshot_df) == collect_tuples(expected_df)
    for invalid_path in (
        saved,
        f"{saved}/scan_regions.parquet",
        f"{saved}/store/callsets",
    ):
        with pytest.raises(FileExistsError):
            pcoa.snapshot_pcoa(spark, awkward, snapshot=invalid_path)
    with pytest.raises(FileNotFoundError):
        search.gene_report(spark, awkward, store=f"{saved}/missing")
    assert sorted(Path(saved).rglob("*")) == paths_before


def test_region_job_prunes_bins_and_call_columns(spark, saved, configure):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    report_df = search.gene_report(spark, saved, sets=["study"], store=f"{saved}/store")
    bin_dirs = {
        path.rpartition("/")[0]
        for path in report_df.inputFiles()
        if "/variants/" in path
    }
    assert [bin_dir.split("/variants/")[1] for bin_dir in bin_dirs] == [
        "variant_set_id=study/contig=17/bin=41"
    ]
    assert "genotype" not in get_executed_plan(report_df)


def test_extract_writes_distinct_full_rows_and_reruns_without_source(
    spark, tables_of, tmp_path
):
    mate = {"reference_name": "X", "position": 7}
    reads = [
        read("in long", 5, "A" * 300, next_mate_position=mate, info={"RG": ["1"]}),
        read("in blank", 205, None),
        read("out blank", 199, None),
        read("out touching", 190, "A" * 10),
    ]
    records = [
        record("in block", 0, {"a": [0, 0]}, contig="chr1", end_pos=10**12, created=3),
        record("in backward", 209, {"a": [0, 1], "b": [1]}, contig="chr1", end_pos=2),
        record("out spelled otherwise", 205, {"a": [1]}),
        record("out misfit", 205, {"a": [1]}, contig="X"),
    ]
    source_dir = tables_of(aligned_reads=reads * 2, variant_records=records * 2)
    regions = {
        "atlas": [Region("X", 0, 999), Region("chr1", 200, 210)],
        "s": [Region("1", 200, 210), Region("1", 205, 206), Region("1", 210, 200)],
    }
    stores = {
        "read_store": f"{tmp_path}/reads",
        "variant_store": f"{tmp_path}/variants",
    }
    for data_dir, output in [
        (source_dir, f"{tmp_path}/first"),
        (str(tmp_path), f"{tmp_path}/later"),
    ]:
        counts_df = storage.region_extract(
            spark, data_dir, regions=regions, bin_width=100, output=output, **stores
        )
        assert collect_tuples(counts_df) == [
            (0, "atlas", 0, 0, 0, 0, 0),
            (1, "atlas", 0, 2, 1, 0, 3),
            (2, "s", 2, 0, 1, 300, 0),
            (3, "s", 2, 0, 1, 300, 0),
            (4, "s", 0, 0, 0, 0, 0),
        ]
        for name in ("aligned_reads", "variant_records"):
            before, after = (
                Tables(spark, path)[name].toJSON().collect()
                for path in (source_dir, output)
            )
            assert sorted(after) == sorted({row for row in before if '"in ' in row})


def test_extract_compacts_small_bins_into_few_files(
    spark, tables_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(cohort_store, "_PACK_ROWS", 100)
    records = [record(f"v{n}", 10 * n, {"a": [0, 1]}) for n in range(1, 400)]
    source_dir = tables_of(
        aligned_reads=[read(f"r{n}", 10 * n, "AC") for n in range(400)],
        variant_records=[record("block", 0, end_pos=3000), *records, records[-1]],
        scan_regions=[(1, "atlas", "1", 2500, 2530), (2, "s", "1", 11, 3000)],
    )
    stores = {"read_store": f"{tmp_path}/reads", "variant_store": f"{tmp_path}/cohorts"}
    counts_df = storage.region_extract(spark, source_dir, bin_width=10, **stores)
    assert_matches_sql(counts_df, "region_extract", source_dir)
    assert len(list(tmp_path.glob("reads/mapped/**/part-*"))) == 1
    assert len(list(tmp_path.glob("cohorts/variants/**/part-*"))) == 4

    overlaps_df = search.variants_overlap_scan(
        spark, source_dir, store=stores["variant_store"]
    )
    assert sorted(re.findall(r"/pack=(\d+)/", " ".join(overlaps_df.inputFiles()))) == [
        "0",
        "2",
    ]
    assert_matches_sql(overlaps_df, "variants_overlap_scan", source_dir)
