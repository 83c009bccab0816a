"""Tests for physical plan efficiency: predicate pushdown, column pruning and shuffle counts."""

import re

import pytest

from genoframe.plans.catalog import discover_plans
from tests.support.compare import get_executed_plan

PLANS = discover_plans()


@pytest.fixture
def plan_of(spark, delivered, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return lambda name: get_executed_plan(PLANS[name](spark, delivered))


def test_region_filters_are_pushed_down_to_parquet_scan(plan_of):
    assert "GreaterThanOrEqual(start_pos,41196311)" in plan_of("gene_report")
    assert "EqualTo(alignment.position.reference_name,21)" in plan_of("coverage_report")
    assert "EqualTo(variant_set_id,atlas)" in plan_of("cohort_join")
    assert "StringEndsWith(reference_name,17)" in plan_of("gene_report")


@pytest.mark.parametrize(
    ("name", "set_id", "contig"),
    [
        ("multi_set_scan", "variant_set_id", "reference_name"),
        ("reads_region_scan", "read_group_set_id", "alignment.position.reference_name"),
    ],
)
def test_region_tables_push_down_set_contig_and_range_filters(
    plan_of, name, set_id, contig
):
    pushed_filters = " ".join(re.findall(r"PushedFilters: .*", plan_of(name)))
    assert f"In({set_id}, " in pushed_filters and f"In({contig}, " in pushed_filters
    assert re.search(
        rf"And\(EqualTo\({contig},\w+\),And\(GreaterThanOrEqual", pushed_filters
    )


@pytest.mark.parametrize("name", ["multi_set_scan", "reads_region_scan"])
def test_codegen_methods_stay_within_jit_size_limit(
    spark, delivered_large, configure, capsys, name
):
    configure({"spark.sql.adaptive.enabled": "false"})
    PLANS[name](spark, delivered_large).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= 8000


def test_sparse_results_do_not_shuffle_dense_blocks(plan_of):
    assert "partial_sum(shared" in plan_of("similarity_sparse")
    assert "shared" not in plan_of("similarity_row_stats")


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("cohort_merge", "genotype_likelihood"),
        ("sample_call_stats", "genotype_likelihood"),
        ("snp_panel_report", "genotype_likelihood"),
        ("multi_set_scan", "genotype"),
        ("cohort_site_overlap", "calls"),
        ("depth_intervals", "aligned_quality"),
        ("base_frequencies", "cigar"),
        ("reads_genome_scan", "aligned_sequence"),
    ],
)
def test_unused_fields_are_pruned_from_read_schema(plan_of, name, unread):
    read_schemas = re.findall(r"ReadSchema: .*", plan_of(name))
    assert read_schemas and not any(unread in schema for schema in read_schemas)


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("variant_carriers", 0),
        ("allele_frequency_filter", 0),
        ("cohort_merge", 1),
        ("similarity_sparse", 1),
        ("base_frequencies", 1),
        ("cigar_tumor_normal_diff", 1),
        ("read_depth", 2),
    ],
)
def test_number_of_shuffles(plan_of, name, n_shuffles):
    assert len(re.findall(r"- Exchange ", plan_of(name))) == n_shuffles


@pytest.mark.parametrize(
    "name",
    [
        "genome_coverage",
        "similarity_dense",
        "variants_overlap_scan",
        "reference_block_fill",
    ],
)
def test_grids_and_range_joins_are_equi_joins(plan_of, name):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|BatchEvalPython", plan_of(name)
    )


def test_genome_coverage_scans_reads_once(plan_of):
    assert plan_of("genome_coverage").count("aligned_reads.parquet") == 1


@pytest.mark.parametrize("name", ["depth_intervals", "coverage_gaps"])
def test_merging_runs_does_not_rescan_reads(plan_of, name):
    assert "aligned_reads.parquet" not in plan_of(name)


def test_large_region_tables_are_shuffled_instead_of_broadcast(plan_of, request):
    assert "BroadcastHashJoin" in plan_of("reads_region_scan")
    request.getfixturevalue("as_if_large")
    assert "Broadcast" not in plan_of("reads_region_scan")
