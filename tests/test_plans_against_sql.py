"""Tests that every plan with a SQL equivalent matches the DuckDB result."""

import pytest

from genoframe.plans.catalog import discover_plans
from tests.support.compare import SQL_STATEMENTS, assert_matches_sql

PLANS = discover_plans()

# Together, these plans cover every operator that switches strategy above a size threshold.
SIZE_DEPENDENT_PLANS = [
    "base_frequencies",
    "cigar_tumor_normal_diff",
    "coverage_gaps",
    "gene_panel_report",
    "linked_variant_pairs",
    "multi_set_scan",
    "nearest_samples",
    "pileup_lines",
    "read_genotype_concordance",
    "reference_block_fill",
    "similarity_centered",
    "similarity_dense",
    "similarity_row_stats",
    "similarity_sparse",
    "variant_carriers",
]


def test_every_sql_statement_has_a_plan():
    assert set(SQL_STATEMENTS) <= set(PLANS)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_plan_matches_sql(spark, data_dir, name):
    assert_matches_sql(PLANS[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_PLANS)
def test_large_table_code_paths_match_sql(spark, awkward, as_if_large, name):
    assert_matches_sql(PLANS[name](spark, awkward), name, awkward)


@pytest.mark.parametrize("name", PLANS)
def test_empty_input_returns_no_rows(spark, empty, name):
    assert PLANS[name](spark, empty).collect() == []
