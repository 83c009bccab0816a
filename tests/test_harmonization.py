"""Tests for variant harmonization and population differentiation against hand-computed values."""

import pytest

from genoframe.operators import harmonization
from genoframe.plans.population.structure import population_differentiation
from genoframe.plans.variants.cohorts import cohort_harmonization, cohort_join
from genoframe.sources.tables import Tables
from tests.support.compare import assert_matches_sql, collect_tuples
from tests.support.rows import record


def test_harmonized_records_are_biallelic_and_join_once(spark, tables_of, tmp_path):
    multiallelic = record(
        "m", 5, {"a": [1, 2], "b": [2, 3]}, alternate_bases=["C", "G"], created=9
    )
    biallelic = record(
        "s", 5, {"a": [0, 0], "b": [1, 1]}, contig="chr1", info={"AF": ["0.9"]}
    )
    multiallelic["info"] = {"AF": ["0.1", "0.2"], "DP": ["7"]}
    for call in multiallelic["calls"] + biallelic["calls"]:
        call["genotype_likelihood"] = [-1.0] * (
            6 if call in multiallelic["calls"] else 3
        )
    ref_block = record("block", 9, {"a": [0, 0]}, alternate_bases=[], contig="chr1")
    study = record("t", 5, {"x": [0, 1]}, set_id="study")
    input_dir = tables_of(
        variant_records=[
            multiallelic,
            biallelic,
            biallelic,
            ref_block,
            ref_block,
            study,
        ]
    )
    cohort_harmonization(spark, input_dir, output=f"{tmp_path}/variant_records.parquet")

    harmonized_df = Tables(spark, str(tmp_path)).of_sets("variant_records", "atlas")
    unchanged, alt_c, alt_g = sorted(
        harmonized_df.collect(), key=lambda row: row.alternate_bases
    )
    assert unchanged in Tables(spark, input_dir)["variant_records"].collect()
    assert len({alt_c.variant_id, alt_g.variant_id, "m", "s"}) == 4
    assert alt_c.info == {"AF": ["0.1"], "DP": ["7"], "SOURCE_RECORDS": ["1"]}
    assert alt_g.info == {"AF": ["0.2"], "DP": ["7"], "SOURCE_RECORDS": ["2"]}
    assert [call[2:4] for call in alt_c.calls] == [([1, 0], None), ([0, -1], None)]
    assert [call[2:4] for call in alt_g.calls] == [([0, 1], None), ([1, 1], [-1.0] * 3)]
    assert collect_tuples(cohort_join(spark, str(tmp_path)), "carriers") == [("a,b,x",)]


def test_fst_and_jackknife_standard_error(spark, tables_of):
    fixed = record(
        "fixed", 1, [("a", [0, 0]), ("b", [1, 2]), ("a", [1, 1]), ("c", [0, 1])]
    )
    heterozygous = record("even", 10**6, {"a": [0, 1], "b": [1, 0], "c": [1, -1]})
    monomorphic = record("alike", 2 * 10**6, {"a": [1, 1], "b": [1, 1]})
    callsets = [(sample, None, "atlas", sample.upper()) for sample in "abc"]
    input_dir = tables_of(
        variant_records=[fixed, fixed, heterozygous, monomorphic], callsets=callsets
    )
    # For A and B, the per-block Fst ratios are 1 / 1 and -0.5 / 0.5.
    assert collect_tuples(population_differentiation(spark, input_dir)) == [
        ("atlas", "A", "B", 2, 2, pytest.approx(1 / 3), 1),
        ("atlas", "A", "C", 1, 1, 0, None),
        ("atlas", "B", "C", 1, 1, 0, None),
    ]


@pytest.mark.parametrize("plan", [cohort_harmonization, population_differentiation])
def test_plan_matches_sql_without_broadcast(spark, awkward, as_if_large, plan):
    assert_matches_sql(plan(spark, awkward), plan.__name__, awkward)


def test_each_record_is_recoded_exactly_once(spark, tables_of, monkeypatch):
    def recode_spy(alleles):
        row_counts.append(alleles.count())
        return original_recode(alleles)

    row_counts = []
    original_recode = harmonization._recoded
    monkeypatch.setattr(harmonization, "_recoded", recode_spy)
    genotypes = [[0, 1], [-1, 1], [], None, [2, 1], [-2, 0], [None, 1]]
    records = [
        record(f"v{n}", n, {"a": genotype}) for n, genotype in enumerate(genotypes)
    ]
    tables = Tables(
        spark, tables_of(variant_records=[*records, record("w", 0, {"a": [1, 1]})])
    )
    harmonized_df = harmonization.harmonize(tables["variant_records"])
    expected = [[0, 1], [-1, 1], [], [], [-1, 1], [-1, 0], [-1, 1]]
    assert [
        genotype
        for _, (genotype,) in collect_tuples(
            harmonized_df, "start_pos", "calls.genotype"
        )
    ] == expected
    assert sorted(row_counts) == [2, 6]
