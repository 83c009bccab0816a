"""Quality control writes the same records whether or not the sample count exceeds CATALOG_ROWS."""

import pytest

from genoframe.operators import groups
from genoframe.operators.screening import DEFAULT_SCREENING_CONFIG, Screening
from genoframe.plans.variants.studies import cohort_quality_control
from genoframe.sources.tables import Tables
from genoframe.sources.variants import RECORD_COLUMNS
from tests.support.compare import get_executed_plan, collect_tuples
from tests.support.rows import record


@pytest.fixture
def cohort(tables_of):
    calls = [
        ("poor", [1, 1]),
        ("b", [0, 1]),
        (None, [1, 1]),
        ("a", [0, 0]),
        ("b", [1, 1]),
    ]
    good = record("good", 1, [*calls, ("unlisted", [0, 1])])
    rare = record("rare", 2, {"a": [0, 0], "b": [0, 0], "poor": [-1, -1]})
    callsets = [(sample, None, "atlas") for sample in ("a", "b", "poor")]
    return tables_of(variant_records=[good, good, rare], callsets=callsets)


@pytest.mark.parametrize("few", [2, 1])
def test_writes_expected_records(
    spark, cohort, tmp_path, monkeypatch, sorted_for_copies, few
):
    monkeypatch.setattr(groups, "CATALOG_ROWS", few)
    assert collect_tuples(
        cohort_quality_control(spark, cohort, output=str(tmp_path))
    ) == [
        ("good", "atlas", 2, 1, 1, 0, 1, "pass"),
        ("rare", "atlas", 2, 2, 0, 0, 1, "rare"),
    ]
    assert sorted_for_copies == [2]
    passed_df = spark.read.parquet(f"{tmp_path}/variant_records.parquet")
    failed_df = spark.read.parquet(f"{tmp_path}/removed_records.parquet")
    assert (passed_df.columns, failed_df.columns) == (
        [*RECORD_COLUMNS],
        [*RECORD_COLUMNS, "reason"],
    )
    assert collect_tuples(passed_df, "calls.callset_id") == [(["b", "a", "b"],)]
    assert collect_tuples(failed_df, "calls.callset_id", "reason") == [
        (["a", "b", "poor"], "rare")
    ]


def test_status_join_avoids_shuffle(spark, cohort, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tables = Tables(spark, cohort)
    records = groups.deduplicate(tables["variant_records"], "variant_id")
    screening = Screening.of(records, tables.callsets(), DEFAULT_SCREENING_CONFIG)
    for output_df in (screening.passing_records(), screening.failing_records()):
        assert "- Exchange " not in get_executed_plan(output_df)
