"""Test that per-sample call statistics are computed without sorting the calls."""

from genoframe.plans.variants.genotypes import sample_call_stats
from tests.support.compare import collect_tuples
from tests.support.rows import record


def test_sorts_only_duplicate_records(spark, tables_of, sorted_for_copies):
    records = [record(f"v{n}", n, {"a": [0, 1]}) for n in range(9)]
    data_dir = tables_of(
        variant_records=[*records, records[0]], callsets=[("a", None, "atlas")]
    )
    assert collect_tuples(sample_call_stats(spark, data_dir)) == [
        ("a", 9, 0, 0, 9, 0, 9, 1)
    ]
    assert sorted_for_copies == [2]
