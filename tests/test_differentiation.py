"""Test that population differentiation is computed without keeping per-call state."""

import re

from genoframe.plans.population.structure import population_differentiation
from tests.support.compare import get_executed_plan, collect_tuples
from tests.support.rows import record


def test_calls_are_neither_sorted_nor_grouped_by_sample(
    spark, tables_of, sorted_for_copies
):
    records = [record(f"v{n}", n, {"a": [0, 0], "b": [1, 1]}) for n in range(9)]
    edge_case = record(
        "odd", 9, [("b", [1, 1]), (None, [0]), ("a", [0, 0]), ("b", [0, 0])]
    )
    callsets = [("a", None, "atlas", "A"), ("b", None, "atlas", "B")]
    data_dir = tables_of(
        variant_records=[*records, edge_case, edge_case], callsets=callsets
    )
    result_df = population_differentiation(spark, data_dir)
    assert collect_tuples(result_df) == [("atlas", "A", "B", 10, 1, 1, None)]
    assert sorted_for_copies == [2]
    assert not re.search(
        r"keys?=\[[^\]]*callset_id[^\]]*\], functions=\[\w",
        get_executed_plan(result_df),
    )
