"""Tests for range joins and sweep-line operators against brute force, using small tile sizes."""

import random
from collections import Counter
from itertools import groupby

import pytest

from genoframe.operators import intervals
from genoframe.operators.regions import Locus, Region
from tests.support.compare import collect_tuples


def random_ranges(seed, n):
    rng = random.Random(seed)
    starts = [rng.randrange(1200) for _ in range(n)]
    lengths = [rng.choice([-4, 0, 1, 5, 16, 32, 40, 700]) for _ in range(n)]
    ends = [max(0, start + length) for start, length in zip(starts, lengths)]
    return [
        (range_id, rng.choice("ab"), *span)
        for range_id, span in enumerate(zip(starts, ends))
    ]


ROWS = random_ranges(1, 80)
RANGES = random_ranges(2, 30)
DEPTHS = Counter((key, pos) for _, key, start, end in ROWS for pos in range(start, end))


@pytest.fixture
def rows(spark, monkeypatch):
    monkeypatch.setattr(intervals, "SWEEP_TILE", 16)
    return spark.createDataFrame(
        ROWS, "row_id int, key string, start_pos long, end_pos long"
    )


@pytest.fixture
def ranges(spark):
    return spark.createDataFrame(
        RANGES, "range_id int, key string, start_pos long, end_pos long"
    )


def get_expected_intervals(label_fn):
    """Return maximal (key, start, end, label) intervals with a constant, truthy label_fn(depth)."""
    expected = []
    for key in "ab":
        for label, run in groupby(range(2000), lambda pos: label_fn(DEPTHS[key, pos])):
            positions = list(run)
            if label:
                expected.append((key, positions[0], positions[-1] + 1, label))
    return expected


def test_overlap_join_finds_each_pair_once(rows, ranges):
    expected = [
        (row_id, range_id, max(row_start, range_start), min(row_end, range_end))
        for row_id, row_key, row_start, row_end in ROWS
        for range_id, range_key, range_start, range_end in RANGES
        if row_key == range_key
        and max(row_start, range_start) < min(row_end, range_end)
    ]
    joined_df = intervals.overlap_join(rows, ranges, ["key"], min_tile=8)
    assert (
        collect_tuples(joined_df, "row_id", "range_id", "overlap_start", "overlap_end")
        == expected
    )


def test_point_join_returns_all_matches_and_semi_join_returns_each_row_once(
    rows, ranges
):
    expected = [
        (row_id, range_id)
        for row_id, row_key, pos, _ in ROWS
        for range_id, range_key, range_start, range_end in RANGES
        if row_key == range_key and range_start <= pos < range_end
    ]
    joined_df = intervals.point_join(rows, "start_pos", ranges, ["key"])
    semi_joined_df = intervals.point_semi_join(rows, "start_pos", ranges, ["key"])
    assert collect_tuples(joined_df, "row_id", "range_id") == expected
    assert collect_tuples(semi_joined_df, "row_id") == sorted(
        {(row_id,) for row_id, _ in expected}
    )


def test_overlap_join_handles_huge_range_on_either_side(spark, rows):
    huge_range_df = spark.createDataFrame(
        [("a", 0, 2**62)], "key string, start_pos long, end_pos long"
    )
    n_expected = sum(key == "a" and start < end for _, key, start, end in ROWS)
    assert intervals.overlap_join(rows, huge_range_df, ["key"]).count() == n_expected
    assert intervals.overlap_join(huge_range_df, rows, ["key"]).count() == n_expected


def test_merges_constant_depth_runs_across_tiles(rows):
    runs_df = intervals.merge_runs_across_tiles(
        intervals.compute_depth_runs(rows, ["key"]), ["key", "depth"]
    )
    assert collect_tuples(runs_df) == get_expected_intervals(int)


def test_merges_adjacent_runs(rows):
    high_depth_df = intervals.compute_depth_runs(rows, ["key"]).filter("depth >= 3")
    assert collect_tuples(intervals.merge_adjacent_runs(high_depth_df, ["key"])) == [
        interval[:3] for interval in get_expected_intervals(lambda depth: depth >= 3)
    ]


def test_depth_at_points(spark, rows):
    points = [(key, pos) for key in "abc" for pos in range(0, 2000, 4)]
    points_df = spark.createDataFrame(points, "key string, pos long")
    depth_df = intervals.with_depth_at_points(points_df, rows, ["key"])
    assert collect_tuples(depth_df) == [(*point, DEPTHS[point]) for point in points]


def test_parses_region_and_locus_strings():
    assert Region.parse("HLA:01:5:9") == Region("HLA:01", 5, 9)
    assert Locus.parse(str(Locus("11", 7))) == Locus("11", 7)
    with pytest.raises(ValueError, match="contig:start:end"):
        Region.parse("17:5-9")


def test_prefilter_keeps_all_ranges_and_at_most_twice_their_span_per_contig(spark):
    spans = [(f"wide{n}", n, 500 + 10 * n) for n in range(20)]
    spans += [(f"narrow{n}", 40 * n, 40 * n + 10) for n in range(20)]
    ranges_df = spark.createDataFrame(
        [*spans, (None, 0, 9)], ["key", "start_pos", "end_pos"]
    )
    points_df = ranges_df.selectExpr("key", "explode(sequence(0, 999)) AS pos")
    candidates = set(
        collect_tuples(
            intervals.prefilter_by_ranges(points_df, "pos", ranges_df, ["key"])
        )
    )
    candidate_counts = Counter(key for key, _ in candidates)
    for key, start, end in spans:
        assert {(key, pos) for pos in range(start, end)} <= candidates
        assert candidate_counts[key] <= 2 * (end - start)
