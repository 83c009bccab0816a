"""Tests for read analyses and their output files, using small hand-computed examples."""

from collections import Counter

import pytest

from genoframe.operators.bases import AlleleCallingConfig
from genoframe.operators.intervals import SWEEP_TILE
from genoframe.operators.regions import Locus, Region
from genoframe.plans.reads import alleles, coverage, quality, search, storage
from tests.support.compare import read_output_lines, collect_tuples
from tests.support.rows import load, read


@pytest.fixture
def four_reads(tables_of):
    return tables_of(
        contigs=[("1", 200)],
        read_group_sets=[("s",)],
        aligned_reads=[
            read("r1", 100, "ACGTA", aligned_quality=[30, 31, 32, 33, 34]),
            read("r2", 102, "GTACC", aligned_quality=[40, 7, 40, 40, 40], mapq=30),
            read("r3", 99, "TACG", mapq=29),
            read("r4", 103, "CAC", aligned_quality=[30, 29], cigar="1S2M"),
        ],
    )


def test_pileup_text(spark, four_reads):
    lines = search.pileup_report(spark, four_reads, locus=Locus("1", 103)).collect()
    assert [row.line for row in lines] == [
        "   v",
        "ACGT(33) A",
        "  GT(07) ACC",
        "   C(30) AC",
        "   ^",
    ]

    flank_lines = search.pileup_report(
        spark, four_reads, locus=Locus("1", 105), flank=2
    ).collect()
    assert [row.line for row in flank_lines] == ["  v", "CAC(??) ", "  ^"]


def test_scan_of_many_regions_filters_by_start_position(spark, four_reads):
    regions = {"s": [Region("1", start, start + 1) for start in range(0, 2000, 2)]}
    result = search.reads_region_scan(spark, four_reads, regions=regions)
    assert collect_tuples(result, "read_id") == [("r1",), ("r2",)]


def test_mean_coverage(spark, four_reads):
    assert collect_tuples(coverage.coverage_report(spark, four_reads, contig="1")) == [
        ("s", 4, 17, 0.085)
    ]
    assert coverage.coverage_report(spark, four_reads, contig="2").isEmpty()


def test_allele_calls_apply_quality_thresholds(spark, four_reads):
    calls = alleles.allele_calls(spark, four_reads).filter("pos BETWEEN 103 AND 105")
    expected = [(103, 2, "CT"), (104, 2, "A"), (105, 1, "C")]
    assert collect_tuples(calls, "pos", "depth", "alleles") == expected

    strict_config = AlleleCallingConfig(min_base_quality=99)
    assert alleles.allele_calls(spark, four_reads, rules=strict_config).isEmpty()


def test_depth_lines(spark, four_reads, tmp_path):
    coverage.depth_report(spark, four_reads, contig="1", output=str(tmp_path))
    expected = [
        f"({pos},{depth})" for pos, depth in enumerate([1, 2, 2, 3, 3, 3, 2, 1], 99)
    ]
    assert (
        read_output_lines(tmp_path / "read_group_set_id=s" / "coverage_1") == expected
    )

    with pytest.raises(FileExistsError):
        coverage.depth_report(spark, four_reads, contig="1", output=str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["read_group_set_id=s"]


def test_depth_report_writes_every_position_across_tile_boundary(
    spark, tables_of, tmp_path
):
    start = SWEEP_TILE - 2
    folder = tables_of(
        aligned_reads=[read("r", start, "ACGTA")], contigs=[("1", 2 * SWEEP_TILE)]
    )
    result = coverage.depth_report(spark, folder, contig="1", output=str(tmp_path))
    positions = range(start, start + 5)
    assert collect_tuples(result, "pos", "depth") == [(pos, 1) for pos in positions]
    (track,) = tmp_path.glob("*/coverage_1")
    assert read_output_lines(track) == [f"({pos},1)" for pos in positions]


def test_depth_lines_are_sorted_across_files(spark, delivered, tmp_path, as_if_large):
    result = coverage.depth_report(
        spark, delivered, sets=["rgctl"], output=str(tmp_path)
    )
    folder = tmp_path / "read_group_set_id=rgctl" / "coverage_21"
    assert len(list(folder.glob("part-*"))) > 1
    assert read_output_lines(folder) == [
        f"({pos},{depth})" for pos, depth in collect_tuples(result, "pos", "depth")
    ]


def test_tumor_normal_diff_lines(spark, tables_of, tmp_path):
    pileups = {
        10: ("AAAC", "AAAAC"),
        11: ("AG", "GA"),
        12: ("ACGTN", "T"),
        13: ("A", "a"),
        14: ("A", ""),
        20: ("A", "C"),
    }
    reads = [
        read(f"{set_id}{pos}-{i}", pos, base, set_id=set_id)
        for pos, sample_bases in pileups.items()
        for set_id, bases in zip("nt", sample_bases)
        for i, base in enumerate(bases)
    ]
    alleles.tumor_normal_diff(
        spark,
        tables_of(aligned_reads=reads),
        pairs={"t": "n"},
        region=Region("1", 0, 20),
        output=str(tmp_path),
    )
    lines = read_output_lines(tmp_path / "tumor_set_id=t" / "diff_1")
    assert lines == ["(10,(AC,A))", "(12,(,T))", "(13,(A,a))"]


def test_invalid_cigars_are_quarantined_unchanged(spark, tables_of, tmp_path):
    reads = [read("good", 1, "AC", cigar="1S1="), read("bad", 1, "A", cigar="1?")]
    folder = tables_of(aligned_reads=reads)
    result = storage.reads_ingest(spark, folder, output=str(tmp_path))
    assert collect_tuples(result, "read_id", "cigar", "status") == [
        ("bad", None, "quarantined"),
        ("good", "1S1=", "stored"),
    ]
    quarantined = spark.read.parquet(f"{tmp_path}/quarantine").toArrow().to_pylist()
    assert quarantined == load(folder, "aligned_reads")[1:]


@pytest.mark.parametrize("tables", ["delivered_large", "awkward"])
def test_library_complexity_is_close_to_the_exact_count(spark, request, tables):
    folder = request.getfixturevalue(tables)
    position_counts = Counter()
    columns = ["read_group_set_id", "alignment", "next_mate_position"]
    for row in load(folder, "aligned_reads", columns):
        pos, mate = (row["alignment"] or {}).get("position") or {}, row[
            "next_mate_position"
        ] or {}
        coords = [
            end.get(field)
            for end in (pos, mate)
            for field in ("reference_name", "position")
        ]
        if None not in coords[:2]:
            position_counts[row["read_group_set_id"], *coords] += 1
    n_distinct = Counter(set_id for set_id, *_ in position_counts)
    n_rows = Counter(set_id for set_id, *_ in position_counts.elements())

    rows = quality.approx_library_complexity(spark, folder).collect()
    assert {row.read_group_set_id: row.n_reads for row in rows} == n_rows
    for set_id, _, estimate in rows:
        assert estimate == pytest.approx(n_distinct[set_id], rel=0.02, abs=1)
