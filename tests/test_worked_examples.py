"""Small test cases with hand-computed results, independent of the plans' reference SQL."""

import math

import pytest

from genoframe.plans.population.similarity import similarity_sparse
from genoframe.plans.reads import alleles, coverage, quality
from genoframe.plans.variants import cohorts, genotypes, studies
from genoframe.sources.tables import Tables
from tests.support.compare import collect_tuples
from tests.support.rows import read, record

# (normal A/C/G/T counts, normal call, tumor call) for 26 consecutive positions.
FIRST_POSITION = 100_091_811
NOISY_REGION = [
    ((1, 0, 0, 0), "A", "A"),
    ((16, 0, 19, 0), "AG", "AG"),
    ((13, 20, 3, 0), "AC", "AC"),
    ((20, 3, 10, 0), "AG", "AG"),
    ((22, 9, 1, 0), "AC", "AC"),
    ((12, 1, 0, 19), "AT", "AT"),
    ((29, 0, 0, 3), "A", "A"),
    ((1, 0, 0, 7), "T", "T"),
    ((9, 0, 0, 23), "AT", "AT"),
    ((1, 0, 21, 12), "GT", "GT"),
    ((0, 22, 3, 9), "CT", "CT"),
    ((0, 25, 8, 1), "C", "CG"),
    ((22, 11, 1, 0), "AC", "AC"),
    ((3, 9, 0, 22), "CT", "CT"),
    ((8, 23, 0, 3), "C", "AC"),
    ((23, 3, 0, 8), "A", "AT"),
    ((27, 8, 0, 1), "A", "AC"),
    ((11, 1, 23, 0), "AG", "AG"),
    ((9, 0, 4, 22), "AT", "AT"),
    ((1, 0, 32, 2), "G", "G"),
    ((6, 0, 1, 2), "A", "AT"),
    ((3, 0, 32, 1), "G", "G"),
    ((30, 0, 4, 1), "A", "A"),
    ((4, 0, 7, 24), "T", "GT"),
    ((7, 0, 25, 3), "G", "AG"),
    ((26, 0, 3, 7), "A", "AT"),
]


def test_tumor_normal_diff_finds_discordant_positions_in_noisy_region(spark, tables_of):
    reads, calls = [], []
    for pos, (counts, normal, tumor) in enumerate(NOISY_REGION, FIRST_POSITION):
        bases_by_set = {
            "n": "".join(base * n for base, n in zip("ACGT", counts)),
            "t": tumor,
        }
        for set_id, bases in bases_by_set.items():
            reads += [
                read(f"{pos}{set_id}{i}", pos, b, set_id=set_id)
                for i, b in enumerate(bases)
            ]
        calls.append((pos, normal, tumor))
    folder = tables_of(aligned_reads=reads, read_group_sets=[("t", "n")])
    normal_calls = alleles.allele_calls(spark, folder).filter("read_group_set_id = 'n'")
    assert collect_tuples(normal_calls, "pos", "alleles") == [
        call[:2] for call in calls
    ]
    differences = alleles.tumor_normal_diff(spark, folder)
    actual = collect_tuples(differences, "pos", "normal_alleles", "tumor_alleles")
    assert actual == [
        call for call in calls if call[0] % 100 in (22, 25, 26, 27, 31, 34, 35, 36)
    ]


def test_cohort_merge_counts_rows_not_cohorts(spark, tables_of):
    def make_records(start, *set_ids, **columns):
        calls = {
            "atlas": {"b": [0, 1], "z": [0, 0]},
            "study": {"a": [2]},
            "clinic": {"c": [-1]},
        }
        return [
            record(f"{sid}{start}", start, calls[sid], set_id=sid, **columns)
            for sid in set_ids
        ]

    records = make_records(1, "atlas", "study") + make_records(
        1, "clinic", contig="chr1"
    )
    records += make_records(2, "atlas", "atlas", "study") + make_records(
        3, "atlas", "atlas", "study", "clinic"
    )
    records += make_records(4, "atlas", "study", alternate_bases=["C", "G"])
    records += make_records(4, "clinic", alternate_bases=["G", "C"]) + make_records(
        5, *["study"] * 3, contig="X"
    )
    records += make_records(
        6, *["clinic"] * 3, reference_bases=None, alternate_bases=None
    )
    assert collect_tuples(
        cohorts.cohort_merge(spark, tables_of(variant_records=records))
    ) == [
        ("1", 1, 2, "A", "G", 3, 4, "a,b"),
        ("1", 2, 3, "A", "G", 2, 5, "a,b,b"),
        ("1", 6, 7, "", "", 1, 3, ""),
    ]


def test_depth_handles_every_cigar_operation(spark, tables_of):
    reads = [
        read("all", 10, "ACGTA", cigar="3H1S1M1I1P1=2D3N1X", mapq=0),
        *[read("too short, twice", 12, "A", cigar="3M")] * 2,
        read("unknown", 10, "A", cigar="1?"),
        read("no sequence", 10, None, cigar="1M"),
        read("no cigar", 10, "A", cigar=""),
    ]
    depths = coverage.cigar_depth(spark, tables_of(aligned_reads=reads))
    expected = [(10, 1, 0), (11, 1, 0), (12, 2, 1), (13, 2, 1), (14, 2, 0), (17, 1, 0)]
    assert collect_tuples(depths, "pos", "depth", "n_deleted") == expected


def test_clips_and_indels_cause_no_false_differences(spark, tables_of):
    reads = [
        read("normal", 10, "ACGTAC", set_id="n"),
        read("shifted", 10, "TTACGGAT", set_id="t", cigar="2S2M1I1M1D2M"),
        read("misfit", 10, "GG", set_id="t", cigar="1M"),
        read("badly mapped", 10, "GG", set_id="t", mapq=29),
        read("lower case", 10, "aG", set_id="t", aligned_quality=[30, 29]),
    ]
    folder = tables_of(aligned_reads=reads, read_group_sets=[("t", "n")])
    assert collect_tuples(alleles.cigar_tumor_normal_diff(spark, folder)) == [
        ("t", "1", 10, "A", "Aa", 1, 2),
        ("t", "1", 15, "C", "T", 1, 1),
    ]


def test_indel_evidence_counts_distinct_supporting_and_spanning_reads(spark, tables_of):
    reads = [
        *[read("deleting", 10, "ACGT", cigar="2M3D2M")] * 2,
        read("inserting at its end", 11, "ACG", cigar="1M2I"),
        read("skipping over", 5, "AC", cigar="1M9N1M"),
        read("badly mapped", 10, "ACGT", cigar="2M3D2M", mapq=29),
    ]
    assert collect_tuples(
        alleles.indel_evidence(spark, tables_of(aligned_reads=reads))
    ) == [
        ("s", "1", 12, "DELETE", 3, 1, 2),
        ("s", "1", 12, "INSERT", 2, 1, 2),
    ]


def test_coverage_gaps_merge_low_depth_and_uncovered_positions(spark, tables_of):
    regions = [
        (1, "s", "1", 12, 30),
        (2, "s", "2", 0, 5),
        (3, "s", "1", 9, 9),
        (4, "x", "1", 0, 5),
    ]
    reads = [read("nine", 10, "A" * 10)] * 9 + [read("tenth", 14, "AA")]
    folder = tables_of(
        aligned_reads=reads, scan_regions=regions, read_group_sets=[("s",)]
    )
    expected = [(1, 12, 14, 0), (1, 16, 30, 10), (2, 0, 5, 5)]
    assert collect_tuples(coverage.coverage_gaps(spark, folder)) == expected


def test_reference_blocks_fill_only_hom_ref_samples(spark, tables_of):
    def make_block(name, start, end, calls):
        return record(
            name, start, calls, set_id="clinic", end_pos=end, alternate_bases=None
        )

    records = [
        record("v", 50_000, [("a", [1, 0]), ("a", [1, 1]), ("b", [])], set_id="clinic"),
        make_block("long", 0, 50_001, {"a": [0, 0], "c": [0], "d": [0, -1]}),
        make_block("overlapping", 50_000, 50_009, {"c": [0, 0]}),
        make_block("ends just before", 0, 50_000, {"e": [0, 0]}),
    ]
    folder = tables_of(
        variant_records=records, callsets=[(s, None, "clinic") for s in "abcde"]
    )
    assert collect_tuples(genotypes.reference_block_fill(spark, folder)) == [
        ("v", "a", "call", "1/0"),
        ("v", "b", "call", ""),
        ("v", "c", "block", "0/0"),
        ("v", "d", "none", None),
        ("v", "e", "none", None),
    ]


def test_concordance_requires_eight_distinct_reads_and_biallelic_genotype(
    spark, tables_of
):
    reads = [read(f"r{n}", 0, "GGAAA" if n < 2 else "AAAAA") for n in range(7)]
    reads += [read("eighth", 0, "AAAA"), reads[-1]]
    calls = [[0, 1], [1, 1], [0], [0, 2], [0, 0]]
    folder = tables_of(
        aligned_reads=reads,
        variant_records=[
            record(f"v{pos}", pos, {"me": gt}) for pos, gt in enumerate(calls)
        ],
        read_group_sets=[
            ("s", None, "me"),
            ("unsequenced", None, "me"),
            ("anonymous",),
        ],
    )
    assert collect_tuples(quality.read_genotype_concordance(spark, folder)) == [
        ("s", "me", 3, 2, 2 / 3),
        ("unsequenced", "me", 0, 0, None),
    ]


def test_read_genotyping_output_is_usable_as_cohort(spark, tables_of, tmp_path):
    bases_by_set = {"het": "AG", "hom": "GT", "silent": "g"}
    reads = [
        read(set_id + base, 5, "C" + base, set_id=set_id, contig="chr1", cigar="1S1M")
        for set_id, bases in bases_by_set.items()
        for base in bases
    ]
    folder = tables_of(aligned_reads=reads * 2, variant_records=[record("v", 5)])
    p_match, p_mismatch = 1 - 1e-4, 1e-4 / 3
    p_het = (p_match + p_mismatch) / 2
    calls = collect_tuples(studies.read_genotyping(spark, folder, output=str(tmp_path)))
    assert [row[5:] for row in calls] == [
        (
            1,
            1,
            "0/1",
            pytest.approx(10 * math.log10(p_het**2 / (p_match * p_mismatch))),
        ),
        (0, 1, "1/1", pytest.approx(10 * math.log10(p_match / p_het))),
    ]
    (variant,) = Tables(spark, str(tmp_path)).variants().collect()
    likelihoods = [10**value for value in variant.calls[1].genotype_likelihood]
    assert likelihoods == pytest.approx([p_mismatch, p_het, p_match])
    assert ("het", "hom", 1) in collect_tuples(similarity_sparse(spark, str(tmp_path)))


def test_sample_qc_runs_before_variant_qc(spark, tables_of, tmp_path):
    ids = [f"s{i:02d}" for i in range(40)]
    hwe_genotypes = [[0, 0], [0, 1], [1, 0], [1, 1]] * 10
    failing_variants = {
        "uncalled": [[0, 2], [0], [-1, 0], *hwe_genotypes[3:]],
        "constant": [[0, 0]] * 40,
        "no heterozygotes": [[0, 0], [1, 1]] * 20,
    }
    records = [
        record(name, 1, zip(ids, calls)) for name, calls in failing_variants.items()
    ]
    for i in range(17):
        extra_calls = [("poor", [0, 1]), ("stranger", [1, 1]), ("s00", [1, 1])]
        records += [record(f"v{i}", 2, [*zip(ids, hwe_genotypes), *extra_calls])] * 2
    callsets = [(sample, None, "atlas") for sample in [*ids, "poor"]]
    folder = tables_of(variant_records=records, callsets=callsets)
    rows = collect_tuples(
        studies.cohort_quality_control(spark, folder, output=str(tmp_path))
    )
    assert [(row[0], *row[2:6], row[7]) for row in rows[:4]] == [
        ("constant", 40, 40, 0, 0, "rare"),
        ("no heterozygotes", 40, 20, 0, 20, "disequilibrium"),
        ("uncalled", 40, 9, 18, 10, "low_call_rate"),
        ("v0", 40, 10, 20, 10, "pass"),
    ]
    assert rows[1][6] == pytest.approx(
        math.comb(40, 20) / math.comb(80, 40), rel=1e-9, abs=0
    )

    cleaned = Tables(spark, str(tmp_path))
    assert collect_tuples(cleaned.callsets(), "callset_id") == [
        (sample,) for sample in ids
    ]
    assert (
        collect_tuples(cleaned.variants(), "calls.callset_id")
        == [([*ids, "s00"],)] * 17
    )
    removed_df = spark.read.parquet(cleaned.path("removed_callsets"))
    assert collect_tuples(removed_df, "callset_id", "call_rate", "reason") == [
        ("poor", 0.85, "low_call_rate")
    ]
    assert spark.read.parquet(cleaned.path("removed_records")).count() == 3
