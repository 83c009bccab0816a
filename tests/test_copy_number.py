"""Test copy-number segments against simulated changes, brute-force counts and exhaustive search."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import groupby, pairwise, product

import numpy as np
import pytest

from genoframe.operators.copy_number import (
    SegmentationConfig,
    fit_copy_numbers,
    estimate_window_copy_numbers,
)
from genoframe.plans.reads.alleles import copy_number_segments
from genoframe.sources.tables import Tables
from tests.support.compare import collect_tuples
from tests.support.rows import load, read


def reference_bases(data_dir):
    """Count high-quality bases in deduplicated reads by read group set, contig and position."""
    lengths = {row["contig"]: row["contig_length"] for row in load(data_dir, "contigs")}
    pileups = defaultdict(lambda: defaultdict(Counter))
    for row in {
        row["read_id"]: row for row in load(data_dir, "aligned_reads")
    }.values():
        alignment = row["alignment"] or {}
        contig, start = (alignment.get("position") or dict.fromkeys("ab")).values()
        if (
            contig in lengths
            and start is not None
            and (alignment["mapping_quality"] or 0) >= 30
        ):
            base_calls = zip(
                row["aligned_sequence"] or "", row["aligned_quality"] or []
            )
            for pos, (base, quality) in zip(range(start, lengths[contig]), base_calls):
                if quality >= 30:
                    pileups[row["read_group_set_id"]][contig, pos][base] += 1
    return pileups


def reference_windows(tumor, normal, config):
    sums = defaultdict(lambda: np.zeros(4))
    for contig, pos in {*tumor, *normal}:
        tumor_counts, normal_counts = tumor.get((contig, pos), Counter()), normal.get(
            (contig, pos), Counter()
        )
        depths = [
            tumor_counts[base]
            for base, n in normal_counts.items()
            if 4 * n >= normal_counts.total()
        ]
        depths = (
            depths
            if len(depths) == 2 and normal_counts.total() >= config.min_depth
            else [0]
        )
        sums[contig, pos // config.window] += (
            tumor_counts.total(),
            normal_counts.total(),
            min(depths),
            sum(depths),
        )
    covered = {contig for contig, _ in tumor}
    sums = {
        k: v
        for k, v in sums.items()
        if k[0] in covered and v[1] >= config.min_window_bases
    }
    median_ratio = statistics.median([t / n for t, n, *_ in sums.values() if t] or [1])
    for window, (n_tumor, n_normal, minor_depth, het_depth) in sums.items():
        total = 2 * n_tumor / n_normal / median_ratio
        yield window, (total, total * minor_depth / het_depth if het_depth else None)


def test_window_estimates_match_brute_force(spark, awkward):
    tables = Tables(spark, awkward)
    pileups = reference_bases(awkward)
    pairs_df = tables.tumor_normal_pairs()
    config = SegmentationConfig(16, min_window_bases=5, min_depth=2)
    expected = {
        (tumor, *window): pytest.approx(estimates)
        for tumor, normal in pairs_df.collect()
        for window, estimates in reference_windows(
            pileups[tumor], pileups[normal], config
        )
    }
    actual = estimate_window_copy_numbers(
        tables.reads(), pairs_df, tables["contigs"], config
    ).collect()
    assert {row[:3]: row[3:] for row in actual} == expected
    assert any(row.minor for row in actual) and any(row.minor is None for row in actual)


def test_fitted_copy_numbers_minimise_segmentation_cost():
    rng = np.random.default_rng(0)
    states = np.array(
        [(total, minor) for total in range(30) for minor in range(total // 2 + 1)]
    )
    penalties = 2 * (states != (2, 1)).any(axis=1)
    for _ in range(40):
        totals = rng.choice([0.2, 1, 2, 2, 3, 17], 3).repeat(2) * rng.uniform(
            0.7, 1.3, 6
        )
        estimates = np.column_stack(
            [totals, totals * rng.choice([0, 0.3, 0.5, np.nan], 6)]
        )
        errors = np.nansum(np.abs(estimates[:, None] - states), axis=2)
        splits = (
            np.split(errors, 1 + np.flatnonzero(cuts))
            for cuts in product([0, 1], repeat=5)
        )
        min_cost = min(
            sum((run.sum(axis=0) + penalties).min() for run in runs) for runs in splits
        )
        fitted = fit_copy_numbers(estimates, penalty=2)
        n_abnormal = sum(state != [2, 1] for state, _ in groupby(fitted.tolist()))
        assert np.nansum(np.abs(estimates - fitted)) + 2 * n_abnormal == pytest.approx(
            min_cost
        )
        assert (2 * fitted[:, 1] <= fitted[:, 0]).all()


def test_segments_cover_each_tumor_contig_without_gaps_or_overlaps(spark, data_dir):
    lengths = {row["contig"]: row["contig_length"] for row in load(data_dir, "contigs")}
    tumors = [
        row.tumor_set_id
        for row in Tables(spark, data_dir).tumor_normal_pairs().collect()
    ]
    segments = collect_tuples(copy_number_segments(spark, data_dir))
    segment_groups = {
        key: list(rows) for key, rows in groupby(segments, key=lambda row: row[:2])
    }
    assert set(segment_groups) == set(product(tumors, lengths))
    for (_, contig), rows in segment_groups.items():
        starts, ends = zip(*(row[2:4] for row in rows))
        assert (*starts, lengths[contig]) == (0, *ends)
        assert all(left[4:] != right[4:] for left, right in pairwise(rows))


def test_detects_simulated_copy_number_changes(spark, tables_of):
    rng = random.Random(0)
    # Tumor copy numbers of the two haplotypes, one entry per ten-window region.
    copy_numbers = [
        (1, 1),
        (1, 1),
        (3, 1),
        (1, 1),
        (1, 0),
        (1, 1),
        (2, 0),
        None,
        (2, 0),
    ]
    reads = [
        read(
            f"{set_id}{window}{allele}{i}",
            window * 1000,
            "A" * 199 + allele,
            set_id=set_id,
        )
        for window in [*range(70), 80]
        for set_id, copies in (("n", (1, 1)), ("t", copy_numbers[window // 10]))
        for allele, n_copies in zip("CG", copies)
        for i in range(round(n_copies * rng.gauss(25, 2)))
    ]
    reads += [read(f"thin{i}", 90_000, "A", set_id="n") for i in range(50)]
    reads += [read("tumor only", 99_000, "A", set_id="t"), *reads[:50] * 9]
    data_dir = tables_of(
        aligned_reads=reads,
        contigs=[("1", 99_500)],
        read_group_sets=[("t", "n"), ("none", "n")],
    )
    segments_df = copy_number_segments(
        spark, data_dir, rules=SegmentationConfig(window=1000)
    )
    assert collect_tuples(segments_df.drop("contig")) == [
        ("none", 0, 99_500, None, None),
        ("t", 0, 20_000, 2, 1),
        ("t", 20_000, 30_000, 4, 1),
        ("t", 30_000, 40_000, 2, 1),
        ("t", 40_000, 50_000, 1, 0),
        ("t", 50_000, 60_000, 2, 1),
        ("t", 60_000, 70_000, 2, 0),
        ("t", 70_000, 80_000, None, None),
        ("t", 80_000, 81_000, 2, 0),
        ("t", 81_000, 99_500, None, None),
    ]
