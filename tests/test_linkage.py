"""Tests for linkage pruning against a sequential reference implementation."""

import random
from collections import defaultdict

from genoframe.plans.variants import genotypes
from tests.support import brute_force as plain
from tests.support.compare import collect_tuples
from tests.support.rows import record


def make_dosage_record(variant_id, pos, dosages):
    calls = {
        f"s{i}": [0, 0, 1, 1][dosage : dosage + 2] for i, dosage in enumerate(dosages)
    }
    return record(variant_id, pos, calls)


def run_linkage_pruning(spark, data_dir):
    predecessors = defaultdict(set)
    for pair in genotypes.linked_variant_pairs(spark, data_dir).collect():
        predecessors[pair.variant_b].add(pair.variant_a)
    rows = plain.distinct(plain.variants(data_dir, "atlas"))
    biallelic = [row for row in rows if len(row["alternate_bases"] or []) == 1]
    retained_ids, results = [], []
    for _, variant_id in sorted(
        (row["start_pos"], row["variant_id"]) for row in biallelic
    ):
        pruned_by = next(
            (
                other_id
                for other_id in retained_ids
                if other_id in predecessors[variant_id]
            ),
            None,
        )
        results.append((variant_id, pruned_by is None, pruned_by))
        if pruned_by is None:
            retained_ids.append(variant_id)
    return sorted(results)


def test_pruning_matches_sequential_reference(spark, data_dir):
    results = collect_tuples(genotypes.linkage_pruning(spark, data_dir))
    assert results == run_linkage_pruning(spark, data_dir)
    assert not all(is_retained for _, is_retained, _ in results)


def test_pruning_handles_dense_tiles_across_segments(spark, awkward, as_if_large):
    assert collect_tuples(
        genotypes.linkage_pruning(spark, awkward)
    ) == run_linkage_pruning(spark, awkward)


def test_pruning_retains_alternating_variants_in_chain_across_segments(
    spark, tables_of, as_if_large
):
    chain = [make_dosage_record(f"v{i:02d}", i * 2000, [0, 1, 2]) for i in range(41)]
    assert collect_tuples(
        genotypes.linkage_pruning(spark, tables_of(variant_records=chain))
    ) == [
        (f"v{i:02d}", i % 2 == 0, f"v{i - 1:02d}" if i % 2 else None) for i in range(41)
    ]


def test_pruning_handles_dense_random_graph_across_batches(
    spark, tables_of, as_if_large
):
    rng = random.Random(0)
    records = [
        make_dosage_record(f"v{i}", rng.randrange(40_000), rng.choices(range(3), k=5))
        for i in range(300)
    ]
    input_dir = tables_of(variant_records=records)
    assert collect_tuples(
        genotypes.linkage_pruning(spark, input_dir)
    ) == run_linkage_pruning(spark, input_dir)


def test_correlation_threshold_is_inclusive(spark, tables_of):
    records = [
        make_dosage_record("a", 1, [0, 0, 1, 1]),
        make_dosage_record("b", 2, [0, 1, 1, 2]),
        make_dosage_record("constant", 3, [1, 1, 1, 1]),
        record("uncalled", 50_000),
    ]
    pairs_df = genotypes.linked_variant_pairs(spark, tables_of(variant_records=records))
    assert collect_tuples(pairs_df) == [("a", "b", 1, 4, 0.5)]
