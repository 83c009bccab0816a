"""Test admixture proportions against simulated ground truth and a brute-force likelihood check."""

from itertools import groupby

import numpy as np
import pytest

from genoframe.operators import admixture
from genoframe.operators.groups import sum_vectors
from genoframe.plans.population import structure
from genoframe.sources.folders import checkpointed
from genoframe.sources.tables import Tables
from tests.support import brute_force as plain
from tests.support.compare import get_executed_plan, collect_tuples
from tests.support.rows import load, record


def compute_entry_likelihoods(data_dir):
    """Return the populations and each sample's (called allele x population) likelihood matrix."""
    samples = {row["callset_id"]: row for row in load(data_dir, "callsets")}
    populations = sorted({row["population"] for row in samples.values()} - {None})
    likelihoods = {sample: [] for sample in samples}
    records = [row for row in plain.variants(data_dir) if row["alternate_bases"]]
    records.sort(key=lambda row: (row["site"], row["variant_id"]))
    for rows in (
        list(group) for _, group in groupby(records, key=lambda row: row["site"])
    ):
        in_clinic = any(row["variant_set_id"] == "clinic" for row in rows)
        alleles = {s: [0, 0] * (in_clinic and s.startswith("clinic")) for s in samples}
        for call in reversed([call for row in rows for call in row["calls"] or []]):
            alleles[call["callset_id"]] = [
                g > 0 for g in call["genotype"] or [] if g >= 0
            ]
        members = (
            [s for s in samples if samples[s]["population"] == p] for p in populations
        )
        pooled = (
            [is_alt for sample in ids for is_alt in alleles[sample]] for ids in members
        )
        frequencies = np.array([(sum(pool) + 0.5) / (len(pool) + 1) for pool in pooled])
        for sample, probs in likelihoods.items():
            probs += [
                frequencies if is_alt else 1 - frequencies for is_alt in alleles[sample]
            ]
    return populations, {
        sample: np.array(probs) for sample, probs in likelihoods.items()
    }


def assert_maximum_likelihood(result_df, data_dir):
    populations, likelihoods = compute_entry_likelihoods(data_dir)
    rows = collect_tuples(result_df)
    expected = [
        (s, p, len(likelihoods[s])) for s in sorted(likelihoods) for p in populations
    ]
    assert [(*row[:2], row[3]) for row in rows] == expected
    for sample, sample_rows in groupby(rows, key=lambda row: row[0]):
        proportions = [row[2] for row in sample_rows]
        probs = likelihoods[sample]
        if not len(probs):
            assert set(proportions) == {None}
            continue
        # The log-likelihood is concave, so the fit is optimal if no gradient component exceeds 1.
        grad = (probs / (probs @ proportions)[:, None]).mean(axis=0)
        assert (
            min(proportions) >= 0
            and sum(proportions) == pytest.approx(1)
            and grad.max() < 1 + 1e-5
        )


def test_proportions_maximise_likelihood(spark, delivered):
    tables = Tables(spark, delivered)
    result_df = admixture.estimate_admixture(
        tables.variants(), tables.callsets(), ["clinic"]
    )
    assert_maximum_likelihood(result_df, delivered)


def test_handles_edge_case_rows_across_many_tiles(
    spark, awkward, as_if_large, monkeypatch
):
    monkeypatch.setattr(admixture, "TILE_SAMPLES", 5)
    monkeypatch.setattr(admixture, "TILE_SITES", 8)
    assert_maximum_likelihood(structure.admixture_proportions(spark, awkward), awkward)


@pytest.mark.parametrize("n_entries", [1, 3, 400])
def test_newton_step_is_exact_with_identical_populations(n_entries):
    rng = np.random.default_rng(0)
    for _ in range(200):
        probs = rng.random((n_entries, 5))[:, [0, 0, 1, 2, 3, 4]]
        initial = rng.dirichlet([1] * 6)
        probs /= (probs @ initial)[:, None]
        initial_grad = probs.sum(axis=0)
        neg_hessian = probs.T @ probs
        solution = admixture.optimize_proportions(initial, initial_grad, neg_hessian)
        grad = initial_grad - neg_hessian @ (solution - initial)
        assert solution.min() >= 0 and grad[solution > 0] == pytest.approx(
            grad.max(), abs=1e-6
        )


def test_recovers_unadmixed_samples_from_similar_populations(
    spark, tables_of, monkeypatch
):
    # The first two of the five populations differ at only 1 in 200 sites.
    alleles = np.random.default_rng(0).integers(2, size=(2000, 5))
    alleles[:, 1] = alleles[:, 0] ^ (np.arange(2000) % 200 == 0)
    ids = ["a", "b", "c", "d", "e", "like-a"]
    genotypes = alleles[:, [0, 1, 2, 3, 4, 0], None]
    rows = enumerate(genotypes.repeat(2, axis=2).tolist())
    data_dir = tables_of(
        variant_records=[record(f"v{n}", n, zip(ids, row)) for n, row in rows],
        callsets=[
            (s, None, "atlas", s if len(s) == 1 else None) for s in [*ids, "uncalled"]
        ],
    )
    actual = [
        row[2]
        for row in collect_tuples(structure.admixture_proportions(spark, data_dir))
    ]
    np.testing.assert_allclose(
        actual[:30], np.eye(5)[[0, 1, 2, 3, 4, 0]].ravel(), atol=1e-3
    )
    assert actual[30:] == [None] * 5

    monkeypatch.setattr(admixture, "MAX_PASSES", 1)
    with pytest.raises(ArithmeticError, match="not settled"):
        structure.admixture_proportions(spark, data_dir)


def make_admixed_cohort(tables_of, labelled):
    """Simulate three populations of 15 samples each, plus four samples mixed from them."""
    rng = np.random.default_rng(0)
    mixtures = [[0.5, 0.5, 0], [0.25, 0, 0.75], [0.3, 0.3, 0.4], [0, 1, 0]]
    proportions = np.vstack([np.eye(3).repeat(15, axis=0), mixtures])
    ids = [f"s{i:02d}" for i in range(len(proportions))]
    alleles = (
        rng.random((2, 1500, len(ids))) < rng.beta(0.7, 0.7, (1500, 3)) @ proportions.T
    )
    genotypes = np.moveaxis(alleles, 0, 2).astype(int)
    genotypes[::2, -1] = -1
    records = [
        record(f"v{n}", n, zip(ids, row)) for n, row in enumerate(genotypes.tolist())
    ]
    labels = ["abc"[n // 15] if labelled and n < 45 else None for n in range(len(ids))]
    callsets = [(sample, None, "atlas", label) for sample, label in zip(ids, labels)]
    return tables_of(variant_records=records, callsets=callsets), proportions


def test_recovers_simulated_proportions(spark, tables_of):
    data_dir, expected = make_admixed_cohort(tables_of, labelled=True)
    result_df = structure.admixture_proportions(spark, data_dir)
    rows = collect_tuples(result_df, "callset_id", "population", "proportion")
    actual = np.array([row[2] for row in rows]).reshape(expected.shape)
    np.testing.assert_allclose(actual, expected, atol=0.08)
    np.testing.assert_allclose(actual.sum(axis=1), 1, atol=1e-6)


def test_recovers_small_fifth_population(spark, tables_of):
    rng = np.random.default_rng(0)
    proportions = np.vstack(
        [np.eye(5).repeat([12, 12, 12, 12, 4], axis=0), [0.5, 0, 0, 0, 0.5]]
    )
    ids = [f"s{i:02d}" for i in range(len(proportions))]
    alleles = (
        rng.random((2, 1500, len(ids))) < rng.beta(0.7, 0.7, (1500, 5)) @ proportions.T
    )
    genotypes = np.moveaxis(alleles, 0, 2).astype(int).tolist()
    labels = [*("abcde"[row.argmax()] for row in proportions[:-1]), None]
    data_dir = tables_of(
        variant_records=[
            record(f"v{n}", n, zip(ids, row)) for n, row in enumerate(genotypes)
        ],
        callsets=[(sample, None, "atlas", label) for sample, label in zip(ids, labels)],
    )
    result_df = structure.admixture_proportions(spark, data_dir)
    actual = [
        row[2]
        for row in collect_tuples(result_df, "callset_id", "population", "proportion")
    ]
    np.testing.assert_allclose(
        np.reshape(actual, proportions.shape), proportions, atol=0.1
    )


def test_infers_populations_without_labels(spark, tables_of):
    data_dir, expected = make_admixed_cohort(tables_of, labelled=False)
    result_df = structure.admixture_proportions(spark, data_dir, n_clusters=3)
    assert result_df.filter("population NOT LIKE 'cluster _'").isEmpty()
    rows = collect_tuples(result_df, "callset_id", "population", "proportion")
    actual = np.array([row[2] for row in rows]).reshape(expected.shape)
    np.testing.assert_allclose(actual, expected, atol=0.12)


def test_avoids_shuffling_per_call_or_per_tile_rows(spark, tables_of, monkeypatch):
    def sum_vectors_spy(df, *args):
        row_counts.append(df.count())
        return sum_vectors(df, *args)

    def checkpoint_spy(df):
        plans.append(get_executed_plan(df))
        return checkpointed(df)

    row_counts, plans = [], []
    monkeypatch.setattr(admixture, "TILE_SITES", 1)
    monkeypatch.setattr(admixture, "sum_vectors", sum_vectors_spy)
    monkeypatch.setattr(admixture, "checkpointed", checkpoint_spy)
    records = [
        record(f"v{n}", n, {"a": [0, 0], "b": [1, 1], "c": [0, n % 2]})
        for n in range(40)
    ]
    records.append(record("pooled", 99, [("c", [1] * 300), ("a", [0, -1]), ("c", [0])]))
    callsets = [
        ("a", None, "atlas", "B"),
        ("b", None, "atlas", "A"),
        ("c", None, "atlas", None),
    ]
    data_dir = tables_of(variant_records=records, callsets=callsets)
    assert_maximum_likelihood(
        structure.admixture_proportions(spark, data_dir), data_dir
    )
    assert max(row_counts) <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert not any("Generate" in plan for plan in plans)
