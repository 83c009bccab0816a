"""Tests for Jaccard sketches, relatedness, clustering and ancestry classification."""

import logging
import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from genoframe.operators import ancestry, relatedness
from genoframe.operators.carriers import SampleIndex
from genoframe.operators.clustering import cluster_samples
from genoframe.operators.components import find_connected_components
from genoframe.operators.sketches import estimate_jaccard
from genoframe.plans.population import biobank, similarity, structure
from genoframe.sources.tables import Tables
from tests.support import brute_force as plain
from tests.support.compare import collect_tuples
from tests.support.rows import load, record


@pytest.mark.parametrize(
    ("sketch_size", "usual", "worst"), [(2048, 0, 0), (64, 0.14, 0.25)]
)
def test_sketches_estimate_jaccard(spark, data_dir, sketch_size, usual, worst):
    ids = plain.samples(data_dir)
    matrix = plain.site_matrix(plain.variants(data_dir), ids)
    intersections = matrix.T @ matrix
    sizes = matrix.sum(axis=0)
    exact = {
        (ids[i], ids[j]): intersections[i, j]
        / (sizes[i] + sizes[j] - intersections[i, j])
        for i, j in combinations(np.flatnonzero(sizes), 2)
    }
    rows = similarity.approx_similarity(
        spark, data_dir, sketch_size=sketch_size
    ).collect()
    assert sorted((a, b) for a, b, _ in rows) == list(exact)
    errors = np.abs([estimate - exact[a, b] for a, b, estimate in rows])
    assert np.quantile(errors, 0.99) <= usual and errors.max() <= worst


def test_sampled_sketches_stay_within_error_bounds(spark):
    # Each sample carries a contiguous range of sites; the first two ranges are very small.
    site_ranges = [
        (0, 40),
        (20, 900),
        *((2000 * n, 30_000 + 3000 * n) for n in range(13)),
    ]
    calls = ", ".join(
        f"struct('s{n:02d}' AS callset_id, array(int(id >= {start} AND id < {end})) AS genotype)"
        for n, (start, end) in enumerate(site_ranges)
    )
    variants_df = spark.range(70_000).selectExpr(
        "'1' AS contig",
        "id AS start_pos",
        "id + 1 AS end_pos",
        "'A' AS reference_bases",
        "array('G') AS alternate_bases",
        f"array({calls}) AS calls",
    )
    samples = SampleIndex.of(
        variants_df.limit(1).selectExpr("explode(calls.callset_id) callset_id")
    )
    estimates = collect_tuples(estimate_jaccard(variants_df, samples, 2048))
    site_sets = [set(range(*bounds)) for bounds in site_ranges]
    exact = [len(a & b) / len(a | b) for a, b in combinations(site_sets, 2)]
    assert 0 < np.abs(np.subtract([row[2] for row in estimates], exact)).max() <= 0.05
    assert (
        collect_tuples(estimate_jaccard(variants_df.repartition(7), samples, 2048))
        == estimates
    )


def test_long_random_chain_is_one_connected_component(spark):
    nodes = random.Random(0).sample(range(100), 100)
    edges = [sorted(pair) for pair in pairwise(nodes)] + [(200, 202), (201, 202)]
    roots_df = find_connected_components(
        spark.createDataFrame(edges, "a int, b int").coalesce(1)
    )
    assert collect_tuples(roots_df) == [(node, 0) for node in range(1, 100)] + [
        (201, 200),
        (202, 200),
    ]


def test_finds_all_near_duplicates_without_rare_sites(spark, tables_of):
    rng = random.Random(0)
    sites_by_sample = {
        f"s{n:02d}": set(rng.sample(range(12), rng.randint(1, 10))) for n in range(40)
    }
    records = [
        record(
            f"v{site}",
            site,
            {
                sample: [1]
                for sample in sites_by_sample
                if site in sites_by_sample[sample]
            },
        )
        for site in range(12)
    ]
    input_dir = tables_of(
        biobank_variants=records,
        biobank_callsets=[(s, None, "b") for s in sites_by_sample],
    )
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sites_by_sample.items(), 2)
        if 10 * len(x & y) >= 7 * len(x | y)
    ]
    assert 0.7 in [jaccard for *_, jaccard in expected]
    assert (
        collect_tuples(biobank.biobank_duplicate_samples(spark, input_dir)) == expected
    )


def test_duplicate_search_on_common_sites_generates_few_candidates(spark):
    rng = np.random.default_rng(0)
    is_carrier = rng.random((3000, 200)) < rng.uniform(0.1, 0.5, 200)
    is_carrier[-20:] = is_carrier[:20] ^ (rng.random((20, 200)) < 0.04)
    entries = pa.table(list(np.nonzero(is_carrier.T)), ["site_key", "callset_id"])
    carriers_df = spark.createDataFrame(entries).selectExpr(
        "site_key", "lpad(callset_id, 4, '0')"
    )
    carriers_df = carriers_df.toDF("site_key", "callset_id")
    duplicate_pairs = collect_tuples(
        relatedness.near_duplicates(carriers_df, 0.7), *relatedness.SAMPLE_PAIR_KEYS
    )
    assert duplicate_pairs == [(f"{n:04d}", f"{2980 + n}") for n in range(20)]
    assert (
        relatedness.duplicate_candidates(carriers_df, 0.7).count() < 0.002 * 3000**2 / 2
    )


def test_identical_samples_are_deduplicated_for_search_and_all_pairs_reported(
    spark, monkeypatch
):
    site_sets = [set(range(10)), set(range(1, 11)), set(range(9)), {20, 21}, {22}]
    sites_by_sample = {
        f"s{n:02d}": site_sets[n % 2 if n < 40 else 2 + n % 3] for n in range(44)
    }
    entries = [
        (site, sample) for sample, sites in sites_by_sample.items() for site in sites
    ]
    carriers_df = spark.createDataFrame(entries, "site_key long, callset_id string")
    sample_counts = []
    original_search = relatedness.duplicate_candidates

    def search_spy(df, min_jaccard):
        sample_counts.append(df.select("callset_id").distinct().count())
        return original_search(df, min_jaccard)

    monkeypatch.setattr(relatedness, "duplicate_candidates", search_spy)
    monkeypatch.setattr(relatedness.groups, "FAN_OUT", 3)
    assert collect_tuples(relatedness.near_duplicates(carriers_df, 0.8)) == [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sites_by_sample.items(), 2)
        if 10 * len(x & y) >= 8 * len(x | y)
    ]
    assert sample_counts == [len(site_sets)]


def compute_inertia_and_gap(points, labels):
    """Return the inertia and the largest gap between assigned and nearest centroid distances."""
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[
        range(len(points)), np.unique(labels, return_inverse=True)[1]
    ]
    return (assigned_distances**2).sum(), (
        assigned_distances - distances.min(axis=1)
    ).max()


def get_cluster_labels(spark, points, n_clusters):
    rows = [(f"s{i}", x, y) for i, (x, y) in enumerate(points)]
    df = spark.createDataFrame(rows, "callset_id string, pc1 double, pc2 double")
    return [row[-1] for row in collect_tuples(cluster_samples(df, n_clusters))]


def test_clustering_minimizes_inertia(spark):
    points = np.random.default_rng(1).normal(size=(8, 2))
    min_inertia = min(
        compute_inertia_and_gap(points, np.array(labels))[0]
        for labels in np.ndindex(1, *[3] * 7)
    )
    inertia, _ = compute_inertia_and_gap(
        points, np.array(get_cluster_labels(spark, points.tolist(), 3))
    )
    assert inertia == pytest.approx(min_inertia)


def test_cluster_count_is_capped_by_distinct_points(spark):
    assert get_cluster_labels(spark, [(1.0, 0.0), (0.0, 0.0), (1.0, 0.0)], 4) == [
        1,
        2,
        1,
    ]
    assert get_cluster_labels(
        spark, [(1.0, 0.0), (0.0, 0.0), (1e-5, 0.0), (0.0, 3e-5)], 4
    ) == [1, 2, 3, 4]


def test_clustering_separates_close_populations_despite_outliers(spark, tables_of):
    def make_records(start, n_sites, sample_indices):
        calls = {f"s{i:03d}": [1] for i in sample_indices}
        return [
            record(f"v{site}", site, calls) for site in range(start, start + n_sites)
        ]

    records = make_records(0, 3, [0, *range(2, 152)]) + make_records(3, 1997, [0])
    records += make_records(2000, 4, [1, 302]) + make_records(2004, 1496, [1])
    callsets = [(f"s{i:03d}", None, "atlas") for i in range(303)]
    input_dir = tables_of(variant_records=records, callsets=callsets)
    cluster_sizes_df = (
        structure.population_clusters(spark, input_dir).groupBy("cluster_no").count()
    )
    assert collect_tuples(cluster_sizes_df) == [(1, 1), (2, 1), (3, 150), (4, 151)]


def test_population_clusters_converge_and_are_deterministic(spark, data_dir):
    rows = collect_tuples(structure.population_clusters(spark, data_dir))
    labels = [row[3] for row in rows]
    assert list(dict.fromkeys(labels)) == [1, 2, 3, 4]
    assert (
        compute_inertia_and_gap(np.array([row[1:3] for row in rows]), np.array(labels))[
            1
        ]
        < 1e-9
    )
    assert collect_tuples(structure.population_clusters(spark, data_dir)) == rows


def test_ancestry_predictions_are_accurate_and_match_saved_model(
    spark, delivered_large, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "genoframe"):
        result_df = biobank.ancestry_classifier(
            spark, delivered_large, output=str(tmp_path)
        )
    rows = result_df.collect()
    labelled = [row for row in rows if row.population is not None]
    assert len(rows) == len(load(delivered_large, "biobank_callsets"))
    assert np.ptp(np.bincount([row.fold for row in labelled], minlength=6)[1:]) <= 1
    assert np.mean([row.predicted == row.population for row in labelled]) > 0.9
    assert all(0 <= row.confidence <= 1 for row in rows)
    assert caplog.text.count("Held-out accuracy") == len(
        {row.population for row in labelled}
    )

    unlabelled_df = result_df.filter("fold IS NULL")
    unlabelled_ids_df = unlabelled_df.select("callset_id")
    dosages_df = ancestry.sample_dosages(
        Tables(spark, delivered_large).biobank_variants(), unlabelled_ids_df
    )
    predictions_df = ancestry.AncestryModel.load(spark, str(tmp_path)).predict(
        dosages_df, unlabelled_ids_df
    )
    assert collect_tuples(predictions_df, "callset_id", "predicted") == collect_tuples(
        unlabelled_df, "callset_id", "predicted"
    )
    weights_df = spark.read.parquet(f"{tmp_path}/weights").filter("weight != 0")
    assert dosages_df.join(weights_df, "site_key", "left_anti").isEmpty()


def test_held_out_fold_has_no_label_leakage(spark, data_dir, tables_of):
    def predict_first_fold(input_dir):
        result_df = biobank.ancestry_classifier(spark, input_dir).filter(
            F.col("fold") == 1
        )
        return collect_tuples(result_df, "callset_id", "predicted", "confidence")

    baseline = predict_first_fold(data_dir)
    held_out_ids = {row[0] for row in baseline}
    relabelled = [
        {**row, "population": "elsewhere"} if row["callset_id"] in held_out_ids else row
        for row in load(data_dir, "biobank_callsets")
    ]
    records = load(data_dir, "biobank_variants")
    relabelled_dir = tables_of(
        biobank_callsets=relabelled, biobank_variants=records * 2
    )
    assert predict_first_fold(relabelled_dir) == baseline
