"""Tests for principal coordinate analysis (PCoA) against dense NumPy eigendecompositions."""

import logging
import math

import numpy as np
import pytest

from genoframe.operators import krylov
from genoframe.operators.regions import Region
from genoframe.plans.population import biobank, pcoa, similarity, structure
from genoframe.plans.variants import genotypes, studies
from tests.support import brute_force as plain
from tests.support.compare import read_output_lines, collect_tuples
from tests.support.rows import load, record
from tests.support.stops import PlannedStop, stopping_at_commit

COHORTS = ("atlas", "study", "clinic")


def assert_coordinates_close(result_df, ids, expected, tolerance=1e-9):
    rows = collect_tuples(result_df, "callset_id", "pc1", "pc2")
    assert [row[0] for row in rows] == ids
    np.testing.assert_allclose(
        [row[1:] for row in rows], expected[:, :2], atol=tolerance
    )


def reference_axes(carrier_lists, ids):
    return plain.compute_eigendecomposition(plain.carrier_matrix(carrier_lists, ids))[1]


def reference_joined_axes(data_dir):
    atlas, study = (
        filter(plain.is_common, plain.variants(data_dir, s)) for s in COHORTS[:2]
    )
    ids = plain.samples(data_dir, "atlas", "study")
    return ids, reference_axes(plain.join_carrier_lists(atlas, study), ids)


def read_tsv_rows(output_dir):
    return [line.split("\t") for line in read_output_lines(output_dir)]


@pytest.fixture
def four_samples(tables_of):
    """Create two cohorts whose centred similarity matrix has eigenvalues 2, 1, 0 and 0."""
    het, hom_ref = [0, 1], [0, 0]
    return tables_of(
        callsets=[
            ("a-0", "Di", "a"),
            ("a-1", " Cy", "a"),
            ("b-0", "Bo", "b"),
            ("b-1", None, "b"),
        ],
        variant_records=[
            record("a10", 10, {"a-0": het, "a-1": [1, 1]}, set_id="a", contig="chr17"),
            record(
                "a20", 20, {"a-0": het, "a-1": [-1, -1]}, set_id="a", contig="chr17"
            ),
            record("a30", 30, {"a-0": [0, 2], "a-1": het}, set_id="a", contig="chr17"),
            record(
                "a40", 40, {"a-0": het, "ghost": hom_ref}, set_id="a", contig="chr17"
            ),
            record("aX", 40, {"a-0": het}, set_id="a", contig="chrX"),
            record("b10", 10, {"b-0": hom_ref}, set_id="b", contig="17"),
            record("b20", 20, {"b-0": het, "ghost": het}, set_id="b", contig="17"),
            record("b30", 30, set_id="b", contig="17"),
        ],
    )


def test_population_pcoa_produces_expected_rows_tsv_and_logs(
    spark, four_samples, tmp_path, caplog
):
    regions = {
        "a": [Region("17", 0, 1_500_000), Region("chrX", 0, 50)],
        "b": [Region("chr17", 0, 31)],
    }
    with caplog.at_level(logging.INFO, "genoframe"):
        result_df = pcoa.population_pcoa(
            spark,
            four_samples,
            sets=["a", "b"],
            regions=regions,
            output=f"{tmp_path}/run",
        )
    assert [tuple(row) for row in result_df.collect()] == [
        ("b-1", None, "b", -0.5, -0.5),
        ("a-1", " Cy", "a", 0.5, -0.5),
        ("b-0", "Bo", "b", -0.5, 0.5),
        ("a-0", "Di", "a", 0.5, 0.5),
    ]
    assert sorted(read_tsv_rows(tmp_path / "run-pca.tsv")) == [
        ["", "-0.5", "-0.5", "b"],
        [" Cy", "0.5", "-0.5", "a"],
        ["Bo", "-0.5", "0.5", "b"],
        ["Di", "0.5", "0.5", "a"],
    ]
    assert "Matrix size: 4, non-zero rows: 3" in caplog.text
    assert "Calls of unknown samples, ignored: 2" in caplog.text
    assert "Bins scanned: 4, bases requested: 1500081, records read: 8" in caplog.text


def test_all_contigs_overrides_regions(spark, four_samples):
    unmatched_regions = dict.fromkeys("ab", [Region("2", 0, 1)])
    result_df = pcoa.population_pcoa(
        spark,
        four_samples,
        sets=["a", "b"],
        regions=unmatched_regions,
        all_contigs=True,
    )
    assert collect_tuples(result_df, "callset_id", "pc1")[0] == ("a-0", 0.5)


def test_three_cohorts_are_merged_within_their_regions(spark, data_dir):
    regions = load(data_dir, "scan_regions")
    rows = [
        row
        for row in plain.variants(data_dir, *COHORTS)
        if any(
            (region["set_id"], region["reference_name"])
            == (row["variant_set_id"], row["reference_name"])
            and region["start_pos"] <= row["start_pos"] < region["end_pos"]
            for region in regions
        )
    ]
    carrier_lists = [
        plain.pooled(group)
        for group in plain.group_by_site(rows).values()
        if len(group) == 3
    ]
    ids = plain.samples(data_dir, *COHORTS)
    assert_coordinates_close(
        pcoa.population_pcoa(spark, data_dir), ids, reference_axes(carrier_lists, ids)
    )


def test_two_cohort_pcoa_counts_all_common_variant_matches(spark, data_dir):
    assert_coordinates_close(
        pcoa.two_cohort_pcoa(spark, data_dir), *reference_joined_axes(data_dir)
    )


def test_gene_pcoa_matches_reference(spark, data_dir):
    carrier_lists = [
        plain.carriers(row)
        for row in plain.variants(data_dir, "atlas")
        if row["contig"] == "17" and 41_196_311 <= row["start_pos"] < 41_277_499
    ]
    ids = plain.samples(data_dir, "atlas")
    assert_coordinates_close(
        pcoa.gene_pcoa(spark, data_dir), ids, reference_axes(carrier_lists, ids)
    )


def test_rerun_uses_snapshot_without_source_records(
    spark, data_dir, tables_of, tmp_path
):
    ids = plain.samples(data_dir, "study")
    expected = reference_axes(
        [plain.carriers(row) for row in plain.variants(data_dir, "study")], ids
    )
    snapshot = f"{tmp_path}/snapshot"
    assert_coordinates_close(
        pcoa.snapshot_pcoa(spark, data_dir, snapshot=snapshot), ids, expected
    )

    callsets_only_dir = tables_of(callsets=load(data_dir, "callsets"))
    assert_coordinates_close(
        pcoa.snapshot_pcoa(spark, callsets_only_dir, snapshot=snapshot), ids, expected
    )


def test_interrupted_snapshot_is_rebuilt_and_rejects_other_cohorts(
    spark, awkward, tmp_path
):
    snapshot = f"{tmp_path}/snapshot"
    with stopping_at_commit(1, any_marker=True), pytest.raises(PlannedStop):
        pcoa.snapshot_pcoa(spark, awkward, snapshot=snapshot)
    ids = plain.samples(awkward, "study")
    common_variants = filter(plain.is_common, plain.variants(awkward, "study"))
    expected = reference_axes([plain.carriers(row) for row in common_variants], ids)
    assert_coordinates_close(
        pcoa.snapshot_pcoa(spark, awkward, snapshot=snapshot, min_af=0.05),
        ids,
        expected,
    )
    with pytest.raises(ValueError, match="lacks .'atlas'."):
        pcoa.snapshot_pcoa(spark, awkward, cohort="atlas", snapshot=snapshot)


def test_region_filters_select_same_records_from_snapshot(spark, delivered, tmp_path):
    snapshot_result_df = pcoa.population_pcoa(spark, delivered, snapshot=str(tmp_path))
    assert collect_tuples(snapshot_result_df) == collect_tuples(
        pcoa.population_pcoa(spark, delivered)
    )


def test_pruned_pcoa_uses_only_retained_variants(spark, data_dir, caplog):
    pruning_results = genotypes.linkage_pruning(spark, data_dir).collect()
    retained_ids = {row.variant_id for row in pruning_results if row.kept}
    rows = [
        row
        for row in plain.variants(data_dir, "atlas")
        if row["variant_id"] in retained_ids
    ]
    ids = plain.samples(data_dir, "atlas")
    with caplog.at_level(logging.INFO, "genoframe"):
        result_df = pcoa.pruned_pcoa(spark, data_dir)
    assert_coordinates_close(
        result_df,
        ids,
        plain.compute_eigendecomposition(plain.presence_matrix(rows, ids))[1],
    )
    assert f"kept by pruning: {len(retained_ids)}" in caplog.text


def test_cohort_association_matches_regression_on_coordinates(spark, data_dir):
    samples_by_cohort = {
        cohort: plain.samples(data_dir, cohort) for cohort in COHORTS[:2]
    }
    carriers_by_site = {
        (*site[:3], site[3][0], ",".join(site[3][1:])): {
            s
            for row in rows
            for s in plain.carriers(row)
            if s in samples_by_cohort[row["variant_set_id"]]
        }
        for site, rows in plain.group_by_site(
            plain.variants(data_dir, *samples_by_cohort)
        ).items()
        if site[3][1:]
        and {row["variant_set_id"] for row in rows} == samples_by_cohort.keys()
    }
    ids = sorted(set().union(*carriers_by_site.values()))
    x = plain.carrier_matrix(list(carriers_by_site.values()), ids)
    y = np.isin(ids, samples_by_cohort["study"])
    basis = np.c_[np.ones(len(ids)), plain.compute_eigendecomposition(x)[1][:, :2]]
    residual = np.eye(len(ids)) - basis @ np.linalg.pinv(basis)
    actual = {
        row[:5]: row[5:]
        for row in studies.cohort_association(spark, data_dir).collect()
    }
    assert actual.keys() == carriers_by_site.keys()
    for site, is_carrier in zip(carriers_by_site, x):
        expected = [is_carrier[~y].sum(), is_carrier[y].sum(), None, None]
        if np.square(residual @ is_carrier).sum() >= 1e-9:
            chi_square = (len(ids) - 3) * np.corrcoef(
                residual @ is_carrier, residual @ y
            )[0, 1] ** 2
            expected[2:] = chi_square, math.erfc(math.sqrt(chi_square / 2))
        assert list(actual[site]) == pytest.approx(expected, abs=1e-7)


def test_single_cohort_pcoa_includes_missing_calls_and_sorts_by_id(
    spark, data_dir, tmp_path
):
    ids = plain.samples(data_dir, "atlas")
    carrier_lists = [
        plain.carriers(row, bool) for row in plain.variants(data_dir, "atlas")
    ]
    expected = reference_axes(carrier_lists, ids)[:, :3]
    rows = collect_tuples(
        pcoa.single_cohort_pcoa(spark, data_dir, k=3, output=f"{tmp_path}/listing")
    )
    assert [row[:2] for row in rows] == [
        (sample, axis) for sample in ids for axis in (1, 2, 3)
    ]
    np.testing.assert_allclose([row[2] for row in rows], expected.ravel(), atol=1e-9)

    tsv_rows = np.array(read_tsv_rows(tmp_path / "listing"))
    assert tsv_rows[:, 0].tolist() == ids
    np.testing.assert_allclose(tsv_rows[:, 1:].astype(float), expected, atol=1e-9)


def test_axes_are_centred_and_orthonormal_without_variants(spark, tables_of):
    callsets = [(f"s{i}", None, "atlas") for i in range(5)]
    input_dir = tables_of(callsets=callsets, biobank_callsets=callsets)
    for result_df in (
        pcoa.gene_pcoa(spark, input_dir),
        biobank.biobank_pcoa(spark, input_dir),
    ):
        axes = np.array(collect_tuples(result_df, "pc1", "pc2"))
        np.testing.assert_allclose(axes.T @ axes, np.eye(2), atol=1e-9)
        np.testing.assert_allclose(axes.sum(axis=0), 0, atol=1e-9)


def test_single_sample_is_at_origin(spark, tables_of):
    callsets = [("s", None, "atlas")]
    records = [record("v", 41_196_311, {"s": [1]}, contig="17")]
    input_dir = tables_of(
        callsets=callsets,
        variant_records=records,
        biobank_callsets=callsets,
        biobank_variants=records,
    )
    for result_df in (
        pcoa.gene_pcoa(spark, input_dir),
        biobank.biobank_pcoa(spark, input_dir),
    ):
        assert collect_tuples(result_df, "pc1", "pc2") == [(0, 0)]


def test_matrix_free_biobank_pcoa_matches_reference(spark, data_dir):
    ids = plain.samples(data_dir, table="biobank_callsets")
    rows = plain.variants(data_dir, table="biobank_variants")
    values, vectors = plain.compute_eigendecomposition(plain.site_matrix(rows, ids))
    result_df = biobank.biobank_pcoa(spark, data_dir)
    assert_coordinates_close(result_df, ids, vectors, tolerance=1e-4)
    (eigenvalues,) = set(collect_tuples(result_df, "eigenvalue1", "eigenvalue2"))
    np.testing.assert_allclose(eigenvalues, values[:2], rtol=1e-9)


@pytest.mark.parametrize("broadcast_cells", [krylov.MAX_BROADCAST_CELLS, 0])
def test_large_cohort_pcoa_matches_reference(
    spark, awkward, as_if_large, monkeypatch, broadcast_cells
):
    monkeypatch.setattr(krylov, "MAX_BROADCAST_CELLS", broadcast_cells)
    assert_coordinates_close(
        pcoa.two_cohort_pcoa(spark, awkward),
        *reference_joined_axes(awkward),
        tolerance=1e-4,
    )


def assert_variance_explained(spark, data_dir):
    expected = []
    for cohort in sorted({row["variant_set_id"] for row in load(data_dir, "callsets")}):
        ids = plain.samples(data_dir, cohort)
        values, _ = plain.compute_eigendecomposition(
            plain.presence_matrix(plain.variants(data_dir, cohort), ids)
        )
        trace = values.sum()
        expected += [
            (cohort, axis + 1, value, value / trace, values[: axis + 1].sum() / trace)
            for axis, value in enumerate(values[:10])
            if value > 1e-9 * trace
        ]
    rows = collect_tuples(structure.pcoa_variance_explained(spark, data_dir))
    assert [row[:2] for row in rows] == [row[:2] for row in expected]
    np.testing.assert_allclose(
        [row[2:] for row in rows], [row[2:] for row in expected], 1e-8
    )


def test_variance_explained(spark, data_dir):
    assert_variance_explained(spark, data_dir)


def test_variance_explained_in_large_cohorts(spark, awkward, as_if_large):
    assert_variance_explained(spark, awkward)


def test_pcoa_by_contig_matches_reference(spark, data_dir):
    ids, expected = plain.samples(data_dir, "atlas"), []
    for contig in sorted(row["contig"] for row in load(data_dir, "contigs")):
        rows = [
            row for row in plain.variants(data_dir, "atlas") if row["contig"] == contig
        ]
        values, vectors = plain.compute_eigendecomposition(
            plain.presence_matrix(rows, ids)
        )
        expected += [
            (contig, sample, axis + 1, values[axis], vector[axis])
            for sample, vector in zip(ids, vectors)
            for axis in (0, 1)
            if values[axis] > 1e-6
        ]
    rows = collect_tuples(structure.pcoa_by_contig(spark, data_dir))
    assert [row[:3] for row in rows] == [row[:3] for row in expected]
    np.testing.assert_allclose(
        [row[3:] for row in rows], [row[3:] for row in expected], atol=1e-8
    )


def test_projection_onto_saved_axes(spark, data_dir):
    atlas, study = (
        plain.group_by_site(plain.variants(data_dir, cohort)) for cohort in COHORTS[:2]
    )
    shared_sites = sorted(atlas.keys() & study.keys())
    panel_matrix, study_matrix = (
        plain.carrier_matrix(
            [set(plain.pooled(sites[site])) for site in shared_sites],
            plain.samples(data_dir, cohort),
        )
        for cohort, sites in (("atlas", atlas), ("study", study))
    )
    values, vectors = plain.compute_eigendecomposition(panel_matrix)
    mean = panel_matrix.mean(axis=1, keepdims=True)
    expected = (
        (np.hstack([panel_matrix, study_matrix]) - mean).T
        @ (panel_matrix - mean)
        @ vectors[:, :2]
        / values[:2]
    )
    ids = plain.samples(data_dir, "atlas", "study")
    assert_coordinates_close(structure.pcoa_projection(spark, data_dir), ids, expected)


def test_site_loadings(spark, data_dir):
    records = plain.distinct(plain.variants(data_dir, "atlas"))
    records.sort(key=lambda row: row["variant_id"])
    matrix = plain.presence_matrix(records, plain.samples(data_dir, "atlas"))
    values, vectors = plain.compute_eigendecomposition(matrix)
    has_carriers = matrix.any(axis=1)
    expected = np.c_[matrix.sum(axis=1), matrix @ vectors[:, :2] / np.sqrt(values[:2])][
        has_carriers
    ]
    rows = collect_tuples(structure.pcoa_site_loadings(spark, data_dir))
    assert [row[0] for row in rows] == [
        records[n]["variant_id"] for n in np.flatnonzero(has_carriers)
    ]
    np.testing.assert_allclose([row[1:] for row in rows], expected, atol=1e-9)


def test_outliers_are_removed_iteratively(spark, tables_of):
    rng = np.random.default_rng(3)
    ids = [f"s{i:02d}" for i in range(60)]
    carrier_lists = [[s for s in ids if rng.random() < 0.3] for _ in range(12)]
    carrier_lists += [[ids[n]] for n in range(7) for _ in range(200 - 20 * n)]
    records = [
        record(f"v{n}", n, dict.fromkeys(carriers, [0, 1]))
        for n, carriers in enumerate(carrier_lists)
    ]
    input_dir = tables_of(
        callsets=[(s, None, "atlas") for s in ids], variant_records=records
    )

    retained_ids, removal_rounds = ids, {}
    for round_no in range(1, 6):
        outlier_mask = (
            reference_axes(carrier_lists, retained_ids)[:, :5] ** 2
            > 16 / len(retained_ids)
        ).any(axis=1)
        removal_rounds |= {
            sample: round_no
            for sample, is_outlier in zip(retained_ids, outlier_mask)
            if is_outlier
        }
        retained_ids = [
            sample for sample in retained_ids if sample not in removal_rounds
        ]
    assert max(removal_rounds.values()) > 1

    result_df = structure.pcoa_outlier_removal(spark, input_dir)
    outliers = collect_tuples(result_df.filter("pc1 IS NULL"))
    assert outliers == [
        (sample, round_no, None, None)
        for sample, round_no in sorted(removal_rounds.items())
    ]
    assert_coordinates_close(
        result_df.filter("removed_in_round IS NULL"),
        retained_ids,
        reference_axes(carrier_lists, retained_ids),
    )


def test_centred_rows_are_written_as_vectors(spark, four_samples, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "genoframe"):
        similarity.similarity_centered(
            spark, four_samples, sets=["a", "b"], output=f"{tmp_path}/rows"
        )
    rows = collect_tuples(
        spark.read.parquet(f"{tmp_path}/rows"), "callset_id", "vector"
    )
    expected = [[3, 1, -1, -3], [1, 3, -3, -1], [-1, -3, 3, 1], [-3, -1, 1, 3]]
    assert (4 * np.array([vector for _, vector in rows])).tolist() == expected
    assert "Grand mean: 0.75, non-zero rows: 3 of 4" in caplog.text
