"""Tests for quality ranking. Low-quality samples are deliberately corrupted text."""

import numpy as np
import pyarrow as pa
import pytest

from genoframe.llm import quality, queries
from genoframe.llm.quality import QualityRanker, classify_quality, preference_pairs
from genoframe.llm.text_statistics import text_statistics
from tests.llm.corpora import (
    documents,
    frame,
    make_edge_case_rows,
    sort_rows,
    generate_text,
)
from tests.support.compare import collect_tuples


def labels(spark, rows):
    return frame(spark, rows, doc_id="int64", quality="int32")


def test_strengths_match_reference_pairwise_gradient_descent(spark):
    texts = [generate_text(i, 20 + i) + " #" * (i % 5) for i in range(12)]
    pairs = [
        (i, j) for i in range(12) for j in range(12) if i % 5 < j % 5 or i == j + 7
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    ranker = QualityRanker.fit(
        docs_df, frame(spark, pairs, winner="int64", loser="int64")
    )
    features = quality._piecewise_linear_features(
        text_statistics(pa.array(texts)), ranker.corners
    )
    feature_diffs = np.array(
        [features[winner] - features[loser] for winner, loser in pairs]
    )
    weights = np.zeros(feature_diffs.shape[1])
    learning_rate = 1 / (1 + np.square(feature_diffs).sum() / 4)
    for _ in range(20_000):
        weights += learning_rate * (
            feature_diffs.T @ (1 / (1 + np.exp(feature_diffs @ weights))) - weights
        )
    actual = [strength for _, strength in collect_tuples(ranker.strengths(docs_df))]
    assert actual == pytest.approx(features @ weights, abs=1e-6)


def test_learns_ranking_from_pairwise_preferences(spark):
    docs_df = documents(
        spark, [(i, generate_text(i, 200) + " ###" * (i % 10) * 4) for i in range(200)]
    )
    pairs = [
        (i, j) for i in range(100) for j in range(100) if j % 10 - i % 10 in (1, 2)
    ]
    preferences_df = frame(
        spark, [*pairs, (1, None), (1, 999)], winner="int64", loser="int64"
    )
    ranker = QualityRanker.fit(docs_df, preferences_df, max_pairs=1000)
    ids, strengths = np.array(
        collect_tuples(ranker.strengths(docs_df.where("doc_id >= 100")))
    ).T
    is_better = (ids % 10)[:, None] < ids % 10
    assert (strengths[:, None] > strengths)[is_better].mean() > 0.97


@pytest.mark.parametrize("n_good, n_bad", [(20, 6), (2, 9)])
def test_every_labelled_document_appears_in_multiple_preference_pairs(
    spark, n_good, n_bad
):
    label_rows = [(i, int(i < n_good)) for i in range(n_good + n_bad)]
    pairs = collect_tuples(preference_pairs(labels(spark, label_rows)))
    assert len(pairs) == len(set(pairs)) == max(n_good, n_bad) * min(4, n_good, n_bad)
    assert all(winner < n_good <= loser for winner, loser in pairs)
    assert np.bincount(np.ravel(pairs)).min() >= min(4, n_good, n_bad)


@pytest.mark.parametrize(
    "share, expected", [(0, -9), (0.25, 1.5), (0.5, 3), (0.75, 3.5), (1, 1e9)]
)
def test_quantiles_are_exact_and_ties_meet_threshold(
    spark, monkeypatch, share, expected
):
    monkeypatch.setattr(quality, "_QUANTILE_BINS", 3)
    strengths_df = frame(
        spark, [[value] for value in (-9, 1, 2, 3, 3, 3, 4, 1e9)], strength="double"
    )
    assert quality.strength_quantile(strengths_df, share) == expected


def test_edge_case_rows_with_explicit_quantile(spark):
    rows = [
        (i, generate_text(i, 60) + " $$$" * 30 * (i % 3 == 0)) for i in range(100, 187)
    ] + make_edge_case_rows()
    label_rows = [(i, int(i % 3 > 0)) for i in range(100, 160)] + [
        (5, 1),
        (5, 0),
        (6, None),
        (None, 1),
    ]
    docs_df = documents(spark, rows, clashing=True)
    scored = classify_quality(
        docs_df, labels(spark, label_rows), quantile=0.2
    ).collect()
    assert sort_rows([row.doc_id] for row in scored) == sort_rows(
        [row[0]] for row in rows
    )
    assert all(0 <= row.score <= 1 for row in scored)
    rejected_ids = [row.doc_id for row in scored if row.score < 0.5]
    assert len(rejected_ids) == 20 and all(doc_id % 3 == 0 for doc_id in rejected_ids)


def test_single_class_labels_and_empty_input(spark):
    single_class_df = classify_quality(
        documents(spark, [(1, "a"), (2, None)]), labels(spark, [(1, 0)])
    )
    assert collect_tuples(single_class_df, "score") == [(0.5,), (0.5,)]
    assert classify_quality(documents(spark, []), labels(spark, [])).collect() == []


def test_quality_query_accuracy_on_held_out_documents(spark, delivered_large):
    scores_df = queries.quality_scores(spark, delivered_large).where("held_out")
    labelled_pdf = scores_df.join(
        queries.read_table(spark, delivered_large, "labels"), "doc_id"
    ).toPandas()
    assert labelled_pdf.predicted[labelled_pdf.quality == 1].mean() > 0.98
    assert labelled_pdf.predicted[labelled_pdf.quality == 0].mean() < 0.05
