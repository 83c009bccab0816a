"""The insults and target groups in this module are synthetic test data."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import regex

from genoframe.llm import queries, texts, toxicity
from genoframe.llm.factorization import FactorizationMachine
from genoframe.llm.toxicity import (
    N_FEATURES,
    ToxicityModel,
    _build_training_examples,
    _sample_examples,
)
from tests.llm.corpora import (
    documents,
    frame,
    make_edge_case_rows,
    sort_rows,
    generate_text,
)
from tests.support.compare import collect_tuples


def labels(spark, rows):
    return frame(spark, rows, doc_id="int64", toxic="int32")


def test_log_odds_sum_linear_and_pairwise_terms():
    parameters = np.random.default_rng(1).normal(size=(5, 4)).astype(np.float32)
    interactions = sum(
        parameters[i, 1:] @ parameters[j, 1:] for i, j in [(0, 2), (0, 3), (2, 3)]
    )
    expected = np.array([0.5, 0.5 + parameters[[0, 2, 3], 0].sum() + interactions])
    actual = FactorizationMachine(0.5, parameters).log_odds(
        np.array([0, 2, 3]), np.array([0, 0, 3])
    )
    assert actual == pytest.approx(expected, rel=1e-5)


def reference_features(terms):
    def hash_feature(text, offset=0):
        return (int(texts.Terms.of(pa.array([text])).hashes()[0]) + offset) % N_FEATURES

    forms_by_stem = defaultdict(set)
    for term, n in ((term, n) for term in terms for n in (4, 6) if len(term) >= n):
        forms_by_stem[hash_feature(term[:n], n)].add(term)
    multi_form_features = {
        stem ^ (N_FEATURES - 1)
        for stem, forms in forms_by_stem.items()
        if len(forms) > 1
    }
    return sorted({*map(hash_feature, terms), *forms_by_stem, *multi_form_features})


def test_pooled_odds_equal_mean_of_window_odds(monkeypatch):
    monkeypatch.setattr(texts, "PIECE_BYTES", 50)
    monkeypatch.setattr(toxicity, "WINDOW_TERMS", 10)
    monkeypatch.setattr(toxicity, "_WINDOWS_AT_ONCE", 3)
    parameters = (
        np.random.default_rng(1).standard_normal((N_FEATURES, 3), np.float32) / 4
    )
    cases = [
        "",
        "...",
        "Grumbled grumbles, GRUMBLED 😀",
        *(generate_text(n, n) for n in (10, 11, 15, 61)),
    ]
    expected = []
    for text in cases:
        terms = regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())
        odds = []
        for start in range(0, max(len(terms) - 5, 1), 5):
            window_parameters = parameters[
                reference_features(terms[start : start + 10])
            ].astype(float)
            interactions = sum(
                a[1:] @ b[1:] for a, b in combinations(window_parameters, 2)
            )
            odds.append(np.exp(0.5 + window_parameters[:, 0].sum() + interactions))
        expected.append(np.log(np.mean(odds)))
    actual = toxicity._pooled_log_odds(
        FactorizationMachine(0.5, parameters), pa.array(cases)
    )
    assert actual == pytest.approx(expected, abs=1e-4)


def test_learns_interactions_that_linear_model_cannot(spark):
    # Each word appears equally often in toxic and non-toxic phrases.
    phrases = ["vile gnomes", "rotten elves", "vile elves", "rotten gnomes", *[""] * 4]
    rows = [(i, f"{generate_text(i, 20)} {phrases[i % 8]}") for i in range(1200)]
    df = documents(spark, rows)
    labels_df = labels(spark, [(i, int(i % 8 < 2)) for i in range(800)])

    def compute_accuracy(rank):
        held_out_df = df.where("doc_id >= 800 AND doc_id % 8 < 4")
        scores = ToxicityModel.fit(df, labels_df, rank).score(held_out_df).collect()
        return np.mean([(score >= 0.5) == (doc_id % 8 < 2) for doc_id, score in scores])

    assert compute_accuracy(rank=4) > 0.98
    assert compute_accuracy(rank=0) < 0.8


def test_distinguishes_stem_variants_from_repeated_word(spark):
    phrases = ["grumble{0}a grumble{0}b", "grumble{0}a grumble{0}a", "grumble{0}a", ""]
    rows = [
        (i, f"{generate_text(i, 20)} {phrases[i % 4].format(i)}") for i in range(400)
    ]
    df = documents(spark, rows)
    labels_df = labels(spark, [(i, int(i % 4 == 0)) for i in range(200)])
    filtered_df = ToxicityModel.fit(df, labels_df).drop_toxic(df.where("doc_id >= 200"))
    assert collect_tuples(filtered_df, "doc_id") == [
        (i,) for i in range(200, 400) if i % 4
    ]


def test_training_examples_keep_partial_overlaps_and_drop_near_duplicates(spark):
    rows = [
        (i, f"{generate_text(i, 200)} {generate_text(999, 150)}") for i in range(60)
    ]
    duplicates = [(100 + i, text) for i, text in rows]
    duplicates += [(200 + i, f"{text} again") for i, text in rows]
    label_rows = [(doc_id, 0) for doc_id, _ in rows + duplicates] + [(300, 1)]
    df = documents(spark, [*rows, *duplicates, (300, rows[0][1])])
    examples_df = _build_training_examples(
        df, labels(spark, label_rows), min_similarity=0.7
    )
    assert collect_tuples(examples_df, "doc_id") == [(i,) for i in [*range(60), 300]]
    assert _build_training_examples(
        df, labels(spark, label_rows), min_similarity=None
    ).count() == len(label_rows)


def test_near_duplicate_threshold_is_exact_to_one_shingle(spark):
    sizes = [1000, 700, 1000, 699] * 10
    rows = [
        (i, " ".join(f"w{i // 2}x{j}" for j in range(n + 7)))
        for i, n in enumerate(sizes)
    ]
    examples_df = _build_training_examples(
        documents(spark, rows), labels(spark, [(i, 1) for i, _ in rows]), 0.7
    )
    assert collect_tuples(examples_df, "doc_id") == [
        (i,) for i, n in enumerate(sizes) if n != 700
    ]


def test_oversized_texts_do_not_cause_empty_sample(spark):
    rows = [(i, 1, [10, 10, 1500, 5000][i % 4]) for i in range(100)]
    examples_df = frame(spark, rows, doc_id="int64", n_rows="int64", n_bytes="int64")
    sample_df = _sample_examples(examples_df, max_rows=100, max_bytes=2000, seed=0)
    assert collect_tuples(sample_df, "n_bytes") == [(10,)] * 50 + [(1500,)]


def test_handles_edge_case_rows_and_detects_insult_at_end_of_long_text(spark):
    rows = [
        (i, generate_text(i, 30 + i) + " Dolt!" * (i % 4 == 0)) for i in range(100, 400)
    ]
    label_rows = [(i, int(i % 4 == 0)) for i in range(100, 400)]
    label_rows += [
        (100, 0),
        (101, None),
        (None, 1),
        (1, 0),
        (5, 0),
        (5, 0),
        (6, 0),
        (999, 1),
    ]
    training_df = documents(
        spark, rows + make_edge_case_rows(long_words=9), clashing=True
    )
    model = ToxicityModel.fit(training_df, labels(spark, label_rows), max_rows=250)
    df = documents(
        spark,
        [*make_edge_case_rows(), (20, generate_text(9, 120_000) + " dolt")],
        clashing=True,
    )
    assert all(0 <= row.score <= 1 for row in model.score(df).collect())
    filtered_df = model.drop_toxic(df)
    assert filtered_df.columns == df.columns
    assert collect_tuples(filtered_df, "doc_id", "text") == sort_rows(
        make_edge_case_rows()
    )


def test_without_labels_or_documents(spark):
    model = ToxicityModel.fit(documents(spark, []), labels(spark, []))
    assert model.score(
        documents(spark, [(1, "any text")])
    ).first().score == pytest.approx(0.1)
    assert model.drop_toxic(documents(spark, [])).collect() == []


def test_held_out_recall_and_false_positive_rate(spark, delivered_large):
    scores_df = queries.toxicity_scores(spark, delivered_large).where("held_out")
    predictions = scores_df.join(
        queries.read_table(spark, delivered_large, "labels"), "doc_id"
    ).toPandas()
    assert predictions.predicted[predictions.toxic == 1].mean() >= 0.9
    assert predictions.predicted[predictions.toxic == 0].mean() < 0.01


def test_accepts_long_clean_texts_and_flags_embedded_toxic_passages(
    spark, delivered_large
):
    df, labels_df = (
        queries.read_table(spark, delivered_large, n) for n in ("documents", "labels")
    )
    fm = ToxicityModel.fit(df, labels_df.where("doc_id % 3 > 0")).machine
    held_out = (
        df.join(labels_df.where("doc_id % 3 = 0"), "doc_id").orderBy("doc_id").collect()
    )

    def predict_toxic(cases):
        return toxicity._pooled_log_odds(fm, pa.array(cases)) >= np.log(0.3 / 0.7)

    clean, toxic = (
        [row.text for row in held_out if row.toxic == label] for label in (0, 1)
    )
    words = " ".join(
        text for text, is_flagged in zip(clean, predict_toxic(clean)) if not is_flagged
    ).split()
    for n_words in (5000, 20_000, 60_000):
        starts = range(0, len(words) - n_words, n_words)
        assert (
            predict_toxic([" ".join(words[i : i + n_words]) for i in starts]).mean()
            < 0.025
        )
    prefix = " ".join(words[:10_000])
    suffix = " ".join(words[10_000:20_000])
    assert (
        predict_toxic([f"{prefix} {text} {suffix}" for text in toxic[:60]]).mean() > 0.8
    )
