"""All URLs in this module are synthetic test data."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from genoframe.llm import queries
from genoframe.llm.boosting import BoostedTrees
from genoframe.llm.urls import classify_pages
from tests.llm.corpora import frame, sort_rows
from tests.support.compare import get_executed_plan, collect_tuples


def pages(spark, rows):
    return frame(spark, rows, page_id="int64", url="string")


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        ("http://a.com/x", "a.com", "/x", "com/", "allow"),
        (
            "http://B.EXAMPLE.com/en/1?a=/#b",
            "b.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("://net/fr/a://b\nc", "net", "/fr/a://b\nc", "net/fr/", "block"),
        ("http://É.net/ES/", "É.net", "/ES/", None),
        ("http://a.com?next=/x", "a.com", "", None),
        ("http://a.com:80/", "a.com:80", "/", None),
        (f"http://a.org/{'x.' * 100_000}", "a.org", f"/{'x.' * 100_000}", None),
        ("a.com/x", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
    ]
    indexed_cases = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    df = pages(spark, [(page_id, case[0]) for page_id, case in indexed_cases])
    conflicting_columns = dict.fromkeys(
        ["host", "rule", "fit", "length", "blocked", "suffix"], F.lit("x")
    )
    classified_df = classify_pages(
        df.withColumns(conflicting_columns), queries.URL_RULES
    )
    rows = classified_df.collect()
    assert sort_rows(row[: 5 if row.rule else 4] for row in rows) == sort_rows(
        (page_id, *case[1:]) for page_id, case in indexed_cases
    )
    assert all(
        (r.verdict == "block") == (r.block_probability > 0.5)
        for r in rows
        if not r.rule
    )
    assert not re.search("Python|Arrow|Pandas|UDF", get_executed_plan(classified_df))


def test_classifies_held_out_urls_by_lexical_features(spark):
    rng = random.Random(1)

    def generate_url(kind):
        name = rng.choice(["news", "garden", "library"])
        number = rng.getrandbits(40)
        return [
            f"http://{number}.example.org/{name}",
            f"https://{name}.example.org/go?a={number:x}&b=1&c=2&d={name}",
            f"https://{name}.example.org/{name}.exe",
            f"https://{name}.example.test/{name}.html",
            f"https://{name}.example.org/{name}.html",
            f"https://www.{name}.example.com/{name}/{number % 1000}?page=2",
        ][kind]

    rows = [(i, generate_url(i % 6), i % 6 < 4) for i in range(900)]
    df = frame(spark, rows, page_id="int64", url="string", blocked="bool")
    classified_df = classify_pages(
        df.where("page_id >= 600"), labelled=df.where("page_id < 600")
    )
    is_correct = [
        (row.verdict == "block") == rows[row.page_id][2]
        for row in classified_df.collect()
    ]
    assert len(is_correct) == 300 and sum(is_correct) >= 294


def test_unseen_suffix_alone_yields_low_confidence(spark):
    domains = ["example.com", "example.net", "example.org", "other.net"]
    rows = [
        (i, f"http://h{i // 4 % 50:02d}.{domains[i % 4]}/fr/{i // 4}")
        for i in range(800)
    ]
    predictions = classify_pages(pages(spark, rows), queries.URL_RULES).collect()
    allowed, blocked, unseen = (
        [row.block_probability for row in predictions if row.host.endswith(domain)]
        for domain in domains[:3]
    )
    assert (
        1 - queries.CONFIDENT_BLOCK
        < min(unseen)
        <= max(unseen)
        < queries.CONFIDENT_BLOCK
    )
    assert max(allowed) < 0.5 and min(blocked) > queries.CONFIDENT_BLOCK


def test_generalizes_from_labels_table_to_unseen_hosts_and_domains(spark, tmp_path):
    rng = random.Random(2)

    def generate_url(is_spam, tld):
        name = "".join(
            rng.choices("abcdefgh" + "0123456789" * is_spam, k=rng.randint(6, 12))
        )
        query = "?" + "&".join("a=1" for _ in range(rng.randint(0, 1 + 4 * is_spam)))
        return f"https://{name}.{tld}/{rng.choice(['news', 'a/b', ''])}{query}"

    training_rows = [
        (generate_url(i % 2, ["org", "biz"][i % 2]), i % 2 == 1) for i in range(600)
    ]
    unseen_rows = [(i, generate_url(i % 2, "info")) for i in range(300)]
    frame(spark, training_rows, url="string", blocked="bool").write.parquet(
        f"{tmp_path}/marked.parquet"
    )
    pages(spark, unseen_rows).write.parquet(f"{tmp_path}/pages.parquet")
    predictions = queries.url_verdicts(spark, str(tmp_path), labels="marked").collect()
    assert (
        np.mean([(row.verdict == "block") == row.page_id % 2 for row in predictions])
        > 0.95
    )


def reference_tree_predictions(features, residuals, hessians, depth):
    """Return each row's Newton step from a tree built by exhaustive split search on the raw rows."""

    def compute_gain(mask):
        return residuals[mask].sum() ** 2 / (hessians[mask].sum() + 1)

    left_masks = [
        column <= value for column in features.T for value in np.unique(column)[:-1]
    ]
    best_mask = max(
        left_masks,
        key=lambda mask: compute_gain(mask) + compute_gain(~mask),
        default=None,
    )
    steps = np.full(len(residuals), residuals.sum() / (hessians.sum() + 1))
    if (
        depth
        and best_mask is not None
        and compute_gain(best_mask) + compute_gain(~best_mask) > compute_gain(...) + 2
    ):
        for mask in (best_mask, ~best_mask):
            steps[mask] = reference_tree_predictions(
                features[mask], residuals[mask], hessians[mask], depth - 1
            )
    return steps


def test_boosting_matches_exhaustive_split_search(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(6, size=(400, 3))
    labels = rng.random(400) < 0.1 + 0.6 * (features[:, 0] > features[:, 1])
    rows = [(i, *features[i].tolist(), bool(labels[i])) for i in range(400)]
    df = frame(spark, rows, id="int32", a="int32", b="int32", c="int32", label="bool")
    model = BoostedTrees.fit(df, "abc", "label", n_trees=3, depth=2, min_gain=2)
    odds = np.full(400, (labels.sum() + 0.5) / ((~labels).sum() + 0.5))
    for _ in range(3):
        p = odds / (1 + odds)
        odds *= np.exp(
            0.5 * reference_tree_predictions(features, labels - p, p * (1 - p), depth=2)
        )
    actual = [p for _, p in collect_tuples(df.select("id", model.probability()))]
    assert actual == pytest.approx(odds / (1 + odds))


def test_leaf_values_are_newton_steps(spark):
    rows = [(0, 5, False)] * 4 + [(1, 5, True)] * 4 + [(1, 9, None)]
    df = frame(spark, rows, a="int32", b="int32", label="bool")
    model = BoostedTrees.fit(df, ["b", "a"], "label", n_trees=2, learning_rate=1)
    assert (
        model.prior == 0
        and [tree.splits for tree in model.trees] == [{1: ("a", 0)}] * 2
    )
    p = 1 / (1 + math.exp(-1))
    second_step = 4 * (1 - p) / (4 * p * (1 - p) + 1)
    assert [tree.values[3] for tree in model.trees] == pytest.approx([1, second_step])


def test_without_labels_or_pages(spark):
    classified_df = classify_pages(pages(spark, [(1, "http://a.org/")]))
    assert collect_tuples(classified_df, "verdict", "block_probability") == [
        ("allow", 0.5)
    ]
    assert classify_pages(pages(spark, []), queries.URL_RULES).collect() == []
