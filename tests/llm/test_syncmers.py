from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from genoframe.llm import syncmers
from genoframe.llm.texts import SubstringHashes
from tests.llm.corpora import (
    documents,
    frame,
    make_edge_case_rows,
    sort_rows,
    generate_text,
)


def hash_text(text):
    hashes = SubstringHashes(np.array([ord(char) for char in text], np.uint32))
    return hashes.between(np.array([0]), np.array([len(text)]))[0]


def reference_anchors(text, k, s):
    smer_hashes = [
        hash_text(text[i : i + s]).astype(np.int32) for i in range(len(text) - s + 1)
    ]
    windows = ((i, smer_hashes[i : i + k - s + 1]) for i in range(len(text) - k + 1))
    starts = [i for i, window in windows if min(window) in (window[0], window[-1])]
    return [(i, hash_text(text[i : i + k])) for i in starts] or [(0, hash_text(text))]


@pytest.mark.parametrize("k, s", [(32, 8), (5, 4)])
def test_anchors_are_the_closed_syncmers(spark, k, s):
    rows = [*make_edge_case_rows(long_words=500), (20, "a" * 70), (21, "ab" * 16)]
    actual = syncmers.fingerprint_documents(
        documents(spark, rows, clashing=True), k, s
    ).collect()
    assert sort_rows(
        (row.doc_id, list(map(tuple, row.anchors))) for row in actual
    ) == sort_rows(
        (doc_id, reference_anchors(text or "", k, s)) for doc_id, text in rows
    )


def test_anchors_cover_long_text_evenly(spark):
    text = generate_text(1, 150_000)
    fingerprints_df = syncmers.fingerprint_documents(documents(spark, [(1, text)]))
    positions = fingerprints_df.select("anchors.position").first()[0]
    assert np.diff([-1, *positions, len(text) - 31]).max() <= 32 - 8
    assert len(positions) / len(text) == pytest.approx(2 / 25, rel=0.05)


def test_match_anchors_detects_shifted_passage(spark):
    passage = generate_text(1, 400)
    prefix = generate_text(2, 400)
    pairs = [
        (passage, passage),
        (passage, prefix + passage),
        (passage, prefix),
        (None, ""),
    ]
    pairs.append(("x" * 131, "x" * 231))
    df = frame(spark, pairs, left="string", right="string")
    matches_df = df.select(
        syncmers.match_anchors(syncmers.anchors("left"), syncmers.anchors("right"))
    )
    identical, shifted, unrelated, empty, repetitive = (
        row[0] for row in matches_df.collect()
    )
    assert (identical.likeness, identical.shift, empty.likeness) == (1, 0, 1)
    assert (shifted.shift, shifted.n_aligned) == (len(prefix), identical.n_shared)
    assert shifted.likeness == pytest.approx(0.5, abs=0.06)
    assert tuple(unrelated) == (0, 0, 0, 0)
    assert tuple(repetitive) == (0.5, 100, 0, 100)


def test_similarity_equals_multiset_jaccard_of_anchors(spark):
    texts = [
        generate_text(1, 60),
        generate_text(1, 40) * 3,
        generate_text(1, 30) + generate_text(2, 30),
        "ab" * 40,
        "ab" * 9,
        "",
    ]
    pairs = [(left, right) for left in texts for right in texts]
    multisets = {
        text: Counter(value for _, value in reference_anchors(text, 12, 4))
        for text in texts
    }
    expected = [
        (multisets[a] & multisets[b]).total() / (multisets[a] | multisets[b]).total()
        for a, b in pairs
    ]
    match_column = syncmers.match_anchors(
        *(syncmers.anchors(side, 12, 4) for side in ("left", "right"))
    )
    actual = (
        frame(spark, pairs, left="string", right="string")
        .select(match_column)
        .collect()
    )
    assert [row[0].likeness for row in actual] == pytest.approx(expected)


def test_compare_texts_is_consistent_with_match_anchors(spark):
    texts = [
        generate_text(1, 60),
        generate_text(1, 40) * 3,
        generate_text(2, 9) + generate_text(1, 60),
    ]
    texts += ["😀é" * 40, "x", "", None]
    long_text = generate_text(3, 400) * 1200
    pairs = [(left, right) for left in texts for right in texts] + [
        (long_text, "moved " + long_text)
    ]
    left = syncmers.anchors("left")
    right = syncmers.anchors("right")
    columns = (
        syncmers.compare_texts("left", "right"),
        syncmers.match_anchors(left, right),
        F.size(right),
    )
    actual = (
        frame(spark, pairs, left="string", right="string").select(*columns).collect()
    )
    for (a, b), ((left_result, right_result), anchor_match, n_anchors) in zip(
        pairs, actual, strict=True
    ):
        assert right_result[1:] == (n_anchors, *anchor_match)
        assert left_result[2:] == (1, left_result.n_anchors, 0, left_result.n_anchors)
        assert (left_result.digest == right_result.digest) == ((a or "") == (b or ""))


def test_empty_table(spark):
    assert (
        documents(spark, []).select(syncmers.compare_texts("text", "text")).collect()
        == []
    )
    assert syncmers.fingerprint_documents(documents(spark, [])).collect() == []
