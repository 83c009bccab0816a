import random
import re
from collections import Counter
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from genoframe.llm import de_bruijn, queries
from genoframe.llm.collocations import mine_collocations, rank_collocations
from genoframe.llm.de_bruijn import PhraseGraph
from genoframe.llm.grams import Grams, extract_longest_ngrams
from tests.llm.corpora import (
    ASCII_LOWERCASE_TABLE,
    CONFLICTING_COLUMN_NAMES,
    frame,
    make_edge_case_rows,
    generate_text,
)
from tests.support.compare import assert_same_rows, collect_tuples


def table(spark, rows):
    extra_cols = [
        f"1 AS `{name}`"
        for name in [
            *CONFLICTING_COLUMN_NAMES,
            "order",
            "bucket",
            "n_buckets",
            "phrase",
        ]
    ]
    return frame(spark, rows, lang="string", text="string").selectExpr("*", *extra_cols)


def reference_ngram_counts(texts, order=4):
    counts = Counter()
    for text in texts:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWERCASE_TABLE)
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for size in range(1, order + 1):
                counts.update(zip(*(words[i:] for i in range(size))))
    return counts


def reference_collocations(rows, min_count, top_n):
    rows = [("und" if lang is None else lang, text) for lang, text in rows]
    for lang in sorted({lang for lang, _ in rows}):
        counts = reference_ngram_counts(
            text for row_lang, text in rows if row_lang == lang
        )
        n_words = sum(count for gram, count in counts.items() if len(gram) == 1)
        candidates = {
            gram: count
            for gram, count in counts.items()
            if len(gram) > 1 and count >= min_count
        }
        subsumed = {
            gram[i:j]
            for gram, count in candidates.items()
            for i in range(len(gram))
            for j in range(i + 2, len(gram) + 1)
            if j - i < len(gram) and 100 * count >= 80 * counts[gram[i:j]]
        }
        scored = []
        for gram in candidates.keys() - subsumed:
            count, splits = counts[gram], [
                (k, counts[gram[:k]], counts[gram[k:]]) for k in range(1, len(gram))
            ]
            score, _, *split_counts = min(
                (2_000_000 * count // (split[1] + split[2]), *split) for split in splits
            )
            scored.append((" ".join(gram), count, *split_counts, n_words, score))
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(scored[:top_n], 1))


@given(
    st.lists(st.text("aAbÉ\x00\xa0    \t.\n\v", max_size=40), min_size=1, max_size=4),
    st.integers(2, 5),
    st.integers(1, 50),
    st.sampled_from([1, 31]),
)
@settings(deadline=None, database=None, max_examples=300)
def test_derived_ngram_counts_match_reference_despite_hash_collisions(
    texts, order, n_bytes, hash_bits
):
    parts = list(extract_longest_ngrams(pa.array(texts * 2), order, n_bytes))
    actual = {}
    with mock.patch("genoframe.llm.grams.HASH_BITS", hash_bits):
        for size in range(order, 0, -1):
            grams, _ = Grams.joined(
                [part for part in parts if part.order == size]
            ).merged()
            _, encoded_grams, counts = grams.frequent(min_count=2)
            for encoded_gram, (count, _) in zip(encoded_grams.to_pylist(), counts):
                actual[tuple(encoded_gram.decode().split(" ")[:-1])] = count
            parts.append(grams.flow())
    assert actual == reference_ngram_counts(texts * 2, order)


def test_edge_case_rows_across_many_buckets_match_reference(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(de_bruijn, "BUCKET_BYTES", 40_000)
    rng = random.Random(1)
    rows = [(rng.choice([None, "und", ""]), text) for _, text in make_edge_case_rows()]
    rows += [
        (
            "en",
            f"{generate_text(i, 30)} New\tYORK city {generate_text(-i, 3)};{' la' * 5}",
        )
        for i in range(40)
    ]
    rows += [("ties", "b \uffff, b 😀, a\x01 c, a c")] * 5 + [
        ("blank", " . "),
        ("none", None),
    ]
    rows += [("long", generate_text(1, 30_000).replace(".", ""))]
    actual = collect_tuples(mine_collocations(table(spark, rows), min_count=5, top=300))
    assert actual == list(reference_collocations(rows, 5, 300))
    assert max(row[1] for row in actual) == 300
    assert ("en", "new york city", 1_000_000) in [
        (row[0], row[2], row[-1]) for row in actual
    ]


def test_path_compaction_stops_at_branches_and_preserves_cycle_edges(
    spark, monkeypatch
):
    monkeypatch.setattr(de_bruijn, "MAX_PATH_EDGES", 16)
    chain = [f"w{i}" for i in range(23)]
    texts = [
        " ".join(chain),
        "a b c d e f",
        "a b c d e g h",
        "p q p q p q",
        "z z z z z",
    ] * 2
    texts += ["a b c d", "w0 w1 w2 rare"]
    graph = PhraseGraph.of(table(spark, [("en", text) for text in texts]), min_count=2)
    assert {" ".join(row.words): row.weights for row in graph.paths.collect()} == {
        " ".join(chain[:19]): [2] * 16,
        " ".join(chain[16:]): [2] * 4,
        "a b c d e": [5, 4],
        "c d e f": [2],
        "c d e g h": [2, 2],
        "p q p q": [4],
        "q p q p": [2],
        "z z z z": [4],
    }
    expected = [
        (" ".join(gram), n)
        for gram, n in reference_ngram_counts(texts).items()
        if n >= 2
    ]
    assert collect_tuples(graph.phrases(), "phrase", "count") == sorted(expected)


def test_scores_are_exact_when_products_exceed_int64(spark):
    max_int64 = 2**63 - 1
    counts = {
        "a": max_int64,
        "b": max_int64,
        "c": max_int64,
        "a b": max_int64 - 1,
        "b c": 5 * 10**18,
    }
    counts["a b c"] = 4 * 10**18 - 1
    rows = [
        ("en", len(phrase.split()), phrase, count) for phrase, count in counts.items()
    ]
    phrases = frame(
        spark, rows, lang="string", order="int64", phrase="string", count="int64"
    )
    ranked = rank_collocations(
        phrases, frame(spark, [("en", max_int64)], lang="string", n="int64")
    )
    expected = [(1, "a b", 999_999), (2, "b c", 542_101), (3, "a b c", 433_680)]
    assert collect_tuples(ranked, "rank", "phrase", "score") == expected


def test_handles_empty_input_and_rejects_invalid_order(spark):
    assert mine_collocations(table(spark, [])).collect() == []
    with pytest.raises(ValueError):
        PhraseGraph.of(table(spark, []), order=1)


def test_sample_documents_match_reference_sql(spark, delivered):
    conn = duckdb.connect()
    conn.execute(
        f"CREATE VIEW documents AS SELECT * FROM '{delivered}/documents.parquet'"
    )
    expected = conn.sql(queries.PHRASE_COLLOCATIONS_SQL).to_arrow_table()
    assert expected.num_rows > 100
    assert_same_rows(queries.phrase_collocations(spark, delivered).toArrow(), expected)
