import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from genoframe.llm import context_tree, lookups, queries
from genoframe.llm.context_tree import score_documents
from genoframe.llm.unigrams import fit_unigrams
from tests.llm.corpora import (
    ASCII_LOWERCASE_TABLE,
    documents,
    frame,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    words_of,
)
from tests.support.compare import collect_tuples


def iter_bit_contexts(text, depth):
    data = b"\xff" * depth + (text or "").encode() + b"\xff"
    for i in range(depth, len(data)):
        bits = f"{data[i]:08b}"
        yield from (
            (bits[:n], data[i - depth : i][::-1], int(bits[n])) for n in range(8)
        )


def log_weighted(events, depth):
    """Compute the context-tree weighted log2 probability of (context, bit) events by definition."""
    kt_log_prob = 0.0
    bit_counts = [0, 0]
    children = defaultdict(list)
    for context, bit in events:
        kt_log_prob += math.log2((bit_counts[bit] + 0.5) / (sum(bit_counts) + 1))
        bit_counts[bit] += 1
        children[context[:1]].append((context[1:], bit))
    if not depth:
        return kt_log_prob
    split_log_prob = sum(log_weighted(child, depth - 1) for child in children.values())
    return (
        max(kt_log_prob, split_log_prob)
        + math.log2(1 + 2 ** -abs(kt_log_prob - split_log_prob))
        - 1
    )


def reference_code_length(text, train_texts, depth):
    """Sum the drop in training log2 probability from adding each bit of the text independently."""
    trees = defaultdict(list)
    for prefix, *event in (
        step
        for train_text in train_texts
        for step in iter_bit_contexts(train_text, depth)
    ):
        trees[prefix].append(event)
    return sum(
        log_weighted(trees[prefix], depth)
        - log_weighted([*trees[prefix], event], depth)
        for prefix, *event in iter_bit_contexts(text, depth)
    )


@pytest.mark.parametrize(
    "depth, head_bytes, max_grams", [(1, 1 << 20, 0), (3, 0, 99), (5, 500, 1)]
)
def test_code_lengths_match_reference(
    spark, as_if_large, monkeypatch, depth, head_bytes, max_grams
):
    monkeypatch.setattr(context_tree, "MAX_SUBTREE_GRAMS", max_grams)
    monkeypatch.setattr(lookups, "HEAD_BYTES", head_bytes)
    train_texts = [
        "abracadabra abracadabra",
        "cadabra é",
        "cadabra é",
        None,
        "abcabdabcabe",
    ]
    texts = [*train_texts, "abra zé😀", ""]
    docs_df = documents(spark, list(enumerate(texts)))
    scored = collect_tuples(
        score_documents(docs_df, F.col("doc_id") < len(train_texts), depth)
    )
    expected = [reference_code_length(text, train_texts, depth) for text in texts]
    assert [row[1] for row in scored] == pytest.approx(expected, rel=1e-9)


def test_skewed_contexts_are_split_to_fit_subtree_limit(spark, monkeypatch):
    monkeypatch.setattr(context_tree, "MAX_SUBTREE_GRAMS", 300)
    suffixes = [[b, *b"the", c] for b in range(5) for c in range(10 + 3 * b)]
    skewed_ngrams = [bytes([a, *suffix]) for a in range(20) for suffix in suffixes]
    keys = [
        (int.from_bytes(ngram),) for ngram in [*skewed_ngrams, b"a rose", b"a weed"]
    ]
    ngrams_df, max_depth = context_tree._assign_subtrees(
        frame(spark, keys, key="int64"), depth=5
    )
    sizes = dict(collect_tuples(ngrams_df.groupBy("subtree").count()))
    assert (
        sum(sizes.values()) == len(keys)
        and max(sizes.values()) <= 300
        and max_depth == 5
    )
    assert Counter(subtree & 0xFF for subtree in sizes) == {1: 1, 2: 1, 4: 2, 5: 60}


def test_unigrams_handle_null_text_duplicate_rows_and_empty_input(spark):
    docs_df = documents(
        spark, [(1, "A a"), (1, "A a"), (2, None), (3, "b")], clashing=True
    )
    model = fit_unigrams(docs_df, F.col("doc_id") < 3)
    a_log_prob, eos_log_prob, oov_log_prob = (
        math.log10((count + 0.1) / 7.3) for count in (4, 3, 0)
    )
    scored_df = lookups.sum_lookup_values(docs_df, model.lookup)
    assert model.train_tokens == 7
    assert collect_tuples(scored_df, "doc_id", "n_tokens", "n_known", "base_score") == [
        *[(1, 3, 3, pytest.approx(2 * a_log_prob + eos_log_prob))] * 2,
        (2, 1, 1, pytest.approx(eos_log_prob)),
        (3, 2, 1, pytest.approx(oov_log_prob + eos_log_prob)),
    ]
    assert fit_unigrams(documents(spark, []), F.lit(True)).train_tokens == 0


def test_scores_edge_case_rows_and_noise_costs_more_bits_than_held_out_text(spark):
    rows = [
        *make_edge_case_rows(),
        (100, generate_text(100, 300)),
        (101, generate_text(100, 300)[::-1]),
    ]
    scored = score_documents(
        documents(spark, rows, clashing=True), F.col("doc_id") < 100
    ).collect()
    expected_sizes = [(doc_id, len((text or "").encode()) + 1) for doc_id, text in rows]
    assert sort_rows((row.doc_id, row.n_bytes) for row in scored) == sort_rows(
        expected_sizes
    )
    bits_per_byte = {row.doc_id: row.bits_per_byte for row in scored}
    assert 0 < bits_per_byte[100] < 2 and bits_per_byte[101] > 6


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scored_df = score_documents(documents(spark, [(1, "abc"), (2, None)]), F.lit(False))
    assert [row[1] for row in collect_tuples(scored_df)] == pytest.approx([32, 8])
    assert score_documents(documents(spark, [])).collect() == []


def test_language_model_query_matches_reference_word_counts(
    spark, delivered, monkeypatch
):
    monkeypatch.setattr(lookups, "HEAD_BYTES", 1 << 20)
    rows = collect_tuples(
        queries.read_table(spark, delivered, "documents"), "doc_id", "text"
    )
    tokens = {
        doc_id: [*words_of(text.translate(ASCII_LOWERCASE_TABLE)), None]
        for doc_id, text in rows
    }
    held_out = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    scored = queries.language_model_scores(spark, delivered).collect()
    assert len(scored) == len(rows)
    for row in scored:
        doc_tokens = tokens[row.doc_id]
        n_known = sum(token in counts for token in doc_tokens)
        assert row[1:5] == (row.doc_id in held_out, len(doc_tokens), n_known, total)
        expected = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in doc_tokens
        )
        assert row.base_score == pytest.approx(expected)
        assert row.score < 0
