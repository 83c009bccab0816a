"""Check that chunked and unchunked text processing produce the same results."""

import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from genoframe.llm import (
    context_tree,
    decontamination,
    grammar,
    lookups,
    mixing,
    simhash,
    syncmers,
    texts,
    tokenization,
    toxicity,
    unigrams,
)
from genoframe.llm.sanitization import sanitize
from genoframe.llm.text_statistics import long_text_statistics, text_statistics
from tests.llm.corpora import documents, frame, make_edge_case_rows, generate_text
from tests.llm.test_token_files import get_tokenizer_path
from tests.support.compare import collect_tuples

TEXT_STRATEGY = st.lists(
    st.sampled_from([*"aÉ1 \n\t.😀", "grumble", "grumbles ", " " * 9])
).map("".join)
ROWS = [
    *make_edge_case_rows(long_words=300),
    (20, "two" + " " * 90 + "words" + "\n" * 90),
    (21, " " * 200),
    (22, "é" * 200),
    # The name and email address are synthetic test data.
    (23, f"{generate_text(1, 90)} Quillfeather qf@mail.example {generate_text(2, 90)}"),
]


def patch_chunk_sizes(monkeypatch, n_bytes=7):
    for module, name in [
        (texts, "PIECE_BYTES"),
        (texts, "LONG_BYTES"),
        (context_tree, "PIECE_BYTES"),
        (syncmers, "_PIECE_BYTES"),
        (tokenization, "LONG_BYTES"),
        (decontamination, "PART_CHARS"),
        (mixing, "LISTED_BYTES"),
    ]:
        monkeypatch.setattr(module, name, n_bytes)


def test_long_texts_are_isolated_in_separate_slices(monkeypatch):
    patch_chunk_sizes(monkeypatch)
    slices = texts.slice_isolating_long_texts(
        pa.array(["a" * 8, "b", "", "c" * 8, "d" * 9, "e" * 7]), 1000
    )
    assert [
        (row_slice.start, row_slice.stop, is_long) for row_slice, is_long in slices
    ] == [
        (0, 1, True),
        (1, 3, False),
        (3, 4, True),
        (4, 5, True),
        (5, 6, False),
    ]


def test_patched_size_limit_propagates_to_spark_tasks(spark, monkeypatch):
    patch_chunk_sizes(monkeypatch)
    is_long = texts.map_texts(pa.Array.is_null, "boolean", of_long=pa.Array.is_valid)
    docs_df = documents(spark, [(1, "short"), (2, "far too long")])
    assert collect_tuples(docs_df, "doc_id", is_long) == [(1, False), (2, True)]


@given(TEXT_STRATEGY, st.integers(1, 12))
@settings(deadline=None, database=None, max_examples=200)
def test_chunking_preserves_kernel_output(text, n_bytes):
    text = pa.array(["sliced off", text])[1:]
    statistics = text_statistics(text)
    features = toxicity._text_features(text)[0]
    shingles = toxicity._shingle_sets(text)
    terms = texts.Terms.of(text)
    with pytest.MonkeyPatch.context() as patch:
        patch_chunk_sizes(patch, n_bytes)
        assert np.array_equal(long_text_statistics(text), statistics)
        assert toxicity._long_text_features(text)[0].equals(features)
        assert toxicity._long_shingle_set(text).equals(shingles)
        spans, _ = texts.term_spans(text)
        assert np.array_equal(spans.T, [terms.hashes(), terms.starts, terms.ends])
        tokens = pa.concat_arrays(unigrams._tokenize_long_text(text))
        assert tokens.equals(unigrams._tokenize(text)[0])
        ngrams = pa.concat_arrays(context_tree._iter_long_text_ngrams(text, 5))
        assert ngrams.equals(context_tree._extract_ngrams(text, 5)[0])


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: df.select("doc_id", simhash.fingerprint()),
        lambda df: df.select("doc_id", simhash.fingerprint(shingle_words=1)),
        lambda df: df.select("doc_id", mixing.word_count()),
        syncmers.fingerprint_documents,
        sanitize,
    ],
    ids=["simhash", "simhash of words", "word count", "syncmers", "sanitize"],
)
def test_chunking_preserves_operator_output(spark, monkeypatch, operator):
    docs_df = documents(spark, ROWS)
    expected = collect_tuples(operator(docs_df))
    patch_chunk_sizes(monkeypatch)
    assert collect_tuples(operator(docs_df)) == expected


def test_chunking_preserves_language_model_scores(spark, monkeypatch):
    def compute_scores():
        docs_df = documents(spark, ROWS).fillna({"doc_id": 0})
        train_filter = F.col("doc_id") != 6
        unigram_lookup = unigrams.fit_unigrams(docs_df, train_filter).lookup
        tree_lookup = context_tree.fit_context_tree(docs_df, train_filter, depth=2)
        scored_df = lookups.sum_lookup_values(docs_df, unigram_lookup, tree_lookup)
        return collect_tuples(
            scored_df, "doc_id", "n_bytes", "n_tokens", "n_known", "base_score", "bits"
        )

    monkeypatch.setattr(lookups, "HEAD_BYTES", 2000)
    expected = compute_scores()
    patch_chunk_sizes(monkeypatch)
    np.testing.assert_allclose(compute_scores(), expected, rtol=1e-10)


def test_detects_benchmark_items_across_chunk_boundaries(spark, monkeypatch):
    words = [f"w{n}ΟΔΟΣ" + ("", ".Α", " --\n", "😀")[n % 4] for n in range(60)]
    items = [(n, " ".join(words[n : n + 2 + n % 19])) for n in range(40)]
    benchmark_df = frame(spark, items, item_id="int64", text="string")
    docs_df = documents(spark, [*ROWS, (30, " ".join(words))])
    patch_chunk_sizes(monkeypatch)
    matches_df = decontamination.find_contamination(docs_df, benchmark_df)
    assert collect_tuples(matches_df) == [(30, item_id, 1.0) for item_id, _ in items]


def test_chunked_token_ids_match_reference_tokenizer(monkeypatch):
    tokenizer_json = Path(get_tokenizer_path()).read_text("utf-8")
    cases = [text or "" for _, text in ROWS]
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    patch_chunk_sizes(monkeypatch, 40)
    ids, offsets = tokenization.Encoder(tokenizer_json).encode(pa.array(cases))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in cases
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@given(
    st.lists(st.integers(0, 3)),
    st.integers(1, 40),
    st.integers(0, 99),
    st.integers(0, 99),
)
@settings(deadline=None, database=None)
def test_multi_block_grammar_expands_from_any_offset(motif, block_ids, start, end):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(grammar, "BLOCK_IDS", block_ids)
        compressed = grammar.Grammar.compress(np.array(motif * 20, np.int32))
        assert compressed.expand().tolist() == motif * 20
        assert compressed.expand(start, end).tolist() == (motif * 20)[start:end]


@pytest.mark.parametrize(
    "kernel",
    [
        long_text_statistics,
        toxicity._long_text_features,
        lambda text: texts.term_spans(text, lambda hashes: hashes % 1000 == 0),
        lambda text: sum(map(len, context_tree._iter_long_text_ngrams(text, 5))),
    ],
    ids=["statistics", "features", "terms", "grams"],
)
def test_peak_traced_memory_is_below_input_size(monkeypatch, kernel):
    patch_chunk_sizes(monkeypatch, 1 << 16)
    text = pa.array([f"{generate_text(1, 200)}\n" * 6000])
    tracemalloc.start()
    try:
        kernel(text)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < text.nbytes
