import os
import zlib
from collections import Counter
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from genoframe.llm import queries, tokenization
from genoframe.llm.grammar import MIN_OCCURRENCES, Grammar, _resolve_overlaps
from genoframe.llm.token_files import read_tokens, write_tokens
from tests.llm.corpora import documents, make_edge_case_rows, sort_rows
from tests.support.compare import collect_tuples

FRAGMENTS = [
    *"aZÉÿß.,!'?<| \n\t1İΣ×µ\u0301\u00a0\u030cJ😀",
    "'s",
    "the",
    "<|endoftext|>",
]


def get_tokenizer_path(name=queries.TOKENIZER_NAME):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="module", params=[queries.TOKENIZER_NAME, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_text("utf-8")
    return tokenization.Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1),
    st.booleans(),
)
@settings(deadline=None, database=None, max_examples=300)
def test_encoder_matches_reference_tokenizer(encoders, texts, disable_cache):
    encoder, reference_tokenizer = encoders
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenization, "REMEMBERED_BYTES", 0 if disable_cache else 1 << 20)
        ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


@given(
    st.lists(st.integers(0, 3)),
    st.integers(1, 9),
    st.integers(0, 99),
    st.integers(0, 99),
)
@settings(deadline=None, database=None, max_examples=300)
def test_compression_round_trips_for_any_range(motif, repeats, start, end):
    ids = motif * repeats + sorted(motif)
    grammar = Grammar.compress(np.array(ids, np.int32))
    assert grammar.expand().tolist() == ids
    assert grammar.expand(start, end).tolist() == ids[start:end]


def test_replaces_most_frequent_overlapping_pair():
    ids = [token_id for i in range(10, 14) for token_id in (1, 2, 3, i, 2, 3, i + 10)]
    assert Grammar.compress(np.array(ids)).rules.tolist() == [[2, 3], [1, 24]]


@pytest.mark.parametrize("motif", [[7], list(range(50))])
def test_repetition_compresses_into_nested_rules(motif):
    grammar = Grammar.compress(np.array(motif * (10_000 // len(motif))))
    assert len(grammar.sequence) + 3 * len(grammar.rules) < 250
    assert grammar.lengths.max() > 1000


def max_pair_count(sequence):
    """Return the highest non-overlapping occurrence count of any adjacent pair."""
    counts, last_positions = Counter(), {}
    for pos, pair in enumerate(pairwise(sequence.tolist())):
        if last_positions.get(pair) != pos - 1:
            counts[pair], last_positions[pair] = counts[pair] + 1, pos
    return max(counts.values(), default=0)


def test_sparsely_repeated_passage_compresses_to_one_rule():
    passage = np.arange(300)
    fillers = np.split(np.arange(1000, 201_000), 4)
    ids = np.concatenate([part for filler in fillers for part in (passage, filler)])
    grammar = Grammar.compress(ids)
    assert (grammar.lengths.max(), len(grammar.sequence)) == (300, 200_004)
    assert np.array_equal(grammar.expand(), ids)


@given(st.lists(st.integers(0, 3), max_size=200), st.integers(1, 9))
@settings(deadline=None, database=None, max_examples=300)
def test_remaining_pairs_are_below_min_occurrences(motif, repeats):
    grammar = Grammar.compress(np.array(motif * repeats + sorted(motif), np.int32))
    assert max_pair_count(grammar.sequence) < MIN_OCCURRENCES


@given(st.lists(st.integers(0, 9), min_size=1))
@settings(deadline=None, database=None, max_examples=300)
def test_resolve_overlaps_matches_sequential_greedy_selection(ranks):
    ranks, selected = [rank for rank, _ in groupby([*ranks, *range(12, 0, -1)])], set()
    for pos in sorted(range(len(ranks)), key=ranks.__getitem__, reverse=True):
        if ranks[pos] and not selected & {pos - 1, pos + 1}:
            selected.add(pos)
    assert _resolve_overlaps(np.array(ranks, np.int32)).tolist() == sorted(selected)


def test_edge_case_rows_round_trip_and_support_range_reads(spark, tmp_path, plain_ids):
    rows = make_edge_case_rows()
    path = str(tmp_path / "tokens")
    df = documents(spark, rows, clashing=True)
    write_tokens(df, path, get_tokenizer_path(), 2, shard_bytes=300)
    stored = read_tokens(spark, path).orderBy("start").collect()
    decoded = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored]
    assert sort_rows(decoded) == sort_rows(
        (doc_id, plain_ids(text)) for doc_id, text in rows
    )
    assert [row.doc_id for row in stored] == [doc_id for doc_id, _ in sort_rows(rows)]
    assert [row.start + row.n_tokens for row in stored[:-1]] == [
        row.start for row in stored[1:]
    ]

    stream = b"".join(row.ids for row in stored)
    for start, end in [
        (0, 1),
        (5_000, 5_010),
        (stored[-4].start - 3, len(stream)),
        (9, 9),
    ]:
        range_rows = read_tokens(spark, path, start, end).orderBy("start").collect()
        assert b"".join(row.ids for row in range_rows) == stream[4 * start : 4 * end]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_tokens(df, path, get_tokenizer_path(), 2)


def test_partitions_are_balanced_when_long_texts_are_clustered(spark, tmp_path):
    rows = [
        (doc_id, "word " * (4000 if doc_id < 0 else 20)) for doc_id in range(-100, 2000)
    ]
    write_tokens(documents(spark, rows), f"{tmp_path}/tokens", get_tokenizer_path(), 2)
    shards_df = spark.read.parquet(f"{tmp_path}/tokens/shards")
    sizes = [
        size for _, size in collect_tuples(shards_df.groupBy("part").sum("n_tokens"))
    ]
    assert len(sizes) == spark.sparkContext.defaultParallelism and max(
        sizes
    ) < 1.25 * min(sizes)
    stored = read_tokens(spark, f"{tmp_path}/tokens").orderBy("start").collect()
    assert [row.doc_id for row in stored] == [doc_id for doc_id, _ in rows]


def test_token_shards_query_matches_reference(spark, delivered, plain_ids):
    expected, start = [], 0
    for doc_id, text in collect_tuples(
        queries.read_table(spark, delivered, "documents"), "doc_id", "text"
    ):
        ids = np.array(plain_ids(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_tuples(queries.token_shards(spark, delivered)) == expected


def test_empty_table(spark):
    assert queries.write_and_audit_tokens(documents(spark, [])).collect() == []
