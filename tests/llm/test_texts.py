import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from genoframe.llm.texts import (
    Terms,
    chunk_long_texts,
    pieces,
    split_words,
    rebatch_by_group,
)
from tests.llm.corpora import words_of

TEXTS_STRATEGY = st.lists(
    st.text("aAbé É1\t\n\v\x1c\u00a0.-😀", max_size=12), min_size=1, max_size=6
)


@given(TEXTS_STRATEGY)
@settings(deadline=None, database=None)
def test_splits_words_only_on_ascii_whitespace(texts):
    words, offsets = split_words(pa.array(["sliced off", *texts])[1:])
    actual = [words[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [words_of(text) for text in texts]


@given(TEXTS_STRATEGY)
@settings(deadline=None, database=None)
def test_term_hashes_match_iff_lowercased_terms_match(texts):
    terms = Terms.of(pa.array(texts))
    matches_per_text = [
        list(regex.finditer(r"[\p{L}\p{M}\p{N}]+", text)) for text in texts
    ]
    assert np.diff(terms.offsets).tolist() == [
        len(matches) for matches in matches_per_text
    ]
    starts = [
        m.start() + text_offset
        for matches, text_offset in zip(matches_per_text, terms.origins)
        for m in matches
    ]
    assert terms.starts.tolist() == starts
    lowercased = [m[0].lower() for matches in matches_per_text for m in matches]
    hashes = terms.hashes().tolist()
    assert len(set(zip(lowercased, hashes))) == len(set(lowercased)) == len(set(hashes))


@given(TEXTS_STRATEGY, st.integers(1, 6))
@settings(deadline=None, database=None)
def test_chunks_long_texts_at_word_boundaries(texts, n_bytes):
    chunks, offsets = chunk_long_texts(pa.array(["sliced off", *texts])[1:], n_bytes)
    for text, start, end in zip(texts, offsets[:-1], offsets[1:], strict=True):
        text_chunks = chunks[start:end].to_pylist()
        assert "".join(text_chunks) == text and sum(
            map(words_of, text_chunks), []
        ) == words_of(text)
        assert not any(
            regex.search(rb"[ \t-\r]", chunk.encode()[n_bytes:-1])
            for chunk in text_chunks
        )


def test_batch_slices_do_not_split_texts():
    texts = pa.array(["aa", "", "bb", "c" * 9, "d"])
    assert list(pieces(texts, 4)) == [slice(0, 3), slice(3, 4), slice(4, 5)]
    assert list(pieces(texts[1:2])) == [slice(0, 1)] and not list(pieces(texts[:0]))


def test_rebatching_does_not_split_groups():
    batches = [
        pa.record_batch({"k": keys}) for keys in ([1, 1], [1, 2], [2], [3, 3], [4, 5])
    ]
    groups = [table["k"].to_pylist() for table in rebatch_by_group(batches, "k")]
    assert groups == [[1, 1, 1], [2, 2], [3, 3, 4], [5]]
