"""A word unigram model with additive smoothing, used as a baseline for other language models."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoframe.llm.lookups import Lookup, count_keys
from genoframe.llm.texts import iter_text_chunks, split_words
from genoframe.sources.folders import stored


@dataclass(frozen=True)
class UnigramModel:
    """A `lookup` that sums n_tokens, n_known and base_score, plus the training token count."""

    lookup: Lookup
    train_tokens: int


def fit_unigrams(
    documents: DataFrame, train_filter: Column, smoothing: float = 0.1
) -> UnigramModel:
    """Count tokens in the rows matching `train_filter`, and score the tokens of all rows.

    A text's tokens are its words, with A-Z lowercased, plus an end-of-text token. Given N training
    tokens and vocabulary size V, a token seen c times scores
    log10((c + smoothing) / (N + smoothing * (V + 1))).
    """
    counts = count_keys(
        documents, _tokenize, "string", train_filter, _tokenize_long_text
    )
    counts = stored(counts, "word-counts")
    train_tokens, vocab_size = counts.agg(
        F.zeroifnull(F.sum("n")), F.count_if(F.col("n") > 0)
    ).first()
    probability = (F.col("n") + smoothing) / (
        train_tokens + smoothing * (vocab_size + 1)
    )
    token_scores = counts.select(
        "key",
        "uses",
        F.signum("n").alias("n_known"),
        F.log10(probability).alias("base_score"),
    )
    return UnigramModel(
        Lookup(_tokenize, token_scores, "n_tokens", _tokenize_long_text), train_tokens
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each text into words and append "" as the end-of-text token, since no word is empty."""
    words, offsets = split_words(pc.ascii_lower(texts))
    indices = np.insert(np.arange(len(words)), offsets[1:], len(words))
    tokens = pa.concat_arrays([words, pa.array([""], words.type)]).take(indices)
    return tokens, offsets + np.arange(len(offsets))


def _tokenize_long_text(text: pa.Array) -> Iterator[pa.Array]:
    for chunk in iter_text_chunks(text):
        yield split_words(pc.ascii_lower(chunk))[0].cast(text.type)
    yield pa.array([""], text.type)
