"""Toxicity scoring with a factorization machine over hashed terms.

Each text is represented as the set of its terms and stems, hashed into a fixed number of features,
so an insult has the same weight regardless of text length. A stem that appears in several forms
adds an extra feature, which distinguishes sustained abuse from an incidental word. The model learns
per-feature weights and pairwise interactions, such as an insult combined with a mention of a group.

Most terms are uninformative, and rare ones would cause overfitting. Each feature is therefore
scaled by the probability that it is associated with the label, estimated from its counts in all
labelled documents. No feature is dropped.

Long texts tend to contain harmless terms that resemble insults. Texts are therefore scored in
overlapping windows and the odds are averaged, which models one toxic passage at an unknown
position. False positives then do not accumulate with length, while a clearly toxic passage still
outweighs any typical number of clean windows.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoframe.functions.arrow import flatten_lists, to_lists
from genoframe.llm.factorization import (
    FactorizationMachine,
    fit_factorization_machine,
    probability,
)
from genoframe.llm.frames import aggregate_labels, seeded_hash
from genoframe.llm.lookups import count_keys
from genoframe.llm.texts import (
    SubstringHashes,
    Terms,
    map_texts,
    iter_text_chunks,
    extract_in_slices,
    concat_ranges,
    term_hashes,
)
from genoframe.operators.groups import (
    join_group_aggregate,
    hint_shuffle_join,
    hint_join_by_size,
)
from genoframe.sources.folders import stored

N_FEATURES = 1 << 20
STEM_LENGTHS = (4, 6)

# Prior odds that a feature is associated with the label, and the lower bound on its scale.
PRIOR_ODDS = 1e-3
MIN_SCALE = 0.01

# Terms per window (consecutive windows overlap by half), and windows scored per batch.
WINDOW_TERMS = 256
_WINDOWS_AT_ONCE = 512

# Number of smallest shingle hashes per document used as keys to find near-duplicate candidates.
N_PROBES = 8

_SHINGLE_TERMS, _SHINGLE_BITS = 8, 40


@dataclass(frozen=True)
class ToxicityModel:
    """A trained factorization machine of fixed size: `N_FEATURES` rows of a few floats."""

    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        rank: int = 4,
        max_rows: int = 20_000,
        max_bytes: int = 48 << 20,
        min_similarity: float | None = 0.7,
        seed: int = 0,
    ) -> "ToxicityModel":
        """Train on the documents whose doc_id has a `toxic` value of 1 or 0 in `labels`.

        Large clusters of near-duplicates would make all their terms look predictive, so a document
        is skipped if it is found to have at least `min_similarity` (Jaccard, over all eight-term
        shingles) with a lower doc_id of the same label. Pass None to disable deduplication.
        Feature scales are computed from all remaining documents, and the model is trained on a
        seeded sample of at most `max_rows` rows and `max_bytes` of text. Without any labels, every
        text scores 0.1.
        """
        examples = stored(
            _build_training_examples(documents, labels, min_similarity),
            "toxicity-examples",
        )
        texts = documents.select("doc_id", "text")
        labelled = texts.join(hint_join_by_size(examples, examples.count()), "doc_id")
        sampled_examples = _sample_examples(examples, max_rows, max_bytes, seed)
        train_table = (
            texts.join(hint_join_by_size(sampled_examples, max_rows), "doc_id")
            .select("draw", "label", _feature_lists().alias("features"))
            .toArrow()
            .sort_by("draw")
        )
        is_toxic = train_table["label"].to_numpy().astype(float)
        features, offsets = flatten_lists(train_table["features"])
        return cls(
            fit_factorization_machine(
                features,
                offsets,
                is_toxic,
                _compute_feature_scales(labelled),
                rank,
                seed=seed,
            )
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's doc_id and `score`, the probability that its text is toxic."""
        return documents.select("doc_id", self._probability(documents).alias("score"))

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Return the rows that score below `threshold`."""
        return documents.where(self._probability(documents) < threshold)

    def _probability(self, documents: DataFrame) -> Column:
        broadcast_model = documents.sparkSession.sparkContext.broadcast(
            tuple(self.machine)
        )

        def predict(texts: pa.Array) -> pa.Array:
            return pa.array(
                probability(
                    _pooled_log_odds(
                        FactorizationMachine(*broadcast_model.value), texts
                    )
                )
            )

        return map_texts(predict, "double")


def _build_training_examples(
    documents: DataFrame, labels: DataFrame, min_similarity: float | None
) -> DataFrame:
    """Return the label, n_rows and n_bytes of each labelled doc_id, excluding near-duplicates."""
    doc_labels = stored(aggregate_labels(labels, "toxic"), "toxicity-labels")
    texts = documents.select("doc_id", "text")
    labelled = texts.join(hint_join_by_size(doc_labels, doc_labels.count()), "doc_id")
    size_aggs = F.count("*").alias("n_rows"), F.expr(
        "zeroifnull(sum(octet_length(text))) AS n_bytes"
    )
    if min_similarity is None:
        return labelled.groupBy("doc_id", "label").agg(*size_aggs)
    sketches = (
        labelled.withColumn("shingles", _shingle_hashes())
        .groupBy("doc_id", "label")
        .agg(
            F.slice(_union_hashes(F.slice("shingles", 1, N_PROBES)), 1, N_PROBES).alias(
                "probes"
            ),
            F.xxhash64(F.sort_array(F.collect_set(F.xxhash64("shingles")))).alias(
                "digest"
            ),
            *size_aggs,
        )
    )
    sketches = stored(sketches, "toxicity-sketches")
    # Deduplicate identical shingle sets by digest, keeping the lowest doc_id, to avoid comparisons.
    lowest_doc = F.min(F.struct("doc_id", "probes", "n_rows", "n_bytes")).alias(
        "lowest"
    )
    distinct_docs = (
        sketches.groupBy("label", "digest").agg(lowest_doc).select("label", "lowest.*")
    )
    near_duplicates = _find_near_duplicates(texts, distinct_docs, min_similarity)
    return distinct_docs.drop("probes").join(near_duplicates, "doc_id", "left_anti")


def _find_near_duplicates(
    texts: DataFrame, sketches: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the doc_ids that are near-duplicates of a lower doc_id with the same label.

    A shared probe may come from boilerplate, so it only nominates the lowest doc_id with that probe
    as a candidate, which is then verified on the full shingle sets. A near-duplicate that the
    probes miss simply stays in the training data.
    """
    probes = sketches.select("doc_id", "label", F.explode("probes").alias("probe"))
    min_doc_ids = probes.groupBy("label", "probe").agg(F.min("doc_id").alias("first"))
    pairs = join_group_aggregate(probes, min_doc_ids, ["label", "probe"]).where(
        F.col("first") < F.col("doc_id")
    )
    pairs = stored(pairs.select("doc_id", "first").distinct(), "toxicity-pairs")
    candidate_ids = pairs.select(F.explode(F.array("doc_id", "first")).alias("doc_id"))
    shingle_sets = (
        texts.join(
            hint_join_by_size(candidate_ids, 2 * pairs.count()), "doc_id", "left_semi"
        )
        .withColumn("shingles", _shingle_hashes())
        .groupBy("doc_id")
        .agg(_union_hashes(F.col("shingles")).alias("own"))
    )
    shingle_sets = stored(shingle_sets, "toxicity-shingles")
    return (
        pairs.join(hint_shuffle_join(shingle_sets), "doc_id")
        .join(hint_shuffle_join(shingle_sets.toDF("first", "original")), "first")
        .withColumn("n_both", F.size(F.array_intersect("own", "original")))
        .where(
            F.expr("n_both / (size(own) + size(original) - n_both)") >= min_similarity
        )
        .select("doc_id")
    )


def _union_hashes(hashes: Column) -> Column:
    """Aggregate a group's hash arrays into one sorted array of distinct hashes."""
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(hashes))))


def _sample_examples(
    examples: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> DataFrame:
    """Sample examples in seeded `draw` order, very long ones last, skipping any over budget."""
    with_draw = examples.withColumn("draw", seeded_hash(seed, "doc_id"))
    candidates = (
        with_draw.orderBy(16 * F.col("n_bytes") > max_bytes, "draw")
        .limit(max_rows)
        .toArrow()
    )
    budget = np.array([max_rows, max_bytes])
    selected = []
    for index, size in enumerate(
        np.column_stack([candidates["n_rows"], candidates["n_bytes"]])
    ):
        if (size <= budget).all():
            budget -= size
            selected.append(index)
    return examples.sparkSession.createDataFrame(
        candidates.take(pa.array(selected, pa.int64()))
    )


def _compute_feature_scales(labelled: DataFrame) -> np.ndarray:
    """Return each feature's posterior probability that its toxic rate differs from the base rate."""
    counts = count_keys(
        labelled,
        _text_features,
        "int",
        F.col("label"),
        lambda text: _long_text_features(text)[:1],
    ).toArrow()
    n_total = counts["uses"].to_numpy()
    n_toxic = counts["n"].to_numpy()
    base_rate = (n_toxic.sum() + 1) / (n_total.sum() + 2)
    rate = (n_toxic + base_rate) / (n_total + 1)
    log_ratio = n_toxic * np.log(rate / base_rate) + (n_total - n_toxic) * np.log(
        (1 - rate) / (1 - base_rate)
    )
    log_odds = np.log(PRIOR_ODDS) + log_ratio - np.log1p(n_total) / 2
    scales = np.zeros(N_FEATURES)
    scales[counts["key"].to_numpy()] = np.exp(-np.logaddexp(0, -log_odds))
    return np.maximum(scales, MIN_SCALE)


def _pooled_log_odds(machine: FactorizationMachine, texts: pa.Array) -> np.ndarray:
    """Return the log of the mean odds over each text's windows. A text without terms has one."""
    table, offsets = extract_in_slices(_term_features, texts)
    stride = WINDOW_TERMS // 2
    n_windows = np.maximum((np.diff(offsets) - 1) // stride, 1)
    starts = np.repeat(offsets[:-1], n_windows) + stride * concat_ranges(
        0 * n_windows, n_windows
    )
    lengths = np.minimum(np.repeat(offsets[1:], n_windows) - starts, WINDOW_TERMS)
    split_points = range(_WINDOWS_AT_ONCE, len(starts), _WINDOWS_AT_ONCE)
    batches = zip(np.split(starts, split_points), np.split(lengths, split_points))
    log_odds = np.concatenate(
        [machine.log_odds(*_window_features(table, *batch)) for batch in batches]
    )
    return np.logaddexp.reduceat(log_odds, np.cumsum(n_windows) - n_windows) - np.log(
        n_windows
    )


def _term_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one row per term with its feature and stem features (-1 if the term is too short)."""
    terms = Terms.of(texts)
    lengths = terms.ends - terms.starts
    stems = [
        np.where(lengths >= n, (terms.hashes(n) + n) % N_FEATURES, -1)
        for n in STEM_LENGTHS
    ]
    return (
        np.column_stack([terms.hashes() % N_FEATURES, *stems]).astype(np.int32),
        terms.offsets,
    )


def _window_features(
    table: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct features of each window of terms and the per-window offsets."""
    key_bounds = np.arange(len(starts) + 1) * N_FEATURES
    row_bases, (forms, *stem_columns) = (
        np.repeat(key_bounds[:-1], lengths),
        table[concat_ranges(starts, lengths)].T,
    )
    key_arrays = [row_bases + forms]
    for stems in stem_columns:
        stem_keys = (
            _sorted_unique(((row_bases + stems) * N_FEATURES + forms)[stems >= 0])
            // N_FEATURES
        )
        multi_form_keys = stem_keys[np.diff(stem_keys, prepend=-1) == 0]
        # Flipping a stem's bits gives it a second feature in the same row.
        key_arrays += [stem_keys, multi_form_keys ^ (N_FEATURES - 1)]
    keys = _sorted_unique(np.concatenate(key_arrays))
    return (keys % N_FEATURES).astype(np.int32), np.searchsorted(keys, key_bounds)


def _text_features(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    table, offsets = extract_in_slices(_term_features, texts)
    features, offsets = _window_features(table, offsets[:-1], np.diff(offsets))
    return pa.array(features), offsets


def _long_text_features(text: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Compute `_text_features` for a single long text, deduplicating terms within each chunk."""
    chunk_tables = (_term_features(chunk)[0] for chunk in iter_text_chunks(text))
    table = np.concatenate(
        [pd.DataFrame(chunk_table).drop_duplicates() for chunk_table in chunk_tables]
    )
    features, offsets = _window_features(table, np.array([0]), np.array([len(table)]))
    return pa.array(features), offsets


def _feature_lists() -> Column:
    return map_texts(
        lambda texts: to_lists(*_text_features(texts)),
        "array<int>",
        of_long=lambda text: to_lists(*_long_text_features(text)),
    )


def _shingle_hashes() -> Column:
    return map_texts(_shingle_sets, "array<long>", of_long=_long_shingle_set)


def _shingle_sets(texts: pa.Array) -> pa.Array:
    """Return each text's sorted, distinct eight-term shingle hashes. A shorter text is one shingle."""
    return to_lists(*_hash_term_runs(*term_hashes(texts)))


def _long_shingle_set(text: pa.Array) -> pa.Array:
    chunk_hashes, terms = [], np.zeros(0, np.int64)
    for chunk in iter_text_chunks(text):
        terms = np.r_[terms, term_hashes(chunk)[0]]
        if len(terms) >= _SHINGLE_TERMS:
            chunk_hashes.append(_hash_term_runs(terms, np.array([0, len(terms)]))[0])
            terms = terms[1 - _SHINGLE_TERMS :]
    hashes = _sorted_unique(
        np.concatenate(
            chunk_hashes or _hash_term_runs(terms, np.array([0, len(terms)]))[:1]
        )
    )
    return to_lists(hashes, [0, len(hashes)])


def _hash_term_runs(
    terms: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    widths = np.diff(offsets).clip(1, _SHINGLE_TERMS)
    n_shingles = np.diff(offsets) - widths + 1
    starts = concat_ranges(offsets[:-1], n_shingles)
    rows = np.repeat(np.arange(len(widths)), n_shingles)
    hashes = SubstringHashes(terms.view(np.uint64)).between(
        starts, starts + widths[rows]
    )
    mask = (1 << _SHINGLE_BITS) - 1
    keys = _sorted_unique(rows << _SHINGLE_BITS | hashes & mask)
    key_bounds = np.arange(len(offsets)) << _SHINGLE_BITS
    return keys & mask, np.searchsorted(keys, key_bounds)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.diff(sorted_values, prepend=-1) > 0]
