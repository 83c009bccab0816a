"""Score document quality with Bradley-Terry pairwise ranking.

A document's strength is a weighted sum of its text features, and the probability that it is
preferred to another is the logistic function of the difference in strength. The weights minimise
the logistic loss over (preferred, rejected) pairs. Strengths are only relative, so the
classification threshold is set at a quantile of the strengths across the whole corpus.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoframe.functions.arrow import lists_to_matrix, matrix_to_lists
from genoframe.llm.frames import aggregate_labels, seeded_hash
from genoframe.llm.text_statistics import (
    STATISTIC_NAMES,
    long_text_statistics,
    text_statistics,
)
from genoframe.llm.texts import map_texts
from genoframe.operators.groups import add_row_index, hint_join_by_size
from genoframe.sources.folders import stored

# Each statistic has a piecewise linear effect, with knots at these quantiles of the training data.
_KNOT_QUANTILES = (0.0, 0.05, 0.2, 0.5, 0.8, 0.95, 1.0)

# Histogram bins per pass of the quantile search; each pass narrows the range to a single bin.
_QUANTILE_BINS = 4096


@dataclass(frozen=True)
class QualityRanker:
    """A piecewise linear ranker with knots (`corners`) per text statistic and a weight per segment."""

    corners: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        preferences: DataFrame,
        max_pairs: int = 50_000,
        ridge: float = 1.0,
        seed: int = 0,
    ) -> "QualityRanker":
        """Fit on a seeded sample of at most `max_pairs` distinct (winner, loser) doc_id pairs.

        Pairs with an unknown doc_id are skipped. If several texts share a doc_id, the one with the
        lowest statistics is used. With no usable pairs, every strength is 0.
        """
        pairs = preferences.select("winner", "loser").dropna().distinct()
        pairs = pairs.orderBy(seeded_hash(seed, "winner", "loser")).limit(max_pairs)
        pairs = stored(pairs, "preferences")
        sampled_ids = pairs.select(
            F.explode(F.array("winner", "loser")).alias("doc_id")
        )
        doc_statistics = (
            documents.join(
                hint_join_by_size(sampled_ids, 2 * max_pairs), "doc_id", "left_semi"
            )
            .select(
                "doc_id",
                _map_text_statistics(matrix_to_lists, "array<double>").alias(
                    "statistics"
                ),
            )
            .groupBy("doc_id")
            .agg(F.min("statistics").alias("statistics"))
            .toArrow()
            .sort_by("doc_id")
        )
        doc_ids = doc_statistics["doc_id"].to_numpy()
        pair_ids = np.column_stack(
            [column.to_numpy() for column in pairs.toArrow().columns]
        )
        winners, losers = np.searchsorted(
            doc_ids, pair_ids[np.isin(pair_ids, doc_ids).all(axis=1)]
        ).T
        if not len(winners):
            knots = np.zeros((len(_KNOT_QUANTILES), len(STATISTIC_NAMES)))
            return cls(knots, np.zeros(knots[1:].size))
        statistics = lists_to_matrix(doc_statistics["statistics"])
        knots = np.quantile(statistics[np.r_[winners, losers]], _KNOT_QUANTILES, axis=0)
        features = _piecewise_linear_features(statistics, knots)
        return cls(knots, _minimise_loss(features[winners] - features[losers], ridge))

    def strengths(self, documents: DataFrame) -> DataFrame:
        """Return each row's doc_id and `strength`."""

        def compute_strengths(statistics: np.ndarray) -> pa.Array:
            return pa.array(
                (
                    _piecewise_linear_features(statistics, self.corners) * self.weights
                ).sum(axis=1)
            )

        return documents.select(
            "doc_id",
            _map_text_statistics(compute_strengths, "double").alias("strength"),
        )


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    quantile: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """Train on (doc_id, `quality`) labels of 1 or 0 and return each row's doc_id, strength and `score`.

    The score is the probability of being preferred to a document at the given `quantile` of all
    strengths, so documents at or above it score at least 0.5, including ties. The default quantile
    rejects as many labelled documents as there are 0 labels. Unless both classes are present,
    every score is 0.5.
    """
    ranker = QualityRanker.fit(
        documents, preference_pairs(labels, seed=seed), seed=seed
    )
    strengths = stored(ranker.strengths(documents), "strengths")
    if quantile is None:
        quantile = _labelled_quantile(strengths, aggregate_labels(labels, "quality"))
    margin = F.col("strength") - strength_quantile(strengths, quantile)
    return strengths.withColumn("score", 1 / (1 + F.exp(-margin)))


def preference_pairs(
    labels: DataFrame, pairs_per_doc: int = 4, seed: int = 0
) -> DataFrame:
    """Pair each labelled document with at least `pairs_per_doc` of the other class, or all if fewer."""
    doc_labels = stored(aggregate_labels(labels, "quality"), "quality-labels")
    sort_keys = [seeded_hash(seed, "doc_id"), "doc_id"]
    positives, negatives = (
        add_row_index(doc_labels.filter(cond), sort_keys, "seat")
        for cond in ("label", "NOT label")
    )
    pairs_per_round = (
        max(positives.size, negatives.size) if positives.size and negatives.size else 0
    )
    rounds = F.sequence(
        F.lit(0), F.lit(min(pairs_per_doc, positives.size, negatives.size) - 1)
    )
    pairs = labels.sparkSession.range(pairs_per_round).withColumn(
        "turn", F.explode(rounds)
    )
    # Round-robin pairing: shift the minority class's row index by one in each round.
    minority = positives if positives.size < negatives.size else negatives
    for col_name, group in (("winner", positives), ("loser", negatives)):
        row_index = (F.col("id") + F.col("turn") * int(group is minority)) % max(
            group.size, 1
        )
        indexed_ids = group.frame.select("seat", F.col("doc_id").alias(col_name))
        pairs = pairs.withColumn("seat", row_index).join(
            hint_join_by_size(indexed_ids, group.size), "seat"
        )
    return pairs.select("winner", "loser")


def strength_quantile(strengths: DataFrame, quantile: float) -> float:
    """Return the exact midpoint between the lowest `quantile` of the strengths and the rest."""
    if not 0 <= quantile <= 1:
        raise ValueError("quantile must be between 0 and 1")
    n_rows, low, high = strengths.agg(
        F.count("*"), F.min("strength"), F.max("strength")
    ).first()
    rank = round(quantile * n_rows)
    if not rank:
        return low or 0.0
    while low < high:
        bin_index = F.floor((F.col("strength") - low) / (high - low) * _QUANTILE_BINS)
        bins = strengths.filter(F.col("strength").between(low, high)).groupBy(bin_index)
        bins = bins.agg(F.count("*"), F.min("strength"), F.max("strength"))
        for _, n_in_bin, low, high in sorted(bins.collect()):
            if rank <= n_in_bin:
                break
            rank -= n_in_bin
    rows_above = strengths.filter(F.col("strength") > low)
    n_above, min_above = rows_above.agg(F.count("*"), F.min("strength")).first()
    is_tied = n_rows - n_above > round(quantile * n_rows)
    return low if is_tied or min_above is None else (low + min_above) / 2


def _labelled_quantile(strengths: DataFrame, doc_labels: DataFrame) -> float:
    labelled = stored(strengths.join(doc_labels, "doc_id"), "labelled-strengths")
    negative_rate = labelled.agg(F.avg((~F.col("label")).cast("int"))).first()[0]
    if not negative_rate:
        return 0.0
    is_below = F.col("strength") < strength_quantile(labelled, negative_rate)
    return strengths.agg(F.avg(is_below.cast("int"))).first()[0]


def _map_text_statistics(
    transform: Callable[[np.ndarray], pa.Array], result_type: str
) -> Column:
    return map_texts(
        lambda texts: transform(text_statistics(texts)),
        result_type,
        of_long=lambda text: transform(long_text_statistics(text)),
    )


def _piecewise_linear_features(statistics: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Encode each statistic as its relative position in each knot interval, clipped to [0, 1]."""
    widths = np.diff(knots, axis=0)
    scaled = (statistics[:, None] - knots[:-1]) / np.where(widths > 0, widths, math.inf)
    return scaled.clip(0, 1).reshape(len(statistics), -1)


def _minimise_loss(differences: np.ndarray, ridge: float) -> np.ndarray:
    """Minimise sum(log(1 + exp(-differences @ weights))) plus a ridge penalty by Newton's method."""
    weights = np.zeros(differences.shape[1])
    for _ in range(50):
        misrank_probs = np.exp(-np.logaddexp(0, differences @ weights))
        hessian = (differences.T * (misrank_probs * (1 - misrank_probs))) @ differences
        neg_gradient = differences.T @ misrank_probs - ridge * weights
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), neg_gradient)
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return weights
