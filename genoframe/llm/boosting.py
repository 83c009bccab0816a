"""Gradient-boosted binary classifier, trained with aggregations and scored as a SQL expression.

Features are small integers. Rows with identical features are pre-aggregated. Each tree level then
takes one aggregation, which sums the gradient and Hessian of the logistic loss per node, feature
and value to find the best splits (Friedman 2001; Chen and Guestrin 2016). Only these histograms
are collected to the driver, and their size does not depend on the number of rows.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import groupby, pairwise
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from genoframe.sources.folders import stored

_ROWS_PER_TASK = 200_000


@dataclass
class Tree:
    """A binary decision tree rooted at node 1.

    Node n splits on (feature, threshold): values above the threshold go to 2n + 1, others to 2n.
    """

    splits: dict[int, tuple[str, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, return_leaf_id: bool = False, node: int = 1) -> str:
        """Build a SQL expression for a row's leaf value, or its leaf id if `return_leaf_id`."""
        if node not in self.splits:
            return str(node) if return_leaf_id else f"{self.values[node]!r}D"
        feature, threshold = self.splits[node]
        left, right = (self.sql(return_leaf_id, 2 * node + side) for side in (0, 1))
        return f"IF(`{feature}` <= {threshold}, {left}, {right})"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose log odds are `prior` plus the sum of the tree outputs."""

    prior: float
    trees: tuple[Tree, ...] = ()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        n_trees: int = 12,
        depth: int = 3,
        learning_rate: float = 0.5,
        ridge: float = 1.0,
        min_gain: float = 0.0,
    ) -> "BoostedTrees":
        """Train on the rows with a non-null boolean `label`. With no such rows, predict 0.5.

        A split's gain must exceed `min_gain`. Gain is twice the loss reduction, which approximates
        a chi-square statistic.
        """
        count_exprs = F.count(label).alias("n"), F.count_if(label).alias("yes")
        counts_df = stored(
            df.groupBy(*features).agg(*count_exprs).filter("n > 0"), "feature-cells"
        )
        n_groups, n, n_positive = counts_df.agg(
            F.count("*"), F.sum("n"), F.sum("yes")
        ).first()
        if not n_groups:
            return cls(0.0)
        model = cls(math.log((n_positive + 0.5) / (n - n_positive + 0.5)))
        counts_df = counts_df.coalesce(math.ceil(n_groups / _ROWS_PER_TASK)).persist()
        try:
            for _ in range(n_trees):
                tree = Tree()
                for level in range(depth):
                    histograms = model._histograms(counts_df, features, tree, level)
                    for node, bins in groupby(sorted(histograms), itemgetter(0)):
                        _split_node(
                            tree,
                            node,
                            list(bins),
                            features,
                            learning_rate,
                            ridge,
                            min_gain,
                        )
                    if max(tree.splits, default=0) < 2**level:
                        break
                model = cls(model.prior, (*model.trees, tree))
        finally:
            counts_df.unpersist()
        return model

    def probability(self) -> Column:
        """Return the predicted probability of the positive class, given the feature columns."""
        log_odds = " + ".join(
            [f"{self.prior!r}D", *(tree.sql() for tree in self.trees)]
        )
        return F.expr(f"1 / (1 + exp(-({log_odds})))")

    def _histograms(
        self, counts_df: DataFrame, features: Sequence[str], tree: Tree, level: int
    ) -> list[Row]:
        scored_df = counts_df.withColumns(
            {"p": self.probability(), "node": F.expr(tree.sql(True))}
        )
        return (
            scored_df.filter(F.col("node") >= 2**level)
            .select("*", F.posexplode(F.array(*features)).alias("feature", "value"))
            .groupBy("node", "feature", "value")
            .agg(
                F.expr("sum(yes - n * p) AS pull"),
                F.expr("sum(n * p * (1 - p)) AS curvature"),
            )
            .collect()
        )


def _split_node(
    tree: Tree,
    node: int,
    bins: list[Row],
    features: Sequence[str],
    learning_rate: float,
    ridge: float,
    min_gain: float,
) -> None:
    """Set a node's value to its Newton step and apply the best split that gains over `min_gain`.

    In `bins`, `pull` is the summed residual (negative gradient) and `curvature` the summed Hessian.
    """
    total_residual = sum(row.pull for row in bins) / len(features)
    total_hessian = sum(row.curvature for row in bins) / len(features)
    tree.values[node] = learning_rate * total_residual / (total_hessian + ridge)
    best_score = total_residual**2 / (total_hessian + ridge) + min_gain
    for feature_idx, feature_bins in groupby(bins, itemgetter(1)):
        left_residual = left_hessian = 0.0
        for row, next_row in pairwise(feature_bins):
            left_residual = left_residual + row.pull
            left_hessian = left_hessian + row.curvature
            left_weight = left_residual / (left_hessian + ridge)
            right_weight = (total_residual - left_residual) / (
                total_hessian - left_hessian + ridge
            )
            score = left_weight * left_residual + right_weight * (
                total_residual - left_residual
            )
            # The tolerance breaks ties in favour of the first split, regardless of summation order.
            if score > best_score * (1 + 1e-9) + 1e-9:
                threshold = (row.value + next_row.value) // 2
                best_score, tree.splits[node] = score, (
                    features[feature_idx],
                    threshold,
                )
                tree.values |= {
                    2 * node: learning_rate * left_weight,
                    2 * node + 1: learning_rate * right_weight,
                }
