"""Mix sources to target weights using capped water-filling and seeded sampling.

Document size is measured in words. Each source is allocated its weighted share of the word budget,
capped at `max_epochs` times its size; the excess is redistributed to the other sources by weight.
Every document in a source is repeated once per full epoch. For the fractional epoch, documents are
sampled in seeded hash order for as long as that moves the source closer to its target, so the
error per source is at most half a document.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genoframe.llm.frames import seeded_hash, unused_column_name
from genoframe.operators.groups import (
    join_group_aggregate,
    add_row_index,
    hint_join_by_size,
)
from genoframe.sources.folders import stored

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Spark's regexp_count materialises every match, which uses too much memory above this text size.
LISTED_BYTES = 1 << 21


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    marked_len, stripped_len = (
        F.octet_length(F.regexp_replace(text, _WORD_PATTERN, repl))
        for repl in ("x", "")
    )
    long_text_count = F.when(
        F.octet_length(text) > LISTED_BYTES, marked_len - stripped_len
    )
    return F.coalesce(
        long_text_count, F.regexp_count(text, F.lit(_WORD_PATTERN)), F.lit(0)
    ).cast("long")


def cyclic_weights(documents: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Assign each source a `weight` from `cycle`, round-robin in code point order with nulls last."""
    sources = documents.select("source").distinct()
    indexed = add_row_index(sources, [F.col("source").asc_nulls_last()], "place").frame
    weight = F.get(
        F.lit([float(value) for value in cycle]), (F.col("place") % len(cycle))
    )
    return indexed.select("source", weight.alias("weight"))


@dataclass(frozen=True)
class Mixture:
    """A sampling plan that determines the number of copies of each document.

    `sources` has one row per source with its source_size, target, number of full `epochs` and
    `last_draw`, the highest sampling hash that gets an extra copy. Null is treated as a regular
    source. Duplicate rows each count towards the size and get the same number of copies. Nothing
    is sampled from a source with no words.
    """

    sources: DataFrame
    sizes: DataFrame
    seed: int

    @classmethod
    def plan(
        cls,
        documents: DataFrame,
        weights: DataFrame,
        share: float = 1.0,
        max_epochs: float = 3.0,
        seed: int = 0,
    ) -> "Mixture":
        """Plan a mixture of `share` times the corpus word count from (source, weight) rows.

        Multiple weights for a source are summed, and sources without a positive weight are
        excluded. If the caps total less than the budget, every weighted source stops at its cap.
        """
        if share < 0 or max_epochs < 0:
            raise ValueError("share and max_epochs must not be negative")
        sizes = documents.select(
            "doc_id", "source", word_count().alias("size"), _sampling_hash(seed)
        )
        sizes = stored(sizes, "sizes")
        source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
        weighted = join_group_aggregate(source_sizes, weights, ["source"], "left")
        weight = F.greatest("weight", F.lit(0.0))
        weighted = stored(weighted.withColumn("weight", weight), "weights")
        epochs = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0)))
        targets = _allocate_by_water_filling(weighted, share, max_epochs).withColumn(
            "epochs", epochs
        )
        sources = join_group_aggregate(
            targets, _find_sampling_cutoffs(sizes, targets), ["source"], "left"
        )
        return cls(stored(sources.fillna({"last_draw": -1}), "mixture"), sizes, seed)

    def account(self) -> DataFrame:
        """Return each row's doc_id, size, source_size, target, sampled words (`taken`) and `copies`."""
        joined, plan_col = self._with_plan(self.sizes)
        copies = _copy_count(F.col(plan_col), F.col("draw"))
        return joined.select(
            "doc_id",
            "size",
            f"{plan_col}.source_size",
            f"{plan_col}.target",
            (copies * F.col("size")).alias("taken"),
            copies.alias("copies"),
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the planned documents with each row, unchanged, repeated by its copy count."""
        joined, plan_col = self._with_plan(documents)
        copies = _copy_count(F.col(plan_col), _sampling_hash(self.seed)).cast("int")
        return joined.withColumn(
            plan_col, F.explode(F.array_repeat(F.lit(0), copies))
        ).drop(plan_col)

    def _with_plan(self, df: DataFrame) -> tuple[DataFrame, str]:
        plan_col = unused_column_name(df)
        plan_df = self.sources.select(F.struct("*").alias(plan_col))
        plan_df = hint_join_by_size(plan_df, plan_df.count())
        return (
            df.join(plan_df, F.col("source").eqNullSafe(F.col(f"{plan_col}.source"))),
            plan_col,
        )


def _sampling_hash(seed: int) -> Column:
    return seeded_hash(seed, "doc_id", "text").alias("draw")


def _copy_count(plan: Column, sample_hash: Column) -> Column:
    return plan["epochs"] + (sample_hash <= plan["last_draw"]).cast("long")


def _allocate_by_water_filling(
    sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's `target` by raising the words per unit weight until no new cap is hit."""
    word_budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap < weight * level
        n_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * level))
        level = max(level, (word_budget - capped_words) / uncapped_weight)
        prev_n_capped = n_capped


def _find_sampling_cutoffs(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the sampling hash cutoff that fills each source's fractional epoch.

    Rows are bucketed by the leading hash bits, and only the bucket containing the cutoff is then
    searched. This keeps each window partition to about the square root of the row count, however
    large a source is.
    """
    remainder = F.col("target") - F.col("epochs") * F.col("source_size")
    thresholds = targets.select("source", remainder.alias("missing"))
    shift = 63 - sizes.count().bit_length() // 2
    bucketed = sizes.withColumn("range", F.shiftright("draw", shift))
    cutoff_buckets = _find_threshold_crossing(
        bucketed, thresholds, ["source"], "range"
    ).select("source", "range", "missing")
    candidates = join_group_aggregate(
        bucketed, cutoff_buckets.drop("missing"), ["source", "range"], "left_semi"
    )
    crossing = _find_threshold_crossing(
        candidates, cutoff_buckets, ["source", "range"], "draw"
    )
    overshoots = F.col("size") > 2 * F.col("missing")
    return crossing.select(
        "source", (F.col("draw") - overshoots.cast("long")).alias("last_draw")
    )


def _find_threshold_crossing(
    df: DataFrame, thresholds: DataFrame, keys: list[str], order_col: str
) -> DataFrame:
    """Find the `order_col` value at which each group's cumulative size reaches its threshold.

    In the result, `missing` is the amount still needed just before that value.
    """
    totals = join_group_aggregate(
        df.groupBy(*keys, order_col).agg(F.sum("size").alias("size")), thresholds, keys
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy(*keys).orderBy(order_col)
    ) - F.col("size")
    remaining = totals.withColumn("missing", F.col("missing") - preceding_size)
    return remaining.filter("missing > 0 AND missing <= size")
