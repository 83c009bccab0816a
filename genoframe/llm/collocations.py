"""Collocation mining from the n-gram counts of a de Bruijn graph.

Splitting a phrase with count a gives two parts with counts l and r. Their Dice coefficient
2a / (l + r) measures how strongly they are associated, and a phrase's score is the minimum over
all of its splits. All arithmetic uses integers, so ranks do not depend on floating-point rounding.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genoframe.llm.de_bruijn import PhraseGraph
from genoframe.operators.groups import hint_shuffle_join
from genoframe.sources.folders import stored

# Salt buckets for the first top-k pass. Avoids skew when one language has most of the phrases.
_RANKING_PARTITIONS = 256


def mine_collocations(
    documents: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    absorbed_percent: int = 80,
    top: int = 2000,
) -> DataFrame:
    """Run `rank_collocations` on phrases of 2 to `max_words` words with count >= `min_count`.

    Only the lang and text columns are read; see `PhraseGraph.of`. Null and empty texts are ignored,
    and languages with no qualifying phrase produce no rows.
    """
    graph = PhraseGraph.of(documents, max_words, min_count)
    return rank_collocations(graph.phrases(), graph.totals, absorbed_percent, top)


def rank_collocations(
    phrases: DataFrame, totals: DataFrame, absorbed_percent: int = 80, top: int = 2000
) -> DataFrame:
    """Return the `top` phrases per language.

    The columns are lang, rank, phrase, a, l, r, n (the language's total word count) and score.
    The score is the Dice coefficient of the weakest split in millionths, rounded down; ties go to
    the first split. A phrase is dropped if a longer phrase containing it has at least
    `absorbed_percent` percent of its count. Phrases are ranked by score descending, then by count
    descending, then in byte order.
    """
    phrases = stored(phrases, "phrases")
    candidates = phrases.filter("order > 1").withColumnRenamed("count", "a")
    scored = _find_weakest_splits(
        _drop_absorbed_phrases(candidates, absorbed_percent), phrases
    )
    top_per_bucket = _select_top_phrases(
        scored, top, F.pmod(F.xxhash64("phrase"), F.lit(_RANKING_PARTITIONS))
    )
    ranked = _select_top_phrases(top_per_bucket, top).join(
        hint_shuffle_join(totals), "lang"
    )
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _drop_absorbed_phrases(candidates: DataFrame, percent: int) -> DataFrame:
    """Drop phrases contained in a longer phrase that has at least `percent` percent of their count.

    Checking one-word extensions (a node's incoming and outgoing edges) is enough, because no longer
    phrase can be more frequent than the most frequent of them.
    """
    subphrases = F.array(
        _slice_words(F.col("order") - 1), _slice_words(1 - F.col("order"))
    )
    max_counts = (
        candidates.filter("order > 2")
        .select("lang", F.explode(subphrases).alias("phrase"), "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    joined = candidates.join(hint_shuffle_join(max_counts), ["lang", "phrase"], "left")
    return joined.filter(
        F.isnull("longer") | (100 * _to_decimal("longer") < percent * _to_decimal("a"))
    )


def _find_weakest_splits(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    split_pos = F.col("cut")
    parts = F.posexplode(
        F.array(_slice_words(split_pos), _slice_words(split_pos - F.col("order")))
    ).alias("side", "part")
    score = F.call_function(
        "div", 2_000_000 * _to_decimal("a"), _to_decimal("l") + _to_decimal("r")
    )
    return (
        candidates.withColumn(
            "cut", F.explode(F.sequence(F.lit(1), F.col("order") - 1))
        )
        .select("lang", "phrase", "a", "cut", parts)
        .join(
            hint_shuffle_join(phrases.selectExpr("lang", "phrase AS part", "count")),
            ["lang", "part"],
        )
        .repartition("lang", "phrase")
        .groupBy("lang", "phrase", "a", "cut")
        .agg(F.min_by("count", "side").alias("l"), F.max_by("count", "side").alias("r"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
        .select("lang", "phrase", "a", "weakest.*")
    )


def _select_top_phrases(scored: DataFrame, top: int, *salt_cols: Column) -> DataFrame:
    window = Window.partitionBy("lang", *salt_cols).orderBy(
        F.desc("score"), F.desc("a"), "phrase"
    )
    ranked = scored.withColumn("rank", F.row_number().over(window).cast("long"))
    return ranked.filter(F.col("rank") <= top)


def _slice_words(n: Column) -> Column:
    """Return the first `n` words of a phrase, or the last `-n` words if `n` is negative."""
    return F.call_function(
        "substring_index", F.col("phrase"), F.lit(" "), n.cast("int")
    )


def _to_decimal(col_name: str) -> Column:
    return F.col(col_name).cast("decimal(20, 0)")
