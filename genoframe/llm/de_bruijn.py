"""Build the weighted de Bruijn graph of a corpus and derive phrase counts from it.

Texts are split into segments at punctuation and line breaks, and segments into words at whitespace.
Each n-gram of `order` words in a segment is an edge from its prefix node (all words but the last)
to its suffix node (all words but the first). Only these highest-order n-grams, plus segments too
short to contain one, are counted directly. A node's count is the weight of its outgoing edges plus
the number of segments that end in it. The nodes are in turn the edges of the next lower-order
graph, and so on down to unigrams and the total word count.

Each order takes one shuffle. N-grams are pre-aggregated and hash-partitioned into buckets on all
their words, so frequent words or phrases do not cause skew, and the number of buckets scales with
the corpus size. Most n-grams occur once, so they are shuffled in compressed packs instead of one
row each. All n-grams contribute to the lower-order counts, but only those that reach `min_count`
are kept. Non-branching chains of kept edges, caused by repeated passages, are compacted into paths.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoframe.functions.arrow import stream_groups
from genoframe.llm.frames import whole_text
from genoframe.llm.grams import HASH_BITS, Grams, extract_longest_ngrams
from genoframe.operators.groups import hint_shuffle_join, hint_join_by_size
from genoframe.sources.folders import stored

UNKNOWN_LANG = "und"

# Bytes of text that a task reads at a time, and bytes of input text per bucket.
BUCKET_BYTES = 4 << 20

# Longer chains are split into several paths, with consecutive paths sharing one node.
MAX_PATH_EDGES = 1024

_BUCKET_KEYS = ("lang", "n_buckets", "bucket")
_PACKED_NGRAM_SCHEMA = "lang string, n_buckets long, order long, bucket long, spellings binary, counts binary"
_PHRASE_SCHEMA = "lang string, order long, phrase string, count long"


@dataclass(frozen=True)
class PhraseGraph:
    """The de Bruijn graph of each language, pruned to frequent phrases.

    `paths` has lang, `words` and the edge `weights` along each path. `nodes` has lang, order,
    phrase and count for all lower orders. `totals` has the word count `n` per language.
    """

    order: int
    paths: DataFrame
    nodes: DataFrame
    totals: DataFrame

    @classmethod
    def of(
        cls, documents: DataFrame, order: int = 4, min_count: int = 30
    ) -> "PhraseGraph":
        """Build the graph by counting n-grams per `lang`, using `UNKNOWN_LANG` where it is null.

        ASCII letters are lowercased. Overlapping occurrences and duplicate rows are all counted.
        """
        if order < 2:
            raise ValueError("an edge needs at least two words")
        ngram_counts = stored(
            _count_frequent_ngrams(documents, order, min_count), "grams"
        )
        edges = ngram_counts.filter(F.col("order") == order).drop("order")
        return cls(
            order,
            stored(_compact_edges(edges, order), "paths"),
            ngram_counts.filter(F.col("order").between(1, order - 1)),
            ngram_counts.filter("order = 0")
            .groupBy("lang")
            .agg(F.sum("count").alias("n")),
        )

    def phrases(self) -> DataFrame:
        """Return the frequent space-joined phrases of every `order` per lang, with `count`."""

        def build_edge(weight: Column, index: Column) -> Column:
            phrase = F.array_join(F.slice("words", index + 1, self.order), " ")
            return F.struct(phrase.alias("phrase"), weight.alias("count"))

        edges = self.paths.select("lang", F.inline(F.transform("weights", build_edge)))
        return self.nodes.unionByName(edges.withColumn("order", F.lit(self.order)))


def _count_frequent_ngrams(
    documents: DataFrame, order: int, min_count: int
) -> DataFrame:
    """Count the frequent n-grams of every order. Order 0 rows sum to the total word count."""
    spark = documents.sparkSession
    chunk_bytes = BUCKET_BYTES
    lang = F.make_valid_utf8(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANG))
    )
    texts = documents.select(lang.alias("lang"), "text")
    n_buckets = F.ceil(F.sum(F.octet_length("text")) / chunk_bytes).alias("n_buckets")
    lang_sizes = stored(
        texts.groupBy("lang").agg(n_buckets).filter("n_buckets > 0"), "lang-sizes"
    )
    n_langs, n_partitions = lang_sizes.agg(
        F.count("*"), F.zeroifnull(F.sum("n_buckets"))
    ).first()
    n_partitions = max(n_partitions // 2, spark.sparkContext.defaultParallelism)

    def extract_packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_batches = (batch.sort_by("lang") for batch in batches)
        for key, slices in stream_groups(sorted_batches, _BUCKET_KEYS[:2]):
            for rows in slices:
                for ngrams in extract_longest_ngrams(rows["text"], order, chunk_bytes):
                    yield from _packs(ngrams, *key)

    def reduce_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _decode_phrases(_reduce_buckets(batches, 1, min_count))

    def partition_by_bucket(packs: DataFrame) -> DataFrame:
        return packs.repartition(n_partitions, *_BUCKET_KEYS).sortWithinPartitions(
            *_BUCKET_KEYS
        )

    texts_with_sizes = texts.join(hint_join_by_size(lang_sizes, n_langs), "lang")
    packs = texts_with_sizes.withColumn("text", whole_text()).mapInArrow(
        extract_packs, _PACKED_NGRAM_SCHEMA
    )
    for current_order in range(order, 1, -1):
        reduce_fn = partial(_reduce_buckets, order=current_order, min_count=min_count)
        packs = partition_by_bucket(packs).mapInArrow(reduce_fn, _PACKED_NGRAM_SCHEMA)
    return partition_by_bucket(packs).mapInArrow(reduce_and_decode, _PHRASE_SCHEMA)


def _reduce_buckets(
    batches: Iterator[pa.RecordBatch], order: int, min_count: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate each bucket's n-grams of `order`, passing other orders through unchanged.

    Emit the frequent n-grams, plus the lower-order counts derived from all of them.
    """
    for (lang, n_buckets, bucket), slices in stream_groups(batches, _BUCKET_KEYS):
        buffered = []
        for packs in slices:
            is_current_order = pc.equal(packs["order"], order)
            yield packs.filter(pc.invert(is_current_order))
            buffered.append(Grams.unpacked(order, packs.filter(is_current_order)))
            if (
                sum(ngrams.spellings.nbytes for ngrams in buffered[1:])
                > 8 * BUCKET_BYTES
            ):
                buffered = [Grams.joined(buffered).merged()[0]]
        ngrams = Grams.joined(buffered)
        buffered.clear()
        yield from _packs(ngrams.frequent(min_count), lang, n_buckets, bucket)
        yield from _packs(ngrams.flow(), lang, n_buckets)


def _packs(
    ngrams: Grams, lang: str, n_buckets: int, bucket: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Aggregate n-grams and pack them into their lang's hash buckets, or into `bucket` if given."""
    if len(ngrams.spellings):
        ngrams, hashes = ngrams.merged()
        bucket_ids = hashes * n_buckets >> HASH_BITS
        packs = ngrams.packed(
            bucket_ids if bucket is None else np.full_like(bucket_ids, bucket)
        )
        keys = {"lang": lang, "n_buckets": n_buckets, "order": ngrams.order}
        columns = [pa.repeat(value, len(packs)) for value in keys.values()]
        yield pa.record_batch([*columns, *packs.columns], [*keys, *packs.column_names])


def _decode_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (lang, order), slices in stream_groups(batches, ["lang", "order"]):
        for ngrams in (Grams.unpacked(order, packs) for packs in slices):
            phrases = pc.utf8_rtrim(ngrams.spellings.cast(pa.string()), " ")
            keys = {
                "lang": pa.repeat(lang, len(phrases)),
                "order": np.full(len(phrases), order),
            }
            yield pa.record_batch(
                {**keys, "phrase": phrases, "count": ngrams.counts[:, 0]}
            )


def _compact_edges(edges: DataFrame, order: int) -> DataFrame:
    """Merge edges into paths through every node with in-degree 1 and out-degree 1."""
    prefix_words = F.slice(F.split(F.get("chain.phrase", 0), " "), 1, order - 1)
    last_words = F.transform(
        "chain.phrase", lambda phrase: F.substring_index(phrase, " ", -1)
    )
    return (
        _rank_chain_edges(_link_predecessors(edges, order))
        .groupBy("lang", "head", F.floor(F.col("offset") / MAX_PATH_EDGES))
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "phrase", "count"))).alias(
                "chain"
            )
        )
        .withColumns(
            {
                "words": F.concat(prefix_words, last_words),
                "weights": F.col("chain.count"),
            }
        )
        .select("lang", "words", "weights")
    )


def _link_predecessors(edges: DataFrame, order: int) -> DataFrame:
    """Set `head` to each edge's predecessor. A chain's first edge is its own head and is_placed."""
    source, target = (
        F.substring_index("phrase", " ", n) for n in (order - 1, 1 - order)
    )
    endpoints = F.stack(F.lit(2), source, F.lit(True), target, F.lit(False)).alias(
        "node", "leaves"
    )
    unary_nodes = (
        edges.select("lang", "phrase", endpoints)
        .groupBy("lang", "node")
        .agg(
            F.max_by("phrase", "leaves").alias("phrase"),
            F.min_by("phrase", "leaves").alias("before"),
            ((F.count("*") == 2) & (F.count_if("leaves") == 1)).alias("is_unary"),
        )
        .filter("is_unary")
    )
    return edges.join(
        hint_shuffle_join(unary_nodes), ["lang", "phrase"], "left"
    ).selectExpr(
        *edges.columns,
        "coalesce(before, phrase) AS head",
        "bigint(before IS NOT NULL) AS offset",
        "before IS NULL AS is_placed",
    )


def _rank_chain_edges(edges: DataFrame) -> DataFrame:
    """Set `head` to the first edge of each edge's chain, and `offset` to the distance from it.

    Uses pointer jumping (Wyllie 1979): each pass doubles the distance an edge points back, and no
    two edges share a join key. A cycle has no first edge, so each of its edges stays its own chain.
    """
    prev_n_unresolved = None
    while True:
        edges = stored(edges, "chains")
        n_unresolved = edges.filter("NOT is_placed").count()
        if n_unresolved in (0, prev_n_unresolved):
            return edges.withColumn("head", F.expr("if(is_placed, head, phrase)"))
        predecessors = edges.selectExpr(
            "lang", "phrase AS head", "struct(head, offset, is_placed) AS e"
        )
        joined = edges.filter("NOT is_placed").join(
            hint_shuffle_join(predecessors), ["lang", "head"]
        )
        jump_exprs = (
            "lang",
            "phrase",
            "count",
            "e.head",
            "offset + e.offset",
            "e.is_placed",
        )
        edges = edges.filter("is_placed").union(joined.selectExpr(*jump_exprs))
        prev_n_unresolved = n_unresolved
