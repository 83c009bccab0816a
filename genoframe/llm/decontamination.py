"""Find benchmark items inside documents by size-partitioned MinHash containment search.

Containment is the fraction of an item's distinct word shingles that also appear in a document. The
Jaccard similarity of a short item and a long document is near 0 even at full containment, so LSH
banding is not used. Instead, an item's bottom-k MinHash signature is a sample of its shingles, and
the fraction of that sample found in a document's sketch estimates the containment.

Items are partitioned by size, in powers of two. Each partition has its own k, just above the
number of shingles its largest item is allowed to miss, so there are no false negatives. A
document's size determines which partitions it could match, and its sketch keeps only the hashes
low enough to appear in their signatures. Candidates are verified against the actual shingles.

Many items and documents may share a passage, such as an instruction. To avoid a join explosion,
items are deduplicated before the search, a signature includes shared shingles only if the item has
too few unique ones, and each candidate is verified only against its own item.

Words are lowercased runs of letters, marks and digits. An item shorter than the shingle width is
treated as a single shingle, in a partition with that width, and matches wherever its words appear
consecutively, so exclude items such as "yes" from the benchmark. Texts with no words never match.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from genoframe.llm.frames import row_key, unused_column_name
from genoframe.operators import groups
from genoframe.operators.groups import (
    join_group_aggregate,
    hint_shuffle_join,
    hint_join_by_size,
    deduplicate,
)
from genoframe.sources.folders import stored

_WORD = r"[\p{L}\p{M}\p{N}]+"
_GAP = r"[^\p{L}\p{M}\p{N}]+"

# Longer texts are tokenized in overlapping chunks of about this many characters.
PART_CHARS = 1 << 20

# Signatures are sized so a contained item gets this many hits, which a single phrase won't reach.
_MIN_SIGNATURE_HITS = 3

# Bytes that count as one narrow row when estimating the broadcast size of shingles.
_ROW_BYTES = 32

# Size in 64-bit words of the bitmap prefilter used when signatures are too large to broadcast.
SIEVE_WORDS = 1 << 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return doc_id, item_id and containment for pairs with containment of at least `threshold`.

    `benchmark` must have item_id and text columns. Duplicate rows in either table are reported once.
    """
    matches = _find_matches(documents, benchmark, shingle_words, threshold)
    item_ids = _tokenize_items(benchmark).select("item", "item_id")
    matches_with_ids = matches.join(
        hint_join_by_size(item_ids, benchmark.count()), "item"
    )
    return matches_with_ids.select("row.doc_id", "item_id", "containment")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Drop the rows in which `find_contamination` finds a benchmark item."""
    key_column = unused_column_name(documents)
    matches = _find_matches(documents, benchmark, shingle_words, threshold)
    contaminated = stored(
        matches.select(F.col("row").alias(key_column)).distinct(), "contaminated"
    )
    contaminated = hint_join_by_size(contaminated, contaminated.count())
    return documents.join(contaminated, row_key() == F.col(key_column), "left_anti")


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, width: int, threshold: float
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = documents.select(row_key().alias("row"), "text")
    items = stored(_build_item_signatures(benchmark, width, threshold), "items")
    partitions = _collect_size_partitions(items)
    widths = {row.width for row in partitions} or {width}
    candidates = stored(
        _find_candidate_pairs(texts, items, partitions, widths), "candidates"
    )
    candidate_texts = texts.join(
        hint_join_by_size(candidates, candidates.count()), "row", "left_semi"
    )

    item_shingles = items.select(F.explode("shingles").alias("shingle"))
    estimated_rows = (
        item_shingles.agg(
            F.sum(F.ceil(F.octet_length("shingle") / _ROW_BYTES))
        ).first()[0]
        or 0
    )
    matched_shingles = (
        _tokenize_in_chunks(candidate_texts, max(widths))
        .select(
            "row", F.explode(_build_all_shingles(widths, _join_words)).alias("shingle")
        )
        .join(
            hint_join_by_size(item_shingles.distinct(), estimated_rows),
            "shingle",
            "left_semi",
        )
        .distinct()
    )
    return (
        candidates.join(hint_join_by_size(items, estimated_rows), "item")
        .select("row", "item", "size", "needed", F.explode("shingles").alias("shingle"))
        .join(hint_shuffle_join(matched_shingles), ["row", "shingle"], "left_semi")
        .groupBy("row", "item", "size", "needed")
        .agg(F.count("*").alias("shared"))
        .filter("shared >= needed")
        .select("row", "item", (F.col("shared") / F.col("size")).alias("containment"))
    )


def _tokenize_items(benchmark: DataFrame) -> DataFrame:
    """Return item_id, words and `item` (a digest shared by duplicates) for each distinct row."""
    tokenized = (
        benchmark.select("item_id", "text")
        .distinct()
        .select("item_id", _tokenize_text())
    )
    return tokenized.withColumn("item", F.md5(_join_words(F.col("words"))))


def _build_item_signatures(
    benchmark: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Return each item's shingles, size, size partition, signature and required match count."""

    def required_matches(size: Column) -> Column:
        return F.ceil(F.round(size * threshold, 9))

    items = (
        deduplicate(_tokenize_items(benchmark).drop("item_id"), "item")
        .withColumn("width", F.least(F.size("words"), F.lit(width)))
        .filter("width > 0")
        .withColumn(
            "shingles", F.array_distinct(_build_shingles(F.col("width"), _join_words))
        )
        .select("item", "width", "shingles", F.size("shingles").alias("size"))
        .withColumns(
            {
                "partition": F.floor(F.log2("size")),
                "needed": required_matches(F.col("size")),
            }
        )
    )
    max_size = F.pow(2, F.col("partition") + 1) - 1
    k = F.least(max_size - required_matches(max_size) + _MIN_SIGNATURE_HITS, "n_own")
    signature_length = F.greatest(k, F.col("size") - F.col("needed") + 1).cast("int")
    ranked = items.join(hint_shuffle_join(_rank_hashes_by_rarity(items)), "item")
    return ranked.select(
        *items.columns, F.slice("hashes", 1, signature_length).alias("signature")
    )


def _rank_hashes_by_rarity(items: DataFrame) -> DataFrame:
    """Sort each item's `hashes` by item frequency, then value. The first n_own are unique to it."""
    hashes = items.select("item", F.explode("shingles").alias("shingle"))
    hashes = hashes.select("item", F.xxhash64(F.split("shingle", " ")).alias("hash"))
    hash_counts = hashes.groupBy("hash").agg(F.count("*").alias("n_items"))
    ranked = F.sort_array(F.collect_list(F.struct("n_items", "hash")))["hash"]
    return (
        join_group_aggregate(hashes, hint_shuffle_join(hash_counts), ["hash"])
        .groupBy("item")
        .agg(ranked.alias("hashes"), F.count_if(F.col("n_items") == 1).alias("n_own"))
    )


def _collect_size_partitions(items: DataFrame) -> list[Row]:
    """Collect the maximum hash, minimum document size and hash count per width and partition."""
    partitions = items.groupBy("width", "partition").agg(
        F.max(F.array_max("signature")).alias("ceiling"),
        F.min("needed").alias("least_size"),
        F.sum(F.size("signature")).alias("n_hashes"),
    )
    return partitions.collect()


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, partitions: list[Row], widths: Collection[int]
) -> DataFrame:
    """Return (row, item) pairs that miss no more signature hashes than the threshold allows."""
    null_long = F.lit(None).cast("long")
    hash_ceilings = (
        F.when(F.col("is_cut") | (F.size("words") >= row.least_size), row.ceiling)
        for row in partitions
    )
    sketches = (
        _tokenize_in_chunks(texts, max(widths))
        .withColumn("ceiling", F.greatest(null_long, null_long, *hash_ceilings))
        .select(
            "row",
            "ceiling",
            F.explode(_build_all_shingles(widths, F.xxhash64)).alias("hash"),
        )
        .filter("hash <= ceiling")
    )
    min_hits = F.size("signature") - (F.col("size") - F.col("needed"))
    index = items.select(
        "item", min_hits.alias("least"), F.explode("signature").alias("hash")
    )
    n_hashes = sum(row.n_hashes for row in partitions)
    if n_hashes > groups.BROADCAST_ROWS:
        sketches = _prefilter_by_index(sketches, index)
    return (
        sketches.join(hint_join_by_size(index, n_hashes), "hash")
        .groupBy("row", "item", "least")
        .agg(F.count_distinct("hash").alias("hits"))
        .filter("hits >= least")
        .select("row", "item")
    )


def _prefilter_by_index(sketches: DataFrame, index: DataFrame) -> DataFrame:
    """Keep rows whose hash is in the index, plus some false positives, without shuffling them."""
    slot = F.pmod(F.shiftright("hash", 6), F.lit(SIEVE_WORDS))
    bit = F.expr("shiftleft(1L, int(hash & 63))")
    bitmap = index.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits"))
    is_set = (slot == F.col("slot")) & (F.col("bits").bitwiseAND(bit) != 0)
    return sketches.join(F.broadcast(bitmap), is_set, "left_semi")


def _tokenize_in_chunks(texts: DataFrame, width: int) -> DataFrame:
    """Tokenize into `words`. Long texts (`is_cut`) use overlapping chunks so no shingle is lost."""
    # Chunks end at whitespace, where neither tokenization nor lowercasing depends on what follows.
    chunk_pattern = rf".{{1,{PART_CHARS}}}+\S*+"
    overlap_pattern = rf"(?s)(?=({chunk_pattern}(?:{_GAP}+{_WORD}+){{0,{width - 1}}}+\S*+)){chunk_pattern}"
    is_chunked = F.octet_length("text") > PART_CHARS
    chunks = F.when(is_chunked, F.regexp_extract_all("text", F.lit(overlap_pattern), 1))
    chunk = F.explode(chunks.otherwise(F.array("text"))).alias("text")
    flagged = texts.withColumn("is_cut", is_chunked)
    return flagged.select("row", "is_cut", chunk).select(
        "row", "is_cut", _tokenize_text()
    )


def _tokenize_text() -> Column:
    lowercased = F.lower(F.coalesce("text", F.lit("")))
    return F.regexp_extract_all(lowercased, F.lit(_WORD), 0).alias("words")


def _build_all_shingles(
    widths: Collection[int], encode: Callable[[Column], Column]
) -> Column:
    arrays = [_build_shingles(F.lit(width), encode) for width in sorted(widths)]
    return F.concat(*arrays) if len(arrays) > 1 else arrays[0]


def _build_shingles(width: Column, encode: Callable[[Column], Column]) -> Column:
    """Apply `encode` to each sliding window of `width` elements in the `words` column."""
    n_shingles = F.size("words") - width + 1
    shingles = F.transform(
        F.sequence(F.lit(1), n_shingles), lambda i: encode(F.slice("words", i, width))
    )
    return F.when(n_shingles > 0, shingles).otherwise(F.array())


def _join_words(words: Column) -> Column:
    return F.array_join(words, " ")
