"""Information-theoretic sanitisation of personal data (based on Sánchez and Batet 2016).

The protected entities are the identifiers found in the corpus plus any explicitly protected terms.
Redacting them is not enough if another term, such as a rare surname, allows re-identification. For
a random term position in the corpus, let c be the event that it is near an entity and t the event
that it holds a given term. The entity's information content is -log P(c), and the term discloses
log P(c | t) / P(c) of it, their pointwise mutual information (PMI). A term that discloses too large
a share of any entity is sanitised everywhere: it is replaced by its nearest safe hypernym (broader
term), or redacted if there is none.

A person can have several identifiers, and a name that narrows the candidates down to those is just
as revealing. The entities that co-occur most often with a term are therefore also evaluated as a
group. A position near m entities then has weight 1/m for each, so their probabilities are additive.

Duplicate texts would make even their common words look revealing, so all occurrence and
co-occurrence counts are computed on deduplicated texts. A passage shared by different texts is
still counted in each of them.
"""

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genoframe.functions.arrow import to_lists
from genoframe.llm.frames import row_key, whole_text
from genoframe.llm.identifiers import find_identifiers
from genoframe.llm.lookups import count_keys
from genoframe.llm.texts import (
    Terms,
    map_texts,
    pieces,
    term_spans,
    concat_ranges,
    term_hashes,
    code_point_offsets,
)
from genoframe.operators.groups import (
    join_group_aggregate,
    hint_join_by_size,
    deduplicate,
)
from genoframe.sources.folders import stored

REDACTION_MARKER = "[REDACTED]"

# Size of the broadcast bitmap that tasks use to prefilter terms that may need sanitising.
SIEVE_BITS = 1 << 26

# Fixed-point scale for position weights. It is divisible by 1 to 16, so those splits are exact.
_WEIGHT_SCALE = 720_720

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_RESULT_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long>>, text string"
)


@dataclass(frozen=True)
class SanitizationPolicy:
    """Protected entities and disclosure thresholds for sanitisation.

    A term is sanitised if it discloses at least `max_disclosure` of the information content of an
    entity, or of a group of up to `max_entities`, and more than `min_share` of its occurrences
    co-occur with them. Co-occurrence means within `window` terms, in at least `min_texts` distinct
    texts per entity. `protected_terms` lists additional entities, and `broader` maps a term to its
    hypernym; entries in both must be single terms.
    """

    max_disclosure: float = 0.95
    window: int = 20
    min_texts: int = 1
    protected_terms: Collection[str] = ()
    broader: Mapping[str, str] = field(default_factory=dict)
    max_entities: int = 8
    min_share: float = 0.5


def sanitize(
    documents: DataFrame, policy: SanitizationPolicy = SanitizationPolicy()
) -> DataFrame:
    """Return each row's doc_id, sanitised `text` and the changed `spans` of the original text.

    A span has a kind, a start and an exclusive end, in code points. Spans are ordered by kind
    (email, ip, card, phone, term), then by start. Identifiers are replaced with a placeholder for
    their kind, such as [EMAIL]. Identifiers of different kinds may overlap; a term that overlaps an
    identifier does not get its own span.
    """
    revealing = stored(revealing_terms(documents, policy), "revealing-terms")
    candidates = documents.select(
        row_key().alias("row"), _prefilter_revealing_terms(revealing).alias("found")
    )
    edits = (
        candidates.select("row", F.inline("found"))
        .join(hint_join_by_size(revealing, revealing.count()), "term")
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "end", "replacement"))).alias(
                "edits"
            )
        )
    )
    edits = stored(edits, "term-edits")
    n_edits = edits.agg(F.sum(F.size("edits"))).first()[0] or 0
    texts = documents.select(
        "doc_id", row_key().alias("row"), whole_text().alias("text")
    )
    texts_with_edits = texts.join(hint_join_by_size(edits, n_edits), "row", "left")
    result = texts_with_edits.withColumn(
        "new", F.arrow_udf(_rewrite, _RESULT_SCHEMA)("text", "edits")
    )
    return result.select(
        "doc_id", F.coalesce("new.text", "text").alias("text"), "new.spans"
    )


def revealing_terms(
    documents: DataFrame, policy: SanitizationPolicy = SanitizationPolicy()
) -> DataFrame:
    """Return the hash of each `term` to sanitise, its maximum `disclosure` and its `replacement`."""
    spark = documents.sparkSession
    hypernyms = _build_hypernym_closure(spark, policy.broader)
    protected_hashes = _term_hashes(policy.protected_terms)

    def add_hypernym_rows(df: DataFrame) -> DataFrame:
        generalised = df.join(hypernyms, "term").withColumn("term", F.col("above"))
        return df.union(generalised.select(df.columns)) if policy.broader else df

    texts = _deduplicate_texts(documents)
    term_counts = count_keys(texts, _term_keys, "long", F.lit(True))
    term_counts = stored(
        term_counts.select(F.col("key").alias("term"), "uses"), "term-counts"
    )
    n_positions = term_counts.agg(F.sum("uses")).first()[0] or 0
    cooccurrences = stored(
        _count_entity_cooccurrences(texts, policy.window, protected_hashes),
        "co-occurrences",
    )
    entity_totals = cooccurrences.groupBy("entity").agg(
        *(F.sum(name).alias(f"all_{name}") for name in ("n", "parts"))
    )
    pairs = add_hypernym_rows(cooccurrences).groupBy("entity", "term")
    pairs = pairs.agg(
        F.sum("n").alias("n"),
        F.sum("parts").alias("parts"),
        F.count_distinct("digest").alias("n_texts"),
    ).filter(F.col("n_texts") >= policy.min_texts)
    term_totals = (
        add_hypernym_rows(term_counts).groupBy("term").agg(F.sum("uses").alias("uses"))
    )

    information_content = -F.log2(F.col("around") / (n_positions + 1))
    pmi = information_content + F.log2(F.col("together") / F.col("uses"))
    protected_table = pa.table(
        {"term": protected_hashes, "disclosure": np.ones(len(protected_hashes))}
    )
    revealing = (
        join_group_aggregate(
            _infer_entity_candidates(pairs, entity_totals, policy.max_entities),
            term_totals,
            ["term"],
        )
        .filter(F.col("together") > policy.min_share * F.col("uses"))
        .select("term", (pmi / information_content).alias("disclosure"))
        .filter(F.col("disclosure") >= policy.max_disclosure)
        .union(spark.createDataFrame(protected_table))
        .groupBy("term")
        .agg(F.max("disclosure").alias("disclosure"))
    )
    safe_hypernyms = hypernyms.join(
        revealing.select(F.col("term").alias("above")), "above", "left_anti"
    )
    replacements = safe_hypernyms.groupBy("term").agg(
        F.min_by("spelling", "height").alias("replacement")
    )
    return revealing.join(replacements, "term", "left").fillna(
        {"replacement": REDACTION_MARKER}
    )


def _infer_entity_candidates(
    pairs: DataFrame, entity_totals: DataFrame, max_entities: int
) -> DataFrame:
    """Return what each term may identify: each of its top entities, and each top-k group of them.

    `together` is the term's co-occurrence count with the candidate, and `around` is the total
    number of positions near the candidate.
    """
    rank_window = Window.partitionBy("term").orderBy(
        F.desc("n"), F.desc("parts"), "entity"
    )
    ranked = pairs.withColumn("rank", F.row_number().over(rank_window))
    top_entities = join_group_aggregate(
        ranked.filter(F.col("rank") <= max_entities), entity_totals, ["entity"]
    )
    entity_counts = F.array("n", "all_n").cast("array<double>")
    group_counts = F.array(
        [
            F.sum(name).over(rank_window) / _WEIGHT_SCALE
            for name in ("parts", "all_parts")
        ]
    )
    return (
        top_entities.withColumn("guesses", F.array(entity_counts, group_counts))
        .select("term", F.explode("guesses").alias("guess"))
        .selectExpr("term", "guess[0] AS together", "guess[1] AS around")
    )


def _deduplicate_texts(documents: DataFrame) -> DataFrame:
    """Return each distinct `text` with its `digest`. Only texts that have duplicates are grouped."""
    texts = documents.select(
        F.xxhash64("text").alias("digest"), whole_text().alias("text")
    )
    duplicate_digests = stored(
        texts.groupBy("digest").count().filter("count > 1"), "copied-digests"
    )
    duplicate_digests = hint_join_by_size(
        duplicate_digests.select("digest"), duplicate_digests.count()
    )
    deduplicated = deduplicate(
        texts.join(duplicate_digests, "digest", "left_semi"), "digest"
    )
    return texts.join(duplicate_digests, "digest", "left_anti").unionByName(
        stored(deduplicated, "copied-texts")
    )


def _count_entity_cooccurrences(
    texts: DataFrame, window: int, protected_hashes: np.ndarray
) -> DataFrame:
    """Count entity-term co-occurrences per text digest, both raw (`n`) and weighted (`parts`)."""

    def extract_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(protected_hashes):
                matched_rows = {row for row, _, _ in find_identifiers(batch["text"])}
                batch = batch.take(pa.array(sorted(matched_rows), pa.int64()))
            for chunk in pieces(batch["text"]):
                yield _extract_cooccurrences(batch[chunk], window, protected_hashes)

    pairs = texts.mapInArrow(
        extract_pairs, "entity long, term long, digest long, parts long"
    )
    counts = F.count("*").alias("n"), F.sum("parts").alias("parts")
    return pairs.groupBy("entity", "term", "digest").agg(*counts)


def _extract_cooccurrences(
    batch: pa.RecordBatch, window: int, protected_hashes: np.ndarray
) -> pa.RecordBatch:
    (terms, term_offsets), text_offsets = term_spans(batch["text"]), code_point_offsets(
        batch["text"]
    )
    hashes, term_starts, term_ends = terms.T
    identifiers = [
        (
            xxhash.xxh64_intdigest(match[0].lower().encode()) >> 1,
            *match.span() + text_offsets[row],
        )
        for row, _, match in find_identifiers(batch["text"])
    ]
    mentions = np.r_[
        np.array(identifiers, np.int64).reshape(-1, 3),
        terms[np.isin(hashes, protected_hashes)],
    ]
    entities, starts, ends = mentions[np.lexsort(mentions.T[::-1])].T

    rows = np.searchsorted(text_offsets, starts, "right") - 1
    window_starts = np.maximum(
        np.searchsorted(term_ends, starts, "right") - window, term_offsets[rows]
    )
    window_ends = np.minimum(
        np.searchsorted(term_starts, ends) + window, term_offsets[rows + 1]
    )
    # Trim overlapping windows of the same entity so that each position counts once per entity.
    repeats = 1 + np.flatnonzero(entities[1:] == entities[:-1])
    window_starts[repeats] = np.maximum(
        window_starts[repeats], window_ends[repeats - 1]
    )
    lengths = window_ends - window_starts
    positions = concat_ranges(window_starts, lengths)
    rows = np.repeat(rows, lengths)
    return pa.record_batch(
        {
            "entity": np.repeat(entities, lengths),
            "term": hashes[positions],
            "digest": batch["digest"].take(rows),
            "parts": _WEIGHT_SCALE // np.bincount(positions)[positions],
        }
    )


def _prefilter_revealing_terms(revealing: DataFrame) -> Column:
    """Return the (term, start, end) of each revealing term in a text, with possible false positives."""
    bit_index = F.pmod("term", F.lit(SIEVE_BITS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    nonzero_words = (
        revealing.groupBy(F.shiftright(bit_index, 6)).agg(F.bit_or(bit_mask)).toArrow()
    )
    bitmap = np.zeros(SIEVE_BITS // 64, np.int64)
    bitmap[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    broadcast_bitmap = revealing.sparkSession.sparkContext.broadcast(bitmap)

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        bit_indices = hashes % (64 * len(broadcast_bitmap.value))
        return broadcast_bitmap.value[bit_indices >> 6] >> (bit_indices & 63) & 1

    def find_candidate_terms(texts: pa.Array) -> pa.Array:
        terms, term_offsets = term_spans(texts, might_contain)
        text_offsets = np.repeat(code_point_offsets(texts)[:-1], np.diff(term_offsets))
        fields = [terms[:, 0], terms[:, 1] - text_offsets, terms[:, 2] - text_offsets]
        return to_lists(
            pa.StructArray.from_arrays(fields, ["term", "start", "end"]), term_offsets
        )

    return map_texts(
        find_candidate_terms, "array<struct<term: long, start: long, end: long>>"
    )


def _rewrite(texts: pa.Array, term_edits: pa.Array) -> pa.Array:
    """Return the changed spans and rewritten text for each row; the text is null if unchanged."""
    edits_by_row = [[] for _ in range(len(texts))]
    for row, kind, match in find_identifiers(texts):
        edits_by_row[row].append((kind, *match.span(), f"[{kind.upper()}]"))
    for row in np.flatnonzero(term_edits.is_valid()):
        identifier_mask = np.zeros(len(texts[row].as_py()), bool)
        for _, start, end, _ in edits_by_row[row]:
            identifier_mask[start:end] = True
        edits = (tuple(edit.values()) for edit in term_edits[row].as_py())
        edits_by_row[row] += [
            ("term", *edit)
            for edit in edits
            if not identifier_mask[edit[0] : edit[1]].any()
        ]
    spans = pa.array(
        [[edit[:3] for edit in row_edits] for row_edits in edits_by_row],
        pa.list_(_SPAN_TYPE),
    )
    rewritten = [
        _apply_edits(text.as_py(), row_edits) if row_edits else None
        for text, row_edits in zip(texts, edits_by_row)
    ]
    return pa.StructArray.from_arrays(
        [spans, pa.array(rewritten, pa.string())], ["spans", "text"]
    )


def _apply_edits(text: str, edits: list[tuple[str, int, int, str]]) -> str:
    parts, cursor = [], 0
    for _, start, end, replacement in sorted(edits, key=itemgetter(1)):
        if end > cursor:
            parts += [text[cursor:start], replacement]
            cursor = end
    return "".join([*parts, text[cursor:]])


def _build_hypernym_closure(
    spark: SparkSession, broader: Mapping[str, str]
) -> DataFrame:
    """Pair each term with every transitive hypernym (`above`), its spelling and distance (`height`)."""
    broader = {term.lower(): hypernym for term, hypernym in broader.items()}
    terms, spellings, heights = [], [], []
    for term in broader:
        hypernym, height = term, 0
        while hypernym := broader.get(hypernym.lower()):
            height += 1
            if height > len(broader):
                raise ValueError(f"the broader terms of {term!r} form a cycle")
            terms.append(term)
            spellings.append(hypernym)
            heights.append(height)
    columns = {
        "term": _term_hashes(terms),
        "above": _term_hashes(spellings),
        "spelling": pa.array(spellings, pa.string()),
        "height": pa.array(heights, pa.int64()),
    }
    return spark.createDataFrame(pa.table(columns))


def _term_hashes(spellings: Collection[str]) -> np.ndarray:
    terms = Terms.of(pa.array(list(spellings), pa.string()))
    if (np.diff(terms.offsets) != 1).any():
        raise ValueError(
            "protected and broader terms must be single runs of letters or digits"
        )
    return terms.hashes()


def _term_keys(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    hashes, offsets = term_hashes(texts)
    return pa.array(hashes), offsets
