"""Count keys extracted from texts, such as words or n-grams, and sum their lookup values.

Lookup tables grow with the corpus, so only a bounded set of hot keys is broadcast. The remaining
keys are resolved with a shuffle join, which avoids skew because the hot keys are excluded.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoframe.functions.arrow import to_lists
from genoframe.llm.frames import whole_text
from genoframe.llm.texts import (
    slice_isolating_long_texts,
    lookup_indices,
    release_memory,
    segment_sums,
)
from genoframe.operators.groups import hint_shuffle_join
from genoframe.sources.folders import stored

# Returns the keys of a batch of texts in order, and the offsets that delimit each text's keys.
KeyExtractor = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

# Yields the same keys in chunks for a single very long text.
LongTextKeyExtractor = Callable[[pa.Array], Iterable[pa.Array]]

# Maximum bytes of keys and values to broadcast per lookup table.
HEAD_BYTES = 16 << 20

_PIECE_BYTES = 1 << 20

# Number of count rows a task buffers for map-side aggregation before emitting any.
_MAX_BUFFERED_ROWS = 1 << 20


@dataclass(frozen=True)
class Lookup:
    """A lookup `table` (key, uses and any double columns) for the keys that `keys_of` extracts.

    `counter` is the name of the output column that holds each text's key count.
    """

    keys_of: KeyExtractor
    table: DataFrame
    counter: str
    of_long: LongTextKeyExtractor | None = None

    @property
    def values(self) -> list[str]:
        """The names of the double-typed value columns."""
        return [name for name in self.table.columns if name not in ("key", "uses")]

    @property
    def missed(self) -> str:
        """The name of the array column that holds a text's non-broadcast keys."""
        return f"missed_{self.counter}"


def count_keys(
    documents: DataFrame,
    key_extractor: KeyExtractor,
    key_type: str,
    condition: Column,
    of_long: LongTextKeyExtractor | None = None,
) -> DataFrame:
    """Count each `key` across all texts (`uses`) and across texts matching `condition` (`n`)."""
    texts = documents.select(
        whole_text().alias("text"), condition.eqNullSafe(True).alias("among")
    )
    schema = f"key {key_type}, uses long, n long"
    partial = texts.mapInArrow(
        lambda batches: _merge_counts(
            _count_batch_keys(batches, key_extractor, of_long)
        ),
        schema,
    )
    return partial.groupBy("key").agg(
        F.sum("uses").alias("uses"), F.sum("n").alias("n")
    )


def sum_lookup_values(documents: DataFrame, *lookups: Lookup) -> DataFrame:
    """Return each row's doc_id, key counts, and the sum of each value column over its keys.

    The lookup tables must have been built from these documents so that they contain every key.
    """
    partial_sums = documents.select(
        "doc_id", _sum_broadcast_lookups(lookups).alias("heads")
    )
    partial_sums = partial_sums.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "heads.*"
    )
    partial_sums = stored(partial_sums, "partial-sums")
    result = partial_sums.drop(*(lookup.missed for lookup in lookups))
    for lookup in lookups:
        missed_keys = partial_sums.select("row", F.explode(lookup.missed).alias("key"))
        tail_sums = (
            missed_keys.join(hint_shuffle_join(lookup.table), "key")
            .groupBy("row")
            .agg(
                F.struct(*(F.sum(name).alias(name) for name in lookup.values)).alias(
                    "tail"
                )
            )
        )
        totals = {
            name: F.col(name) + F.zeroifnull(f"tail.{name}") for name in lookup.values
        }
        result = result.join(tail_sums, "row", "left").withColumns(totals).drop("tail")
    return result.drop("row")


def _extract_key_chunks(
    texts: pa.Array,
    is_long: bool,
    key_extractor: KeyExtractor,
    of_long: LongTextKeyExtractor | None,
) -> Iterable[tuple[pa.Array, np.ndarray]]:
    """Return (keys, offsets) chunks: one for a slice of texts, or several for a very long text."""
    if is_long and of_long:
        return ((keys, np.array([0, len(keys)])) for keys in of_long(texts))
    return [key_extractor(texts)]


def _count_batch_keys(
    batches: Iterator[pa.RecordBatch],
    key_extractor: KeyExtractor,
    of_long: LongTextKeyExtractor | None,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_selected = batch["among"].to_numpy(zero_copy_only=False)
        for rows, is_long in slice_isolating_long_texts(batch["text"], _PIECE_BYTES):
            for keys, offsets in _extract_key_chunks(
                batch["text"][rows], is_long, key_extractor, of_long
            ):
                encoded = keys.dictionary_encode()
                key_ids = encoded.indices.to_numpy()
                total_counts = np.bincount(key_ids)
                selected_ids = key_ids[np.repeat(is_selected[rows], np.diff(offsets))]
                selected_counts = np.bincount(selected_ids, minlength=len(total_counts))
                yield pa.record_batch(
                    {
                        "key": encoded.dictionary,
                        "uses": total_counts,
                        "n": selected_counts,
                    }
                )
        release_memory()


def _merge_counts(counts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate counts by key within a task, with buffering bounded by `_MAX_BUFFERED_ROWS`."""

    def sum_by_key(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        keys, *count_columns = pa.concat_batches(batches).columns
        encoded = keys.dictionary_encode()
        sums = [
            np.bincount(encoded.indices, column).astype(np.int64)
            for column in count_columns
        ]
        return pa.record_batch([encoded.dictionary, *sums], batches[0].schema.names)

    buffer = []
    for batch in counts:
        buffer.append(batch)
        if sum(map(len, buffer)) > _MAX_BUFFERED_ROWS:
            buffer = [sum_by_key(buffer)]
            if 2 * len(buffer[0]) > _MAX_BUFFERED_ROWS:
                yield from pa.table(buffer.pop()).to_batches(_MAX_BUFFERED_ROWS // 16)
    if buffer:
        yield from pa.table(sum_by_key(buffer)).to_batches(_MAX_BUFFERED_ROWS // 16)


def _sum_broadcast_lookups(lookups: Sequence[Lookup]) -> Column:
    """Build a struct of each lookup's sums over broadcast keys, total key count and missed keys.

    A single UDF handles all lookups, because separate UDFs would each need a Python worker.
    """
    hot_keys = lookups[0].table.sparkSession.sparkContext.broadcast(
        list(map(_collect_hot_keys, lookups))
    )
    extractors, field_types = [
        (lookup.keys_of, lookup.of_long) for lookup in lookups
    ], {}
    for lookup in lookups:
        key_type = lookup.table.schema["key"].dataType.simpleString()
        field_types |= dict.fromkeys(lookup.values, "double")
        field_types |= {lookup.counter: "long", lookup.missed: f"array<{key_type}>"}

    def apply_lookups(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aggregators = list(map(_make_lookup_aggregator, hot_keys.value))

        def process_slice(texts: pa.Array, is_long: bool) -> pa.Array:
            key_chunks = (
                _extract_key_chunks(texts, is_long, *pair) for pair in extractors
            )
            fields = [
                field
                for agg, chunks in zip(aggregators, key_chunks)
                for field in agg(chunks)
            ]
            return pa.StructArray.from_arrays(fields, list(field_types))

        for texts in batches:
            slices = slice_isolating_long_texts(texts, _PIECE_BYTES)
            yield pa.concat_arrays(
                [process_slice(texts[rows], is_long) for rows, is_long in slices]
            )
            release_memory()

    return F.arrow_udf(apply_lookups, ", ".join(map(" ".join, field_types.items())))(
        whole_text()
    )


def _collect_hot_keys(lookup: Lookup) -> pa.Table:
    """Collect the rows for the most frequent keys, up to `HEAD_BYTES` in total."""
    freq_bucket = F.floor(4 * F.log2("uses"))
    is_string_key = lookup.table.schema["key"].dataType.simpleString() == "string"
    row_bytes = (F.octet_length("key") + 4 if is_string_key else F.lit(8)) + 8 * len(
        lookup.values
    )
    bucket_sizes = sorted(
        lookup.table.groupBy(freq_bucket).agg(F.sum(row_bytes)).collect(), reverse=True
    )
    within_budget = np.cumsum([size for _, size in bucket_sizes]) <= HEAD_BYTES
    hot_buckets = [
        bucket for (bucket, _), fits in zip(bucket_sizes, within_budget) if fits
    ]
    return (
        lookup.table.where(freq_bucket.isin(hot_buckets))
        .drop("uses")
        .toArrow()
        .combine_chunks()
    )


def _make_lookup_aggregator(
    head: pa.Table,
) -> Callable[[Iterable[tuple[pa.Array, np.ndarray]]], list]:
    """Return a function that aggregates `_extract_key_chunks` output into one lookup's fields."""
    hot_keys = head["key"].combine_chunks()
    index = (
        pd.Index(hot_keys.to_numpy()) if pa.types.is_integer(hot_keys.type) else None
    )
    # Missing keys get index -1, which selects the 0.0 sentinel appended here.
    columns = [
        np.r_[column.to_numpy(), 0.0] for column in head.drop_columns("key").columns
    ]

    def aggregate_chunk(keys: pa.Array, offsets: np.ndarray) -> list:
        if index is None:
            encoded = keys.dictionary_encode()
            indices = lookup_indices(encoded.dictionary, hot_keys)[
                encoded.indices.to_numpy()
            ]
        else:
            indices = index.get_indexer(keys.to_numpy())
        missed_idx = np.flatnonzero(indices < 0)
        sums = [segment_sums(column[indices], offsets) for column in columns]
        return [
            *sums,
            np.diff(offsets),
            keys.take(missed_idx),
            np.searchsorted(missed_idx, offsets),
        ]

    def aggregate(chunks: Iterable[tuple[pa.Array, np.ndarray]]) -> list:
        *partial_sums, missed_keys, missed_offsets = zip(
            *(aggregate_chunk(*chunk) for chunk in chunks)
        )
        return [
            *map(sum, partial_sums),
            to_lists(pa.concat_arrays(missed_keys), sum(missed_offsets)),
        ]

    return aggregate
