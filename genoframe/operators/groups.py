"""Skew-resistant helpers for row indexing, grouping, deduplication and joins."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genoframe.functions.arrow import lists_to_matrix, matrix_to_lists, stream_groups
from genoframe.sources.folders import checkpointed

# Row limits for explicitly broadcasting a narrow table and for keeping a catalog on the driver.
BROADCAST_ROWS = 1_000_000
CATALOG_ROWS = 20_000

# Rows replicated more than this many times are rebalanced between the two explode stages.
FAN_OUT = 128


@dataclass(frozen=True)
class IndexedFrame:
    """A DataFrame of `size` rows with a consecutive, zero-based index column."""

    frame: DataFrame
    size: int
    local: pa.Table | None = None


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast.

    Spark estimates the size of exploded rows from their compressed source file, so it could
    broadcast hundreds of times more data than expected. Adaptive query execution handles skew.
    """
    return df.hint("merge")


def hint_join_by_size(df: DataFrame, n_rows: int) -> DataFrame:
    """Hint a broadcast join if the row count bound `n_rows` is small, otherwise a shuffle join."""
    return F.broadcast(df) if n_rows <= BROADCAST_ROWS else hint_shuffle_join(df)


def add_row_index(
    rows: DataFrame, order: Sequence[Column | str], index_column: str
) -> IndexedFrame:
    """Add a zero-based row index in `order` using a distributed sort. Ties may span partitions."""
    sorted_rows = checkpointed(
        rows.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order, "_origin")
        .drop("_origin")
        .withColumns(
            {
                "_partition": F.spark_partition_id(),
                index_column: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        sorted_rows.groupBy("_partition")
        .agg(F.min(index_column), F.count("*"))
        .collect()
    )
    offsets = np.zeros(partition_stats[-1][0] + 1 if partition_stats else 1, np.int64)
    total_rows = 0
    for partition_id, min_id, n_rows in partition_stats:
        offsets[partition_id] = total_rows - min_id
        total_rows += n_rows
    row_index = F.col(index_column) + F.get(F.lit(offsets), "_partition")
    return IndexedFrame(
        sorted_rows.withColumn(index_column, row_index).drop("_partition"), total_rows
    )


def add_catalog_index(catalog: DataFrame, key: str, index_column: str) -> IndexedFrame:
    """Index a catalog of samples, sets or contigs by `key`, like `add_row_index`.

    Small catalogs are also kept on the driver.
    """
    head = catalog.limit(CATALOG_ROWS + 1).toArrow()
    if head.num_rows > CATALOG_ROWS:
        return add_row_index(catalog, [key], index_column)
    local_table = head.sort_by(key).append_column(
        index_column, pa.array(np.arange(head.num_rows))
    )
    return IndexedFrame(
        catalog.sparkSession.createDataFrame(local_table),
        local_table.num_rows,
        local_table,
    )


def cross_join_catalog(rows: DataFrame, catalog: DataFrame, key: str) -> DataFrame:
    """Cross join `rows` with a catalog, producing every combination for a zero-filled report."""
    indexed_catalog = add_catalog_index(catalog, key, "_entry")
    max_index = F.lit(max(indexed_catalog.size - 1, 0))
    chunks = rows.withColumn(
        "_entry", F.explode(F.sequence(F.lit(0), max_index, F.lit(FAN_OUT)))
    )
    if indexed_catalog.size > FAN_OUT:
        chunks = chunks.hint("rebalance")
    chunk_indices = F.sequence(
        "_entry", F.least(F.col("_entry") + FAN_OUT - 1, max_index)
    )
    replicated = chunks.withColumn("_entry", F.explode(chunk_indices))
    return replicated.join(
        hint_join_by_size(indexed_catalog.frame, indexed_catalog.size), "_entry"
    ).drop("_entry")


def join_group_aggregate(
    rows: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-group aggregates back to their rows using null-safe key equality.

    A window function would send a skewed group to a single task. So would a plain join, because
    adaptive query execution cannot split a side already partitioned by an aggregation. Packing the
    keys into a struct forces a new shuffle on both sides, which it can split.
    """
    join_key = F.struct(*keys)
    keyed_aggregates = aggregates.withColumn("_key", join_key).drop(*keys)
    return (
        rows.withColumn("_key", join_key)
        .join(keyed_aggregates, "_key", how)
        .drop("_key")
    )


def deduplicate(rows: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per distinct value of `keys`. Supports batch and streaming DataFrames.

    Most duplicates are dropped before the shuffle. `dropDuplicates` alone does not do this in
    streaming mode, and in batch mode it would unpack and rebuild every nested value twice.
    """
    if not rows.isStreaming:
        return _at_most(rows, keys, 1)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].to_numpy())

    return rows.mapInArrow(deduplicate_batches, rows.schema).dropDuplicates(list(keys))


def find_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return each duplicated `key` value with its row count n_copies. The result is checkpointed."""
    counts = rows.groupBy(key).agg(F.count("*").alias("n_copies"))
    return checkpointed(counts.filter("n_copies > 1"))


def drop_rare_duplicates(
    rows: DataFrame, key: str, duplicate_keys: DataFrame | None = None
) -> DataFrame:
    """Like `deduplicate`, but for wide rows that are cheaper to rescan than to sort.

    Only rows whose key is in `duplicate_keys` (by default, from `find_duplicate_keys`) are sorted
    and shuffled. Falls back to `deduplicate` on all rows if there are too many keys to broadcast.
    """
    duplicate_keys = (
        find_duplicate_keys(rows, key) if duplicate_keys is None else duplicate_keys
    )
    n_duplicate_keys = duplicate_keys.count()
    if n_duplicate_keys == 0:
        return rows
    if n_duplicate_keys > BROADCAST_ROWS:
        return deduplicate(rows, key)
    keys = F.broadcast(duplicate_keys.select(F.col(key).alias("_key")))
    is_duplicate = F.col(key).eqNullSafe(F.col("_key"))
    deduplicated = deduplicate(rows.join(keys, is_duplicate, "left_semi"), key)
    return rows.join(keys, is_duplicate, "left_anti").union(deduplicated)


def collect_small_groups(
    rows: DataFrame, key: str, value_column: str, max_size: int
) -> DataFrame:
    """Collect `value_column` into a `members` list for each group of at most `max_size` rows.

    `max_size` + 1 rows are enough to detect an oversized group, so each task emits at most that
    many per key. The result is exact, and a hot key is never shuffled or collected in full.
    """
    return (
        _at_most(rows.select(key, value_column), [key], max_size + 1)
        .groupBy(key)
        .agg(F.collect_list(value_column).alias("members"))
        .filter(F.size("members") <= max_size)
    )


def sum_vectors(rows: DataFrame, keys: Sequence[str], vector: str) -> DataFrame:
    """Compute the element-wise sum of the per-task partial vectors for each key."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, slices in stream_groups(batches, keys):
            total = 0
            for batch_slice in slices:
                total = total + lists_to_matrix(batch_slice[vector]).sum(
                    axis=0, keepdims=True
                )
            yield batch_slice[:1].set_column(len(keys), vector, matrix_to_lists(total))

    partitioned = (
        rows.select(*keys, vector).repartition(*keys).sortWithinPartitions(*keys)
    )
    return partitioned.mapInArrow(sum_partition, partitioned.schema)


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition a scan that would use at most half the cores, before expensive per-row work."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(n_cores)
        if 2 * rows.rdd.getNumPartitions() <= n_cores
        else rows
    )


def _at_most(rows: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    return (
        rows.withColumn("_place", row_number)
        .filter(F.col("_place") <= n_rows)
        .drop("_place")
    )
