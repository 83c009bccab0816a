"""Tests for the grouping helpers that mitigate key skew."""

import pytest
from pyspark.sql import functions as F

from genoframe.operators import groups
from tests.support.compare import get_executed_plan, collect_tuples


@pytest.fixture
def hot(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and two have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") > 2, F.col("id"))
    return spark.range(0, 30_000, numPartitions=8).withColumn("key", key)


def test_row_index_is_contiguous_and_splits_hot_key_across_partitions(hot, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "9",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    indexed = groups.add_row_index(hot, ["key"], "place")
    rows = collect_tuples(indexed.frame, "place", "key")
    assert indexed.size == 30_000
    assert [index for index, _ in rows] == list(range(30_000))
    assert [(key,) for _, key in rows] == collect_tuples(hot, "key")
    hot_key_df = indexed.frame.withColumn("task", F.spark_partition_id()).filter(
        "key = 0"
    )
    assert hot_key_df.select("task").distinct().count() > 1


def test_join_group_aggregate_uses_skew_join(hot, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )
    joined_df = groups.join_group_aggregate(hot, hot.groupBy("key").count(), ["key"])
    counts = {row.key: row["count"] for row in joined_df.collect()}
    assert (counts[0], counts[None], counts[4]) == (10_000, 2, 1)
    assert "SortMergeJoin(skew=true)" in get_executed_plan(joined_df)


def test_collect_small_groups_prunes_hot_key_before_shuffle(hot):
    small_groups_df = groups.collect_small_groups(hot, "key", "id", max_size=2)
    members = {row.key: sorted(row.members) for row in small_groups_df.collect()}
    assert len(members) == 19_999 and members[None] == [1, 2] and 0 not in members
    assert "3, Partial" in get_executed_plan(small_groups_df)


def test_deduplicate_drops_duplicates_before_shuffle(hot):
    deduplicated_df = groups.deduplicate(hot, "key")
    assert len(deduplicated_df.collect()) == 20_000
    assert "1, Partial" in get_executed_plan(deduplicated_df)


@pytest.mark.parametrize(("max_keys", "n_sorted"), [(2, 10_002), (1, 30_000)])
def test_sorts_only_duplicate_keys_within_broadcast_limit(
    hot, monkeypatch, sorted_for_copies, max_keys, n_sorted
):
    monkeypatch.setattr(groups, "BROADCAST_ROWS", max_keys)
    deduplicated_df = groups.drop_rare_duplicates(hot, "key")
    assert deduplicated_df.columns == hot.columns
    assert collect_tuples(deduplicated_df, "key") == collect_tuples(
        hot.select("key").distinct()
    )
    assert sorted_for_copies == [n_sorted]


@pytest.mark.parametrize("local_rows", [10, 0])
def test_cross_join_catalog_returns_all_combinations(spark, monkeypatch, local_rows):
    monkeypatch.setattr(groups, "CATALOG_ROWS", local_rows)
    catalog_df = spark.createDataFrame([("b",), ("a",)], "name string")
    joined_df = groups.cross_join_catalog(spark.range(2), catalog_df, "name")
    assert collect_tuples(joined_df) == [(0, "a"), (0, "b"), (1, "a"), (1, "b")]
    assert groups.cross_join_catalog(
        spark.range(2), catalog_df.limit(0), "name"
    ).isEmpty()


def test_sum_vectors_across_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    df = spark.range(30).selectExpr("id % 2 AS key", "array(1L, id) AS vector")
    assert collect_tuples(groups.sum_vectors(df, ["key"], "vector")) == [
        (0, [15, 210]),
        (1, [15, 225]),
    ]
