"""Tests for failure recovery and idempotency when merging into stored tables."""

import pytest
from pyspark.errors import StreamingQueryException

from genoframe.plans.reads.storage import depth_store_merge
from genoframe.plans.variants.storage import variant_store_upsert
from genoframe.sources.folders import Folder
from genoframe.sources.tables import Tables
from genoframe.stores.depth_store import DepthStore
from genoframe.stores.incremental import IncrementalTable, sum_by_key
from genoframe.stores.variant_store import VariantStore
from tests.support.compare import assert_matches_sql, collect_tuples
from tests.support.rows import make_feed_line, payload, record, write_table
from tests.support.stops import stopping_at_commit


@pytest.mark.parametrize("key", [(), ["id"]])
def test_merge_is_idempotent_and_compaction_preserves_batches(spark, tmp_path, key):
    folder = Folder(spark, str(tmp_path))
    table = IncrementalTable(
        folder, "id long, n long", sum_by_key("id"), key, max_parts=3
    )
    assert table.read().isEmpty()

    batch_names = ["a", "b/@ ü", "c", "d"]
    for size, name in enumerate([*batch_names, *batch_names], 1):
        table.merge(name, spark.range(size).selectExpr("id", "1L AS n"))
    assert table.deliveries() == batch_names
    assert collect_tuples(table.read()) == [(0, 4), (1, 3), (2, 2), (3, 1)]
    assert len(table.unused_folders()) == 3
    active_files = " ".join(table.read().inputFiles())
    assert not any(
        unused_folder in active_files for unused_folder in table.unused_folders()
    )


@pytest.mark.parametrize(
    "commit", [3, 4], ids=["before the ledger", "between ledger and depth"]
)
def test_depth_store_resumes_after_failure(spark, awkward, tmp_path, commit):
    with stopping_at_commit(commit), pytest.raises(
        StreamingQueryException, match="PlannedStop"
    ):
        depth_store_merge(spark, awkward, output=str(tmp_path))
    assert len(DepthStore(spark, str(tmp_path)).deliveries()) == 1

    resumed_df = depth_store_merge(spark, awkward, output=str(tmp_path))
    assert_matches_sql(resumed_df, "depth_store_merge", awkward)
    assert len(DepthStore(spark, str(tmp_path)).deliveries()) == 3


def test_depth_store_deduplicates_reads_across_batches(spark, awkward, tmp_path):
    store = DepthStore(spark, str(tmp_path))
    reads = Tables(spark, awkward).reads()
    store.merge("late half", reads.filter("read_id > 'r5'"))
    store.merge("everything", reads)
    assert_matches_sql(store.depths(), "depth_store_merge", awkward)


def test_upsert_resumes_after_failure_and_is_idempotent(spark, awkward, tmp_path):
    with stopping_at_commit(3), pytest.raises(
        StreamingQueryException, match="PlannedStop"
    ):
        variant_store_upsert(spark, awkward, output=str(tmp_path))
    feed = Tables(spark, awkward)["variant_feed"].distinct()
    VariantStore(spark, str(tmp_path)).apply_feed(
        "newest first", feed.filter("line_id > 40")
    )
    resumed_df = variant_store_upsert(spark, awkward, output=str(tmp_path))
    assert_matches_sql(resumed_df, "variant_store_upsert", awkward)


def test_later_feed_file_replaces_entire_records(spark, tmp_path_factory, tmp_path):
    folder = tmp_path_factory.mktemp("tables")
    initial_record = record("v", 1, {"old": [1]}, created=5, variant_names=["n"])
    write_table(folder / "variant_records.parquet", "variant_records", [initial_record])
    (folder / "variant_feed.parquet").mkdir()
    assert (
        variant_store_upsert(spark, str(folder), output=str(tmp_path)).first().outcome
        == "kept"
    )

    line = make_feed_line(
        1, payload("v", created=5, calls=[{"callSetId": "new", "genotype": [0, 1]}])
    )
    write_table(
        folder / "variant_feed.parquet" / "late.parquet", "variant_feed", [line]
    )
    variant_store_upsert(spark, str(folder), output=str(tmp_path))
    (stored,) = VariantStore(spark, str(tmp_path)).variants().collect()
    assert (stored.variant_names, stored.reference_bases, stored.start_pos) == (
        None,
        None,
        5,
    )
    assert [(call.callset_id, call.genotype) for call in stored.calls] == [
        ("new", [0, 1])
    ]


def test_feed_replay_is_idempotent(spark, awkward, tmp_path):
    store = VariantStore(spark, str(tmp_path))
    feed = Tables(spark, awkward)["variant_feed"]
    store.apply_feed("first", feed.distinct())
    before = sorted(store.variants().toJSON().collect())
    store.apply_feed("the same lines in another file", feed.distinct())
    assert sorted(store.variants().toJSON().collect()) == before


def test_load_sorts_only_duplicate_records(spark, tables_of, sorted_for_copies):
    records = [record(f"v{n}", n, {"a": [0, 1]}) for n in range(9)]
    stored_df = variant_store_upsert(
        spark, tables_of(variant_records=[*records, records[0]])
    )
    assert collect_tuples(stored_df, "variant_id", "n_calls") == [
        (f"v{n}", 1) for n in range(9)
    ]
    assert sorted_for_copies == [2]
