"""Streaming jobs keep exactly-once semantics across restarts, batch replays and late data."""

import shutil

import pytest
from pyspark.errors import StreamingQueryException

from genoframe.plans.reads.storage import depth_store_merge
from genoframe.plans.streams import backfills
from genoframe.plans.variants.storage import variant_store_upsert
from genoframe.sources import schemas
from genoframe.sources.folders import Folder
from genoframe.sources.tables import Tables
from genoframe.streaming.feed import FeedUpserter
from genoframe.streaming.job import STATE_DEFAULTS
from tests.support.compare import assert_matches_sql, collect_tuples
from tests.support.rows import make_feed_line, load, payload, write_table
from tests.support.stops import stopping_at_commit


@pytest.mark.parametrize(
    ("plan", "commit"),
    [
        (backfills.stream_variant_upsert, 4),
        (backfills.stream_feed_stats, 2),
        (backfills.stream_tumor_normal_watch, 4),
    ],
)
def test_restart_after_failure_in_second_batch(spark, awkward, tmp_path, plan, commit):
    with stopping_at_commit(commit), pytest.raises(
        StreamingQueryException, match="PlannedStop"
    ):
        plan(spark, awkward, output=str(tmp_path))
    assert_matches_sql(
        plan(spark, awkward, output=str(tmp_path)), plan.__name__, awkward
    )


@pytest.mark.parametrize(
    "plan",
    [
        backfills.stream_bin_coverage,
        backfills.stream_similarity,
        backfills.stream_cohort_match,
    ],
)
def test_replay_of_written_but_uncommitted_batch_is_idempotent(
    spark, awkward, tmp_path, plan
):
    plan(spark, awkward, n_batches=2, output=str(tmp_path))
    commits_dir = tmp_path / "checkpoint" / "commits"
    for last_commit in commits_dir.glob("*1*"):
        last_commit.unlink()
    replayed_df = plan(spark, awkward, n_batches=2, output=str(tmp_path))
    assert (commits_dir / "1").exists()
    assert_matches_sql(replayed_df, plan.__name__, awkward)


INCREMENTAL_JOBS = [
    (depth_store_merge, "aligned_reads"),
    (variant_store_upsert, "variant_records"),
    (backfills.stream_bin_coverage, "aligned_reads"),
    (backfills.stream_tumor_normal_watch, "aligned_reads"),
    (backfills.stream_cohort_match, "variant_records"),
    (backfills.stream_similarity, "variant_records"),
    (backfills.stream_variant_upsert, "variant_feed"),
    (backfills.stream_feed_stats, "variant_feed"),
]


@pytest.mark.parametrize(("plan", "name"), INCREMENTAL_JOBS)
def test_reruns_ingest_new_files(spark, awkward, tmp_path, plan, name):
    data_dir = tmp_path / "data"
    output = f"{tmp_path}/job"
    rows = load(awkward, name)
    shutil.copytree(awkward, data_dir, ignore=shutil.ignore_patterns(f"{name}.*"))
    (data_dir / f"{name}.parquet").mkdir()
    for file_ids in ([0], [1], [2, 3]):
        for file_id in file_ids:
            write_table(
                data_dir / f"{name}.parquet" / f"{file_id}.parquet",
                name,
                rows[file_id::4],
            )
        batch_kwargs = dict.fromkeys(
            plan.__kwdefaults__.keys() & {"n_deliveries", "n_batches"}, 1
        )
        result = plan(spark, str(data_dir), output=output, **batch_kwargs)
    assert_matches_sql(result, plan.__name__, awkward)


@pytest.mark.parametrize(("plan", "name"), INCREMENTAL_JOBS)
def test_partitioned_input_gives_same_rows_without_copying(
    spark, delivered, tmp_path, plan, name
):
    for table in ("variant_feed", "callsets", "read_group_sets", "snp_loci"):
        if table != name:
            shutil.copyfile(
                f"{delivered}/{table}.parquet", tmp_path / f"{table}.parquet"
            )
    df = Tables(spark, delivered)[name]
    if name == "variant_feed":
        df = df.selectExpr("line_id", "line_id % 3 AS shard", "received_at", "payload")
    df.write.partitionBy(df.columns[1]).parquet(f"{tmp_path}/{name}.parquet")
    result = plan(spark, str(tmp_path), output=f"{tmp_path}/job")
    assert_matches_sql(result, plan.__name__, delivered)
    assert not list(tmp_path.glob("job/**/split"))


def test_running_query_processes_new_files(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    job = FeedUpserter(Folder(spark, f"{tmp_path}/job"))
    query = job.start(
        spark.readStream.schema(schemas.TABLE_SCHEMAS["variant_feed"]).parquet(
            str(landing)
        )
    )

    def ingest_file(name, *lines):
        write_table(tmp_path / name, "variant_feed", lines)
        (tmp_path / name).rename(landing / name)
        query.processAllAvailable()
        return collect_tuples(job.result(), "line_id", "created", "n_lines")

    try:
        latest = make_feed_line(1, payload(created=9), minutes=99_999)
        stale = make_feed_line(2, payload(created=3))
        empty = make_feed_line(3, "")
        assert ingest_file("first.parquet", latest) == [(1, 9, 1)]
        assert ingest_file("late.parquet", latest, stale, empty) == [(1, 9, 2)]
    finally:
        query.stop()
    assert collect_tuples(job.store.quarantine.read(), "line_id", "reason") == [
        (3, "empty payload")
    ]
    assert all(spark.conf.get(key, None) is None for key in STATE_DEFAULTS)


def test_hours_are_utc_in_any_session_time_zone(spark, awkward, configure):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    hourly_stats = backfills.stream_feed_stats(spark, awkward, n_batches=1)
    assert_matches_sql(hourly_stats, "stream_feed_stats", awkward)
