"""Test that incremental ingestion reads new files in place and processes each file once."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from genoframe.sources import deliveries
from genoframe.sources.deliveries import RewrittenFileError, process_available_batches
from genoframe.sources.folders import Folder
from tests.support.compare import collect_tuples
from tests.support.rows import read, write_table
from tests.support.stops import PlannedStop


@pytest.fixture
def batches(spark, tmp_path):
    """Provide a function that ingests pending files and returns concatenated read IDs per batch."""

    def run(table_path, n_batches=1, stop_at=None):
        processed = []

        def process_batch(_, batch_df):
            processed.append(
                "".join(read_id for (read_id,) in collect_tuples(batch_df))
            )
            if processed[-1] == stop_at:
                raise PlannedStop

        process_available_batches(
            str(table_path),
            "read_id string",
            Folder(spark, f"{tmp_path}/job"),
            process_batch,
            n_batches,
        )
        return processed

    return run


def write_delivery(path, read_ids, seconds=0):
    path.parent.mkdir(exist_ok=True)
    write_table(path, "aligned_reads", [read(read_id, 1, "A") for read_id in read_ids])
    os.utime(path, (10**9 + seconds,) * 2)


def test_processes_each_file_once_and_replays_failed_batch(
    batches, tmp_path, monkeypatch
):
    monkeypatch.setattr(deliveries, "MAX_BATCH_FILES", 3)
    table_path = tmp_path / "with space"
    for i in range(7):
        write_delivery(table_path / f"{i}.parquet", str(i), seconds=i)
    with pytest.raises(StreamingQueryException, match="PlannedStop"):
        batches(table_path, stop_at="345")
    assert batches(table_path) == ["345", "6"]
    assert batches(table_path) == []
    write_delivery(table_path / "years older.parquet", "x", seconds=-(10**8))
    assert batches(table_path) == ["x"]


def test_splits_only_initial_load_when_fewer_files_than_batches(batches, tmp_path):
    table_path = tmp_path / "with space"
    write_delivery(table_path / "first.parquet", "abcdefg")
    assert sorted(batches(table_path, n_batches=3)) == ["abc", "def", "g"]
    write_delivery(table_path / "second.parquet", "hijk")
    assert batches(table_path, n_batches=5) == ["hijk"]


def test_rejects_overwritten_single_file_table(batches, tmp_path):
    table_path = tmp_path / "lone.parquet"
    write_delivery(table_path, "abcd")
    assert sorted(batches(table_path, n_batches=3)) == ["a", "b", "c", "d"]
    assert batches(table_path, n_batches=3) == []
    write_delivery(table_path, "abcde", seconds=1)
    with pytest.raises(RewrittenFileError, match="lone.parquet"):
        batches(table_path, n_batches=3)
