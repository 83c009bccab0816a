"""Base class for streaming jobs with a root directory, durable state and exactly-once output.

Late data is never dropped, so the jobs use no watermark and keep every ID in deduplication state.
That state grows with the input and is stored on disk in RocksDB, unless the session overrides it.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from genoframe.session import is_local
from genoframe.sources.deliveries import CHECKPOINT_DIR, format_batch_name
from genoframe.sources.folders import Folder

STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
STATE_DEFAULTS = {
    STATE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one RocksDB instance per join partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in `folder` and resumes on restart.

    Each micro-batch is merged into incremental tables, which ignore replayed batches.
    `input_schema` declares the source fields that the job needs.
    """

    input_schema: str

    def __init__(self, folder: Folder):
        self.folder = folder

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query on a source stream. `trigger` is passed to `DataStreamWriter.trigger`."""
        writer = self.prepare(stream).writeStream.foreachBatch(self._on_batch)
        writer = writer.option(
            "checkpointLocation", (self.folder / CHECKPOINT_DIR).path
        )
        with _override_conf(
            stream.sparkSession, _get_state_store_conf(stream.sparkSession)
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including deduplication by ID."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    @abstractmethod
    def merge(self, delivery: str, batch: DataFrame) -> None:
        """Merge a micro-batch of prepared rows. Delivery names sort in batch order."""

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            # State is committed only as the batch is consumed, so even a replay must read it fully.
            batch.write.format("noop").mode("append").save()
            # Stateful queries disable AQE for their own shuffles, which have completed by now.
            with _override_conf(
                batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                self.merge(format_batch_name(batch_id), batch)
        finally:
            batch.unpersist()


def _get_state_store_conf(spark: SparkSession) -> dict[str, str]:
    """Return defaults for the state store and shuffle partition settings not set on the session.

    AQE cannot resize stateful shuffles, so they use one partition per core. A cluster may scale up
    later, so it gets at least Spark's default of 200.
    """
    cores = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.shuffle.partitions": str(
            cores if is_local(spark) else max(cores, 200)
        )
    }
    if spark.conf.get(STATE_PROVIDER_KEY, None) is None:
        settings |= STATE_DEFAULTS
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply settings. A query started in the block keeps them in its cloned session."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
