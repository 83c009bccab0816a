"""Streaming jobs over the variant feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoframe.functions.arrays import list_length
from genoframe.operators.groups import deduplicate
from genoframe.sources import schemas
from genoframe.sources.feed import ACCEPTED, MISFIT, REJECTED, parse_feed
from genoframe.sources.folders import Folder
from genoframe.stores.incremental import IncrementalTable, sum_by_key
from genoframe.stores.variant_store import VariantStore
from genoframe.streaming.job import StreamJob


class FeedUpserter(StreamJob):
    """Upserts the latest version of each record into a `VariantStore` and quarantines bad lines."""

    input_schema = schemas.TABLE_SCHEMAS["variant_feed"]

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.store = VariantStore(folder.spark, folder.path)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate(stream, "line_id")

    def merge(self, delivery: str, batch: DataFrame) -> None:
        self.store.apply_feed(delivery, batch)

    def result(self) -> DataFrame:
        return self.store.variants()


class FeedMetricsTracker(StreamJob):
    """Counts feed lines by status, and the calls in accepted lines, per UTC hour of receipt."""

    input_schema = schemas.TABLE_SCHEMAS["variant_feed"]

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.hours = IncrementalTable(
            folder / "hours",
            """hour_start timestamp, n_lines bigint, n_rejected bigint, n_misfit bigint,
            n_accepted bigint, n_calls bigint""",
            sum_by_key("hour_start"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        n_calls = list_length("record.calls").alias("n_calls")
        lines = parse_feed(stream).select("line_id", "received_at", "status", n_calls)
        return deduplicate(lines, "line_id")

    def merge(self, delivery: str, batch: DataFrame) -> None:
        counts = batch.groupBy(
            F.window("received_at", "1 hour")["start"].alias("hour_start")
        ).agg(
            F.count("*").alias("n_lines"),
            *(
                F.count_if(F.col("status") == status).alias(f"n_{status}")
                for status in (REJECTED, MISFIT, ACCEPTED)
            ),
            F.sum("n_calls").alias("n_calls"),
        )
        self.hours.merge(delivery, counts)

    def result(self) -> DataFrame:
        return self.hours.read()
