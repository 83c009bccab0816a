"""Genome-wide read depth, updated incrementally with each delivery of reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoframe.operators.depth import TRACK_KEYS, get_read_spans
from genoframe.operators.intervals import (
    compute_depth_runs,
    explode_positions,
    prefilter_by_ranges,
    range_length,
)
from genoframe.sources.folders import Folder
from genoframe.stores.incremental import IncrementalTable, keeping_all

_RANGE_SCHEMA = (
    "read_group_set_id string, contig string, start_pos bigint, end_pos bigint"
)


class DepthStore:
    """Run-length encoded depth of deduplicated reads, with a ledger of reads already counted."""

    def __init__(self, spark: SparkSession, path: str):
        root = Folder(spark, path)
        self.ledger = IncrementalTable(
            root / "reads",
            f"read_id string, {_RANGE_SCHEMA}",
            keeping_all,
            order=[*TRACK_KEYS, "start_pos", "read_id"],
        )
        self.runs = IncrementalTable(
            root / "depth", f"{_RANGE_SCHEMA}, depth bigint", _sum_depth_runs
        )

    def deliveries(self) -> list[str]:
        """Return the names of fully applied deliveries, oldest first."""
        return self.runs.deliveries()

    def merge(self, delivery: str, reads: DataFrame) -> None:
        """Idempotently merge flattened reads, skipping those seen in earlier deliveries.

        New reads are committed to the ledger first and depth is computed from the ledger, so a
        failure between the two steps neither loses nor double-counts reads. Duplicates have the
        same coordinates, so the ledger lookup is limited to the delivery's sets and ranges.
        """
        spans = get_read_spans(reads, "read_id").filter(range_length() > 0)
        seen_read_ids = prefilter_by_ranges(
            self.ledger.read(), "start_pos", spans, TRACK_KEYS
        ).select("read_id")
        self.ledger.merge(
            delivery, spans.distinct().join(seen_read_ids, "read_id", "left_anti")
        )
        applied_deliveries = set(self.deliveries())
        for name in self.ledger.deliveries():
            if name not in applied_deliveries:
                self.runs.merge(
                    name,
                    compute_depth_runs(self.ledger.read_delivery(name), TRACK_KEYS),
                )

    def depths(self) -> DataFrame:
        """Return the depth at every covered position of each read group set."""
        return explode_positions(self.runs.read()).select(*TRACK_KEYS, "pos", "depth")


def _sum_depth_runs(runs: DataFrame) -> DataFrame:
    return compute_depth_runs(runs, TRACK_KEYS, {"depth": F.col("depth")})
