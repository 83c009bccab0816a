"""Streaming jobs over variant records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoframe.functions.genotypes import carrier_ids
from genoframe.functions.variants import site_key
from genoframe.operators.carriers import (
    CarrierMatrix,
    SampleIndex,
    collect_distinct_carriers,
)
from genoframe.operators.groups import deduplicate
from genoframe.operators.intervals import prefilter_by_ranges
from genoframe.operators.similarity import (
    compute_upper_triangle_cells,
    with_callset_ids,
)
from genoframe.sources import schemas
from genoframe.sources.folders import Folder
from genoframe.sources.variants import normalize_contigs
from genoframe.stores.incremental import IncrementalTable, sum_by_key, keeping_all
from genoframe.streaming.job import StreamJob

_RECORDS_SCHEMA = """variant_id string, variant_set_id string, site_key binary, contig string,
    start_pos bigint, n_carriers int"""
_MATCHES_SCHEMA = """left_variant_id string, right_variant_id string, contig string, start_pos bigint,
    n_carriers int"""


class CohortMatcher(StreamJob):
    """Joins left and right records on site and appends each matching pair exactly once.

    Each micro-batch is joined with the stored records at nearby positions. Unlike a stream-stream
    join, this join is replanned for every batch, so a skewed site can be split across tasks.
    """

    input_schema = schemas.GENOTYPE_RECORDS_SCHEMA

    def __init__(self, folder: Folder, left_set: str, right_set: str):
        super().__init__(folder)
        self.left_set = left_set
        self.right_set = right_set
        sort_cols = ["contig", "start_pos", "variant_id"]
        self.records = IncrementalTable(
            folder / "records", _RECORDS_SCHEMA, keeping_all, order=sort_cols
        )
        self.matches = IncrementalTable(
            folder / "matches", _MATCHES_SCHEMA, keeping_all
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        cohort_records = stream.filter(
            F.col("variant_set_id").isin(self.left_set, self.right_set)
        )
        records = normalize_contigs(cohort_records).select(
            "variant_id",
            "variant_set_id",
            site_key().alias("site_key"),
            "contig",
            "start_pos",
            F.size(carrier_ids()).alias("n_carriers"),
        )
        return deduplicate(records, "variant_id")

    def merge(self, delivery: str, batch: DataFrame) -> None:
        batch_ranges = batch.withColumn("end_pos", F.col("start_pos") + 1)
        stored = prefilter_by_ranges(
            self.records.read(), "start_pos", batch_ranges, ["contig"]
        )
        matches = self._join(batch, stored.union(batch)).union(
            self._join(stored, batch)
        )
        # Commit matches first, so stored records never include a batch with uncommitted matches.
        self.matches.merge(delivery, matches)
        self.records.merge(delivery, batch)

    def result(self) -> DataFrame:
        return self.matches.read()

    def _join(self, left_records: DataFrame, right_records: DataFrame) -> DataFrame:
        left = left_records.filter(F.col("variant_set_id") == self.left_set).alias("l")
        right = right_records.filter(F.col("variant_set_id") == self.right_set).alias(
            "r"
        )
        return left.join(right, "site_key").selectExpr(
            "l.variant_id AS left_variant_id",
            "r.variant_id AS right_variant_id",
            "l.contig",
            "l.start_pos",
            "l.n_carriers + r.n_carriers AS n_carriers",
        )


class SimilarityTracker(StreamJob):
    """Maintains the count of shared variant records for each pair callset_a <= callset_b."""

    input_schema = schemas.GENOTYPE_RECORDS_SCHEMA

    def __init__(self, folder: Folder, callsets: DataFrame):
        super().__init__(folder)
        self.samples = SampleIndex.of(callsets)
        self.pairs = IncrementalTable(
            folder / "pairs",
            "callset_a string, callset_b string, shared bigint",
            sum_by_key("callset_a", "callset_b"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return collect_distinct_carriers(normalize_contigs(stream))

    def merge(self, delivery: str, batch: DataFrame) -> None:
        cells = compute_upper_triangle_cells(
            CarrierMatrix.from_lists(batch, self.samples)
        )
        self.pairs.merge(delivery, with_callset_ids(cells, self.samples))

    def result(self) -> DataFrame:
        return self.pairs.read()
