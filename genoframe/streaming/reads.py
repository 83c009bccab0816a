"""Streaming jobs over reads arriving from the sequencer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoframe.functions.contigs import MEGABASE
from genoframe.operators import depth, pileups, tumor_normal
from genoframe.operators.bases import (
    DEFAULT_CALLING_CONFIG,
    LOCUS_KEYS,
    AlleleCallingConfig,
    pack_base_counts,
)
from genoframe.operators.groups import deduplicate
from genoframe.sources import schemas
from genoframe.sources.folders import Folder
from genoframe.sources.reads import flatten_reads
from genoframe.stores.incremental import (
    IncrementalTable,
    sum_by_key,
    keep_latest_by_key,
)
from genoframe.streaming.job import StreamJob

_CALL_COLUMNS = (
    "normal_depth",
    "tumor_depth",
    "normal_alleles",
    "tumor_alleles",
    "differs",
)


class CoverageTracker(StreamJob):
    """Maintains read and base counts per set and bin, splitting reads at bin boundaries."""

    input_schema = schemas.PLACED_READS_SCHEMA

    def __init__(self, folder: Folder, bin_width: int = MEGABASE):
        super().__init__(folder)
        self.bin_width = bin_width
        self.bins = IncrementalTable(
            folder / "bins",
            "read_group_set_id string, contig string, bin bigint, n_reads bigint, n_bases bigint",
            sum_by_key(*depth.TRACK_KEYS, "bin"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate(
            depth.get_read_spans(flatten_reads(stream), "read_id"), "read_id"
        )

    def merge(self, delivery: str, batch: DataFrame) -> None:
        self.bins.merge(delivery, depth.compute_bin_coverage(batch, self.bin_width))

    def result(self) -> DataFrame:
        return self.bins.read().withColumn(
            "coverage", F.col("n_bases") / self.bin_width
        )


class TumorNormalTracker(StreamJob):
    """Updates each tumor/normal pair's allele calls at a panel of loci as reads arrive.

    Only reads with a quality-passing base at a locus are kept in state. `counts` holds their base
    counts, and each micro-batch upserts `calls` at the positions where it adds bases.
    """

    input_schema = schemas.SCORED_READS_SCHEMA

    def __init__(
        self,
        folder: Folder,
        loci: DataFrame,
        pairs: DataFrame,
        rules: AlleleCallingConfig = DEFAULT_CALLING_CONFIG,
    ):
        super().__init__(folder)
        self.loci = loci
        self.pairs = pairs
        self.rules = rules
        self.counts = IncrementalTable(
            folder / "counts",
            "read_group_set_id string, contig string, pos bigint, base string, n_bases bigint",
            sum_by_key(*LOCUS_KEYS, "base"),
        )
        self.calls = IncrementalTable(
            folder / "calls",
            """tumor_set_id string, contig string, pos bigint, normal_depth bigint,
            tumor_depth bigint, normal_alleles string, tumor_alleles string, differs boolean,
            delivery string""",
            keep_latest_by_key("delivery", "tumor_set_id", "contig", "pos"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return pileups.get_passing_bases_at_loci(
            flatten_reads(stream), self.loci, self.rules
        )

    def merge(self, delivery: str, batch: DataFrame) -> None:
        self.counts.merge(delivery, pileups.count_bases(batch))
        updated_positions = batch.select("contig", "pos").distinct()
        counts = self.counts.read().join(
            updated_positions, ["contig", "pos"], "left_semi"
        )
        comparison = tumor_normal.compare_base_counts(
            pack_base_counts(counts), self.pairs, self.rules
        )
        calls = comparison.select("tumor_set_id", "contig", "pos", *_CALL_COLUMNS)
        self.calls.merge(delivery, calls.withColumn("delivery", F.lit(delivery)))

    def result(self) -> DataFrame:
        locus_calls = self.calls.read().join(self.loci, ["contig", "pos"])
        return locus_calls.select("locus_id", "tumor_set_id", *_CALL_COLUMNS)
