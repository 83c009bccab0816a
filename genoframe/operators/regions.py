"""Region filters for variants and reads. A record belongs to the region containing its start."""

import string
from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genoframe.functions.contigs import (
    MEGABASE,
    position_bin,
    is_numbered_contig,
    normalized_contig,
)
from genoframe.operators.intervals import (
    any_of,
    compute_depth_runs,
    point_semi_join,
    overlap_join,
    range_length,
)

# Reference-matching blocks are often a few thousand bases long.
VARIANT_JOIN_TILE = 4096


@dataclass(frozen=True)
class Region:
    """A half-open interval [start, end) on a contig."""

    contig: str
    start: int
    end: int

    @classmethod
    def parse(cls, text: str) -> "Region":
        """Read `contig:start:end`, as in chr17:41196311:41277499."""
        try:
            contig, start, end = text.rsplit(":", 2)
            return cls(contig, int(start), int(end))
        except ValueError:
            raise ValueError(f"expected contig:start:end, got {text!r}") from None

    def __str__(self) -> str:
        return f"{self.contig}:{self.start}:{self.end}"

    def holds_read(self) -> Column:
        """Check whether a flattened read starts in this region. Contig names must match exactly."""
        return (F.col("contig") == self.contig) & self._holds(F.col("pos"))

    def holds_record(self) -> Column:
        """Check whether a raw variant record starts in this region, ignoring contig prefixes."""
        same_contig = _strip_contig_prefix(
            F.col("reference_name")
        ) == _strip_contig_prefix(F.lit(self.contig))
        # A suffix filter can be pushed down to Parquet, but a regex cannot.
        suffix_matches = F.col("reference_name").endswith(
            self.contig.lstrip(string.ascii_lowercase)
        )
        return self._holds(F.col("start_pos")) & suffix_matches & same_contig

    def _holds(self, position: Column) -> Column:
        return (position >= self.start) & (position < self.end)


@dataclass(frozen=True)
class Locus:
    """A single position on a contig."""

    contig: str
    pos: int

    @classmethod
    def parse(cls, text: str) -> "Locus":
        """Parse `contig:position`, e.g. 11:6889648."""
        try:
            contig, pos = text.rsplit(":", 1)
            return cls(contig, int(pos))
        except ValueError:
            raise ValueError(f"expected contig:position, got {text!r}") from None

    def __str__(self) -> str:
        return f"{self.contig}:{self.pos}"


RegionLists = Mapping[str, Sequence[Region]]

# A job's region filter: one region for all sets, a list per set, or a table of regions.
RegionRequest = Region | RegionLists | DataFrame


def build_regions_table(spark: SparkSession, request: RegionRequest) -> DataFrame:
    """Convert a request to rows of reference_name, start_pos, end_pos and, if specified, set_id."""
    if isinstance(request, DataFrame):
        return request
    if isinstance(request, Region):
        return build_regions_table(spark, {"": [request]}).drop("set_id")
    rows = [
        (set_id, *astuple(region))
        for set_id, regions in request.items()
        for region in regions
    ]
    if not rows:
        raise ValueError("a scan needs at least one set with a region")
    column_names = ["set_id", "reference_name", "start_pos", "end_pos"]
    return spark.createDataFrame(pa.table(list(map(list, zip(*rows))), column_names))


@dataclass(frozen=True)
class VariantScan:
    """The raw variant records matching a request, along with the requested regions.

    `records` includes those on non-numbered contigs. `listed` has set_id, reference_name,
    start_pos and end_pos, or is None when scanning all contigs.
    """

    records: DataFrame
    listed: DataFrame | None

    @classmethod
    def of_table(cls, records: DataFrame, regions: DataFrame) -> "VariantScan":
        """Filter each set by its rows in a regions table. Contig names must match exactly."""
        ranges = regions.withColumnRenamed("set_id", "variant_set_id")
        join_keys = ["variant_set_id", "reference_name"]
        return cls(point_semi_join(records, "start_pos", ranges, join_keys), regions)

    @classmethod
    def of_lists(cls, records: DataFrame, region_lists: RegionLists) -> "VariantScan":
        """Filter each set by a short list of regions, using Parquet predicate pushdown."""
        filtered = records.filter(
            _build_region_list_predicate(
                "variant_set_id", region_lists, Region.holds_record
            )
        )
        return cls(filtered, build_regions_table(records.sparkSession, region_lists))

    @classmethod
    def of_genome(cls, records: DataFrame) -> "VariantScan":
        """Scan all contigs."""
        return cls(records, None)

    @property
    def regions(self) -> DataFrame:
        """The requested regions, defaulting to each contig from position 0 to its last record."""
        if self.listed is not None:
            return self.listed
        return self.records.groupBy(
            F.col("variant_set_id").alias("set_id"), "reference_name"
        ).agg(
            F.lit(0).cast("long").alias("start_pos"),
            (F.max("start_pos") + 1).alias("end_pos"),
        )

    def requested(self, bin_width: int = MEGABASE) -> DataFrame:
        """Return n_bins and bases_requested per variant_set_id, without merging overlaps."""
        n_bins = (
            position_bin(F.col("end_pos") - 1, bin_width)
            - position_bin("start_pos", bin_width)
            + 1
        )
        return (
            self.regions.filter(range_length() > 0)
            .groupBy(F.col("set_id").alias("variant_set_id"))
            .agg(
                F.sum(n_bins).alias("n_bins"),
                F.sum(range_length()).alias("bases_requested"),
            )
        )

    def distinct_bases(self) -> DataFrame:
        """Count the distinct positions in any region (bases_distinct) per variant_set_id."""
        return (
            compute_depth_runs(self.regions, ["set_id", "reference_name"])
            .groupBy(F.col("set_id").alias("variant_set_id"))
            .agg(F.sum(range_length()).alias("bases_distinct"))
        )

    def delivered(self) -> DataFrame:
        """Count all records (n_read) and those on numbered contigs (n_kept) per variant_set_id."""
        return self.records.groupBy("variant_set_id").agg(
            F.count("*").alias("n_read"),
            F.count_if(is_numbered_contig("reference_name")).alias("n_kept"),
        )

    def totals(self, bin_width: int = MEGABASE) -> dict[str, int]:
        """Sum the counts from `requested` and `delivered` across all sets."""
        counts = self.requested(bin_width).unionByName(
            self.delivered(), allowMissingColumns=True
        )
        sums = [
            F.sum(name).alias(name) for name in counts.drop("variant_set_id").columns
        ]
        return counts.agg(*sums).fillna(0).first().asDict()


def join_overlapping_records(records: DataFrame, regions: DataFrame) -> DataFrame:
    """Join each raw record to every region of its set that it overlaps, wherever it starts."""
    ranges = regions.withColumnRenamed("set_id", "variant_set_id")
    return overlap_join(
        records, ranges, ["variant_set_id", "reference_name"], VARIANT_JOIN_TILE
    )


def to_read_region_columns(regions: DataFrame) -> DataFrame:
    """Rename a regions table's set and contig columns to match the flattened reads schema."""
    return regions.withColumnsRenamed(
        {"set_id": "read_group_set_id", "reference_name": "contig"}
    )


def filter_reads_by_regions(reads: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the reads that start in one of their set's regions."""
    return point_semi_join(
        reads, "pos", to_read_region_columns(regions), ["read_group_set_id", "contig"]
    )


def filter_reads_by_region_lists(
    reads: DataFrame, region_lists: RegionLists
) -> DataFrame:
    """Like `filter_reads_by_regions` for short region lists, using Parquet predicate pushdown."""
    return reads.filter(
        _build_region_list_predicate(
            "read_group_set_id", region_lists, Region.holds_read
        )
    )


def _build_region_list_predicate(
    set_column: str, region_lists: RegionLists, in_region: Callable[[Region], Column]
) -> Column:
    predicates = [
        (F.col(set_column) == set_id) & in_region(region)
        for set_id, regions in region_lists.items()
        for region in regions
    ]
    if not predicates:
        raise ValueError("a scan needs at least one set with a region")
    return any_of(predicates)


def _strip_contig_prefix(name: Column) -> Column:
    return F.coalesce(normalized_contig(name), name)
