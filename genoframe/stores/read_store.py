"""Reads organized by read group set, contig and genomic bin, so region queries can prune bins.

Every read job can use such a store, or unbinned ingested reads, in place of the source table. Both
preserve unmapped reads and duplicate counts, so the results are the same.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from genoframe.functions.contigs import MEGABASE
from genoframe.functions.reads import (
    has_unknown_operation,
    is_mapped,
    read_end,
    read_length,
)
from genoframe.operators.groups import (
    find_duplicate_keys,
    hint_join_by_size,
    drop_rare_duplicates,
)
from genoframe.operators.regions import (
    Region,
    RegionRequest,
    to_read_region_columns,
    build_regions_table,
)
from genoframe.session import run_concurrently
from genoframe.sources.folders import Folder
from genoframe.sources.reads import FLAT_READS_SCHEMA, flatten_reads
from genoframe.sources.schemas import ALIGNED_READS_SCHEMA
from genoframe.sources.tables import Tables
from genoframe.stores.binned import BinnedTable

_COUNTED_READS_SCHEMA = f"{FLAT_READS_SCHEMA}, n_copies bigint"
_INGESTED = "_INGESTED"


def fetch_reads(
    tables: Tables,
    store_path: str | None,
    request: RegionRequest | None = None,
    sets: Sequence[str] = (),
    reaching: bool = False,
) -> DataFrame:
    """Load the flattened candidate reads for a job to filter, preserving source duplicates.

    Returns all reads of `sets`, including unmapped ones, from the source table or `store_path`.
    Only a `ReadStore` prunes by `request`, returning the reads selected by `ReadStore.near`.
    """
    if store_path is None:
        return tables.reads(*sets)
    if (ingested := IngestedReads(Folder(tables.spark, store_path))).is_complete():
        return _filter_by_read_group_sets(
            ingested.reads().unionByName(flatten_reads(ingested.quarantine())), sets
        )
    store = ReadStore.open(tables.spark, store_path)
    reads = (
        store.all_reads(sets)
        if request is None
        else store.near(request, sets, reaching)
    )
    copies = F.explode(F.array_repeat(F.lit(True), F.col("n_copies").cast("int")))
    return reads.withColumn("n_copies", copies).select(
        StructType.fromDDL(FLAT_READS_SCHEMA).names
    )


@dataclass(frozen=True)
class IngestedReads:
    """A directory that splits all source rows into flattened `reads` and `quarantine` tables."""

    folder: Folder

    @classmethod
    def create(cls, raw_reads: DataFrame, path: str) -> "IngestedReads":
        """Write both tables. Neither may already exist."""
        folder = Folder(raw_reads.sparkSession, path)
        has_invalid_cigar = has_unknown_operation(F.col("alignment.cigar"))
        valid_reads = flatten_reads(raw_reads.filter(~has_invalid_cigar))
        run_concurrently(
            folder.spark,
            lambda: valid_reads.write.parquet((folder / "reads").path),
            lambda: raw_reads.filter(has_invalid_cigar).write.parquet(
                (folder / "quarantine").path
            ),
        )
        folder.create_marker(_INGESTED)
        return cls(folder)

    def is_complete(self) -> bool:
        """Return whether `create` finished writing both tables."""
        return (self.folder / _INGESTED).exists()

    def reads(self) -> DataFrame:
        """Return the flattened reads whose CIGAR operations are all recognized."""
        return self.folder.spark.read.schema(FLAT_READS_SCHEMA).parquet(
            (self.folder / "reads").path
        )

    def quarantine(self) -> DataFrame:
        """Return the reads with an unknown CIGAR operation, in the source schema."""
        reader = self.folder.spark.read.schema(ALIGNED_READS_SCHEMA)
        return reader.parquet((self.folder / "quarantine").path)


@dataclass(frozen=True)
class ReadStore:
    """A directory with three tables: `mapped` reads, `unmapped` reads and the `bins` index."""

    folder: Folder

    @classmethod
    def create(
        cls, reads: DataFrame, path: str, bin_width: int = MEGABASE
    ) -> "ReadStore":
        """Deduplicate flattened reads and store them binned by position at an unused `path`."""
        mapped = reads.filter(is_mapped())
        unmapped = reads.filter(~is_mapped())
        bin_aggs = F.count("*").alias("n_reads"), F.sum(read_length()).alias("n_bases")
        folder = Folder(reads.sparkSession, path)
        with folder.publishing() as output_dir:
            table = cls(output_dir)._table
            run_concurrently(
                folder.spark,
                lambda: table.write(
                    _deduplicate_with_counts(mapped), read_end(), bin_width, *bin_aggs
                ),
                lambda: _deduplicate_with_counts(unmapped).write.parquet(
                    (output_dir / "unmapped").path
                ),
            )
        return cls(folder)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "ReadStore":
        """Open a store that `create` has finished writing at `path`."""
        folder = Folder(spark, path)
        if not (folder.is_published() and (folder / "mapped").exists()):
            raise FileNotFoundError(f"{path} holds no read store")
        return cls(folder)

    def mapped(self) -> DataFrame:
        """Return all mapped reads with their bin and source occurrence count (n_copies)."""
        return self._table.rows()

    def unmapped(self) -> DataFrame:
        """Return reads without a contig or position. n_copies defaults to 1 if not stored."""
        reader = self.folder.spark.read.schema(_COUNTED_READS_SCHEMA)
        return reader.parquet((self.folder / "unmapped").path).fillna({"n_copies": 1})

    def all_reads(self, sets: Sequence[str] = ()) -> DataFrame:
        """Return mapped and unmapped reads of `sets` (default: all), pruning other sets' bins."""
        return _filter_by_read_group_sets(
            self.mapped().drop("bin").unionByName(self.unmapped()), sets
        )

    def bins(self) -> DataFrame:
        """Return n_reads, n_bases, first_pos and `reach` (max read end) per set, contig and bin."""
        return self._table.bins()

    def near(
        self, request: RegionRequest, sets: Sequence[str] = (), reaching: bool = False
    ) -> DataFrame:
        """Scan only the bins whose reads may start in a region or, with `reaching`, overlap it."""
        ranges = to_read_region_columns(build_regions_table(self.folder.spark, request))
        return self._table.near(ranges, sets, reaching)

    def starting_in(self, set_id: str, region: Region) -> DataFrame:
        """Return the reads of a read group set that start in `region`."""
        return self.near(region, [set_id]).filter(region.holds_read())

    def overlapping(self, set_id: str, region: Region) -> DataFrame:
        """Return the reads of a read group set that overlap `region`."""
        start = F.greatest("pos", F.lit(region.start))
        end = F.least(read_end(), F.lit(region.end))
        return self.near(region, [set_id], reaching=True).filter(start < end)

    @property
    def _table(self) -> BinnedTable:
        return BinnedTable(
            self.folder, "mapped", _COUNTED_READS_SCHEMA, "read_group_set_id", "pos"
        )


def _filter_by_read_group_sets(reads: DataFrame, sets: Sequence[str]) -> DataFrame:
    return reads.filter(F.col("read_group_set_id").isin(*sets)) if sets else reads


def _deduplicate_with_counts(reads: DataFrame) -> DataFrame:
    """Deduplicate by read_id, recording the number of occurrences in n_copies."""
    duplicate_keys = find_duplicate_keys(reads, "read_id")
    deduplicated = drop_rare_duplicates(reads, "read_id", duplicate_keys)
    counts = hint_join_by_size(duplicate_keys, duplicate_keys.count())
    return deduplicated.join(counts, "read_id", "left").fillna({"n_copies": 1})
