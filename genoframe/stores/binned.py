"""Tables partitioned by set, contig and genomic bin, with partition pruning for region queries.

Each row is binned by its start position, regardless of its length. A bin index next to the table
records the extent of each bin's rows. Queries consult the index first, so they list and read only
matching directories, and a long row adds only its own bin to the scan.

A table with few bins has one partition per bin. The overhead of a file is comparable to thousands
of rows, so larger tables group a set's adjacent bins into one partition, a *pack*, until it reaches
a target row count.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genoframe.functions.contigs import MEGABASE, position_bin
from genoframe.operators.groups import join_group_aggregate, hint_join_by_size
from genoframe.operators.intervals import (
    points_to_ranges,
    prefilter_by_ranges,
    overlap_join,
)
from genoframe.sources.folders import Folder, checkpointed

# Queries matching more bins than this read from the table root and rely on filters alone.
MAX_OPENED_BINS = 100_000

# Tables with more bins than this are partitioned by pack instead of by bin.
MAX_BIN_FOLDERS = 256


@dataclass(frozen=True)
class BinnedTable:
    """A binned table `name` under `home`, with a `set_column`, a contig and a `start` column."""

    home: Folder
    name: str
    schema: str
    set_column: str
    start: str
    pack_rows: int = 2**16

    def write(
        self, df: DataFrame, end: Column, bin_width: int, *aggregates: Column
    ) -> None:
        """Write the rows sorted by position, and a bin index with the given aggregates.

        Each partition is written by one task as a single file, unless it is large enough to split.
        """
        bin_keys = [self.set_column, "contig", "bin"]
        binned = df.withColumn("bin", position_bin(self.start, bin_width))
        packs = checkpointed(self._packs(binned.groupBy(bin_keys).count()))
        pack_keys = [self.set_column, "pack"]
        n_bins, n_packs = packs.agg(
            F.count("*"), F.count_distinct(F.struct(*pack_keys))
        ).first()
        if n_bins <= MAX_BIN_FOLDERS:
            partition_keys = bin_keys
            rebalanced = binned.hint("rebalance", *bin_keys)
        else:
            packed = join_group_aggregate(
                binned, hint_join_by_size(packs, n_bins), bin_keys
            )
            partition_keys = pack_keys
            rebalanced = packed.hint("rebalance", n_packs, *pack_keys)
        sorted_df = rebalanced.sortWithinPartitions(
            *dict.fromkeys([*partition_keys, *bin_keys, self.start])
        )
        sorted_df.write.partitionBy(partition_keys).parquet(self._root)
        relative_path = F.substring_index(
            "_metadata.file_path", "/", -len(partition_keys) - 1
        )
        partition_dir = F.substring_index(
            relative_path, "/", len(partition_keys)
        ).alias("folder")
        self._read([self._root], partition_dir).groupBy(*bin_keys, "folder").agg(
            *aggregates,
            F.min(self.start).alias("first_pos"),
            F.max(self.start).alias("last_pos"),
            F.max(end).alias("reach"),
        ).write.parquet((self.home / "bins").path)

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return (self.home / "bins").exists()

    def rows(self) -> DataFrame:
        """Return all rows, including the bin column."""
        return self._read([self._root])

    def bins(self) -> DataFrame:
        """Return aggregates, first_pos and `reach` (max end) per set, contig and non-empty bin."""
        return self._bins().drop("folder", "last_pos")

    def near(
        self, ranges: DataFrame, sets: Sequence[str] = (), reaching: bool = False
    ) -> DataFrame:
        """Read the bins that may contain rows starting in a range, or overlapping it if `reaching`.

        `ranges` must have contig, start_pos and end_pos columns. Without the set column, the ranges
        apply to all `sets`, or to every set if none is given.
        """
        track_keys = [self.set_column, "contig"]
        exclusive_start_bound = F.col("last_pos") + 1
        join_keys = [name for name in track_keys if name in ranges.columns]
        bins = self._bins().filter(
            F.col(self.set_column).isin(*sets) if sets else F.lit(True)
        )
        end = (
            F.greatest("reach", exclusive_start_bound)
            if reaching
            else exclusive_start_bound
        )
        extents = bins.withColumns({"start_pos": F.col("first_pos"), "end_pos": end})
        overlaps = overlap_join(
            extents,
            ranges.select(*join_keys, "start_pos", "end_pos"),
            join_keys,
            MEGABASE,
        )
        matched_bins = overlaps.select(
            *track_keys, F.col("bin").alias("pos"), "folder"
        ).distinct()
        collected_bins = matched_bins.limit(MAX_OPENED_BINS + 1).toArrow()
        paths = [self._root]
        if len(collected_bins) <= MAX_OPENED_BINS:
            matched_bins = self.home.spark.createDataFrame(collected_bins)
            partition_dirs = collected_bins["folder"].unique().to_pylist()
            paths = [
                f"{self._root}/{unquote(partition_dir)}"
                for partition_dir in partition_dirs
            ]
        return prefilter_by_ranges(
            self._read(paths), "bin", points_to_ranges(matched_bins), track_keys
        )

    @property
    def _root(self) -> str:
        return (self.home / self.name).path

    def _bins(self) -> DataFrame:
        return self.home.spark.read.parquet((self.home / "bins").path)

    def _packs(self, sizes: DataFrame) -> DataFrame:
        """Assign each bin a `pack` number within its set by cumulative `count`, dropping `count`."""
        window = Window.partitionBy(self.set_column).orderBy("contig", "bin")
        row_offset = F.sum("count").over(window) - F.col("count")
        return sizes.withColumn("pack", position_bin(row_offset, self.pack_rows)).drop(
            "count"
        )

    def _read(self, paths: Sequence[str], *extra: Column) -> DataFrame:
        spark = self.home.spark
        schema = f"{self.schema}, bin bigint"
        if not paths:
            return spark.createDataFrame([], schema).limit(0)
        df = spark.read.schema(schema).option("basePath", self._root).parquet(*paths)
        # Empty partition values are read back as null. These keys are never null, so restore them.
        string_partition_keys = (
            [self.set_column] if "pack" in df.columns else [self.set_column, "contig"]
        )
        return df.select("*", *extra).drop("pack").fillna("", string_partition_keys)
