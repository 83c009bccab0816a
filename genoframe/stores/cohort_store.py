"""Persisted cohorts, which jobs can read instead of the source tables with identical results.

Variants are saved in the stored schema, along with their original contig names, in one of three
layouts. An *ingested table* is a plain Parquet table with a hidden catalog in `_cohorts`. A
*snapshot* has that table in `variants`, next to the catalog. A *store* is a snapshot partitioned by
set, contig and bin, so that region queries read only the bins they need.

The catalog holds the `callsets`, the read and dropped row counts of all `sets`, and the coordinates
of every `dropped` row, so that any scan reports the same counts as on the source. It is committed
only after all writes finish, and a directory with unrelated content is never written to.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoframe.functions.contigs import MEGABASE, is_numbered_contig, normalized_contig
from genoframe.functions.genotypes import call_count
from genoframe.operators.groups import ensure_min_partitions
from genoframe.operators.regions import (
    RegionLists,
    RegionRequest,
    VariantScan,
    build_regions_table,
)
from genoframe.session import run_concurrently
from genoframe.sources.folders import Folder
from genoframe.sources.schemas import CALLSETS_SCHEMA, VARIANT_RECORDS_SCHEMA
from genoframe.sources.tables import Tables
from genoframe.sources.variants import (
    RECORD_COLUMNS,
    STORED_VARIANTS_SCHEMA,
    to_stored_schema,
)
from genoframe.stores.binned import BinnedTable

log = logging.getLogger(__name__)

_SAVED_VARIANTS_SCHEMA = f"{STORED_VARIANTS_SCHEMA}, delivered_contig string"
_INGEST_COUNTS_SCHEMA = "variant_set_id string, n_read bigint, n_dropped bigint"
_HIDDEN_CATALOG, _SET_MARK = "_cohorts", "set-"
_SAVED_TABLES = ("variant_records", "callsets")

# Variant records are wide (one call per sample), so fewer rows are needed per file.
_PACK_ROWS = 2**13


def open_cohorts(
    tables: Tables,
    sets: Sequence[str] = (),
    store: str | None = None,
    snapshot: str | None = None,
) -> "Cohorts":
    """Open the given sets (default: all) from the source, or any layout at `store` or `snapshot`.

    A `store` must exist, whereas a `snapshot` is created if its directory is missing or empty.
    """
    if store and snapshot:
        raise ValueError("give either a store or a snapshot")
    source_cohorts = Cohorts(tables, tuple(sets))
    if snapshot and Folder(tables.spark, snapshot).is_vacant():
        return source_cohorts.save_snapshot(snapshot)
    return (
        SavedCohorts.open(tables, sets, store or snapshot)
        if store or snapshot
        else source_cohorts
    )


def open_cohort_tables(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> Tables:
    """Open the source tables for a genome-wide job, reading cohorts from `store` if given."""
    return SavedTables(spark, data_dir, store) if store else Tables(spark, data_dir)


@dataclass(frozen=True)
class Cohorts:
    """Source variant records and samples for the given `sets`, or for all sets if none is given."""

    tables: Tables
    sets: tuple[str, ...]

    def records(
        self, request: RegionRequest | None = None, reaching: bool = False
    ) -> DataFrame:
        """Return a superset of the rows that start in `request`, or overlap it if `reaching`.

        Rows on unnumbered contigs are included.
        """
        return self._chosen(self.tables["variant_records"])

    def scan(self, regions: RegionLists | DataFrame | None = None) -> VariantScan:
        """Scan the records that start in their set's regions, or all contigs if none are given."""
        if regions is None:
            return VariantScan.of_genome(self.records())
        build_scan = (
            VariantScan.of_table
            if isinstance(regions, DataFrame)
            else VariantScan.of_lists
        )
        return build_scan(self.records(regions), regions)

    def callsets(self) -> DataFrame:
        """Return the callsets (samples) of the selected sets."""
        return self._chosen(self.tables["callsets"])

    def has_callsets(self) -> bool:
        """Return whether callsets are available; records can be saved without them."""
        return self.tables.has("callsets")

    def accounts(self) -> DataFrame:
        """Count all rows (n_read) and rows on unnumbered contigs (n_dropped) per non-empty set."""
        n_dropped = F.count_if(~is_numbered_contig("reference_name")).alias("n_dropped")
        return (
            self.records()
            .groupBy("variant_set_id")
            .agg(F.count("*").alias("n_read"), n_dropped)
        )

    def save_table(self, path: str) -> "SavedCohorts":
        """Write an ingested table to a new directory."""
        self._stored_shape(ensure_min_partitions(self.records())).write.parquet(path)
        with (
            Folder(self.tables.spark, path) / _HIDDEN_CATALOG
        ).publishing() as staging_dir:
            self._write_catalog(staging_dir)
        return SavedCohorts.open(self.tables, self.sets, path)

    def save_snapshot(self, path: str) -> "SavedCohorts":
        """Write a snapshot to a new or empty directory."""
        with Folder(self.tables.spark, path).publishing() as staging_dir:
            self._stored_shape(ensure_min_partitions(self.records())).write.parquet(
                (staging_dir / "variants").path
            )
            self._write_catalog(staging_dir)
        log.info(
            "Wrote a snapshot of %s to %s", ", ".join(self.sets) or "all sets", path
        )
        return SavedCohorts.open(self.tables, self.sets, path)

    def save_store(self, path: str, bin_width: int = MEGABASE) -> "SavedCohorts":
        """Write a binned store to a new or empty directory."""
        aggregates = F.count("*").alias("n_records"), F.sum(call_count()).alias(
            "n_calls"
        )
        with Folder(self.tables.spark, path).publishing() as staging_dir:
            variants = self._stored_shape(self.records())
            _get_variants_table(staging_dir).write(
                variants, F.col("end_pos"), bin_width, *aggregates
            )
            self._write_catalog(staging_dir)
        return SavedCohorts.open(self.tables, self.sets, path)

    def _write_catalog(self, catalog_dir: Folder) -> None:
        dropped_records = self.records().filter(~is_numbered_contig("reference_name"))
        dropped_positions = dropped_records.select(
            "variant_id", "variant_set_id", "reference_name", "start_pos"
        )
        catalog_tables = {"sets": self.accounts(), "dropped": dropped_positions}
        if self.has_callsets():
            catalog_tables["callsets"] = self.callsets()
        writes = (
            partial(df.write.parquet, (catalog_dir / name).path)
            for name, df in catalog_tables.items()
        )
        run_concurrently(catalog_dir.spark, *writes)
        for set_id in set(self.sets):
            (catalog_dir / "taken_of").create_marker(_SET_MARK + quote(set_id, safe=""))

    def _chosen(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col("variant_set_id").isin(*self.sets)) if self.sets else df

    @staticmethod
    def _stored_shape(records: DataFrame) -> DataFrame:
        return to_stored_schema(
            records.withColumn("delivered_contig", F.col("reference_name"))
        )


@dataclass(frozen=True)
class SavedCohorts(Cohorts):
    """Persisted cohorts. `tables` is read only as a fallback when no callsets were saved."""

    table: Folder
    catalog: Folder

    @classmethod
    def open(cls, tables: Tables, sets: Sequence[str], path: str) -> "SavedCohorts":
        """Open cohorts saved in any layout, failing if a requested set was excluded on save."""
        folder = Folder(tables.spark, path)
        if (folder / _HIDDEN_CATALOG).is_published():
            table, catalog = folder, folder / _HIDDEN_CATALOG
        elif folder.is_published() and {"variants", "sets", "dropped"} <= set(
            folder.names()
        ):
            table, catalog = folder / "variants", folder
        elif folder.is_vacant():
            raise FileNotFoundError(f"no cohorts are saved at {path}")
        else:
            raise FileExistsError(
                f"{path} holds something other than completely saved cohorts"
            )
        saved_sets = [
            unquote(name.removeprefix(_SET_MARK))
            for name in (catalog / "taken_of").names()
        ]
        if saved_sets and (missing_sets := set(sets) - set(saved_sets)):
            raise ValueError(f"what is saved at {path} lacks {sorted(missing_sets)}")
        return cls(tables, tuple(sets or saved_sets), table, catalog)

    def variants(
        self, request: RegionRequest | None = None, reaching: bool = False
    ) -> DataFrame:
        """Return the saved variants. For a store, `request` prunes bins via `BinnedTable.near`."""
        spark = self.tables.spark
        binned_table = _get_variants_table(self.catalog)
        if not binned_table.exists():
            return self._chosen(
                spark.read.schema(_SAVED_VARIANTS_SCHEMA).parquet(self.table.path)
            )
        if request is None:
            return self._chosen(binned_table.rows())
        ranges = build_regions_table(spark, request).withColumnRenamed(
            "set_id", "variant_set_id"
        )
        ranges = ranges.withColumn("contig", normalized_contig("reference_name"))
        return self._chosen(binned_table.near(ranges, self.sets, reaching))

    def records(
        self, request: RegionRequest | None = None, reaching: bool = False
    ) -> DataFrame:
        """Return `variants` with their source contig names, plus the positions of dropped rows."""
        variants = self.variants(request, reaching)
        variants = variants.withColumnRenamed(
            "delivered_contig", "reference_name"
        ).select(*RECORD_COLUMNS)
        return variants.unionByName(self._read("dropped", VARIANT_RECORDS_SCHEMA))

    def callsets(self) -> DataFrame:
        is_saved = (self.catalog / "callsets").exists()
        return (
            self._read("callsets", CALLSETS_SCHEMA) if is_saved else super().callsets()
        )

    def accounts(self) -> DataFrame:
        return self._read("sets", _INGEST_COUNTS_SCHEMA)

    def bins(self) -> DataFrame:
        """Return a store's n_records, n_calls, first_pos and `reach` per set, contig and bin."""
        return self._chosen(_get_variants_table(self.catalog).bins())

    def has_callsets(self) -> bool:
        return (self.catalog / "callsets").exists() or super().has_callsets()

    def _read(self, name: str, schema: str) -> DataFrame:
        reader = self.tables.spark.read.schema(schema)
        return self._chosen(reader.parquet((self.catalog / name).path))


@dataclass(frozen=True)
class SavedTables(Tables):
    """Source tables, with variant_records and callsets read from the cohorts saved at `store`.

    Those two source tables need not exist. Requesting a set excluded from the store is an error.
    """

    store: str

    def __getitem__(self, name: str) -> DataFrame:
        return (
            self.of_sets(name) if name in _SAVED_TABLES else super().__getitem__(name)
        )

    def of_sets(self, name: str, *sets: str) -> DataFrame:
        if name not in _SAVED_TABLES:
            return super().of_sets(name, *sets)
        cohorts = self._open(sets)
        return cohorts.callsets() if name == "callsets" else cohorts.records()

    def variants(self, *sets: str) -> DataFrame:
        """Return the saved variants as is, so set and contig filters prune a store's partitions."""
        columns = [
            "contig" if name == "reference_name" else name for name in RECORD_COLUMNS
        ]
        return self._open(sets).variants().select(columns)

    def _open(self, sets: Sequence[str]) -> SavedCohorts:
        return SavedCohorts.open(Tables(self.spark, self.folder), sets, self.store)


def _get_variants_table(store_dir: Folder) -> BinnedTable:
    return BinnedTable(
        store_dir,
        "variants",
        _SAVED_VARIANTS_SCHEMA,
        "variant_set_id",
        "start_pos",
        _PACK_ROWS,
    )
