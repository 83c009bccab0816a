"""Access to a directory of source tables and the derived views used as analysis inputs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoframe.sources import schemas
from genoframe.sources.folders import Folder
from genoframe.sources.reads import flatten_reads
from genoframe.sources.variants import normalize_contigs


@dataclass(frozen=True)
class Tables:
    """The tables in `schemas.TABLE_SCHEMAS`, each a file or directory `<folder>/<name>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether a table exists."""
        return Folder(self.spark, self.path(name)).exists()

    def __getitem__(self, name: str) -> DataFrame:
        """Read a source table with its declared schema."""
        return self.spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
            self.path(name)
        )

    def extended(self, name: str, extra_table: str) -> DataFrame:
        """Read a table and union it with `extra_table`, of the same schema, if that exists."""
        return (
            self[name].unionByName(self[extra_table])
            if self.has(extra_table)
            else self[name]
        )

    def of_sets(self, name: str, *sets: str) -> DataFrame:
        """Read a table, filtered to the given variant sets or read group sets, if any."""
        df = self[name]
        set_column = (
            "variant_set_id" if "variant_set_id" in df.columns else "read_group_set_id"
        )
        return df.filter(F.col(set_column).isin(*sets)) if sets else df

    def reads(self, *sets: str) -> DataFrame:
        """Return flattened reads, including unmapped reads."""
        return flatten_reads(self.of_sets("aligned_reads", *sets))

    def variants(self, *sets: str) -> DataFrame:
        """Return variant records with normalized contig names."""
        return normalize_contigs(self.of_sets("variant_records", *sets))

    def biobank_variants(self) -> DataFrame:
        """Return biobank variant records with normalized contig names."""
        return normalize_contigs(self["biobank_variants"])

    def callsets(self, *sets: str) -> DataFrame:
        """Return the callsets (samples) for the variant records."""
        return self.of_sets("callsets", *sets)

    def tumor_normal_pairs(self) -> DataFrame:
        """Return each tumor_set_id with the normal_set_id of its matched normal."""
        return (
            self["read_group_sets"]
            .filter(F.col("normal_set_id").isNotNull())
            .select(F.col("read_group_set_id").alias("tumor_set_id"), "normal_set_id")
        )
