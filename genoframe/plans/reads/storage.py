"""Plans that ingest aligned reads into stored tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoframe.functions.arrays import list_length
from genoframe.functions.contigs import MEGABASE
from genoframe.sources.deliveries import process_available_batches
from genoframe.sources.folders import Folder, new_output_path
from genoframe.sources.reads import flatten_reads
from genoframe.sources.schemas import PLACED_READS_SCHEMA
from genoframe.sources.tables import Tables
from genoframe.stores.depth_store import DepthStore
from genoframe.stores.read_store import IngestedReads, ReadStore

log = logging.getLogger(__name__)


def reads_ingest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Flatten the source reads into `<output>/reads` and return a summary of each written row.

    Reads with an unknown CIGAR operation are written unchanged to `<output>/quarantine` instead.
    Read plans accept `output` as their `store` and see both stored and quarantined reads as they
    would in the source table.
    """
    source_reads = Tables(spark, data_dir)["aligned_reads"]
    ingested = IngestedReads.create(
        source_reads, output or new_output_path(spark, "reads")
    )
    stored = ingested.reads()
    quarantined = ingested.quarantine()
    return (
        stored.withColumn("status", F.lit("stored"))
        .unionByName(
            flatten_reads(quarantined).withColumn("status", F.lit("quarantined"))
        )
        .withColumn("aligned_quality", list_length("aligned_quality"))
        .withColumnRenamed("aligned_quality", "n_qualities")
        .drop("cigar_units", "info")
    )


def reads_binned_store(
    spark: SparkSession,
    data_dir: str,
    *,
    bin_width: int = MEGABASE,
    output: str | None = None
) -> DataFrame:
    """Store deduplicated reads for queries by set and region, and return the store's bins.

    Read plans accept `output` as their `store`.
    """
    reads = Tables(spark, data_dir).reads()
    return ReadStore.create(
        reads, output or new_output_path(spark, "read-store"), bin_width
    ).bins()


def depth_store_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    n_deliveries: int = 3,
    output: str | None = None
) -> DataFrame:
    """Incrementally merge batches of reads into a stored table of per-base depth.

    A read is counted once even if it is redelivered. Rerun with the same `output` to resume or to
    process files added since the last run.
    """
    output_folder = Folder(spark, output or new_output_path(spark, "depth-store"))
    store = DepthStore(spark, output_folder.path)

    def merge_batch(batch_id: str, reads: DataFrame) -> None:
        store.merge(batch_id, flatten_reads(reads))
        log.info("Applied delivery %s", batch_id)

    process_available_batches(
        Tables(spark, data_dir).path("aligned_reads"),
        PLACED_READS_SCHEMA,
        output_folder,
        merge_batch,
        n_deliveries,
    )
    return store.depths()
