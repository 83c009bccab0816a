"""Plans that ingest, upsert and export variant records."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from genoframe.functions.arrays import joined, list_length
from genoframe.functions.contigs import MEGABASE
from genoframe.functions.genotypes import call_count
from genoframe.operators import extracts
from genoframe.operators.groups import add_row_index, ensure_min_partitions
from genoframe.operators.regions import RegionLists, build_regions_table
from genoframe.session import run_concurrently
from genoframe.sources import feed, schemas, variants
from genoframe.sources.deliveries import process_available_batches
from genoframe.sources.folders import (
    Folder,
    checkpointed,
    new_output_path,
    write_and_reload,
)
from genoframe.sources.reads import nest_reads
from genoframe.sources.tables import Tables
from genoframe.stores.cohort_store import SavedCohorts, open_cohorts
from genoframe.stores.read_store import ReadStore
from genoframe.stores.variant_store import VariantStore

log = logging.getLogger(__name__)

# Exports of up to this many records and calls (about 120 MB) are uncompressed by default.
MAX_PLAIN_OBJECTS = 1_000_000

_LOCATION_COLUMNS = ("variant_id", "variant_set_id", "contig", "start_pos", "end_pos")


def variants_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = (),
    output: str | None = None,
) -> DataFrame:
    """Ingest source records with normalized contigs and missing arrays as null; list the rows.

    Duplicate rows are preserved. The table at `output` also stores the samples, so any plan can
    use it as its `snapshot` or `store` without the source tables.
    """
    cohorts = open_cohorts(Tables(spark, data_dir), sets)
    saved_cohorts = cohorts.save_table(output or new_output_path(spark, "variants"))
    _log_ingest_counts(saved_cohorts)
    return saved_cohorts.variants().select(
        *_LOCATION_COLUMNS,
        "reference_bases",
        F.array_join("variant_names", ",").alias("name_list"),
        F.array_join("alternate_bases", ",").alias("alternates"),
        "created",
        list_length(F.map_keys("info")).alias("n_info_keys"),
        F.array_size("calls.genotype_likelihood").alias("n_calls"),
        F.array_size(F.array_compact("calls.genotype_likelihood")).alias(
            "n_likelihoods"
        ),
    )


def cohort_store(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = (),
    bin_width: int = MEGABASE,
    source: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Store cohorts by set, contig and bin, along with their samples, and return the store's bins.

    Records are read from `data_dir`, or from the `variants_ingest` output at `source`. Duplicate
    rows are preserved. Variant and population plans accept `output` as their `store`.
    """
    cohorts = open_cohorts(Tables(spark, data_dir), sets, source)
    store = cohorts.save_store(
        output or new_output_path(spark, "cohort-store"), bin_width
    )
    _log_ingest_counts(store)
    sample_counts = (
        store.callsets().groupBy("variant_set_id").agg(F.count("*").alias("n_samples"))
    )
    return (
        store.bins()
        .join(sample_counts, "variant_set_id", "left")
        .join(store.accounts().drop("n_read"), "variant_set_id")
        .fillna({"n_samples": 0})
    )


def region_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    regions: RegionLists | None = None,
    read_store: str | None = None,
    variant_store: str | None = None,
    bin_width: int = MEGABASE,
    output: str | None = None,
) -> DataFrame:
    """Extract regions from the read and cohort stores, and return counts per region.

    `regions` defaults to scan_regions; explicit regions get IDs from 0 in ascending order. Each
    store is created first if it does not exist. `output` receives a subset of the source tables
    that other plans can use as their `data_dir`. Every read and record that starts in or overlaps
    a region is included exactly once, without clipping.
    """
    tables = Tables(spark, data_dir)
    output_folder = Folder(spark, output or new_output_path(spark, "extract"))
    query_regions = (
        tables["scan_regions"]
        if regions is None
        else _assign_region_ids(spark, regions)
    )

    def extract_reads() -> DataFrame:
        path = read_store or new_output_path(spark, "read-store")
        if Folder(spark, path).is_vacant():
            ReadStore.create(tables.reads(), path, bin_width)
        reads = ReadStore.open(spark, path).near(query_regions, reaching=True)
        return nest_reads(extracts.extract_region_reads(reads, query_regions))

    def open_variant_store() -> SavedCohorts:
        path = variant_store or new_output_path(spark, "cohort-store")
        if Folder(spark, path).is_vacant():
            open_cohorts(tables).save_store(path, bin_width)
        return SavedCohorts.open(tables, (), path)

    with output_folder.publishing() as staging:
        reads, cohorts = run_concurrently(spark, extract_reads, open_variant_store)
        records = extracts.extract_region_records(
            cohorts.records(query_regions, reaching=True), query_regions
        )
        output_tables = {
            "aligned_reads": reads,
            "variant_records": records,
            "scan_regions": query_regions,
        }
        output_tables |= {
            name: tables[name]
            for name in ("read_group_sets", "contigs")
            if tables.has(name)
        }
        output_tables |= (
            {"callsets": cohorts.callsets()} if cohorts.has_callsets() else {}
        )
        paths = map(Tables(spark, staging.path).path, output_tables)
        run_concurrently(
            spark,
            *map(partial, (df.write.parquet for df in output_tables.values()), paths),
        )
    extracted_tables = Tables(spark, output_folder.path)
    records, query_regions = (
        extracted_tables["variant_records"],
        extracted_tables["scan_regions"],
    )
    return extracts.count_by_region(extracted_tables.reads(), records, query_regions)


def variants_export(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = (),
    compression: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export variants as JSON lines in the source schema, and summarize the reloaded records.

    Validates the round trip with a checksum over all fields and raises RuntimeError on a mismatch.
    JSON repeats the field names for every call, so exports above `MAX_PLAIN_OBJECTS` are gzipped.
    Set `compression`, e.g. to "none" or "gzip", to force a codec regardless of size.
    """
    output = output or new_output_path(spark, "export")
    write_metrics = Observation()
    read_metrics = Observation()
    selected_variants = Tables(spark, data_dir).variants(*sets)
    if compression is None:
        (n_objects,) = selected_variants.agg(
            F.zeroifnull(F.sum(call_count() + 1))
        ).first()
        compression = "gzip" if n_objects > MAX_PLAIN_OBJECTS else None
    options = {"compression": compression} if compression else {}
    repartitioned = ensure_min_partitions(selected_variants)
    records = repartitioned.withColumnRenamed("contig", "reference_name").observe(
        write_metrics, *_checksum_aggregates()
    )
    variants.write_json_lines(variants.to_source_schema(records), output, **options)

    reloaded = variants.read_json_lines(spark, output).observe(
        read_metrics, *_checksum_aggregates()
    )
    summary = write_and_reload(
        _summarize_exported_records(reloaded), new_output_path(spark, "export-listing")
    )
    if write_metrics.get != read_metrics.get:
        raise RuntimeError(
            f"{output} does not load as written: {write_metrics.get} became {read_metrics.get}"
        )
    log.info(
        "Exported %d records to %s and read them back unchanged",
        write_metrics.get["rows"],
        output,
    )
    return summary


def variant_feed_ingest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Deduplicate and validate the feed lines, and return the status of each.

    Accepted records are written to `<output>/variants`. Rejected lines are written to
    `<output>/quarantine` with their payload and rejection reason.
    """
    output = output or new_output_path(spark, "feed")
    parsed = checkpointed(
        feed.parse_feed(Tables(spark, data_dir)["variant_feed"].distinct())
    )
    stored, _, status_counts = run_concurrently(
        spark,
        lambda: write_and_reload(
            feed.get_accepted_variants(parsed), f"{output}/variants"
        ),
        lambda: feed.get_rejected_lines(parsed).write.parquet(f"{output}/quarantine"),
        lambda: parsed.groupBy("status").count().collect(),
    )
    log.info(
        "Feed lines by status: %s",
        ", ".join(f"{n} {status}" for status, n in sorted(status_counts)),
    )
    accepted = stored.withColumns(
        {"status": F.lit(feed.ACCEPTED), "n_calls": call_count()}
    )
    not_accepted = parsed.filter(F.col("status") != feed.ACCEPTED).select(
        "line_id", "status"
    )
    return accepted.select(
        "line_id", "status", *_LOCATION_COLUMNS, "created", "n_calls"
    ).unionByName(not_accepted, allowMissingColumns=True)


def variant_store_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the records into a store, upsert the feed into it, and return each record's outcome.

    Rerun with the same `output` to resume an interrupted run or to merge newly added files.
    """
    tables = Tables(spark, data_dir)
    output_folder = Folder(spark, output or new_output_path(spark, "variants"))
    store = VariantStore(spark, output_folder.path)

    def load_records_batch(batch_id: str, records: DataFrame) -> None:
        store.load(f"records-{batch_id}", records)

    def upsert_feed_batch(batch_id: str, lines: DataFrame) -> None:
        store.apply_feed(f"feed-{batch_id}", lines.distinct())

    for name, batch_handler in {
        "variant_records": load_records_batch,
        "variant_feed": upsert_feed_batch,
    }.items():
        process_available_batches(
            tables.path(name),
            schemas.TABLE_SCHEMAS[name],
            output_folder / "intake" / name,
            batch_handler,
        )
    outcome = (
        F.when(F.col("line_id").isNull(), "kept")
        .when(F.col("was_loaded"), "updated")
        .otherwise("inserted")
        .alias("outcome")
    )
    return store.variants().select(
        *_LOCATION_COLUMNS, "created", "n_calls", "line_id", outcome
    )


def _log_ingest_counts(saved_cohorts: SavedCohorts) -> None:
    totals = (
        saved_cohorts.accounts()
        .agg(F.sum("n_read"), F.sum("n_dropped"))
        .fillna(0)
        .first()
    )
    log.info("Rows read: %d, dropped for their contig name: %d", *totals)


def _assign_region_ids(spark: SparkSession, regions: RegionLists) -> DataFrame:
    regions_df = build_regions_table(spark, regions)
    return add_row_index(regions_df, regions_df.columns, "region_id").frame


def _checksum_aggregates() -> list[Column]:
    checksum = F.sum(variants.record_checksum().cast("decimal(38, 0)"))
    return [F.count("*").alias("rows"), checksum.alias("checksum")]


def _summarize_exported_records(records: DataFrame) -> DataFrame:
    def format_call(call: Column) -> Column:
        return F.concat(call["callset_id"], F.lit("="), joined(call["genotype"], "/"))

    return records.select(
        "variant_id",
        "variant_set_id",
        "reference_name",
        "start_pos",
        "end_pos",
        "reference_bases",
        "created",
        list_length("variant_names").alias("n_names"),
        list_length("calls").alias("n_calls"),
        joined(F.col("alternate_bases")).alias("alternates"),
        joined(F.transform("calls", format_call)).alias("genotypes"),
    )
