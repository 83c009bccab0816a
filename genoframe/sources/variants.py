"""Conversion of variant records between the source, stored and JSON schemas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genoframe.functions.arrays import empty_if_null, null_if_empty
from genoframe.functions.contigs import is_numbered_contig, normalized_contig
from genoframe.sources.schemas import VARIANT_JSON_SCHEMA, VARIANT_RECORDS_SCHEMA

STORED_VARIANTS_SCHEMA = VARIANT_RECORDS_SCHEMA.replace("reference_name", "contig")

RECORD_COLUMNS = (
    "variant_id",
    "variant_set_id",
    "reference_name",
    "start_pos",
    "end_pos",
    "variant_names",
    "reference_bases",
    "alternate_bases",
    "info",
    "created",
    "calls",
)


def normalize_contigs(records: DataFrame) -> DataFrame:
    """Replace reference_name with the normalized contig, dropping records on unnumbered contigs."""
    return (
        records.filter(is_numbered_contig("reference_name"))
        .withColumn("reference_name", normalized_contig("reference_name"))
        .withColumnRenamed("reference_name", "contig")
    )


def to_stored_schema(records: DataFrame) -> DataFrame:
    """Convert source records to the stored schema: normalize contigs, set empty arrays to null."""

    def to_stored_call(call: Column) -> Column:
        return call.withField(
            "genotype_likelihood", null_if_empty(call["genotype_likelihood"])
        )

    return normalize_contigs(records).withColumns(
        {
            "variant_names": null_if_empty(F.col("variant_names")),
            "alternate_bases": null_if_empty(F.col("alternate_bases")),
            "calls": F.transform(null_if_empty(F.col("calls")), to_stored_call),
        }
    )


def to_source_schema(variants: DataFrame) -> DataFrame:
    """Invert `to_stored_schema`: null arrays and maps become empty. Contigs remain normalized."""

    def to_source_call(call: Column) -> Column:
        return F.struct(
            call["callset_id"].alias("callset_id"),
            call["callset_name"].alias("callset_name"),
            empty_if_null(call["genotype"]).alias("genotype"),
            empty_if_null(call["genotype_likelihood"]).alias("genotype_likelihood"),
            call["phaseset"].alias("phaseset"),
            _fill_null_info(call["info"]).alias("info"),
        )

    return variants.withColumnRenamed("contig", "reference_name").withColumns(
        {
            "variant_names": empty_if_null("variant_names"),
            "alternate_bases": empty_if_null("alternate_bases"),
            "info": _fill_null_info(F.col("info")),
            "calls": empty_if_null(F.transform("calls", to_source_call)),
        }
    )


def rename_json_fields(record: Column) -> Column:
    """Rename the fields of a `VARIANT_JSON_SCHEMA` struct to match the source schema."""
    return record.cast(f"struct<{VARIANT_RECORDS_SCHEMA}>")


def write_json_lines(records: DataFrame, path: str, compression: str = "none") -> None:
    """Write records in the source schema to a new directory as JSON Lines."""
    json_record = F.struct(*RECORD_COLUMNS).cast(f"struct<{VARIANT_JSON_SCHEMA}>")
    writer = records.select(json_record.alias("record")).select("record.*").write
    # The output is mostly repeated field names, which compress well even at gzip's fastest level.
    writer.option("zlib.compress.level", "BEST_SPEED").json(
        path, compression=compression
    )


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines as records in the source schema, failing on any malformed line."""
    json_df = spark.read.schema(VARIANT_JSON_SCHEMA).json(path, mode="FAILFAST")
    return json_df.select(rename_json_fields(F.struct("*")).alias("record")).select(
        "record.*"
    )


def record_checksum() -> Column:
    """Return a hash of all fields of a source record, treating null and empty arrays as equal."""
    plain_columns = [
        name
        for name in RECORD_COLUMNS
        if name not in ("reference_name", "info", "calls")
    ]
    calls = F.transform(
        "calls", lambda call: call.withField("info", F.map_entries(call["info"]))
    )
    return F.xxhash64(
        *plain_columns,
        normalized_contig("reference_name"),
        F.map_entries("info"),
        calls,
    )


def _fill_null_info(info: Column) -> Column:
    filled = F.transform_values(info, lambda _, values: empty_if_null(values))
    return F.coalesce(filled, F.create_map())
