"""Parsing and validation of the variant feed: numbered lines with one JSON record per payload."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from genoframe.functions.contigs import is_numbered_contig
from genoframe.sources.schemas import VARIANT_JSON_SCHEMA
from genoframe.sources.variants import rename_json_fields, to_stored_schema

ACCEPTED = "accepted"
MISFIT = "misfit"
REJECTED = "rejected"

REJECTED_LINES_SCHEMA = (
    "line_id bigint, received_at timestamp, payload string, reason string"
)

_REQUIRED_STRING_FIELDS = ("id", "variantSetId", "referenceName")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def parse_feed(lines: DataFrame) -> DataFrame:
    """Add `status`, `reason` and `record` (in the source schema) to each feed line.

    A line is rejected, with a reason, unless its payload is exactly one correctly typed JSON object
    with an ID, a variant set ID, a contig name and 0 <= start <= end. A valid line has status
    `MISFIT` if its contig name cannot be normalized. `record` is null unless the line is accepted.
    """
    # Use a generator expression so the optimizer does not repeat the JSON parsing in every filter.
    parsed = lines.select(
        "*", F.inline(F.array(_parse_with_sentinel(F.col("payload"))))
    )
    record = F.get("objects", 0)
    status = (
        F.when(F.col("reason").isNotNull(), REJECTED)
        .when(is_numbered_contig(record["referenceName"]), ACCEPTED)
        .otherwise(MISFIT)
    )
    return (
        parsed.withColumn("reason", _rejection_reason(record))
        .withColumn("status", status)
        .withColumn(
            "record", F.when(F.col("status") == ACCEPTED, rename_json_fields(record))
        )
        .drop("objects", "unreadable")
    )


def get_accepted_variants(parsed: DataFrame) -> DataFrame:
    """Return the accepted records in the stored schema, each with its line_id."""
    return to_stored_schema(
        parsed.filter(F.col("status") == ACCEPTED).select("record.*", "line_id")
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with the columns of `REJECTED_LINES_SCHEMA`."""
    return parsed.filter(F.col("status") == REJECTED).select(
        "line_id", "received_at", "payload", "reason"
    )


def _parse_with_sentinel(payload: Column) -> Column:
    """Parse the payload followed by a sentinel record whose `start` is the payload's checksum.

    Spark's parser stops after the first JSON value and ignores the rest. The sentinel is parsed as
    the second object only if the payload is complete and has no trailing content.
    """
    checksum = F.xxhash64(payload).cast("string")
    wrapped_json = F.concat(
        F.lit('{"objects":['), payload, F.lit(',{"start":'), checksum, F.lit("}]}")
    )
    # StringType would coerce numbers and objects to text; VariantType preserves the JSON type.
    record_schema = StructType.fromDDL(VARIANT_JSON_SCHEMA)
    for name in _REQUIRED_STRING_FIELDS:
        record_schema[name].dataType = VariantType()
    schema = f"objects array<struct<{record_schema.toDDL()}>>, unreadable string"
    return F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)


def _rejection_reason(record: Column) -> Column:
    has_sentinel = F.get("objects", 1)["start"].eqNullSafe(F.xxhash64("payload"))
    has_type_mismatch = F.col("unreadable").isNotNull()
    for name in _REQUIRED_STRING_FIELDS:
        has_type_mismatch |= F.schema_of_variant(record[name]) != "STRING"
    reason = (
        F.when(F.coalesce(F.trim("payload"), F.lit("")) == "", "empty payload")
        .when(~has_sentinel, "not one complete JSON object")
        .when(has_type_mismatch, "field of the wrong type")
    )
    for name in (*_REQUIRED_STRING_FIELDS, "start", "end"):
        reason = reason.when(record[name].isNull(), f"missing {name}")
    return reason.when(~record["start"].between(0, record["end"]), "impossible range")
