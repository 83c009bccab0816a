"""A variant table that stores the latest version of each record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoframe.functions.genotypes import call_count
from genoframe.operators.groups import drop_rare_duplicates
from genoframe.session import run_concurrently
from genoframe.sources.feed import (
    REJECTED_LINES_SCHEMA,
    get_accepted_variants,
    parse_feed,
    get_rejected_lines,
)
from genoframe.sources.folders import Folder
from genoframe.sources.variants import STORED_VARIANTS_SCHEMA, to_stored_schema
from genoframe.stores.incremental import IncrementalTable

_VERSIONS_SCHEMA = (
    f"{STORED_VARIANTS_SCHEMA}, line_id bigint, n_calls int, was_loaded boolean"
)
_LINES_SCHEMA = "variant_id string, line_id bigint"


class VariantStore:
    """Full variant records keyed by variant_id, plus a quarantine table of rejected feed lines.

    The version with the highest `created` is kept, with nulls ordered first. Ties prefer a feed
    line over a bulk-loaded record, then the higher line_id, so the result is unaffected by
    delivery order or by lines duplicated across deliveries.
    """

    def __init__(self, spark: SparkSession, path: str):
        root = Folder(spark, path)
        self.table = IncrementalTable(
            root / "variants",
            _VERSIONS_SCHEMA,
            _get_latest_versions,
            key=["variant_id"],
        )
        self.quarantine = IncrementalTable(
            root / "quarantine", REJECTED_LINES_SCHEMA, _deduplicate_lines
        )
        self.lines = IncrementalTable(root / "lines", _LINES_SCHEMA, _deduplicate_lines)

    def load(self, delivery: str, records: DataFrame) -> None:
        """Upsert a bulk delivery of records, dropping those on unrecognized contigs."""
        variants = to_stored_schema(drop_rare_duplicates(records, "variant_id"))
        null_line_id = F.lit(None).cast("long")
        self.table.merge(
            delivery, _add_version_columns(variants.withColumn("line_id", null_line_id))
        )

    def apply_feed(self, delivery: str, lines: DataFrame) -> None:
        """Upsert a delivery of deduplicated feed lines. An interrupted call is safe to retry."""
        parsed = parse_feed(lines).persist()
        accepted = get_accepted_variants(parsed)
        try:
            run_concurrently(
                lines.sparkSession,
                lambda: self.quarantine.merge(delivery, get_rejected_lines(parsed)),
                lambda: self.table.merge(
                    delivery, _get_latest_versions(_add_version_columns(accepted))
                ),
                lambda: self.lines.merge(
                    delivery, accepted.select("variant_id", "line_id")
                ),
            )
        finally:
            parsed.unpersist()

    def variants(self) -> DataFrame:
        """Return the current records in the stored schema, with n_calls and lineage columns.

        line_id is the record's source feed line, or null if it was bulk-loaded. n_lines counts the
        distinct lines received for the ID, and was_loaded is true if any bulk load contained it.
        """
        line_counts = (
            self.lines.read().groupBy("variant_id").agg(F.count("*").alias("n_lines"))
        )
        return (
            self.table.read()
            .join(line_counts, "variant_id", "left")
            .fillna({"n_lines": 0})
        )


def _add_version_columns(variants: DataFrame) -> DataFrame:
    return variants.withColumns(
        {"n_calls": call_count(), "was_loaded": F.isnull("line_id")}
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    version_key = F.struct("created", "line_id")
    value_cols = versions.drop("variant_id", "was_loaded").columns
    # Aggregate each column separately so that column pruning can skip the unselected ones.
    return versions.groupBy("variant_id").agg(
        *(F.max_by(name, version_key).alias(name) for name in value_cols),
        F.bool_or("was_loaded").alias("was_loaded"),
    )


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    return lines.distinct()
