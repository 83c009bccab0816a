"""Extract the reads and variant records that overlap a table of regions.

A row matches a region if it has the same set ID and exact contig name, and either starts inside
the region or starts earlier and overlaps it. Zero-length rows therefore match by start position.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoframe.functions.contigs import is_numbered_contig
from genoframe.functions.genotypes import call_count
from genoframe.functions.reads import read_end, read_length
from genoframe.operators.groups import drop_rare_duplicates
from genoframe.operators.intervals import overlap_join, overlap_semi_join
from genoframe.operators.regions import VARIANT_JOIN_TILE

_TRACK_KEYS = ("set_id", "reference_name")
_SPAN_COLUMNS = (*_TRACK_KEYS, "start_pos", "end_pos")
_COUNT_COLUMNS = ("n_reads", "n_records", "n_bases", "n_calls")


def extract_region_reads(reads: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the flattened reads that overlap any region, deduplicated and unclipped."""
    return _filter_by_regions(reads, _read_span_columns(), regions, "read_id")


def extract_region_records(records: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the records on numbered contigs that overlap any region, deduplicated and unclipped."""
    valid_records = records.filter(is_numbered_contig("reference_name"))
    return _filter_by_regions(
        valid_records, _record_span_columns(), regions, "variant_id"
    )


def count_by_region(
    reads: DataFrame, records: DataFrame, regions: DataFrame
) -> DataFrame:
    """Count the overlapping reads and records, and their bases and calls, per region.

    n_reaching_in counts the overlapping rows that start before the region.
    """
    rows = reads.select(
        *_read_span_columns(), F.lit(1).alias("n_reads"), read_length().alias("n_bases")
    )
    rows = rows.unionByName(
        records.select(
            *_record_span_columns(),
            F.lit(1).alias("n_records"),
            call_count().alias("n_calls"),
        ),
        allowMissingColumns=True,
    )
    sums = [F.zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS]
    n_starting_before = F.when(
        F.col("start_pos") < F.col("range_start"), F.col("n_reads") + F.col("n_records")
    )
    # Pre-aggregate by span to shrink the join input: high-depth loci have few distinct spans.
    spans = rows.groupBy(*_SPAN_COLUMNS).agg(*sums)
    counts = (
        overlap_join(
            spans,
            regions.select("region_id", *_SPAN_COLUMNS),
            _TRACK_KEYS,
            VARIANT_JOIN_TILE,
        )
        .groupBy("region_id")
        .agg(*sums[:2], F.sum(n_starting_before).alias("n_reaching_in"), *sums[2:])
    )
    return (
        regions.select("region_id", "set_id")
        .join(counts, "region_id", "left")
        .fillna(0)
    )


def _filter_by_regions(
    rows: DataFrame, span_columns: list[Column], regions: DataFrame, key: str
) -> DataFrame:
    # Use top-level columns rather than a struct so that column pruning lets the duplicate check
    # read only the key and span.
    aliases = {name: f"_item_{name}" for name in rows.columns}
    spans = rows.select(
        *span_columns, *(F.col(name).alias(alias) for name, alias in aliases.items())
    )
    matched = overlap_semi_join(
        spans, regions.select(*_SPAN_COLUMNS), _TRACK_KEYS, VARIANT_JOIN_TILE
    )
    return drop_rare_duplicates(matched.select(*aliases.values()).toDF(*aliases), key)


def _read_span_columns() -> list[Column]:
    return _span_columns("read_group_set_id", "contig", "pos", read_end())


def _record_span_columns() -> list[Column]:
    return _span_columns(
        "variant_set_id", "reference_name", "start_pos", F.col("end_pos")
    )


def _span_columns(
    set_column: str, contig: str, start: str, end: Column
) -> list[Column]:
    columns = (
        F.col(set_column),
        F.col(contig),
        F.col(start),
        F.greatest(end, F.col(start) + 1),
    )
    return [column.alias(name) for column, name in zip(columns, _SPAN_COLUMNS)]
