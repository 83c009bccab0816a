"""Count read bases at each position and call alleles from the counts.

This is a two-phase aggregation like Spark's own, but keyed by short genomic tiles instead of
single bases, because creating a row per base costs far more than the counting. A tally is a partial
aggregate for one read group set and tile, stored as the parallel arrays `cells` (encoded tile
offset and base) and `counts`. Each batch of reads produces one tally per tile, so very deep regions
shrink about a thousandfold on the map side. The tallies are then shuffled by tile and summed.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoframe.functions.arrow import (
    flatten_bytes,
    flatten_lists,
    slice_batches,
    key_changes,
    parent_row_indices,
    run_offsets,
    to_lists,
    to_strings,
)
from genoframe.functions.contigs import position_bin
from genoframe.functions.reads import (
    MIN_BASE_QUALITY,
    MIN_MAPPING_QUALITY,
    is_well_mapped,
    read_length,
    sequence_bytes,
)
from genoframe.operators.depth import TRACK_KEYS

LOCUS_KEYS = (*TRACK_KEYS, "pos")

BASE_COUNT_TILE_WIDTH = 256
_ALPHABET_SIZE = 128
_CELLS_PER_TILE = BASE_COUNT_TILE_WIDTH * _ALPHABET_SIZE

_TILE_COUNTS_SCHEMA = """read_group_set_id string, contig string, tile bigint, cells array<int>,
    counts array<bigint>"""


@dataclass(frozen=True)
class AlleleCallingConfig:
    """Quality thresholds for counting a base and the minimum frequency for calling an allele."""

    min_mapping_quality: int = MIN_MAPPING_QUALITY
    min_base_quality: int = MIN_BASE_QUALITY
    min_frequency: float = 0.25


DEFAULT_CALLING_CONFIG = AlleleCallingConfig()


def extract_passing_bases(
    reads: DataFrame, rules: AlleleCallingConfig = DEFAULT_CALLING_CONFIG
) -> DataFrame:
    """Return one row per base counted by `tally_reads`, with its read_id, pos and quality."""
    base_index = F.col("base_index")
    return (
        reads.filter(is_well_mapped(rules.min_mapping_quality))
        .select("read_id", *LOCUS_KEYS, sequence_bytes(), "aligned_quality")
        .select("*", F.posexplode("aligned_quality").alias("base_index", "quality"))
        .filter(
            (F.col("quality") >= rules.min_base_quality) & (base_index < read_length())
        )
        .withColumn("pos", F.col("pos") + base_index)
        .withColumn(
            "base", F.substring("aligned_sequence", base_index + 1, 1).cast("string")
        )
        .select("read_id", *LOCUS_KEYS, "base", "quality")
    )


def tally_reads(
    reads: DataFrame, rules: AlleleCallingConfig = DEFAULT_CALLING_CONFIG
) -> DataFrame:
    """Compute partial per-tile counts of the bases that pass the quality filters.

    Base i is assumed to align to pos + i. Bases without a quality score are skipped.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_batches = (
            batch.sort_by([(key, "ascending") for key in LOCUS_KEYS])
            for batch in batches
        )
        for chunk in slice_batches(sorted_batches, "aligned_quality"):
            yield _count_bases_in_batch(chunk, rules.min_base_quality)

    return (
        reads.filter(is_well_mapped(rules.min_mapping_quality) & (read_length() > 0))
        .select(*LOCUS_KEYS, sequence_bytes(), "aligned_quality")
        .mapInArrow(count_partition, _TILE_COUNTS_SCHEMA)
    )


def pack_base_counts(counts: DataFrame) -> DataFrame:
    """Convert rows of read_group_set_id, contig, pos, base and n_bases to the tally schema."""
    cell = F.col("pos") % BASE_COUNT_TILE_WIDTH * _ALPHABET_SIZE + F.ascii("base")
    return counts.select(
        *TRACK_KEYS,
        position_bin("pos", BASE_COUNT_TILE_WIDTH).alias("tile"),
        F.array(cell.cast("int")).alias("cells"),
        F.array("n_bases").alias("counts"),
    )


def call_alleles(
    tallies: DataFrame,
    rules: AlleleCallingConfig = DEFAULT_CALLING_CONFIG,
    keys: Sequence[str] = TRACK_KEYS,
    sides: Sequence[str] = ("",),
) -> DataFrame:
    """Aggregate tallies into one row per `keys` and covered position `pos`, and call alleles.

    `bases` is a sorted string of the observed bases, `counts` holds their counts and `depth` is
    the total. `alleles` is a possibly empty string of the bases that reach the minimum frequency,
    e.g. "AG". To count several sets separately in the same row, index them in a `side` column and
    pass one prefix per set in `sides` for its counts, depth and alleles columns.
    """
    tile_keys = [*keys, "tile"]

    def call_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for totals in filter(len, _sum_tile_counts(batches, tile_keys, len(sides))):
            yield _unpack_by_position(totals, keys, sides, rules.min_frequency)

    side = F.col("side") if len(sides) > 1 else F.lit(0)
    side_fields = [
        f"{s}counts array<bigint>, {s}depth bigint, {s}alleles string" for s in sides
    ]
    schema = ", ".join(
        [tallies.select(*keys).schema.toDDL(), "pos bigint, bases string", *side_fields]
    )
    return (
        tallies.select(*tile_keys, "cells", "counts", side.alias("side"))
        .repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys)
        .mapInArrow(call_partition, schema)
    )


def explode_bases(positions: DataFrame, side: str = "") -> DataFrame:
    """Return one row per position and `base`, with its index (`place`) and n_bases for `side`."""
    exploded = positions.select(
        "*", F.posexplode(f"{side}counts").alias("place", "n_bases")
    )
    return exploded.withColumn("base", F.substring("bases", F.col("place") + 1, 1))


def compute_base_frequencies(
    tallies: DataFrame, rules: AlleleCallingConfig = DEFAULT_CALLING_CONFIG
) -> DataFrame:
    """Return n_bases, frequency and a `called` flag per read group set, position and base."""
    return (
        explode_bases(call_alleles(tallies, rules))
        .select(
            *LOCUS_KEYS,
            "base",
            "n_bases",
            (F.col("n_bases") / F.col("depth")).alias("frequency"),
        )
        .withColumn("called", F.col("frequency") >= rules.min_frequency)
    )


def _count_bases_in_batch(reads: pa.RecordBatch, min_quality: int) -> pa.RecordBatch:
    """Count the passing bases of sorted reads by encoding each (position, base) as an integer."""
    base_codes, base_offsets = flatten_bytes(reads["aligned_sequence"])
    qualities, quality_offsets = flatten_lists(reads["aligned_quality"])
    if base_codes.max() >= _ALPHABET_SIZE:
        raise ValueError("aligned_sequence must be ASCII")
    read_lengths = np.diff(base_offsets)

    # Compress tile indices onto a single axis, leaving gaps so that unrelated reads cannot collide.
    tiles, start_offsets = np.divmod(reads["pos"].to_numpy(), BASE_COUNT_TILE_WIDTH)
    max_gap = read_lengths.max() // BASE_COUNT_TILE_WIDTH + 2
    gaps = np.where(
        key_changes(reads, TRACK_KEYS), max_gap, np.diff(tiles).clip(max=max_gap)
    )
    compact_tiles = np.r_[0, gaps.cumsum()]

    passing_idx = np.flatnonzero(qualities >= min_quality)
    read_idx = parent_row_indices(np.searchsorted(passing_idx, quality_offsets))
    base_idx = passing_idx - quality_offsets[read_idx]
    has_base = base_idx < read_lengths[read_idx]
    read_idx = read_idx[has_base]
    base_idx = base_idx[has_base]
    positions = (compact_tiles * BASE_COUNT_TILE_WIDTH + start_offsets)[
        read_idx
    ] + base_idx
    cells, counts = np.unique(
        positions * _ALPHABET_SIZE + base_codes[base_offsets[read_idx] + base_idx],
        return_counts=True,
    )

    nonempty_tiles, list_columns = _group_cells_by_tile(cells, counts, _CELLS_PER_TILE)
    preceding_read_idx = (
        np.searchsorted(compact_tiles, nonempty_tiles, side="right") - 1
    )
    key_columns = {key: reads[key].take(preceding_read_idx) for key in TRACK_KEYS}
    return pa.record_batch(
        {
            **key_columns,
            "tile": (tiles - compact_tiles)[preceding_read_idx] + nonempty_tiles,
            **list_columns,
        }
    )


def _group_cells_by_tile(
    cells: np.ndarray, counts: np.ndarray, cells_per_tile: int
) -> tuple[np.ndarray, dict]:
    """Group sorted cells by tile; return the non-empty tiles and their cells and counts arrays."""
    tiles, cells = np.divmod(cells, cells_per_tile)
    offsets = run_offsets(tiles)
    cells = to_lists(cells.astype(np.int32), offsets)
    counts = to_lists(counts, offsets)
    return tiles[offsets[:-1]], {"cells": cells, "counts": counts}


def _sum_tile_counts(
    batches: Iterator[pa.RecordBatch], tile_keys: Sequence[str], n_sides: int
) -> Iterator[pa.RecordBatch]:
    """Merge sorted tallies into one row per tile, encoding the side in each cell index."""
    carry_over = []
    for batch in slice_batches(batches, "cells"):
        cells, offsets = flatten_lists(batch["cells"])
        columns = {key: batch[key] for key in tile_keys}
        sides = batch["side"].to_numpy()[parent_row_indices(offsets)]
        columns["cells"] = to_lists(cells * n_sides + sides, offsets)
        columns["counts"] = to_lists(*flatten_lists(batch["counts"]))
        tallies = pa.concat_batches([*carry_over, pa.record_batch(columns)])
        totals = _merge_adjacent_tile_rows(
            tallies, tile_keys, _CELLS_PER_TILE * n_sides
        )
        # Carry over the last tile, since it may continue in the next batch.
        carry_over = [totals[-1:]]
        yield totals[:-1]
    yield from carry_over


def _merge_adjacent_tile_rows(
    tallies: pa.RecordBatch, tile_keys: Sequence[str], cells_per_tile: int
) -> pa.RecordBatch:
    cells, offsets = flatten_lists(tallies["cells"])
    group_ids = np.r_[0, key_changes(tallies, tile_keys).cumsum()]
    cells, inverse = np.unique(
        group_ids[parent_row_indices(offsets)] * cells_per_tile + cells,
        return_inverse=True,
    )
    counts = np.bincount(inverse, flatten_lists(tallies["counts"])[0]).astype(np.int64)
    nonempty_groups, list_columns = _group_cells_by_tile(cells, counts, cells_per_tile)
    first_rows = np.searchsorted(group_ids, nonempty_groups)
    return pa.record_batch(
        {key: tallies[key].take(first_rows) for key in tile_keys} | list_columns
    )


def _unpack_by_position(
    totals: pa.RecordBatch,
    keys: Sequence[str],
    sides: Sequence[str],
    min_frequency: float,
) -> pa.RecordBatch:
    """Unpack the output of `_sum_tile_counts` into the rows described in `call_alleles`."""
    encoded_cells, offsets = flatten_lists(totals["cells"])
    cells, side_idx = np.divmod(encoded_cells, len(sides))
    cells = parent_row_indices(offsets) * _CELLS_PER_TILE + cells
    cell_offsets = run_offsets(cells)
    counts = np.zeros((len(sides), len(cell_offsets) - 1), np.int64)
    counts[side_idx, parent_row_indices(cell_offsets)] = flatten_lists(
        totals["counts"]
    )[0]

    positions, base_codes = np.divmod(cells[cell_offsets[:-1]], _ALPHABET_SIZE)
    position_offsets = run_offsets(positions)
    row_idx, offset_in_tile = np.divmod(
        positions[position_offsets[:-1]], BASE_COUNT_TILE_WIDTH
    )
    columns = {key: totals[key].take(row_idx) for key in keys}
    columns["pos"] = (
        totals["tile"].to_numpy()[row_idx] * BASE_COUNT_TILE_WIDTH + offset_in_tile
    )
    columns["bases"] = to_strings(base_codes, position_offsets)
    for prefix, n_bases in zip(sides, counts):
        depth = np.add.reduceat(n_bases, position_offsets[:-1])
        frequency = n_bases / depth.clip(min=1)[parent_row_indices(position_offsets)]
        called_idx = np.flatnonzero((n_bases > 0) & (frequency >= min_frequency))
        columns[f"{prefix}counts"] = to_lists(n_bases, position_offsets)
        columns[f"{prefix}depth"] = depth
        columns[f"{prefix}alleles"] = to_strings(
            base_codes[called_idx], called_idx.searchsorted(position_offsets)
        )
    return pa.record_batch(columns)
