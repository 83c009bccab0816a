"""The sample-by-sample similarity matrix S = X'X, which counts the variants two samples share.

Carrier pairs are never materialized as rows. Each task multiplies its rows of X, one pair of sample
blocks (a tile) at a time, and Spark sums the partial products. With a single block the rows are not
shuffled. S is represented as strips: the `shared` counts between sample `i` and one `block`.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genoframe.functions.arrays import list_sum
from genoframe.functions.arrow import (
    flatten_lists,
    slice_batches,
    list_offsets,
    matrix_to_lists,
    parent_row_indices,
    stream_groups,
)
from genoframe.operators.carriers import CarrierMatrix, SampleIndex
from genoframe.operators.groups import hint_shuffle_join, hint_join_by_size, sum_vectors
from genoframe.sources.folders import checkpointed

# Number of rows of X to multiply at a time.
_SLAB_ROWS = 1024

# Sparse accumulation is cheaper for variants carried by at most this fraction of a block.
RARE_SHARE = 1 / 64

_TILE_KEYS = ("part", "left_block", "right_block")

Batches = Iterator[pa.RecordBatch]


def compute_similarity_strips(matrix: CarrierMatrix) -> DataFrame:
    """Compute the full symmetric S for each part as strips, omitting all-zero strips."""

    def emit_strips(
        tile: np.ndarray, part: str, rows: range, columns: range
    ) -> Batches:
        yield _tile_to_strips(tile, part, rows.start, columns.start // block_size)
        if rows != columns:
            yield _tile_to_strips(tile.T, part, columns.start, rows.start // block_size)

    block_size = matrix.samples.block_size
    schema = "part string, i bigint, block bigint, shared array<bigint>"
    return sum_vectors(
        _compute_partial_tiles(matrix, emit_strips, schema),
        ["part", "i", "block"],
        "shared",
    )


def compute_upper_triangle_cells(matrix: CarrierMatrix) -> DataFrame:
    """Return i, j and shared for one part's non-zero cells with i <= j, without shuffling zeros."""

    def emit_cells(tile: np.ndarray, _: str, rows: range, columns: range) -> Batches:
        for start in range(0, len(rows), _SLAB_ROWS):
            slab = tile[start : start + _SLAB_ROWS]
            i, j = np.nonzero(slab)
            cells = {
                "i": i + rows[start],
                "j": j + columns.start,
                "shared": slab[i, j].astype(int),
            }
            yield pa.record_batch(cells).filter(cells["i"] <= cells["j"])

    partial_cells = _compute_partial_tiles(
        matrix, emit_cells, "i bigint, j bigint, shared bigint"
    )
    return (
        partial_cells.groupBy("i", "j")
        .agg(F.sum("shared").alias("shared"))
        .filter("shared > 0")
    )


def fill_zero_strips(strips: DataFrame, samples: SampleIndex) -> DataFrame:
    """Fill in one part's missing strips with zeros so that all N x N cells are covered."""
    blocks = F.explode(F.sequence(F.lit(0), F.lit(samples.n_blocks - 1)))
    strip_keys = samples.frame.select(
        F.col("sample_idx").alias("i"), blocks.alias("block")
    )
    width = F.least(
        F.lit(samples.block_size), samples.size - F.col("block") * samples.block_size
    )
    return strip_keys.join(hint_shuffle_join(strips), ["i", "block"], "left").select(
        "i",
        "block",
        F.coalesce("shared", F.array_repeat(F.lit(0), width)).alias("shared"),
    )


def strips_to_cells(strips: DataFrame, samples: SampleIndex) -> DataFrame:
    """Explode one part's strips into one row per cell, with columns i, j and shared."""
    cells = strips.select(
        "i", "block", F.posexplode("shared").alias("offset", "shared")
    )
    column_index = F.col("block") * samples.block_size + F.col("offset")
    return cells.select("i", column_index.alias("j"), "shared")


def with_callset_ids(cells: DataFrame, samples: SampleIndex) -> DataFrame:
    """Replace the indices i and j with callset_a and callset_b."""
    return (
        cells.join(samples.lookup("sample_idx AS i", "callset_id AS callset_a"), "i")
        .join(samples.lookup("sample_idx AS j", "callset_id AS callset_b"), "j")
        .select("callset_a", "callset_b", *cells.drop("i", "j").columns)
    )


def compute_nonzero_similarities(matrix: CarrierMatrix) -> DataFrame:
    """Return callset_a, callset_b and shared for the non-zero cells of S, in both directions."""
    cells = with_callset_ids(compute_upper_triangle_cells(matrix), matrix.samples)
    endpoints = cells.withColumn(
        "end", F.explode(F.array_distinct(F.array("callset_a", "callset_b")))
    )
    return endpoints.selectExpr(
        "end AS callset_a",
        "if(end = callset_a, callset_b, callset_a) AS callset_b",
        "shared",
    )


def compute_marginals(matrix: CarrierMatrix) -> DataFrame:
    """Compute the same result as `compute_row_statistics` for one part without materializing S.

    The row sums are X'(X 1) and the diagonal is the sum of each sample's squared entries, so the
    running time is linear in the number of entries of X.
    """
    if matrix.samples.n_blocks == 1:
        pieces = matrix.pieces.withColumn("total", list_sum("counts"))
    else:
        pieces = matrix.checkpointed().pieces
        totals = pieces.groupBy("row_key").agg(F.sum(list_sum("counts")).alias("total"))
        pieces = pieces.join(hint_shuffle_join(totals), "row_key")
    return _sum_marginals(pieces)


def diagonal(matrix: CarrierMatrix) -> DataFrame:
    """Return the `diagonal` cell of each sample i with entries in one part. Entries are not shuffled."""
    return _sum_marginals(matrix.pieces.withColumn("total", F.lit(0))).drop("row_sum")


def compute_row_statistics(strips: DataFrame, samples: SampleIndex) -> DataFrame:
    """Compute the row_sum and `diagonal` cell of each sample i that has strips."""
    diagonal_cell = F.get(
        "shared", (F.col("i") - F.col("block") * samples.block_size).cast("int")
    )
    return strips.groupBy("i").agg(
        F.sum(list_sum("shared")).alias("row_sum"),
        F.max(diagonal_cell).alias("diagonal"),
    )


def double_center(strips: DataFrame, samples: SampleIndex, total: int) -> DataFrame:
    """Compute `centered`: each cell of S minus its row and column means, plus the grand mean.

    `strips` must include the zeros and `total` is their sum. Only the final division is inexact.
    """
    n = F.lit(samples.size).cast("decimal(10, 0)")
    scaled = n * (n * F.col("shared") - F.col("row_sum_i") - F.col("row_sum_j")) + total
    return _join_row_statistics(strips, samples, "row_sum").select(
        "i",
        "j",
        F.col("row_sum_i").alias("row_sum"),
        (scaled.cast("double") / (n * n).cast("double")).alias("centered"),
    )


def collect_row_vectors(cells: DataFrame, value_col: str) -> DataFrame:
    """Collect each row i of a dense matrix into a `vector` of its N values in column order."""
    sorted_cells = F.sort_array(F.collect_list(F.struct("j", value_col)))
    return cells.groupBy("i").agg(sorted_cells[value_col].alias("vector"))


def compute_jaccard_cells(matrix: CarrierMatrix) -> DataFrame:
    """Return i, j, shared and `jaccard` for distinct samples that share a row of a binary matrix."""
    strips = checkpointed(compute_similarity_strips(matrix))
    union_size = F.col("diagonal_i") + F.col("diagonal_j") - F.col("shared")
    return (
        _join_row_statistics(strips, matrix.samples, "diagonal")
        .filter((F.col("i") != F.col("j")) & (F.col("shared") > 0))
        .select("i", "j", "shared", (F.col("shared") / union_size).alias("jaccard"))
    )


def find_nearest_neighbors(matrix: CarrierMatrix, n_neighbors: int) -> DataFrame:
    """Find each sample's nearest neighbors in a binary matrix by Jaccard index, breaking ties by ID."""
    rank_window = Window.partitionBy("i").orderBy(F.desc("jaccard"), "j")
    ranked = compute_jaccard_cells(matrix).withColumn(
        "neighbor_rank", F.row_number().over(rank_window)
    )
    return with_callset_ids(
        ranked.filter(F.col("neighbor_rank") <= n_neighbors), matrix.samples
    )


def _sum_marginals(pieces: DataFrame) -> DataFrame:
    """Aggregate row_sum and diagonal per sample i. Each piece must have its full row's `total`."""

    def compute_partial_sums(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "members"):
            members, offsets = flatten_lists(batch["members"])
            cell_keys, inverse = np.unique(
                parent_row_indices(offsets) << 32 | members, return_inverse=True
            )
            counts = np.bincount(inverse, flatten_lists(batch["counts"])[0])
            rows = cell_keys >> 32
            weighted = counts * batch["weight"].to_numpy()[rows]
            i, inverse = np.unique(cell_keys & 0xFFFFFFFF, return_inverse=True)
            factors = batch["total"].to_numpy()[rows], counts
            sums = [
                np.bincount(inverse, weighted * factor).astype(int)
                for factor in factors
            ]
            yield pa.record_batch([i, *sums], ["i", "row_sum", "diagonal"])

    partial_sums = pieces.mapInArrow(
        compute_partial_sums, "i bigint, row_sum bigint, diagonal bigint"
    )
    return partial_sums.groupBy("i").agg(
        *(F.sum(name).alias(name) for name in ("row_sum", "diagonal"))
    )


def _join_row_statistics(
    strips: DataFrame, samples: SampleIndex, statistic: str
) -> DataFrame:
    """Join each cell to a `compute_row_statistics` column for both samples, suffixed _i and _j."""
    cells = strips_to_cells(strips, samples)
    row_stats = compute_row_statistics(strips, samples)
    for index in ("i", "j"):
        renamed = row_stats.selectExpr(
            f"i AS {index}", f"{statistic} AS {statistic}_{index}"
        )
        cells = cells.join(hint_join_by_size(renamed, samples.size), index)
    return cells


def _compute_partial_tiles(
    matrix: CarrierMatrix,
    emit: Callable[[np.ndarray, str, range, range], Batches],
    schema: str,
) -> DataFrame:
    """Compute each task's partial tiles and convert them with `emit(tile, part, rows, columns)`."""
    size = matrix.samples.size
    block_size = matrix.samples.block_size

    def compute_tiles(batches: Batches) -> Batches:
        for (part, left, right), slices in stream_groups(batches, _TILE_KEYS):
            rows, columns = (
                range(size)[b * block_size :][:block_size] for b in (left, right)
            )
            yield from emit(
                _compute_gram_tile(slices, rows, columns), part, rows, columns
            )

    return (
        _explode_by_tile(matrix)
        .sortWithinPartitions(*_TILE_KEYS)
        .mapInArrow(compute_tiles, schema)
    )


def _explode_by_tile(matrix: CarrierMatrix) -> DataFrame:
    """Replicate each row's entries for every block pair (left <= right) in which it has entries."""
    if matrix.samples.n_blocks == 1:
        return matrix.pieces.selectExpr(
            "part", "0 AS left_block", "0 AS right_block", "weight", "members", "counts"
        )
    pieces = matrix.checkpointed().pieces
    return (
        pieces.alias("l")
        .join(hint_shuffle_join(pieces.alias("r")), ["part", "row_key"])
        .filter("l.block <= r.block")
        .selectExpr(
            "part",
            "l.block AS left_block",
            "r.block AS right_block",
            "row_key",
            "l.weight",
            "if(l.block = r.block, l.members, concat(l.members, r.members)) AS members",
            "if(l.block = r.block, l.counts, concat(l.counts, r.counts)) AS counts",
        )
        # Range partitioning limits the tiles per task and spreads skewed tiles across many tasks.
        .repartitionByRange(*_TILE_KEYS, "row_key")
    )


def _compute_gram_tile(batches: Batches, rows: range, columns: range) -> np.ndarray:
    """Compute the tile of X'X for two sample blocks. Doubles represent its counts exactly."""
    tile = np.zeros((len(rows), len(columns)))
    for batch in batches:
        is_rare = np.diff(list_offsets(batch["members"])) <= RARE_SHARE * len(rows)
        for accumulate, mask in (
            (_accumulate_sparse, is_rare),
            (_accumulate_dense, ~is_rare),
        ):
            pieces = batch.filter(mask)
            for start in range(0, len(pieces), _SLAB_ROWS):
                accumulate(tile, pieces.slice(start, _SLAB_ROWS), rows, columns)
    return tile


def _accumulate_dense(
    tile: np.ndarray, slab: pa.RecordBatch, rows: range, columns: range
) -> None:
    left = _to_dense_block(slab, rows)
    right = left if rows == columns else _to_dense_block(slab, columns)
    tile += (left.T * slab["weight"].to_numpy()) @ right


def _accumulate_sparse(
    tile: np.ndarray, slab: pa.RecordBatch, rows: range, columns: range
) -> None:
    left_variant, i, left_count = _get_block_entries(slab, rows)
    right_variant, j, right_count = _get_block_entries(slab, columns)
    starts, ends = (
        right_variant.searchsorted(left_variant, side) for side in ("left", "right")
    )
    offsets = np.r_[0, (ends - starts).cumsum()]
    left = parent_row_indices(offsets)
    right = starts[left] + np.arange(len(left)) - offsets[left]
    weighted = left_count * slab["weight"].to_numpy()[left_variant].astype(float)
    np.add.at(tile, (i[left], j[right]), weighted[left] * right_count[right])


def _get_block_entries(
    slab: pa.RecordBatch, block: range
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, block-relative column index and count of each entry in a block."""
    members, offsets = flatten_lists(slab["members"])
    in_block = (members >= block.start) & (members < block.stop)
    counts, _ = flatten_lists(slab["counts"])
    return (
        parent_row_indices(offsets)[in_block],
        members[in_block] - block.start,
        counts[in_block],
    )


def _to_dense_block(slab: pa.RecordBatch, block: range) -> np.ndarray:
    row_indices, column_indices, counts = _get_block_entries(slab, block)
    flat = np.bincount(
        row_indices * len(block) + column_indices,
        counts,
        minlength=len(slab) * len(block),
    )
    return flat.reshape(len(slab), len(block))


def _tile_to_strips(
    tile: np.ndarray, part: str, first_row: int, block: int
) -> pa.RecordBatch:
    nonzero_rows = np.flatnonzero(tile.any(axis=1))
    return pa.record_batch(
        {
            "part": pa.repeat(part, len(nonzero_rows)),
            "i": nonzero_rows + first_row,
            "block": np.full(len(nonzero_rows), block),
            "shared": matrix_to_lists(tile[nonzero_rows].astype(np.int64)),
        }
    )
