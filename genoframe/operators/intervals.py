"""Range joins and sweep-line depth calculations over half-open ranges [start_pos, end_pos).

Both partition the genome into tiles. A range join becomes an equi-join on the tile, and a sweep
becomes a window over at most one row per position in a tile, regardless of how many ranges overlap
it. Empty and inverted ranges contain no positions and never match.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from genoframe.functions.contigs import position_bin
from genoframe.operators.groups import hint_join_by_size
from genoframe.sources.folders import stored

SWEEP_TILE = 2**18
MIN_JOIN_TILE = 256

# Join tiles are sized so the lookup side explodes to about this many rows, or four per range if more.
JOIN_PIECES = 50_000

# Limits for a pushdown filter: the number of IN-list values per key, and of position bounds.
MAX_FILTER_VALUES = 10_000
MAX_FILTER_BOUNDS = 128


def range_length() -> Column:
    """Return the number of positions in a range, assuming it is not inverted."""
    return F.col("end_pos") - F.col("start_pos")


def split_ranges_by_bin(
    ranges: DataFrame, width: int, bin_col: str = "bin"
) -> DataFrame:
    """Explode each range into one row per overlapping bin, clipped to that bin."""
    return _explode_bins(
        ranges, F.col("start_pos"), F.col("end_pos"), width, bin_col
    ).withColumns(
        {
            "start_pos": F.greatest("start_pos", F.col(bin_col) * width),
            "end_pos": F.least("end_pos", (F.col(bin_col) + 1) * width),
        }
    )


def explode_positions(ranges: DataFrame) -> DataFrame:
    """Explode each non-empty range into one row per position `pos`."""
    positions = F.sequence("start_pos", F.col("end_pos") - 1)
    return ranges.withColumn("pos", F.explode(positions)).drop("start_pos", "end_pos")


def points_to_ranges(points: DataFrame) -> DataFrame:
    """Replace `pos` with the single-position range [pos, pos + 1)."""
    return points.withColumns(
        {"start_pos": F.col("pos"), "end_pos": F.col("pos") + 1}
    ).drop("pos")


def point_join(
    df: DataFrame, point_col: str, ranges: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join each row to every range that matches the `on` keys and contains its `point_col`.

    The bounds of `ranges` are returned as range_start and range_end.
    """
    lookup = _TiledRanges.of(ranges, on)
    return lookup.join_points(df, point_col, lookup.pieces, on, "inner")


def point_semi_join(
    df: DataFrame, point_col: str, ranges: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return rows whose `point_col` is in any range; overlapping ranges do not duplicate rows."""
    lookup = _TiledRanges.of(ranges, on)
    # Keep only the longest range per start position in a tile, since it covers the shorter ones.
    start_in_tile = F.greatest("range_start", F.col("_tile") * lookup.width)
    longest_ranges = lookup.pieces.groupBy(
        *on, "_tile", start_in_tile.alias("range_start")
    ).agg(F.max("range_end").alias("range_end"))
    return lookup.join_points(df, point_col, longest_ranges, on, "left_semi")


def prefilter_by_ranges(
    df: DataFrame, point_col: str, ranges: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return a superset of `point_semi_join` using Parquet predicate pushdown instead of a join."""
    return df.filter(_TiledRanges.of(ranges, on).may_hold(point_col, on))


def any_of(predicates: Sequence[Column]) -> Column:
    """OR predicates as a balanced tree; a chain of hundreds would overflow the optimizer's stack."""
    mid = len(predicates) // 2
    return any_of(predicates[:mid]) | any_of(predicates[mid:]) if mid else predicates[0]


def overlap_join(
    df: DataFrame, ranges: DataFrame, on: Sequence[str], min_tile: int = MIN_JOIN_TILE
) -> DataFrame:
    """Join each row exactly once to every range it overlaps; both may be of any length.

    Adds range_start and range_end, plus overlap_start and overlap_end for the intersection.
    `min_tile` should be at least the typical interval length in `df`.
    """
    lookup = _TiledRanges.of(ranges, [], min_tile)
    return (
        lookup.tiled(df)
        .join(hint_join_by_size(lookup.pieces, lookup.max_pieces), [*on, "_tile"])
        .withColumns(
            {
                "overlap_start": F.greatest("start_pos", "range_start"),
                "overlap_end": F.least("end_pos", "range_end"),
            }
        )
        .filter(F.col("overlap_start") < F.col("overlap_end"))
        .filter(position_bin("overlap_start", lookup.width) == F.col("_tile"))
        .drop("_tile")
    )


def overlap_semi_join(
    df: DataFrame, ranges: DataFrame, on: Sequence[str], min_tile: int = MIN_JOIN_TILE
) -> DataFrame:
    """Return rows that overlap any range. A row may appear up to once per tile it spans."""
    lookup = _TiledRanges.of(ranges, [], min_tile)
    key_aliases = {key: f"_range_{key}" for key in (*on, "_tile")}
    conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    conditions.append(
        F.greatest("start_pos", "range_start") < F.least("end_pos", "range_end")
    )
    pieces = hint_join_by_size(
        lookup.pieces.withColumnsRenamed(key_aliases), lookup.max_pieces
    )
    return lookup.tiled(df).join(pieces, conditions, "left_semi").drop("_tile")


def compute_depth_runs(
    ranges: DataFrame, keys: Sequence[str], weights: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compute disjoint runs of constant depth, as keys, start_pos, end_pos and `depth`.

    `depth` counts the ranges covering a run. `weights` maps output column names to non-negative
    values to sum instead. Runs where every sum is 0 are omitted. Runs are split at tile boundaries;
    use `merge_runs_across_tiles` to merge them.
    """
    weights = weights or {"depth": F.lit(1)}
    tile_window = Window.partitionBy(*keys, "_tile").orderBy("pos")
    cumulative_window = tile_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        _compute_depth_deltas(ranges, keys, weights)
        .select(
            *keys,
            F.col("pos").alias("start_pos"),
            F.lead("pos").over(tile_window).alias("end_pos"),
            *(F.sum(name).over(cumulative_window).alias(name) for name in weights),
        )
        .filter(_any_nonzero(weights))
    )


def with_depth_at_points(
    points: DataFrame, ranges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `depth`, the number of ranges that contain `pos`, to already aggregated `points`."""
    probes = points.withColumns(
        {"_tile": position_bin("pos", SWEEP_TILE), "_is_probe": F.lit(True)}
    )
    cumulative_window = (
        Window.partitionBy(*keys, "_tile")
        .orderBy("pos", F.col("_is_probe").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        _compute_depth_deltas(ranges, keys, {"depth": F.lit(1)})
        .unionByName(probes, allowMissingColumns=True)
        .withColumn(
            "depth", F.coalesce(F.sum("depth").over(cumulative_window), F.lit(0))
        )
        .filter("_is_probe")
        .select(*points.columns, "depth")
    )


def merge_adjacent_runs(
    runs: DataFrame, keys: Sequence[str], sums: Sequence[str] = ()
) -> DataFrame:
    """Merge adjacent runs from `compute_depth_runs` by `keys`, summing the `sums` columns."""
    tiled = runs.withColumn("_tile", position_bin("start_pos", SWEEP_TILE))
    return merge_runs_across_tiles(
        _merge_contiguous_runs(tiled, [*keys, "_tile"], sums).drop("_tile"), keys, sums
    )


def merge_runs_across_tiles(
    runs: DataFrame, keys: Sequence[str], sums: Sequence[str] = ()
) -> DataFrame:
    """Merge runs with equal `keys` that meet at a tile boundary, shuffling at most two per tile.

    The input is materialized so that reading the interior and boundary runs does not recompute it.
    """
    runs = stored(runs, "runs")
    at_boundary = (F.col("start_pos") % SWEEP_TILE == 0) | (
        F.col("end_pos") % SWEEP_TILE == 0
    )
    return runs.filter(~at_boundary).unionByName(
        _merge_contiguous_runs(runs.filter(at_boundary), keys, sums)
    )


@dataclass(frozen=True)
class _TiledRanges:
    """The lookup side of a range join: one row per range and tile, plus summary statistics."""

    pieces: DataFrame
    max_pieces: int
    width: int
    first: int
    end: int
    extents: list[Row]

    @classmethod
    def of(
        cls, ranges: DataFrame, on: Sequence[str], min_tile: int = MIN_JOIN_TILE
    ) -> "_TiledRanges":
        """Tile the ranges, with statistics per `on` group, or global ones if there are too many."""
        extents = (
            ranges.filter(range_length() > 0)
            .groupBy(*on)
            .agg(
                F.count("*").alias("n_ranges"),
                F.sum(range_length().cast("double")).alias("n_positions"),
                F.min("start_pos").alias("first"),
                F.max("end_pos").alias("end"),
            )
        )
        extents = (
            extents.filter("n_ranges > 0").orderBy("first").take(MAX_FILTER_VALUES + 1)
        )
        if on and len(extents) > MAX_FILTER_VALUES:
            return cls.of(ranges, [], min_tile)
        n_ranges = sum(extent.n_ranges for extent in extents)
        n_positions = int(sum(extent.n_positions for extent in extents))
        width = max(min_tile, n_positions // max(JOIN_PIECES, 4 * n_ranges))
        renamed = ranges.withColumnsRenamed(
            {"start_pos": "range_start", "end_pos": "range_end"}
        )
        pieces = _explode_bins(
            renamed, F.col("range_start"), F.col("range_end"), width, "_tile"
        )
        max_pieces = n_positions // width + 2 * n_ranges
        return cls(
            pieces,
            max_pieces,
            width,
            *_get_overall_extent(extents),
            extents if on else [],
        )

    def tiled(self, df: DataFrame) -> DataFrame:
        """Explode each row into the tiles it overlaps within the overall extent of the ranges."""
        start = F.greatest("start_pos", F.lit(self.first))
        end = F.least("end_pos", F.lit(self.end))
        return _explode_bins(df, start, end, self.width, "_tile")

    def may_hold(self, point_col: str, on: Sequence[str]) -> Column:
        """Check that a row's keys occur in the ranges and its point is in bounds for the last key."""
        predicate = (F.col(point_col) >= self.first) & (F.col(point_col) < self.end)
        if not self.extents:
            return predicate
        for key in on:
            predicate &= F.col(key).isin(
                sorted({extent[key] for extent in self.extents} - {None})
            )
        contig, position = F.col(on[-1]), F.col(point_col)
        bounds_predicates = [
            contig.isin(bounds.contigs) & position.between(bounds.first, bounds.end - 1)
            for bounds in _compute_shared_bounds(self.extents, on[-1])
        ]
        return predicate & any_of(bounds_predicates) if bounds_predicates else predicate

    def join_points(
        self,
        df: DataFrame,
        point_col: str,
        pieces: DataFrame,
        on: Sequence[str],
        how: str,
    ) -> DataFrame:
        position = F.col(point_col)
        key_aliases = {key: f"_range_{key}" for key in (*on, "_tile")}
        conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
        conditions += [position >= F.col("range_start"), position < F.col("range_end")]
        return (
            df.filter(self.may_hold(point_col, on))
            .withColumn("_tile", position_bin(point_col, self.width))
            .join(
                hint_join_by_size(
                    pieces.withColumnsRenamed(key_aliases), self.max_pieces
                ),
                conditions,
                how,
            )
            .drop("_tile", *key_aliases.values())
        )


class _Bounds(NamedTuple):
    """The bounding interval [first, end) of all ranges on a group of contigs."""

    contigs: list[str]
    first: int
    end: int


def _compute_shared_bounds(extents: Sequence[Row], key: str) -> list[_Bounds]:
    """Group contigs under shared bounds at most twice as wide as each contig's own extent.

    One predicate per contig generates a method too large for the JVM to JIT-compile. Broad queries,
    which evaluate it on every row, therefore share a few bounds, while narrow ones keep their own.
    Returns an empty list if more than MAX_FILTER_BOUNDS are needed.
    """
    by_contig = defaultdict(list)
    for extent in extents:
        if extent[key] is not None:
            by_contig[extent[key]].append(extent)
    contig_bounds = [
        _Bounds([contig], *_get_overall_extent(group))
        for contig, group in by_contig.items()
    ]
    shared_bounds = []
    for current in sorted(
        contig_bounds, key=lambda bounds: bounds.end - bounds.first, reverse=True
    ):
        for index, existing in enumerate(shared_bounds):
            merged = _Bounds(
                existing.contigs + current.contigs,
                *_get_overall_extent([existing, current]),
            )
            if merged.end - merged.first <= 2 * (current.end - current.first):
                shared_bounds[index] = merged
                break
        else:
            shared_bounds.append(current)
        if len(shared_bounds) > MAX_FILTER_BOUNDS:
            return []
    return shared_bounds


def _get_overall_extent(extents: Sequence[Row | _Bounds]) -> tuple[int, int]:
    starts = [extent.first for extent in extents]
    ends = [extent.end for extent in extents]
    return min(starts, default=0), max(ends, default=0)


def _explode_bins(
    df: DataFrame, start: Column, end: Column, width: int, bin_col: str
) -> DataFrame:
    bins = F.sequence(position_bin(start, width), position_bin(end - 1, width))
    return df.filter(start < end).withColumn(bin_col, F.explode(bins))


def _compute_depth_deltas(
    ranges: DataFrame, keys: Sequence[str], weights: Mapping[str, Column]
) -> DataFrame:
    """Compute the net change in each weight per position. Deltas sum to 0 within every tile."""
    weighted = ranges.select(
        *keys,
        "start_pos",
        "end_pos",
        *(weight.alias(name) for name, weight in weights.items()),
    )
    endpoints = split_ranges_by_bin(weighted, SWEEP_TILE, "_tile").select(
        *keys,
        "_tile",
        *weights,
        F.stack(F.lit(2), "start_pos", F.lit(1), "end_pos", F.lit(-1)).alias(
            "pos", "sign"
        ),
    )
    return (
        endpoints.groupBy(*keys, "_tile", "pos")
        .agg(*(F.sum(F.col(name) * F.col("sign")).alias(name) for name in weights))
        .filter(_any_nonzero(weights))
    )


def _any_nonzero(names: Mapping[str, Column]) -> Column:
    return F.greatest(F.lit(False), *(F.col(name) != 0 for name in names))


def _merge_contiguous_runs(
    runs: DataFrame, keys: Sequence[str], sums: Sequence[str]
) -> DataFrame:
    """Merge adjacent disjoint runs by grouping on their cumulative gap length (gaps and islands)."""
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("start_pos")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        runs.withColumn(
            "_free", F.col("end_pos") - F.sum(range_length()).over(cumulative_window)
        )
        .groupBy(*keys, "_free")
        .agg(
            F.min("start_pos").alias("start_pos"),
            F.max("end_pos").alias("end_pos"),
            *(F.sum(name).alias(name) for name in sums),
        )
        .drop("_free")
    )
