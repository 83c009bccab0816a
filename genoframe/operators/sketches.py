"""Approximate sample similarity using coordinated sampling of sites.

A site's hash determines its level, which it reaches with probability 2^-level. Each sample keeps
its sites from the lowest level at which at most twice `sketch_size` remain (distinct sampling,
Gibbons 2001), and two samples are compared at the higher of their two levels. The standard error of
the Jaccard index is then at most about 0.5 / sqrt(sketch_size), and samples with fewer sites are
compared exactly. Tasks downsample sites as they read them, so one pass over the calls suffices.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoframe.functions.arrow import stream_groups
from genoframe.functions.variants import site
from genoframe.operators import similarity
from genoframe.operators.carriers import (
    CarrierMatrix,
    SampleIndex,
    explode_carrier_calls,
)
from genoframe.operators.groups import hint_join_by_size
from genoframe.sources.folders import checkpointed

_HASH_BITS = 62
_SKETCHES_SCHEMA = (
    "callset_id string, level bigint, hashes array<bigint>, sizes array<bigint>"
)

# Number of Arrow batches to downsample together, so that each sketch update covers many calls.
_BATCHES_PER_CHUNK = 64


def estimate_jaccard(
    variants: DataFrame, samples: SampleIndex, sketch_size: int
) -> DataFrame:
    """Compute the jaccard_estimate of carried sites for each pair with callset_a < callset_b.

    Samples that carry no sites are omitted. Only the sketches are shuffled and multiplied, so the
    cost of those steps does not grow with the number of sites.
    """
    sketches = _build_sketches(variants, 2 * sketch_size)
    sketches = checkpointed(
        sketches.join(samples.lookup("callset_id", "sample_idx"), "callset_id")
    )
    entries = sketches.select("callset_id", F.explode("hashes").alias("row_key"))
    strips = similarity.compute_similarity_strips(
        CarrierMatrix.from_presence(entries, samples)
    )
    strips = similarity.fill_zero_strips(strips, samples)
    cells = similarity.strips_to_cells(strips, samples).filter("i < j")
    sizes = sketches.select("sample_idx", "callset_id", "level", "sizes")
    for index, side in zip("ij", "ab"):
        renamed = sizes.toDF(index, f"callset_{side}", f"level_{side}", f"sizes_{side}")
        cells = cells.join(hint_join_by_size(renamed, samples.size), index)
    level = F.greatest("level_a", "level_b").cast("int")
    union_size = F.get("sizes_a", level) + F.get("sizes_b", level) - F.col("shared")
    estimate = F.col("shared") / F.greatest(union_size, F.lit(1))
    return cells.select("callset_a", "callset_b", estimate.alias("jaccard_estimate"))


class _Sketch:
    """Sorted, distinct site hashes of one sample that reach the current sampling `level`."""

    def __init__(self):
        self.level, self.hashes = 0, np.zeros(0, np.int64)

    def add(self, hashes: np.ndarray, capacity: int, level: int = 0) -> None:
        """Merge in hashes sampled at `level`, raising the sketch's level to fit `capacity`."""
        self.level = max(self.level, level)
        merged = np.sort(
            np.concatenate(
                [self.hashes, hashes[_hashes_reach_level(hashes, self.level)]]
            )
        )
        self.hashes = merged[np.diff(merged, prepend=-1) > 0]
        sizes = self.sizes()
        self.level = max(self.level, int((sizes > capacity).sum()))
        self.hashes = self.hashes[: sizes[self.level]]

    def sizes(self) -> np.ndarray:
        """Return the number of hashes that reach each level."""
        return np.searchsorted(
            self.hashes, 1 << np.arange(_HASH_BITS, _HASH_BITS - 40, -1)
        )


def _build_sketches(variants: DataFrame, capacity: int) -> DataFrame:
    def build_partial_sketches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sketches = defaultdict(_Sketch)
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            calls = pa.Table.from_batches(chunk)
            carriers = calls["callset_id"].combine_chunks().dictionary_encode()
            chunk_sketches = [
                sketches[callset_id] for callset_id in carriers.dictionary.to_pylist()
            ]
            codes = carriers.indices.to_numpy()
            hashes = calls["hash"].to_numpy()
            mask = _hashes_reach_level(
                hashes,
                np.array([sketch.level for sketch in chunk_sketches], np.int64)[codes],
            )
            ends = np.bincount(codes[mask], minlength=len(chunk_sketches)).cumsum()
            for sketch, new_hashes in zip(
                chunk_sketches, np.split(hashes[mask][np.argsort(codes[mask])], ends)
            ):
                sketch.add(new_hashes, capacity)
        yield from _sketches_to_batches(sketches)

    def merge_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (callset_id,), slices in stream_groups(batches, ["callset_id"]):
            sketch = _Sketch()
            for batch in slices:
                for level, hashes in zip(batch["level"].to_pylist(), batch["hashes"]):
                    sketch.add(hashes.values.to_numpy(), capacity, level)
            yield from _sketches_to_batches({callset_id: sketch})

    site_hash = F.shiftrightunsigned(F.xxhash64(site()), 64 - _HASH_BITS)
    calls = explode_carrier_calls(variants.withColumn("hash", site_hash), "hash")
    calls = calls.select("hash", "callset_id")
    partials = (
        calls.mapInArrow(build_partial_sketches, _SKETCHES_SCHEMA)
        .drop("sizes")
        .repartition("callset_id")
    )
    return partials.sortWithinPartitions("callset_id").mapInArrow(
        merge_sketches, _SKETCHES_SCHEMA
    )


def _hashes_reach_level(hashes: np.ndarray, levels: np.ndarray | int) -> np.ndarray:
    return hashes >> (_HASH_BITS - levels) == 0


def _sketches_to_batches(sketches: Mapping[str, _Sketch]) -> Iterator[pa.RecordBatch]:
    rows = [
        {"callset_id": key, **vars(sketch), "sizes": sketch.sizes()}
        for key, sketch in sketches.items()
    ]
    if rows:
        yield pa.RecordBatch.from_pylist(rows)
