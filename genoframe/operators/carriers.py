"""Sample indexing and the sparse variant-by-sample carrier matrix."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoframe.functions.arrays import empty_if_null, list_length
from genoframe.functions.arrow import slice_batches, replace_elements
from genoframe.functions.genotypes import carrier_ids, genotype_calls, is_carrier
from genoframe.functions.variants import site_key
from genoframe.operators.groups import (
    add_catalog_index,
    hint_shuffle_join,
    hint_join_by_size,
    deduplicate,
)
from genoframe.sources.folders import checkpointed

# Samples per block. Each task multiplies two blocks at a time, producing a 128 MB tile.
BLOCK_SIZE = 4096

_ROW_BLOCK_COLUMNS = ("part", "row_key", "weight", "block")


def explode_calls(variants: DataFrame, *extra: str) -> DataFrame:
    """Return one row per call with site_key, the `extra` columns, callset_id and genotype."""
    records = variants.select(
        site_key().alias("site_key"), *extra, genotype_calls().alias("calls")
    )
    return records.select("site_key", *extra, F.inline_outer("calls")).dropna(
        subset="callset_id"
    )


def explode_carrier_calls(variants: DataFrame, *extra: str) -> DataFrame:
    """Return the rows of `explode_calls` that have an alternate allele."""
    return explode_calls(variants, *extra).filter(is_carrier("genotype"))


def collect_distinct_carriers(variants: DataFrame, *extra: str) -> DataFrame:
    """Deduplicate by variant_id, returning the `extra` columns and the distinct `carriers`."""
    carriers = F.array_distinct(carrier_ids()).alias("carriers")
    return deduplicate(variants.select("variant_id", *extra, carriers), "variant_id")


@dataclass(frozen=True)
class SampleIndex:
    """Mapping from callset_id to a sample_idx in 0 to size - 1, partitioned into blocks.

    `ids` holds the callset ids in index order, or None if there are too many to send to every task.
    """

    frame: DataFrame
    size: int
    ids: pa.Array | None
    block_size: int

    @classmethod
    def of(cls, callsets: DataFrame, order: str = "callset_id") -> "SampleIndex":
        """Index all given samples, including those without calls, sorted by the `order` column."""
        indexed = add_catalog_index(callsets, order, "sample_idx")
        ids = (
            None
            if indexed.local is None
            else indexed.local["callset_id"].combine_chunks()
        )
        return cls(indexed.frame, indexed.size, ids, BLOCK_SIZE)

    @property
    def n_blocks(self) -> int:
        """The number of blocks, at least one."""
        return max(1, math.ceil(self.size / self.block_size))

    def lookup(self, *columns: str) -> DataFrame:
        """Select SQL expressions from the samples as a lookup table, broadcast if it is small."""
        return hint_join_by_size(self.frame.selectExpr(*columns), self.size)

    def with_unknown_calls(self, df: DataFrame, ids_column: str) -> DataFrame:
        """Replace `ids_column` with n_unknown, the number of its callset ids not in the index."""
        encoded = self.encode(
            df.withColumn("n_unknown", list_length(ids_column)), ids_column
        )
        n_unknown = F.col("n_unknown") - list_length(ids_column)
        return encoded.withColumn("n_unknown", n_unknown).drop(ids_column)

    def encode(self, df: DataFrame, *columns: str) -> DataFrame:
        """Encode arrays of callset ids as sample indices, dropping unknown ids.

        Element order is not guaranteed.
        """
        if self.ids is None:
            return self._encode_by_join(df, columns)
        ids = self.ids

        @F.arrow_udf("array<int>")
        def encode_ids(id_lists: pa.Array) -> pa.Array:
            chunks = (
                batch[0]
                for batch in slice_batches([pa.record_batch({"ids": id_lists})], "ids")
            )
            encoded_chunks = [
                replace_elements(chunk, pc.index_in(chunk.flatten(), ids))
                for chunk in chunks
            ]
            return pa.chunked_array(
                encoded_chunks, pa.list_(pa.int32())
            ).combine_chunks()

        return df.withColumns({name: encode_ids(name) for name in columns})

    def _encode_by_join(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        keyed = checkpointed(df.withColumn("_row", F.monotonically_increasing_id()))
        encoded = keyed.drop(*columns)
        for name in columns:
            index_lists = (
                keyed.select("_row", F.explode(name).alias("callset_id"))
                .join(self.lookup("callset_id", "sample_idx"), "callset_id")
                .groupBy("_row")
                .agg(F.collect_list(F.col("sample_idx").cast("int")).alias(name))
            )
            encoded = encoded.join(hint_shuffle_join(index_lists), "_row", "left")
            encoded = encoded.withColumn(name, empty_if_null(name))
        return encoded.select(df.columns)


@dataclass(frozen=True)
class CarrierMatrix:
    """A sparse matrix X with a weighted row per variant and a column per sample.

    `pieces` has one record per matrix row and sample block, which keeps records small even for a
    variant carried by every sample. Its columns are part, row_key, weight, block, and the parallel
    arrays `members` (sample indices; duplicates are summed) and `counts`. Rows with different
    `part` labels belong to separate matrices. The part and weight columns are optional in inputs.
    """

    pieces: DataFrame
    samples: SampleIndex
    is_checkpointed: bool = False

    @classmethod
    def from_lists(cls, df: DataFrame, samples: SampleIndex) -> "CarrierMatrix":
        """Build one matrix row per input row, counting each sample's occurrences in `carriers`."""
        row_key = F.monotonically_increasing_id().cast("string").cast("binary")
        carrier_lists = _add_default_columns(df).select("part", "weight", "carriers")
        if samples.n_blocks > 1:
            # Checkpoint the nondeterministic row keys so that a task retry cannot change them.
            keyed = checkpointed(carrier_lists.withColumn("row_key", row_key))
            return cls.from_counts(
                keyed.withColumn("callset_id", F.explode("carriers")), samples
            )
        encoded = samples.encode(carrier_lists, "carriers").withColumnRenamed(
            "carriers", "members"
        )
        return cls(
            _with_unit_counts(
                encoded.withColumns({"row_key": row_key, "block": F.lit(0)})
            ),
            samples,
        )

    @classmethod
    def from_presence(cls, entries: DataFrame, samples: SampleIndex) -> "CarrierMatrix":
        """Build a binary matrix with a 1 for each distinct (row_key, callset_id) in `entries`."""
        grouped = _join_sample_index(entries, samples).groupBy(*_ROW_BLOCK_COLUMNS)
        return cls(
            _with_unit_counts(grouped.agg(F.collect_set("member").alias("members"))),
            samples,
        )

    @classmethod
    def from_counts(cls, entries: DataFrame, samples: SampleIndex) -> "CarrierMatrix":
        """Build a matrix that counts the occurrences of each (row_key, callset_id) in `entries`."""
        pieces = (
            _join_sample_index(entries, samples)
            .groupBy(*_ROW_BLOCK_COLUMNS, "member")
            .count()
            .groupBy(*_ROW_BLOCK_COLUMNS)
            .agg(F.collect_list(F.struct("member", "count")).alias("cells"))
            .selectExpr(
                *_ROW_BLOCK_COLUMNS, "cells.member AS members", "cells.count AS counts"
            )
        )
        return cls(pieces, samples)

    @classmethod
    def of_sites(cls, variants: DataFrame, samples: SampleIndex) -> "CarrierMatrix":
        """Build one row per site, with a 1 for each sample that carries it in any record."""
        calls = explode_carrier_calls(variants).withColumnRenamed("site_key", "row_key")
        return cls.from_presence(calls, samples)

    def stacked(self, other: "CarrierMatrix") -> "CarrierMatrix":
        """Union the rows of both matrices, which must not share a row_key."""
        return CarrierMatrix(self.pieces.unionByName(other.pieces), self.samples)

    def checkpointed(self) -> "CarrierMatrix":
        """Return a checkpointed matrix that can be reused without recomputation."""
        if self.is_checkpointed:
            return self
        return CarrierMatrix(
            checkpointed(self.pieces), self.samples, is_checkpointed=True
        )

    def of_part(self, part: str) -> "CarrierMatrix":
        """Return the submatrix with the given `part` label."""
        return replace(self, pieces=self.pieces.filter(F.col("part") == part))

    def entries(self) -> DataFrame:
        """Return one row per stored entry: part, row_key, weight, sample_idx and count."""
        cells = F.inline(F.arrays_zip("members", "counts")).alias("sample_idx", "count")
        return self.pieces.select("part", "row_key", "weight", cells)


def _add_default_columns(df: DataFrame) -> DataFrame:
    defaults = {"part": F.lit(""), "weight": F.lit(1)}
    return df.withColumns(
        {name: defaults[name] for name in defaults.keys() - df.columns}
    )


def _join_sample_index(entries: DataFrame, samples: SampleIndex) -> DataFrame:
    sample_lookup = samples.lookup(
        "callset_id",
        "int(sample_idx) AS member",
        f"int(sample_idx DIV {samples.block_size}) AS block",
    )
    return _add_default_columns(entries).join(sample_lookup, "callset_id")


def _with_unit_counts(pieces: DataFrame) -> DataFrame:
    ones = F.array_repeat(F.lit(1).cast("long"), F.size("members"))
    return pieces.select(*_ROW_BLOCK_COLUMNS, "members", ones.alias("counts"))
