"""Store a corpus as a single token id stream in Re-Pair compressed shards with random access.

A token directory contains two Parquet tables, each committed atomically by Spark:

- `shards` has one row per shard: its corpus partition (`part`), its `offset` in that partition
  and its `n_tokens`; the `doc_ids` and `doc_lengths` of its documents; and its grammar's
  `n_terminals`, `rules`, `lengths` and `sequence`. The last three are bit-packed as a one-byte
  bit width and an eight-byte count, followed by one little-endian bit plane per bit.
- `parts` maps each `part` to its start offset in the stream (`part_start`). It is written last.
"""

import math
import os
import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoframe.llm.frames import whole_text
from genoframe.llm.grammar import Grammar
from genoframe.llm.texts import pieces, release_memory
from genoframe.llm.tokenization import Encoder
from genoframe.operators.groups import hint_join_by_size

_SHARD_SCHEMA = (
    "offset long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
    "n_terminals long, rules binary, lengths binary, sequence binary"
)
_PARTITION_SCHEMA = "part int, part_start long"
_HEADER_FORMAT = "<BQ"

# Partition bounds come from a size-weighted row sample: samples per partition, and the total cap.
_MARKS_PER_PART, _MAX_MARKS = 1024, 1 << 20

# Estimated per-row overhead in bytes, excluding the text.
_ROW_BYTES = 32


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_bytes: int = 4 << 20,
    part_bytes: int = 96 << 20,
) -> None:
    """Write each text's token ids, followed by `end_id`, to a new directory in doc_id order.

    Null doc_ids sort first, ties are broken by a hash of the text, and duplicate rows are kept.
    An empty text produces only `end_id`. Each task writes one partition of about `part_bytes` of
    text. A shard holds whole documents totaling about `shard_bytes`, or one Arrow batch if smaller.
    """
    spark = documents.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = Encoder(tokenizer_json.value)
        for batch in batches:
            for shard_slice in pieces(batch["text"], shard_bytes):
                ids, offsets = encoder.encode(batch["text"][shard_slice])
                release_memory()
                grammar = Grammar.compress(np.insert(ids, offsets[1:], end_id))
                yield _encode_shard(
                    batch["doc_id"][shard_slice], np.diff(offsets) + 1, grammar
                )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for shard in build_shards(batches):
            yield shard.add_column(0, "offset", pa.array([offset]))
            offset += shard["n_tokens"][0].as_py()
        release_memory()

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    sorted_texts = (
        _range_partition_by_size(
            texts.withColumn("digest", F.xxhash64("text")), part_bytes
        )
        .sortWithinPartitions("doc_id", "digest")
        .select("doc_id", whole_text().alias("text"))
    )
    shards = sorted_texts.mapInArrow(encode_partition, _SHARD_SCHEMA).withColumn(
        "part", F.spark_partition_id()
    )
    # Small row groups keep reader memory low and let readers skip the shards they do not need.
    parquet_options = {
        "parquet.block.size": shard_bytes,
        "parquet.page.size.row.check.min": 1,
        "parquet.page.size.row.check.max": 1,
        "parquet.enable.dictionary": False,
    }
    shards.write.options(**parquet_options).parquet(
        f"{path}/shards", compression="none"
    )

    sizes = (
        _read_shards(spark, path)
        .groupBy("part")
        .agg(F.sum("n_tokens"))
        .toArrow()
        .sort_by("part")
    )
    starts = np.cumulative_sum(sizes[1].to_numpy(), include_initial=True)[:-1]
    partitions = spark.createDataFrame(
        pa.table({"part": sizes["part"], "part_start": starts})
    )
    partitions.coalesce(1).write.parquet(f"{path}/parts")


def read_tokens(
    spark: SparkSession, path: str, start: int = 0, end: int | None = None
) -> DataFrame:
    """Decode the token stream, or the range [start, end) of it, into one row per document.

    Returns doc_id, start (the offset in the stream), n_tokens and `ids` as little-endian unsigned
    32-bit integers. Documents that extend beyond the range are clipped to it.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield _decode_shard(batch[row : row + 1].to_pylist()[0], start, end)

    partitions = spark.read.schema(_PARTITION_SCHEMA).parquet(f"{path}/parts")
    starts_before_end = F.lit(True) if end is None else F.col("part_start") < end
    first_partition, last_partition, n_partitions = partitions.agg(
        F.max(F.when(F.col("part_start") <= max(start, 0), F.col("part"))),
        F.max(F.when(starts_before_end, F.col("part"))),
        F.count("*"),
    ).first()
    shards = (
        _read_shards(spark, path)
        .filter(F.col("part").between(F.lit(first_partition), F.lit(last_partition)))
        .join(hint_join_by_size(partitions, n_partitions), "part")
        .withColumn("start", F.col("part_start") + F.col("offset"))
        .filter(F.col("start") + F.col("n_tokens") > start)
        .filter(F.lit(True) if end is None else F.col("start") < end)
    )
    return shards.mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def _range_partition_by_size(texts: DataFrame, part_bytes: int) -> DataFrame:
    """Range-partition rows by doc_id and digest into partitions of roughly equal byte size."""
    row_size = F.zeroifnull(F.octet_length("text")).cast("long") + _ROW_BYTES
    n_bytes = texts.agg(F.sum(row_size)).first()[0]
    if not n_bytes:
        return texts
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(math.ceil(n_bytes / part_bytes), n_cores)
    bytes_per_sample = n_bytes / min(_MARKS_PER_PART * n_partitions, _MAX_MARKS)

    # The hex key preserves numeric order. The partition id is only a salt that lets many identical
    # rows span several partitions.
    key_cols = F.col("doc_id"), F.col("digest"), F.spark_partition_id().cast("long")
    hex_cols = (F.lpad(F.hex(col.bitwiseXOR(-(1 << 63))), 16, "0") for col in key_cols)
    keyed = texts.withColumn(
        "key", F.concat(*(F.coalesce(col, F.lit("-")) for col in hex_cols))
    )
    sampled = keyed.filter(F.rand(0) * bytes_per_sample < row_size)
    samples = (
        sampled.select("key", F.greatest(row_size, F.lit(bytes_per_sample)))
        .toArrow()
        .sort_by("key")
    )
    byte_offsets = np.cumulative_sum(samples[1].to_numpy(), include_initial=True)
    splits = (
        np.searchsorted(
            byte_offsets,
            byte_offsets[-1] * np.arange(1, n_partitions) / n_partitions,
            "right",
        )
        - 1
    )
    bounds = np.array(samples["key"].take(splits).to_pylist(), bytes)

    @F.arrow_udf("int")
    def assign_partition(keys: pa.Array) -> pa.Array:
        partition_ids = np.searchsorted(
            bounds, np.array(keys.to_pylist(), bytes), "right"
        )
        return pa.array(partition_ids, pa.int32())

    return (
        keyed.withColumn("part", assign_partition("key"))
        .drop("key")
        .repartitionById(n_partitions, "part")
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_SHARD_SCHEMA}, part int").parquet(f"{path}/shards")


def _encode_shard(
    doc_ids: pa.Array, doc_lengths: np.ndarray, grammar: Grammar
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "n_tokens": [int(doc_lengths.sum())],
            "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
            "doc_lengths": [doc_lengths],
            "n_terminals": [grammar.n_terminals],
            "rules": [_pack_integers(grammar.rules.ravel())],
            "lengths": [_pack_integers(grammar.lengths)],
            "sequence": [_pack_integers(grammar.sequence)],
        }
    )


def _decode_shard(shard: dict, start: int, end: int | None) -> pa.RecordBatch:
    rules, lengths, sequence = (
        _unpack_integers(shard[name]) for name in ("rules", "lengths", "sequence")
    )
    grammar = Grammar(shard["n_terminals"], rules.reshape(-1, 2), lengths, sequence)
    offsets = np.clip(
        shard["start"] + np.cumsum([0, *shard["doc_lengths"]]), start, end
    )
    ids = grammar.expand(
        offsets[0] - shard["start"], offsets[-1] - shard["start"]
    ).astype("<u4")
    buffers = [
        None,
        pa.py_buffer((4 * (offsets - offsets[0])).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    columns = {
        "doc_id": pa.array(shard["doc_ids"], pa.int64()),
        "start": offsets[:-1],
        "n_tokens": np.diff(offsets),
        "ids": pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers),
    }
    return pa.record_batch(columns).filter(np.diff(offsets) > 0)


def _pack_integers(values: np.ndarray) -> bytes:
    bit_width = int(values.max(initial=0)).bit_length()
    planes = (
        np.packbits(values & (1 << bit) != 0, bitorder="little")
        for bit in range(bit_width)
    )
    return struct.pack(_HEADER_FORMAT, bit_width, len(values)) + b"".join(planes)


def _unpack_integers(packed: bytes) -> np.ndarray:
    bit_width, count = struct.unpack_from(_HEADER_FORMAT, packed)
    planes = np.frombuffer(packed, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    values = np.zeros(count, np.int32)
    for plane in planes.reshape(bit_width, math.ceil(count / 8))[::-1]:
        values <<= 1
        values |= np.unpackbits(plane, count=count, bitorder="little")
    return values
