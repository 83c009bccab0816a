"""Incremental reads of an append-only table, using Spark's file streaming source on its root.

The job's checkpoint tracks the processed files, and partition columns are discovered from directory
names as in a batch scan. A table is copied only if it has too few files for the requested batches.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from genoframe.sources.folders import Folder

CHECKPOINT_DIR = "checkpoint"

# About 1 TB at typical file sizes. Limits the work lost when a job is interrupted.
MAX_BATCH_FILES = 8192

_FILE_METADATA_COLUMNS = (
    "_metadata.file_path",
    "_metadata.file_size",
    "_metadata.file_modification_time",
)


class RewrittenFileError(RuntimeError):
    """Raised when a previously seen file has changed, as the file source would not reprocess it."""


def delivery_name(table: DataFrame) -> str:
    """Return a fingerprint of the input files that changes if any is added, removed or modified."""
    file_metadata = table.filter("_metadata.row_index = 0").select(
        *_FILE_METADATA_COLUMNS
    )
    digest = file_metadata.agg(F.hex(F.bit_xor(F.xxhash64("*")))).first()[0]
    return f"files-{digest or 'none'}"


def format_batch_name(batch_id: int) -> str:
    """Return a batch's delivery name, which is stable across replays and sorts in batch order."""
    return f"batch-{batch_id:012d}"


def read_table_stream(
    path: str, schema: str, job_dir: Folder, n_batches: int = 1
) -> DataFrame:
    """Stream the `schema` columns of the table at `path`, for the job checkpointed in `job_dir`.

    Each micro-batch reads at most 1/`n_batches` of the files. If the first run finds fewer than
    `n_batches` files, it reads a copy split into smaller files; only later files are read in place.
    """
    if n_batches < 1:
        raise ValueError(f"n_batches must be positive, got {n_batches}")
    table = Folder(job_dir.spark, path)
    split_dir = job_dir / "split"
    files = job_dir.spark.read.load(
        path, "binaryFile", recursiveFileLookup=True
    ).select(*_FILE_METADATA_COLUMNS)
    _check_files_unchanged(files, job_dir / "stamps")
    n_files = len(files.inputFiles())
    if (
        0 < n_files < n_batches
        and not (job_dir / CHECKPOINT_DIR).exists()
        and split_dir.is_vacant()
    ):
        _split_into_files(
            job_dir.spark.read.schema(schema).parquet(path), split_dir, n_batches
        )

    columns = StructType.fromDDL(schema).names
    stream = _read_file_stream(table, schema, n_files // n_batches)
    if not split_dir.is_published():
        return stream.select(columns)
    copied_paths = [
        row.file_path
        for row in job_dir.spark.read.parquet((split_dir / "origin").path).collect()
    ]
    split_stream = _read_file_stream(
        split_dir / "rows", schema, len((split_dir / "rows").names()) // n_batches
    )
    return (
        stream.filter(~F.col(_FILE_METADATA_COLUMNS[0]).isin(copied_paths))
        .select(columns)
        .union(split_stream.select(columns))
    )


def process_available_batches(
    path: str,
    schema: str,
    job_dir: Folder,
    merge: Callable[[str, DataFrame], None],
    n_batches: int = 1,
) -> None:
    """Call `merge` with the name and rows of each pending `read_table_stream` batch, then stop."""
    writer = read_table_stream(path, schema, job_dir, n_batches).writeStream.trigger(
        availableNow=True
    )
    writer = writer.foreachBatch(
        lambda batch_df, batch_id: merge(format_batch_name(batch_id), batch_df)
    )
    writer.start(checkpointLocation=(job_dir / CHECKPOINT_DIR).path).awaitTermination()


def _read_file_stream(table: Folder, schema: str, files_per_batch: int) -> DataFrame:
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    reader = table.spark.readStream.schema(schema).option("maxFileAge", "100000d")
    reader = reader.option(
        "maxFilesPerTrigger", min(max(files_per_batch, 1), MAX_BATCH_FILES)
    )
    # The file source treats a plain path as a directory, so pass a single file as a glob pattern.
    return reader.parquet(
        f"{table.path[:-1]}[{table.path[-1]}]" if table.is_file() else table.path
    )


def _check_files_unchanged(files: DataFrame, manifest_dir: Folder) -> None:
    """Check file sizes and modification times against earlier runs, and record any new files."""
    if manifest_dir.names():
        known_files = manifest_dir.spark.read.schema(files.schema).parquet(
            manifest_dir.path
        )
        files = files.join(known_files, files.columns, "left_anti")
        if changed_file := files.join(known_files, "file_path", "left_semi").first():
            raise RewrittenFileError(
                f"{changed_file.file_path} was rewritten; add rows as new files"
            )
    files.hint("rebalance").write.mode("append").parquet(manifest_dir.path)


def _split_into_files(df: DataFrame, split_dir: Folder, n_files: int) -> None:
    """Copy `df` into at least `n_files` evenly sized files, provided it has enough rows."""
    file_row_counts = (
        df.groupBy(F.col(_FILE_METADATA_COLUMNS[0]).alias("file_path"))
        .count()
        .toArrow()
    )
    n_rows = sum(file_row_counts["count"].to_pylist())
    target_rows = max(1, math.ceil(n_rows / n_files))
    rows_per_file = (
        target_rows
        if math.ceil(n_rows / target_rows) >= n_files
        else max(1, n_rows // n_files)
    )
    with split_dir.publishing() as staging_dir:
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            (staging_dir / "rows").path
        )
        split_dir.spark.createDataFrame(file_row_counts).write.parquet(
            (staging_dir / "origin").path
        )
