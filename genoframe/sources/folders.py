"""Shared file system utilities, and reliable checkpoints that survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from genoframe.session import is_local

_STAGING, _PUBLISHED = "_staging-", "_PUBLISHED"


@dataclass(frozen=True)
class Folder:
    """A path on any Hadoop-compatible file system accessible to Spark."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at the path."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the path is absent."""
        return sorted(
            name for name in self._entries() if not name.startswith(("_", "."))
        )

    def is_vacant(self) -> bool:
        """Return whether the directory is missing or empty, ignoring leftover staging output."""
        return all(name.startswith(_STAGING) for name in self._entries())

    def is_published(self) -> bool:
        """Return whether the directory has the commit marker written by `publishing`."""
        return (self / _PUBLISHED).exists()

    def create_marker(self, name: str) -> None:
        """Create an empty marker file in the directory, failing if it already exists."""
        file_system, path = (self / name)._resolve()
        file_system.create(path, False).close()

    def move_to(self, target: "Folder") -> None:
        """Move the directory to `target`, which must not exist."""
        file_system, path = self._resolve()
        _, target_path = target._resolve()
        if file_system.exists(target_path):
            raise FileExistsError(target.path)
        file_system.mkdirs(target_path.getParent())
        if not file_system.rename(path, target_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    @contextmanager
    def staging(self) -> Iterator["Folder"]:
        """Yield a unique hidden staging subdirectory, and delete only that subdirectory on exit."""
        staging_dir = self / f"{_STAGING}{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            file_system, path = staging_dir._resolve()
            file_system.delete(path, True)

    @contextmanager
    def publishing(self) -> Iterator["Folder"]:
        """Yield a staging directory for a few tables, committed to this empty one on success."""
        if not self.is_vacant():
            raise FileExistsError(f"{self.path} is not empty")
        with self.staging() as staging_dir:
            yield staging_dir
            for name in staging_dir.names():
                (staging_dir / name).move_to(self / name)
            self.create_marker(_PUBLISHED)

    def _entries(self) -> Iterator[str]:
        file_system, path = self._resolve()
        entries = file_system.listStatus(path) if file_system.exists(path) else []
        return (entry.getPath().getName() for entry in entries)

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def get_shared_folder(spark: SparkSession) -> str:
    """The application's folder under `spark.checkpoint.dir`, which all executors can reach.

    Only a single-machine session may leave that setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="genoframe-")
        )
    return context.getCheckpointDir()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for output with no explicit destination."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory and return the checkpointed DataFrame."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize `df` like `checkpointed`, but as Parquet to allow pruning and filter pushdown."""
    return write_and_reload(df, new_output_path(df.sparkSession, prefix))
