"""A Parquet table that merges each named delivery exactly once.

Each delivery is written to its own directory under `data/` and is committed by an empty marker
file under `applied/`. A run that fails before the commit leaves only an orphaned directory, and
nothing is ever renamed, overwritten or deleted, so this is also safe on object stores. A table
supports only one writer process at a time.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoframe.sources.folders import Folder

MergeRule = Callable[[DataFrame], DataFrame]


def keeping_all(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged. This is the merge rule for append-only tables."""
    return rows


def sum_by_key(*keys: str) -> MergeRule:
    """Return a merge rule that groups by `keys` and sums all other columns."""

    def sum_counts(rows: DataFrame) -> DataFrame:
        count_cols = rows.drop(*keys).columns
        return rows.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )

    return sum_counts


def keep_latest_by_key(version_col: str, *keys: str) -> MergeRule:
    """Return a merge rule that keeps the row with the highest `version_col` for each key."""

    def keep_latest(rows: DataFrame) -> DataFrame:
        value_cols = rows.drop(*keys).columns
        return rows.groupBy(*keys).agg(
            *(F.max_by(name, version_col).alias(name) for name in value_cols)
        )

    return keep_latest


class _DataPart(NamedTuple):
    """A data directory holding one delivery or, if `delivery` is empty, a compacted snapshot."""

    folder: str
    delivery: str


@dataclass(frozen=True)
class IncrementalTable:
    """A merge-on-read table that combines committed deliveries with an associative `merge_rule`.

    The cost of a merge depends only on the size of the delivery. The rule is applied at read time,
    and the table is compacted once `max_parts` parts accumulate. Each delivery must be
    pre-aggregated. If `key` is set, a read applies the rule only to keys present in later parts
    and passes the rest of the first part through. If `order` is set, parts are sorted by those
    columns so that filters on them can skip most row groups.
    """

    folder: Folder
    schema: str
    merge_rule: MergeRule
    key: Sequence[str] = ()
    max_parts: int = 32
    order: Sequence[str] = ()

    def deliveries(self) -> list[str]:
        """Return the names of the committed deliveries, oldest first."""
        return [part.delivery for part in self._parts() if part.delivery]

    def merge(self, delivery: str, rows: DataFrame) -> None:
        """Commit a delivery, or do nothing if one with the same name is already committed."""
        if not delivery:
            raise ValueError("a delivery needs a name")
        parts = self._parts()
        if any(part.delivery == delivery for part in parts):
            return
        self._add_part(len(parts), delivery, rows)
        if len(self._live(parts)) + 1 >= self.max_parts:
            self.compact()

    def compact(self) -> None:
        """Write the merged rows as a single snapshot part that later reads start from."""
        self._add_part(len(self._parts()), "", self.read())

    def read(self) -> DataFrame:
        """Return the merged table."""
        parts = self._live(self._parts())
        if len(parts) <= 1:
            return self._scan(parts)
        if not self.key:
            return self.merge_rule(self._scan(parts))
        base = self._scan(parts[:1])
        changes = self._scan(parts[1:])
        join_keys = list(self.key)
        changed_keys = changes.select(join_keys).distinct()
        merged = self.merge_rule(
            base.join(changed_keys, join_keys, "left_semi").unionByName(changes)
        )
        return base.join(changed_keys, join_keys, "left_anti").unionByName(merged)

    def read_delivery(self, delivery: str) -> DataFrame:
        """Return the rows of a single committed delivery."""
        return self._scan([part for part in self._parts() if part.delivery == delivery])

    def unused_folders(self) -> list[str]:
        """List directories left by compaction or failed runs, safe to delete while no job runs."""
        active_folders = {part.folder for part in self._live(self._parts())}
        data_dir = self.folder / "data"
        return [
            (data_dir / name).path
            for name in data_dir.names()
            if name not in active_folders
        ]

    def _parts(self) -> list[_DataPart]:
        markers = (name.partition("@") for name in (self.folder / "applied").names())
        return [_DataPart(folder, unquote(delivery)) for folder, _, delivery in markers]

    @staticmethod
    def _live(parts: list[_DataPart]) -> list[_DataPart]:
        snapshot_indices = [
            index for index, part in enumerate(parts) if not part.delivery
        ]
        return parts[max(snapshot_indices, default=0) :]

    def _add_part(self, part_index: int, delivery: str, rows: DataFrame) -> None:
        name = f"{part_index:09d}-{uuid.uuid4().hex}"
        rows = rows.orderBy(*self.order) if self.order else rows
        rows.write.parquet((self.folder / "data" / name).path)
        (self.folder / "applied").create_marker(f"{name}@{quote(delivery, safe='')}")

    def _scan(self, parts: list[_DataPart]) -> DataFrame:
        spark = self.folder.spark
        if not parts:
            return spark.createDataFrame([], self.schema).limit(0)
        paths = [(self.folder / "data" / part.folder).path for part in parts]
        return spark.read.schema(self.schema).parquet(*paths)
