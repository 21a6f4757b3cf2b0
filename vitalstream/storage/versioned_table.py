"""A Parquet table with incremental, atomic updates.

Overwriting partitions in place loses data if a job fails mid-write, can't empty a partition, and
can't detect whether a replayed batch was already applied. Instead, each update writes to a new
directory and then commits a small manifest that lists the current directories::

    <table>/commits/7.json
    <table>/version=<id>/day=2025-03-01/part-*.parquet

A table supports one writer at a time and any number of concurrent readers.
"""

import json
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from vitalstream.frames import column_names, create_empty_df
from vitalstream.storage.files import Location
from vitalstream.storage.partitioning import Partitioning
from vitalstream.storage.staging import stage

# Parts up to this size are always worth compacting with newer ones.
SMALL_PART_BYTES = 64 << 10

# Without a combine function, compaction only reduces the file count, so wait for this many parts.
PARTS_PER_COMPACTION = 8

# Superseded directories are retained for this many commits so that active readers can finish.
UPDATES_KEPT = 100

# Maximum rows per Parquet page: the granularity of data skipping in time-sorted files.
PAGE_ROWS = 2_000

# Files also store the time as epoch microseconds, as Spark's default timestamps have no statistics.
TIME_MICROS = "_time_micros"


class Part(NamedTuple):
    """A directory of data files. Unpartitioned tables use the single partition value ''."""

    partition: str
    folder: str
    size: int


class VersionedTable:
    """A table with a declared schema. Reads see the snapshot at open time plus its own commits.

    A keyed table has an associative, commutative ``combine`` function that merges rows with the
    same key. New rows are merged on write if their partition's existing data is small, or not much
    larger than the new data. Otherwise they stay in a separate part and are merged on read, so a
    late record doesn't force a rewrite of its whole partition.

    An update may record its input ``position``, a high-water mark such as a batch ID or the last
    ID loaded. An update at or below the committed position is skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitioning: Partitioning | None = None,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._spark = spark
        self._root = Location(spark, path)
        self._schema = schema
        self._columns = column_names(schema)
        self.partitioning = partitioning
        self._layout = partitioning.name if partitioning else None
        self._combine = combine
        self._own_parts: set[Part] = set()
        self._retired: deque[list[str]] = deque()

        commits = (self._root / "commits").names()
        self._commit_no = max(
            (int(name.removesuffix(".json")) for name in commits), default=0
        )
        commit = (
            json.loads((self._root / self._commit_name()).read_text())
            if commits
            else {}
        )
        if commit.get("layout", self._layout) != self._layout:
            raise ValueError(
                f"{path} is divided by {commit['layout']}, not by {self._layout}"
            )
        self.position: int | None = commit.get("position")
        self.properties: dict[str, Any] = commit.get("properties", {})
        self._parts = [Part(*part) for part in commit.get("parts", ())]

    def has_reached(self, position: int | None) -> bool:
        return None not in (position, self.position) and position <= self.position

    def partitions(self) -> list[str]:
        """Return the existing partition values as strings."""
        return sorted({part.partition for part in self._parts})

    def partitions_hit(self, rows: DataFrame) -> list[str]:
        """Return the existing partitions that the rows map to."""
        if not self._parts or not self.partitioning:
            return self.partitions()
        values_df = rows.select(self.partitioning.value.alias("value"))
        values = (
            values_df.distinct().selectExpr("CAST(value AS STRING) AS value").collect()
        )
        return sorted({row.value for row in values}.intersection(self.partitions()))

    def folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the current snapshot's data directories. Unreferenced ones are safe to expire."""
        return [
            f"{self._root.path}/{part.folder}" for part in self._parts_of(partitions)
        ]

    def read(
        self,
        partitions: Iterable[str] | None = None,
        keys: DataFrame | None = None,
        times: Column | None = None,
    ) -> DataFrame:
        """Read the current snapshot, optionally filtered by partition, key and ``TIME_MICROS``."""
        parts = self._parts_of(partitions)
        rows = self._scan(parts, times)
        if parts and keys is not None:
            # Staged keys have a known size, so Spark broadcasts small sets and shuffles large ones.
            rows = rows.join(stage(keys.distinct()), keys.columns, "left_semi")
        if self._combine and len(parts) > len({part.partition for part in parts}):
            rows = self._combine(rows)
        return rows.selectExpr(*self._columns)

    def unseen(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows whose key doesn't exist in their target partition."""
        existing_df = self.read(self.partitions_hit(rows), keys=rows.select(*key))
        return rows.join(existing_df, list(key), "left_anti")

    def merge(self, rows: DataFrame, position: int | None = None) -> None:
        """Append rows, or upsert them into a keyed table. Upserts require one row per key."""
        self.replace((), rows, position)

    def replace(
        self,
        partitions: Iterable[str],
        rows: DataFrame,
        position: int | None = None,
        properties: dict[str, Any] | None = None,
    ) -> None:
        """Drop the given partitions, merge the rows and set the properties in one atomic commit."""
        if self.has_reached(position):
            return
        dropped_partitions = set(partitions)
        retained_parts = [
            part for part in self._parts if part.partition not in dropped_partitions
        ]
        parts = self._compact(retained_parts + self._write(rows))
        position = self.position if position is None else position
        self._commit(parts, position, self.properties | (properties or {}))

    def remove_replaced(self) -> list[str]:
        """Delete the superseded directories written by this instance and return their paths.

        This bypasses retention, so it can break active readers.
        """
        removed_paths = []
        for retired_paths in self._retired:
            _, *data_dirs = retired_paths
            del retired_paths[1:]
            for data_dir in data_dirs:
                self._remove_own(data_dir)
                removed_paths.append(f"{self._root.path}/{data_dir}")
        return removed_paths

    def _parts_of(self, partitions: Iterable[str] | None) -> list[Part]:
        selected_partitions = set(
            self.partitions() if partitions is None else partitions
        )
        return [part for part in self._parts if part.partition in selected_partitions]

    def _scan(self, parts: Iterable[Part], times: Column | None = None) -> DataFrame:
        paths = [f"{self._root.path}/{part.folder}" for part in parts]
        if not paths:
            return create_empty_df(self._spark, self._schema)
        reader = self._spark.read.schema(f"{self._schema}, {TIME_MICROS} BIGINT")
        rows = reader.parquet(*paths, recursiveFileLookup=True)
        if times is not None:
            rows = rows.filter(col(TIME_MICROS).isNull() | times)
        return rows.drop(TIME_MICROS)

    def _write(self, rows: DataFrame) -> list[Part]:
        version = f"version={uuid.uuid4().hex}"
        target = self._root / version
        rows = rows.selectExpr(*self._columns)
        if self.partitioning:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            partitioned = rows.withColumn(self._layout, self.partitioning.value)
            partitioned = partitioned.hint("rebalance", self._layout)
            if self.partitioning.time:
                with_micros = partitioned.withColumn(
                    TIME_MICROS, unix_micros(self.partitioning.time)
                )
                partitioned = with_micros.sortWithinPartitions(
                    self._layout, TIME_MICROS
                )
            writer = partitioned.write.option("parquet.page.row.count.limit", PAGE_ROWS)
            writer.parquet(target.path, partitionBy=self._layout)
            part_dirs = {
                name.partition("=")[2]: f"{version}/{name}" for name in target.names()
            }
        else:
            rows.write.parquet(target.path)
            part_dirs = {"": version}
        parts = [
            Part(value, name, (self._root / name).size())
            for value, name in part_dirs.items()
        ]
        self._own_parts.update(parts)
        return parts

    def _compact(self, parts: list[Part]) -> list[Part]:
        by_partition: dict[str, list[Part]] = {}
        for part in parts:
            by_partition.setdefault(part.partition, []).append(part)
        min_parts = 2 if self._combine else PARTS_PER_COMPACTION
        groups = map(_select_parts_to_compact, by_partition.values())
        to_compact = {
            part for group in groups if len(group) >= min_parts for part in group
        }
        if not to_compact:
            return parts
        rows = (
            self._combine(self._scan(to_compact))
            if self._combine
            else self._scan(to_compact)
        )
        return [part for part in parts if part not in to_compact] + self._write(rows)

    def _commit(
        self, parts: list[Part], position: int | None, properties: dict[str, Any]
    ) -> None:
        commit = dict(
            layout=self._layout, position=position, properties=properties, parts=parts
        )
        (self._root / self._commit_name(ahead=1)).create_text(json.dumps(commit))
        self._commit_no += 1
        self._parts, self.position, self.properties = parts, position, properties

        # Only files written by this instance are ever deleted.
        superseded = self._own_parts.difference(parts)
        self._own_parts -= superseded
        self._retired.append(
            [self._commit_name(), *(part.folder for part in superseded)]
        )
        if len(self._retired) > UPDATES_KEPT:
            for name in self._retired.popleft():
                self._remove_own(name)

    def _remove_own(self, name: str) -> None:
        (self._root / name).remove()
        version_dir = self._root / name.partition("/")[0]
        if name.startswith("version=") and not version_dir.names():
            version_dir.remove()

    def _commit_name(self, ahead: int = 0) -> str:
        return f"commits/{self._commit_no + ahead}.json"


def _select_parts_to_compact(parts: Sequence[Part]) -> list[Part]:
    """Select parts newest first, stopping at one over twice the total size of all newer parts.

    Parts up to ``SMALL_PART_BYTES`` never stop the selection. This size-tiered compaction keeps
    both the part count and the write amplification logarithmic.
    """
    selected: list[Part] = []
    for part in reversed(parts):
        if selected and part.size > max(
            SMALL_PART_BYTES, 2 * sum(p.size for p in selected)
        ):
            break
        selected.append(part)
    return selected
