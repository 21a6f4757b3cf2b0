"""An append-only Parquet table with exactly-once micro-batch writes."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitalstream.frames import column_names
from vitalstream.storage.files import Location

logger = logging.getLogger(__name__)

# Spark skips directories with a leading underscore unless they are read explicitly.
ARCHIVE_DIR = "_archive"

# Number of batches per block directory in the archive.
BATCHES_PER_BLOCK = 1_000


class BatchLog:
    """A plain Parquet table with one ``batch_id=N`` partition per batch.

    Each batch is written to a hidden temporary directory, renamed, and never rewritten. Downstream
    streams therefore never see a partial or duplicate batch.

    A stream lists every batch directory on each trigger. To limit that cost, a sole consumer moves
    processed batches to ``_archive/block=K``, where they remain part of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ):
        self._spark = spark
        self._folder = Location(spark, path)
        self._archive = self._folder / ARCHIVE_DIR
        # A stream that starts on an empty table needs partition columns last, outermost first.
        fields = StructType.fromDDL(f"{schema}, batch_id BIGINT")
        self._schema = StructType(
            sorted(fields, key=lambda field: field.name == partition_by)
        )
        self._columns = column_names(schema)
        self._partition_by = partition_by
        self._own_batches: set[int] = set()
        self._folder.make_folder()

    def has(self, batch_id: int) -> bool:
        return self._batch_folder(batch_id).exists()

    def next_batch_id(self) -> int:
        return max(self.live_ids() or self.archived_ids(), default=-1) + 1

    def live_ids(self) -> list[int]:
        """Return the IDs of unarchived batches, which are visible to streams."""
        return _list_partition_values(self._folder)

    def archived_ids(self, after: int = -1) -> list[int]:
        blocks = (
            block
            for block in _list_partition_values(self._archive)
            if block >= after // BATCHES_PER_BLOCK
        )
        return [
            i
            for block in blocks
            for i in _list_partition_values(self._archive / f"block={block}")
            if i > after
        ]

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch. If it already exists, skip the write without evaluating ``df``."""
        target = self._live_folder(batch_id)
        if self.has(batch_id):
            logger.info("%s was written before, and is left as it is", target.path)
            return
        temp_dir = target.draft()
        df.selectExpr(*self._columns).write.parquet(
            temp_dir.path, partitionBy=self._partition_by
        )
        target.publish(temp_dir)
        self._own_batches.add(batch_id)

    def archive(self, batch_ids: Iterable[int]) -> None:
        """Move batches to the archive, oldest first, so streams no longer list them."""
        self._archive.make_folder()
        for batch_id in sorted(set(batch_ids).intersection(self.live_ids())):
            (self._archive / f"block={batch_id // BATCHES_PER_BLOCK}").make_folder()
            self._archived_folder(batch_id).publish(self._live_folder(batch_id))

    def release(self, batch_ids: Iterable[int]) -> list[str]:
        """Purge archived batches and return the directories that must be emptied manually.

        Only files written by this instance are deleted. The empty directories are kept so that
        replayed batches are still detected.
        """
        batch_dirs = {
            batch_id: self._archived_folder(batch_id) for batch_id in batch_ids
        }
        for batch_id in self._own_batches.intersection(batch_dirs):
            batch_dirs[batch_id].remove()
            batch_dirs.pop(batch_id).make_folder()
        return [batch_dir.path for batch_dir in batch_dirs.values()]

    def read(self, *batch_ids: int) -> DataFrame:
        """Read the given batches, or all batches if none are specified."""
        reader = self._spark.read.schema(self._schema)
        if batch_ids:
            df = reader.parquet(
                *(self._batch_folder(batch_id).path for batch_id in batch_ids)
            )
            return df.select(self._columns)
        live = reader.parquet(self._folder.path).select(self._columns)
        if not self._archive.names():
            return live
        archived = reader.option("basePath", self._archive.path).parquet(
            f"{self._archive.path}/*"
        )
        return archived.select(self._columns).union(live)

    def stream(self) -> DataFrame:
        """Stream unarchived and future batches."""
        reader = self._spark.readStream.schema(self._schema)
        return reader.parquet(self._folder.path).drop("batch_id")

    def _batch_folder(self, batch_id: int) -> Location:
        live_dir = self._live_folder(batch_id)
        return live_dir if live_dir.exists() else self._archived_folder(batch_id)

    def _live_folder(self, batch_id: int) -> Location:
        return self._folder / f"batch_id={batch_id}"

    def _archived_folder(self, batch_id: int) -> Location:
        return (
            self._archive / f"block={batch_id // BATCHES_PER_BLOCK}/batch_id={batch_id}"
        )


def _list_partition_values(directory: Location) -> list[int]:
    return sorted(int(name.partition("=")[2]) for name in directory.names())
