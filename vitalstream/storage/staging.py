"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from vitalstream.storage.files import Location

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("staging_scope", default=None)


def _new_staging_location(spark: SparkSession) -> Location:
    base_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    return Location(spark, f"{base_dir.rstrip('/')}/vitalstream-{uuid.uuid4().hex}")


def create_scratch_folder(spark: SparkSession) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    scratch_dir = _new_staging_location(spark)
    scratch_dir.make_folder()
    scratch_dir.remove_on_exit()
    return scratch_dir.path


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged inside the block on exit, so streams don't leak temporary files."""
    staging_dir = _new_staging_location(spark)
    token = _scope_folder.set(staging_dir.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        staging_dir.remove()


def staging_path(spark: SparkSession) -> str:
    """Return a unique path, cleaned up with the current scope or else on application exit."""
    return f"{_scope_folder.get() or create_scratch_folder(spark)}/{uuid.uuid4().hex}"


def stage(rows: DataFrame) -> DataFrame:
    """Materialize the rows to a staging table and read it back.

    This truncates the lineage, lets downstream readers prune columns, and gives Spark accurate
    size statistics for choosing broadcast joins.
    """
    return write_table(rows, staging_path(rows.sparkSession))


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a new Parquet table and read it back. An existing table is never overwritten."""
    rows.write.parquet(path, partitionBy=partition_by)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written_df.select(*rows.columns) if partition_by else written_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the rows for reuse across actions in the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
