"""Materialize intermediate tables to limit the peak disk usage of full-corpus jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vitalstream.storage.staging import stage, staging_path, staging_scope, write_table

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to the shared staging directory, or to ``path``, and clean up its shuffle files.

    Spark would otherwise keep those files until the next garbage collection, so they would
    accumulate across steps. The session setting is overridden only for the duration of the write.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING, None)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return write_table(df, path) if path else stage(df)
    finally:
        if previous_value is None:
            conf.unset(SHUFFLE_CLEANUP_SETTING)
        else:
            conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize_scoped(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it staged."""
    path = staging_path(spark)
    with staging_scope(spark):
        return materialize(compute(), path)


def hint_merge_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a DataFrame that grows with the corpus.

    Spark would otherwise choose by compressed size, so the plan would change as the corpus grows.
    """
    return df.hint("merge")
