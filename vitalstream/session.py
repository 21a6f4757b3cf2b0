"""Spark session setup. These settings only affect performance, never results."""

import sys
from collections.abc import Mapping

from pyspark import cloudpickle
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even when that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # By default a task gets at least 4 MB, which takes seconds to parse for compressed JSON.
    "spark.sql.files.openCostInBytes": "512k",
    # Recording the Python call site of every expression takes longer than running a small batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    name: str = "vitalstream",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName(name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def register_pickle_by_value() -> None:
    """Pickle this package's executor-side functions by value, so executors don't need it installed."""
    # Look up the module by name, or a pickled class that calls this would pull in the whole package.
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
