"""Out-of-vocabulary category labels and their impact on scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    get,
    inline,
    size,
    struct,
    when,
)

from vitalstream.operators.alerts import is_alert
from vitalstream.operators.features import (
    has_finite_oldpeak,
    has_known_labels,
    unknown_labels,
)
from vitalstream.operators.readings import is_complete
from vitalstream.plans.detector import read_assessed_log, read_encoded_log
from vitalstream.storage.staging import stage


def count_unknown_labels(encoded: DataFrame) -> DataFrame:
    """Return one row of counts per unknown label found in complete readings.

    ``sole_cause`` counts the readings that would become scorable if only this label were added.
    """
    unscorable = encoded.filter(is_complete() & ~has_known_labels())
    return (
        unscorable.withColumn("unknown", unknown_labels())
        .select("*", inline("unknown"))
        .groupBy("feature", "category")
        .agg(
            count("*").alias("readings"),
            count_if((size("unknown") == 1) & has_finite_oldpeak()).alias("sole_cause"),
            count_distinct("device_id").alias("devices"),
            F.min("produced_at").alias("first_seen"),
        )
    )


def unknown_label_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the log's out-of-vocabulary labels and the number of readings each one affects."""
    return count_unknown_labels(read_encoded_log(spark, data_dir))


def find_first_strict_failures(assessed: DataFrame) -> DataFrame:
    """Find each partition's first strict-mode failure and count the records and alerts it blocks."""
    blocking_label = when(is_complete() & ~has_known_labels(), get(unknown_labels(), 0))
    records = stage(
        assessed.select(
            "log_partition",
            "log_offset",
            is_alert().alias("is_alert"),
            blocking_label.alias("blocker"),
        )
    )
    first_failures = stage(
        records.filter("blocker IS NOT NULL")
        .groupBy("log_partition")
        .agg(F.min(struct("log_offset", "blocker")).alias("first"))
        .selectExpr(
            "log_partition", "first.log_offset AS stop_offset", "first.blocker.*"
        )
    )
    return (
        records.join(first_failures, "log_partition")
        .filter("log_offset >= stop_offset")
        .groupBy(*first_failures.columns)
        .agg(
            count("*").alias("records_blocked"),
            count_if("is_alert").alias("alerts_blocked"),
        )
    )


def strict_mode_stop_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where a detector that fails on unknown labels would stop in each log partition."""
    return find_first_strict_failures(read_assessed_log(spark, data_dir))
