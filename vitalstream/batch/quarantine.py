"""Quarantine unscorable records and reprocess those rejected only for misspelt labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from vitalstream.frames import column_names
from vitalstream.plans.detector import (
    REJECT_SCHEMA,
    UNKNOWN_LABEL,
    Detector,
    encode_log,
    read_encoded_log,
    with_reject_reasons,
    is_scorable,
    clear_scored_raw_values,
)
from vitalstream.sources.tables import HEARTBEAT_RECORDS
from vitalstream.storage.partitioning import Partitioning, partition_by_day
from vitalstream.storage.staging import (
    create_scratch_folder,
    stage,
    staging_scope,
    write_table,
)
from vitalstream.storage.versioned_table import VersionedTable

SCORED_SCHEMA = (
    "record_id BIGINT, produced_at TIMESTAMP, device_id STRING, score DOUBLE, prediction INT, "
    "repaired BOOLEAN"
)


def write_quarantine(encoded: DataFrame, path: str) -> DataFrame:
    """Write the unscorable records, partitioned by rejection reason, and return them."""
    rejects = with_reject_reasons(encoded.filter(~is_scorable()))
    return write_table(
        rejects.select(*column_names(REJECT_SCHEMA)), path, partition_by="reason"
    )


def quarantine_rejected_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine every unscorable log record with its rejection reason and invalid fields."""
    path = f"{output or create_scratch_folder(spark)}/quarantine"
    quarantined = write_quarantine(read_encoded_log(spark, data_dir), path)
    return quarantined.select("record_id", "device_id", "reason", "bad_fields")


class ScoredStore:
    """Store each record in either the scored table (partitioned by day) or quarantine (by reason)."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        by_reason = Partitioning("rejected_as", col("reason"))
        self.scored = VersionedTable(
            spark, f"{path}/scored", SCORED_SCHEMA, partition_by_day("produced_at")
        )
        self.quarantine = VersionedTable(
            spark, f"{path}/quarantine", REJECT_SCHEMA, by_reason
        )

    def rebuild(self, records: DataFrame, detector: Detector) -> None:
        """Run a full refresh of both tables from log records."""
        assessed = clear_scored_raw_values(detector.assess(records))
        with staging_scope(self._spark):
            assessed = stage(
                assessed.select(*column_names(REJECT_SCHEMA), "score", "prediction")
            )
            scored = assessed.filter("reason IS NULL").withColumn(
                "repaired", lit(False)
            )
            rejects = assessed.filter("reason IS NOT NULL")
            self.scored.replace(self.scored.partitions(), scored)
            self.quarantine.replace(self.quarantine.partitions(), rejects)

    def replay_repaired(self, detector: Detector) -> None:
        """Move quarantined readings that are scorable after label repair to the scored table.

        Each reading is inserted if absent, and only then removed from quarantine. This makes the
        replay idempotent and safe to retry after a partial failure.
        """
        quarantined = self.quarantine.read([UNKNOWN_LABEL])
        vocabulary = detector.vocabulary
        repaired = vocabulary.repair(
            encode_log(quarantined.drop("device_id"), vocabulary)
        )
        scored = detector.scorer.score(repaired.filter(is_scorable()))
        scored = scored.withColumn("repaired", lit(True)).select(
            *column_names(SCORED_SCHEMA)
        )
        with staging_scope(self._spark):
            recovered = stage(scored)
            self.scored.merge(self.scored.unseen(recovered, ["record_id"]))
            unrecovered = quarantined.join(recovered, "record_id", "left_anti")
            self.quarantine.replace([UNKNOWN_LABEL], unrecovered)


def replay_repaired_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the log, replay quarantined records with repaired labels and return the merged table."""
    detector = Detector.stored(spark, data_dir)
    store = ScoredStore(spark, output or create_scratch_folder(spark))
    store.rebuild(HEARTBEAT_RECORDS.read(spark, data_dir), detector)
    store.replay_repaired(detector)
    return store.scored.read().drop("produced_at")
