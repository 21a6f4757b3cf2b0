"""Forward-fill missing vitals from the device's last valid reading (the donor), then score."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from vitalstream.frames import column_names
from vitalstream.functions.time import add_seconds
from vitalstream.operators.as_of import AsOfSide, join_previous
from vitalstream.operators.features import has_features
from vitalstream.operators.readings import missing_keys
from vitalstream.operators.summaries import latest_per_key
from vitalstream.plans.detector import Detector, encode_log, is_scorable
from vitalstream.schema import CATEGORIES, VITALS
from vitalstream.sources.tables import HEARTBEAT_RECORDS
from vitalstream.storage.batch_log import BatchLog
from vitalstream.storage.staging import create_scratch_folder, stage
from vitalstream.storage.versioned_table import VersionedTable
from vitalstream.streaming.runner import StreamJob

# Maximum age of a donor relative to the reading being filled.
DONOR_LOOKBACK_SECONDS = 30

_FEATURES_DDL = ", ".join(
    f"{field.feature_column} {'INT' if field in CATEGORIES else field.sql_type}"
    for field in VITALS
)

DONOR_SCHEMA = (
    f"record_id BIGINT, device_id STRING, produced_at TIMESTAMP, {_FEATURES_DDL}"
)
FILLED_SCHEMA = f"{DONOR_SCHEMA}, donor_id BIGINT, filled_fields STRING, score DOUBLE, prediction INT"


def fill_gaps(readings: DataFrame) -> DataFrame:
    """Forward-fill each reading's ``filled_fields`` from its device's latest preceding donor.

    The input, including donors, is scanned several times and should be staged. The result excludes
    donors, readings without a recent donor, and readings that still lack a feature after filling.
    """
    with_arrival = readings.withColumn("arrival", col("record_id"))
    by_arrival = AsOfSide(with_arrival, "device_id", "arrival", "record_id")
    is_recent = col("donor.produced_at").between(
        add_seconds("produced_at", -DONOR_LOOKBACK_SECONDS), col("produced_at")
    )
    features = {
        f.feature_column: expr(
            f"IF(find_in_set('{f.key}', filled_fields) > 0, donor.{f.feature_column}, "
            f"{f.feature_column})"
        )
        for f in VITALS
    }
    matched = join_previous(by_arrival, _is_donor(), "donor").filter(
        ~_is_donor() & is_recent
    )
    filled = matched.withColumns({**features, "donor_id": col("donor.record_id")})
    return filled.drop("donor", "arrival").filter(has_features())


def _is_donor() -> Column:
    return col("filled_fields") == ""


def _get_latest_donors(donors: DataFrame) -> DataFrame:
    return latest_per_key(donors, "device_id", order=["record_id"])


class GapFillingJob(StreamJob):
    """Appends imputed readings and predictions to ``filled``. Imputed rows are never donors."""

    def __init__(self, spark: SparkSession, output: str, detector: Detector):
        super().__init__(spark, output)
        self._filled = BatchLog(spark, f"{output}/filled", FILLED_SCHEMA)
        self._donors = VersionedTable(
            spark, f"{output}/donors", DONOR_SCHEMA, combine=_get_latest_donors
        )
        self._detector = detector

    def prepare(self, rows: DataFrame) -> DataFrame:
        """Select donors (empty ``filled_fields``) and readings missing some but not all vitals."""
        encoded = encode_log(rows, self._detector.vocabulary).filter(
            "device_id IS NOT NULL"
        )
        has_gaps = ~col("filled_fields").isin(
            "", ",".join(field.key for field in VITALS)
        )
        marked = encoded.withColumn("filled_fields", missing_keys(VITALS))
        return marked.filter(is_scorable() | has_gaps).select(
            *column_names(DONOR_SCHEMA), "filled_fields"
        )

    def add_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self._donors.has_reached(batch_id):
            return
        readings = stage(batch)
        incomplete_readings = readings.filter(~_is_donor())
        donors = readings.filter(_is_donor()).drop("filled_fields")
        stored_donors = self._donors.read(keys=incomplete_readings.select("device_id"))
        if self._donors.partitions():
            readings = stage(
                stored_donors.withColumn("filled_fields", lit(""))
            ).unionByName(readings)
        self._filled.append(self._detector.scorer.score(fill_gaps(readings)), batch_id)
        # Update the donors last, because replaying the batch requires the previous donors.
        self._donors.merge(_get_latest_donors(donors), batch_id)

    def read(self) -> DataFrame:
        return self._filled.read()


def fill_missing_vitals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log, and return the score of each incomplete reading that could be filled."""
    job = GapFillingJob(
        spark, create_scratch_folder(spark), Detector.stored(spark, data_dir)
    )
    filled = job.catch_up(HEARTBEAT_RECORDS.stream(spark, data_dir))
    return filled.drop("produced_at", *column_names(_FEATURES_DDL))
