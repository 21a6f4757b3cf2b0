"""The detector: parse, clean, encode and score log records, in one stage without a shuffle."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, expr, format_string, get, when

from vitalstream.models.linear import DEPLOYED_MODEL, load_stored_model
from vitalstream.models.scorer import Scorer
from vitalstream.models.store import load_model
from vitalstream.models.vocabulary import Vocabulary
from vitalstream.operators.alerts import alert_id, select_alert_payload, filter_alerts
from vitalstream.operators.barriers import add_optimizer_barrier
from vitalstream.operators.features import (
    has_features,
    has_finite_oldpeak,
    has_known_labels,
    unknown_keys,
    unknown_labels,
)
from vitalstream.operators.readings import is_complete, missing_keys, parse_readings
from vitalstream.schema import ALERT, CATEGORIES, OLDPEAK, READING, columns_of, ddl_of
from vitalstream.sources.tables import HEARTBEAT_RECORDS

# Reject reasons for records that can't be scored, in order of precedence.
EMPTY = "empty"
BAD_UTF8 = "bad_utf8"
BAD_JSON = "bad_json"
INCOMPLETE = "incomplete"
UNKNOWN_LABEL = "unknown_label"
NOT_FINITE = "not_finite"

ALERT_SCHEMA = f"record_id BIGINT, alert_id STRING, produced_at TIMESTAMP, {ddl_of(ALERT, widen=True)}"

# Rejected records retain their raw value, partition and offset so that they can be replayed.
REJECT_SCHEMA = (
    "record_id BIGINT, record_value BINARY, log_partition INT, log_offset BIGINT, "
    "produced_at TIMESTAMP, device_id STRING, bad_fields STRING, reason STRING"
)


def encode_log(
    records: DataFrame, vocabulary: Vocabulary, strict: bool = False
) -> DataFrame:
    """Parse every record and encode its categorical fields.

    If ``strict``, a complete reading with an unknown label fails the job with an error that names
    the feature and label.
    """
    encoded = vocabulary.encode(parse_readings(records))
    if not strict:
        return encoded
    # Block predicate pushdown so a later filter can't drop a reading that should fail the job.
    barrier_cols = [
        *columns_of(READING),
        *(field.feature_column for field in CATEGORIES),
    ]
    return add_optimizer_barrier(encoded.filter(_fail_on_unknown_label()), barrier_cols)


def _fail_on_unknown_label() -> Column:
    first_unknown = get(unknown_labels(), 0)
    message = format_string(
        "Unknown %s label '%s'", first_unknown["feature"], first_unknown["category"]
    )
    return assert_true(has_known_labels() | ~is_complete(), message).isNull()


def is_scorable() -> Column:
    """Check that an encoded reading is complete, with known labels and a finite ``oldpeak``."""
    return has_features() & col("device_id").isNotNull()


def with_reject_reasons(encoded: DataFrame) -> DataFrame:
    """Add ``reason`` (null if scorable) and ``bad_fields`` (the JSON keys of invalid fields)."""
    reason = (
        when(expr("record_value IS NULL OR length(record_value) = 0"), EMPTY)
        .when(col("text").isNull(), BAD_UTF8)
        .when(~col("readable"), BAD_JSON)
        .when(~is_complete(), INCOMPLETE)
        .when(~has_known_labels(), UNKNOWN_LABEL)
        .when(~has_finite_oldpeak(), NOT_FINITE)
    )
    bad_fields = (
        when(col("reason") == INCOMPLETE, missing_keys())
        .when(col("reason") == UNKNOWN_LABEL, unknown_keys())
        .when(col("reason") == NOT_FINITE, OLDPEAK.key)
        .otherwise("")
    )
    return encoded.withColumn("reason", reason).withColumn("bad_fields", bad_fields)


def select_alerts(scored: DataFrame, labels: bool = False) -> DataFrame:
    """Return the readings with a positive prediction, projected to ``ALERT_SCHEMA``."""
    alerts = filter_alerts(scored).withColumn("alert_id", alert_id())
    return select_alert_payload(
        alerts, ["record_id", "alert_id", "produced_at"], labels
    )


def clear_scored_raw_values(assessed: DataFrame) -> DataFrame:
    """Keep the raw value of rejected records only, which makes the rows much cheaper to cache."""
    rejected_bytes = when(col("prediction").isNull(), col("record_value"))
    return assessed.withColumn("record_value", rejected_bytes).drop(
        "text", "record_key"
    )


@dataclass(frozen=True)
class Detector:
    """Applies a vocabulary and a classifier to batch or streaming log records.

    Readings with an unknown label are rejected, or fail the job if the detector is ``strict``.
    """

    vocabulary: Vocabulary
    scorer: Scorer
    strict: bool = False

    @classmethod
    def stored(
        cls, spark: SparkSession, data_dir: str, model: str = DEPLOYED_MODEL
    ) -> "Detector":
        """Load a detector from the active vocabulary and a linear model in ``data_dir``."""
        return cls(
            Vocabulary.in_use(spark, data_dir),
            load_stored_model(spark, data_dir, model),
        )

    @classmethod
    def published(cls, spark: SparkSession, path: str) -> "Detector":
        """Load a detector from a model version published by a training job."""
        return cls(*load_model(spark, path))

    def assess(self, records: DataFrame) -> DataFrame:
        """Return every record with either a ``score`` and ``prediction`` or a reject ``reason``."""
        encoded = encode_log(records, self.vocabulary, self.strict)
        scored = self.scorer.score(with_reject_reasons(encoded))
        scorable = is_scorable()
        return scored.withColumns(
            {name: when(scorable, col(name)) for name in ("score", "prediction")}
        )

    def score(self, records: DataFrame) -> DataFrame:
        """Return the scorable readings with their ``score`` and ``prediction``."""
        encoded = encode_log(records, self.vocabulary, self.strict)
        return self.scorer.score(encoded.filter(is_scorable()))

    def detect(self, records: DataFrame, labels: bool = False) -> DataFrame:
        """Return one row per alert, with category labels instead of codes if ``labels`` is set."""
        return select_alerts(self.score(records), labels)


def read_encoded_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all log records in ``data_dir`` and encode them with the active vocabulary."""
    return encode_log(
        HEARTBEAT_RECORDS.read(spark, data_dir), Vocabulary.in_use(spark, data_dir)
    )


def read_scorable_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scorable readings from the log in ``data_dir`` without loading a model."""
    return read_encoded_log(spark, data_dir).filter(is_scorable())


def read_assessed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all log records in ``data_dir`` and score or reject each with the deployed detector."""
    return Detector.stored(spark, data_dir).assess(
        HEARTBEAT_RECORDS.read(spark, data_dir)
    )


def read_scored_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log in ``data_dir`` and score its scorable readings with the deployed detector."""
    return Detector.stored(spark, data_dir).score(
        HEARTBEAT_RECORDS.read(spark, data_dir)
    )


def detected_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised by the log in ``data_dir``, with their record and device IDs."""
    return select_alerts(read_scored_log(spark, data_dir))
