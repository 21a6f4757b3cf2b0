"""Switch models on a schedule, without restarting detection."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros
from pyspark.sql.streaming import StreamingQuery

from vitalstream.functions.numbers import find_partition_point
from vitalstream.models.linear import (
    DEPLOYED_MODEL,
    LinearModel,
    models_to_array,
    score_with_models,
    load_stored_models,
)
from vitalstream.models.vocabulary import Vocabulary
from vitalstream.plans.detector import Detector
from vitalstream.sources.tables import HEARTBEAT_RECORDS
from vitalstream.storage.staging import create_scratch_folder
from vitalstream.streaming.runner import AVAILABLE_NOW, EVERY_SECOND, start_parquet_sink

SCHEMA = "record_id BIGINT, device_id STRING, model_name STRING, score DOUBLE, prediction INT"


class RolloutSchedule:
    """Scores each reading with the model active at its event time and adds the model name.

    Using event time instead of processing time gives late and replayed records the same model.
    Ties on rollout time go to the smallest name. ``fallback`` applies before the first rollout.
    """

    def __init__(
        self, models: Mapping[str, LinearModel], fallback: str = DEPLOYED_MODEL
    ):
        sorted_models = (models[name] for name in sorted(models, reverse=True))
        models_by_time = {model.rollout_micros: model for model in sorted_models}
        self._times = sorted(models_by_time.keys() - {None})
        self._models = [
            models[fallback],
            *(models_by_time[time] for time in self._times),
        ]

    def score(self, encoded: DataFrame) -> DataFrame:
        model_index = find_partition_point(
            self._times, lambda time: time <= unix_micros("produced_at")
        )
        return score_with_models(
            encoded, F.slice(models_to_array(self._models), model_index + 1, 1)
        )


def start_rollout(
    records: DataFrame,
    vocabulary: Vocabulary,
    schedule: RolloutSchedule,
    output: str,
    checkpoint: str,
    trigger: str = EVERY_SECOND,
) -> StreamingQuery:
    """Append the prediction and model name of every scorable reading to a Parquet table."""
    scored = Detector(vocabulary, schedule).score(records)
    predictions = scored.select(
        "record_id", "device_id", "model_name", "score", "prediction"
    )
    return start_parquet_sink(predictions, output, checkpoint, trigger)


def model_rollout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log through the stored rollout schedule and return the predictions."""
    folder = create_scratch_folder(spark)
    start_rollout(
        HEARTBEAT_RECORDS.stream(spark, data_dir),
        Vocabulary.in_use(spark, data_dir),
        RolloutSchedule(load_stored_models(spark, data_dir)),
        output=f"{folder}/predictions",
        checkpoint=f"{folder}/checkpoint",
        trigger=AVAILABLE_NOW,
    ).awaitTermination()
    return spark.read.schema(SCHEMA).parquet(f"{folder}/predictions")
