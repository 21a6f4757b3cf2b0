"""Model versions: a classifier saved with the vocabulary and feature order it was trained on.

A version contains only JSON and Parquet files, so unlike a pickle it executes no code when loaded.
"""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from vitalstream.models.linear import LinearModel, load_linear_models
from vitalstream.models.mllib import SparkMLModel
from vitalstream.models.vocabulary import Vocabulary
from vitalstream.schema import VITALS
from vitalstream.storage.files import Location

METADATA_FILE = "model.json"

StorableModel = LinearModel | SparkMLModel


def save_model(
    spark: SparkSession,
    path: str,
    vocabulary: Vocabulary,
    scorer: StorableModel,
    notes: Mapping[str, Any] | None = None,
) -> None:
    """Atomically publish a new model version. ``notes`` holds job-specific metadata."""
    version_dir = Location(spark, path)
    staging_dir = version_dir.draft()
    vocabulary.save(f"{staging_dir.path}/vocabulary")
    if isinstance(scorer, LinearModel):
        kind = "linear"
        scorer.as_table(spark).write.parquet(f"{staging_dir.path}/classifier")
    else:
        kind = "spark_ml"
        scorer.model.save(f"{staging_dir.path}/classifier")
    metadata = {
        "kind": kind,
        "features": [field.key for field in VITALS],
        "notes": notes,
    }
    (staging_dir / METADATA_FILE).create_text(json.dumps(metadata))
    version_dir.publish(staging_dir)


def read_model_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read the ``kind``, ``features`` and ``notes`` of a published version."""
    return json.loads((Location(spark, path) / METADATA_FILE).read_text())


def load_model(spark: SparkSession, path: str) -> tuple[Vocabulary, StorableModel]:
    """Load the vocabulary and classifier of a published version."""
    metadata = read_model_metadata(spark, path)
    if metadata["features"] != [field.key for field in VITALS]:
        raise ValueError(
            f"The model at {path} takes other features: {metadata['features']}"
        )
    if metadata["kind"] == "linear":
        (scorer,) = load_linear_models(spark, f"{path}/classifier").values()
    else:
        scorer = SparkMLModel(PipelineModel.load(f"{path}/classifier"))
    return Vocabulary.load(spark, f"{path}/vocabulary"), scorer
