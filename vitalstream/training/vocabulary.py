"""Fit the category encoders from the exams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from vitalstream.operators.ordered import Ordered, running_sum
from vitalstream.operators.readings import normalize_categories, json_key_aliases
from vitalstream.schema import CATEGORIES
from vitalstream.sources.tables import CATEGORY_CODES, CLINIC_EXAMS
from vitalstream.storage.staging import create_scratch_folder, write_table


def index_labels(exams: DataFrame) -> DataFrame:
    """Index each feature's categories from 0 in code point order, and count exams per category."""
    normalized = normalize_categories(exams).selectExpr(
        "exam_id", *json_key_aliases(CATEGORIES)
    )
    counts = (
        normalized.distinct()
        .unpivot([], [field.key for field in CATEGORIES], "feature", "category")
        .filter("category IS NOT NULL")
        .groupBy("feature", "category")
        .agg(count("*").alias("exams"))
    )
    indexed = Ordered.of(counts, ["feature"], ["category"]).before(
        code=running_sum(lit(1))
    )
    return indexed.rows.selectExpr(
        "feature", "category", "CAST(code AS INT) AS code", "exams"
    )


def fit_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a vocabulary that a detector can load, then left join the deployed codes."""
    path = f"{output or create_scratch_folder(spark)}/vocabulary"
    fitted_codes = write_table(index_labels(CLINIC_EXAMS.read(spark, data_dir)), path)
    deployed_codes = CATEGORY_CODES.read(spark, data_dir).withColumnRenamed(
        "code", "stored_code"
    )
    return fitted_codes.join(deployed_codes, ["feature", "category"], "left")
