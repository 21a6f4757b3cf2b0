"""Pipeline from raw documents to training tokens, materializing each stage before the next runs."""

from pyspark.sql import DataFrame, SparkSession

from vitalstream.llm import stages
from vitalstream.llm.staging import materialize
from vitalstream.llm.tables import read_table
from vitalstream.storage.staging import create_scratch_folder, staging_scope

STAGES = [
    ("language_id", stages.keep_clear_languages),
    ("near_duplicates", stages.keep_one_of_near_copies),
    ("substring_dedup", stages.cut_repeated_passages),
    ("decontamination", stages.drop_benchmark_copies),
    ("bpe_encoding", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each as Parquet."""
    scratch_dir = create_scratch_folder(spark)
    docs_df = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        with staging_scope(spark):
            docs_df = materialize(
                stage_fn(spark, docs_df, sf_dir), f"{scratch_dir}/{stage_name}"
            )
    return docs_df
