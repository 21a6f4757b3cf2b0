"""Pipeline stages that turn raw documents into training tokens.

Each stage takes a session, the previous stage's output and the data directory. All but the last
preserve the input columns. See the docstring of each stage's operator for how it handles nulls,
duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from vitalstream.llm import bpe
from vitalstream.llm.columns import PassthroughColumns
from vitalstream.llm.decontamination import drop_contaminated
from vitalstream.llm.jaccard_join import drop_near_duplicates
from vitalstream.llm.language import identify_language, train_dictionaries
from vitalstream.llm.substring_dedup import remove_repeated_passages
from vitalstream.llm.tables import load_corpus_vocabulary, is_held_out, read_table


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that don't match any trained language by a sufficient margin.

    Texts that are null, empty or have no letters are dropped. Documents with a null ``lang`` are
    classified as usual, and ``lang`` is left unchanged. If no document has a ``lang`` to train on,
    all are dropped.
    """
    passthrough = PassthroughColumns(docs, "text")
    predictions_df = identify_language(
        passthrough.rows, train_dictionaries(docs.filter(~is_held_out()))
    )
    return passthrough.restore(predictions_df.filter("NOT rejected"))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id per cluster of exact or near duplicates, and all texts with no words."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages found in earlier documents, and drop documents that lose all their words.

    ``n_chars``, if present, is recomputed for modified texts. Null and empty texts are unchanged.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text", "n_chars")
    deduped_df = remove_repeated_passages(passthrough.rows).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(col("n_removed") > 0, length).otherwise(col("n_chars"))
        deduped_df = deduped_df.withColumn("n_chars", n_chars)
    return passthrough.restore(deduped_df)


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``decoded``. Null and empty texts produce no tokens."""
    passthrough = PassthroughColumns(docs, "text")
    tokenized_df = bpe.round_trip(passthrough.rows, load_corpus_vocabulary())
    result_df = tokenized_df.withColumn("n_tokens", size("token_ids").cast("long"))
    return passthrough.restore(result_df, "token_ids", "n_tokens", "decoded")
