"""Queries that run each operator on a full table in a data directory, hashing long outputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    left,
    length,
    regexp_replace,
    sha2,
    shiftright,
    size,
    sort_array,
    trim,
)

from vitalstream.frames import create_local_df
from vitalstream.llm import bpe, fingerprints
from vitalstream.llm.columns import text_or_empty
from vitalstream.llm.decontamination import find_contamination
from vitalstream.llm.jaccard_join import find_near_duplicates
from vitalstream.llm.language import identify_language, train_dictionaries
from vitalstream.llm.neighbours import with_next_document
from vitalstream.llm.substring_dedup import remove_repeated_passages
from vitalstream.llm.suffix_dedup import remove_repeated_bytes
from vitalstream.llm.tables import load_corpus_vocabulary, is_held_out, read_table
from vitalstream.llm.toxicity import score_toxicity, train_toxicity
from vitalstream.llm.url_filter import ALLOW, BLOCK, filter_urls

# Crawl policy rules as (verdict, host, path prefix).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    sorted_item_ids = sort_array(col("item_ids").cast("ARRAY<STRING>"))
    return find_contamination(_read_texts(spark, data_dir), benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("item_ids").alias("n_items"),
        _sha256(array_join(sorted_item_ids, ",")).alias("items_sha256"),
        "contaminated",
    )


def fingerprint_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and its similarity to an edited copy and the next text.

    The next text is that of the next document by descending id, wrapping around. The edited copy
    replaces the document's second half with the start of that text.
    """

    def with_fingerprint_hashes(docs: DataFrame) -> DataFrame:
        fingerprinted_df = fingerprints.with_fingerprint(docs)
        return fingerprinted_df.withColumn(
            "hashes", fingerprints.get_distinct_hashes(col("fingerprint"))
        )

    docs = _read_texts(spark, data_dir).withColumn("text", text_or_empty())
    half_length = shiftright(length("text"), 1)
    edited_text = concat(
        left("text", length("text") - half_length), left("next_text", half_length)
    )
    comparison_df = (
        with_next_document(docs, with_fingerprint_hashes, ["text", "hashes"])
        .withColumn("edited", edited_text)
        .withColumn("edited_marks", fingerprints.winnow(col("edited")))
        .withColumn(
            "edited_hashes", fingerprints.get_distinct_hashes(col("edited_marks"))
        )
    )
    return comparison_df.select(
        "doc_id",
        length("text").cast("long").alias("n_chars"),
        _sha256("edited").alias("edited_sha256"),
        fingerprints.format_fingerprint(col("fingerprint")).alias("fingerprint"),
        fingerprints.format_fingerprint(col("edited_marks")).alias(
            "edited_fingerprint"
        ),
        fingerprints.jaccard_similarity(col("hashes"), col("edited_hashes")).alias(
            "near_edited"
        ),
        fingerprints.jaccard_similarity(col("hashes"), col("next_hashes")).alias(
            "near_next"
        ),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 200-byte substrings that occur more than once."""
    return remove_repeated_bytes(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _count("removed_spans").alias("n_spans"),
        _sha256("kept").alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word passages found in earlier documents."""
    normalized_text = trim(regexp_replace(text_or_empty(), r"\s{2,}|[\t-\r]", " "))
    return remove_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using dictionaries built from the training split."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out()
    )
    predictions_df = identify_language(
        docs, train_dictionaries(docs.filter("NOT held_out"))
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return bpe.round_trip(
        _read_texts(spark, data_dir), load_corpus_vocabulary()
    ).select(
        "doc_id",
        _count("token_ids").alias("n_tokens"),
        _sha256(array_join(col("token_ids").cast("ARRAY<STRING>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents using a Jaccard similarity threshold of 0.75 on five-word shingles."""
    components_df = find_near_duplicates(_read_texts(spark, data_dir))
    return components_df.select("doc_id", "n_shingles", "component_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, using a model fitted on the training split's labels."""
    docs = _read_texts(spark, data_dir).withColumn("held_out", is_held_out())
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id", "held_out", "score", "predicted"
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl policy verdict and the matching rule for each page."""
    rules_df = create_local_df(
        spark, URL_RULES, "verdict STRING, host STRING, path STRING"
    )
    verdicts_df = filter_urls(read_table(spark, data_dir, "pages"), rules_df)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _count(array_col: str) -> Column:
    return size(array_col).cast("long")


def _sha256(value: Column | str) -> Column:
    return sha2(value, 256)
