"""Tests that the toxicity classifier learns injected words and is accurate on held-out documents."""

import pytest
from pyspark.sql.functions import col, when

from tests.llm import corpora
from tests.llm.corpora import make_documents_df, generate_text
from vitalstream.frames import create_local_df
from vitalstream.llm.queries import toxicity_scores
from vitalstream.llm.tables import is_held_out, read_table
from vitalstream.llm.toxicity import score_toxicity, train_toxicity

# Synthetic placeholder for an insult.
TOXIC_WORD = "snarglepuff"


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id BIGINT, toxic INT")


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (
            i,
            f"{generate_text(i, 30)} {TOXIC_WORD * (i % 5 == 0)} {generate_text(-i, 9)}",
        )
        for i in range(100, 400)
    ]
    label_rows = [(i, int(i % 5 == 0)) for i, _ in docs]
    edge_case_labels = [
        (1, 0),
        (2, 1),
        (8, 0),
        (8, 1),
        (None, 1),
        (4, None),
        (5, 7),
        (999, 1),
    ]
    docs_df = make_documents_df(
        spark, [*docs, *docs[:50], *corpora.make_edge_case_documents()]
    )
    docs_df = corpora.with_conflicting_columns(docs_df, "toxic")
    return train_toxicity(
        docs_df,
        labels(spark, label_rows + label_rows[:9] + edge_case_labels),
        sample_texts=100,
    )


def collect_scores(spark, texts, model):
    rows = sorted(
        score_toxicity(make_documents_df(spark, enumerate(texts)), model).collect()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    return [row.score for row in rows]


def test_detects_toxic_word_regardless_of_case_and_punctuation(spark, model):
    toxic_score, clean_score = collect_scores(
        spark, [f"Such a ({TOXIC_WORD.upper()})!", generate_text(1_000, 40)], model
    )
    assert toxic_score > 0.9 and clean_score < 0.1


def test_detects_toxic_word_at_end_of_long_text(spark, model):
    filler = "so it goes " * 100_000
    toxic_score, clean_score = collect_scores(
        spark, [f"{filler}{TOXIC_WORD}", filler], model
    )
    assert toxic_score > 0.9 and clean_score < 0.1


def test_null_and_empty_texts_get_same_low_score(spark, model):
    assert (
        len(distinct_scores := set(collect_scores(spark, [None, None, "", "é"], model)))
        == 1
    )
    assert distinct_scores.pop() < 0.3


@pytest.mark.parametrize(
    ("marks", "share"), [([], 0.1), ([(1, 1)], 0.55), ([(1, 0)], 0.05)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, marks, share):
    docs_df = make_documents_df(spark, [(1, "some text")] if marks else [])
    constant_model = train_toxicity(docs_df, labels(spark, marks))
    assert collect_scores(spark, ["some text", None], constant_model) == pytest.approx(
        [share, share]
    )


def test_handles_empty_input(spark, model):
    assert collect_scores(spark, [], model) == []


def test_handles_conflicting_columns(spark, model):
    docs_df = corpora.with_conflicting_columns(
        make_documents_df(spark, [(None, "a b")]), "score"
    )
    result = score_toxicity(docs_df, model)
    corpora.assert_conflicting_columns_preserved(
        result, "doc_id", "text", "score", "predicted"
    )


def test_held_out_documents_are_classified_without_label_leakage(
    spark, sample_dir, tmp_path
):
    true_labels = dict(corpora.read_table_rows(sample_dir, "labels", "doc_id", "toxic"))
    flipped_label = when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    corrupted_df = read_table(spark, sample_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    corpora.write_table(
        tmp_path, "documents", read_table(spark, sample_dir, "documents")
    )
    rows = toxicity_scores(
        spark, corpora.write_table(tmp_path, "labels", corrupted_df)
    ).collect()
    labels_and_predictions = [
        (true_labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in true_labels
    ]
    assert labels_and_predictions.count((1, 1)) > labels_and_predictions.count((1, 0))
    assert labels_and_predictions.count((0, 1)) < 0.03 * len(labels_and_predictions)
