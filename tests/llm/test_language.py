"""Tests for compression-based language identification and rejection of ambiguous texts."""

import pytest
from pyspark.sql.functions import col, when

from tests.llm import corpora
from tests.llm.corpora import (
    SYLLABLES,
    make_documents_df,
    sort_rows,
    generate_language_text,
)
from vitalstream.frames import create_local_df
from vitalstream.llm.language import identify_language, train_dictionaries
from vitalstream.llm.queries import document_languages
from vitalstream.llm.tables import is_held_out, read_table


def make_labelled_df(spark, rows):
    return create_local_df(spark, rows, "doc_id BIGINT, text STRING, lang STRING")


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (i, generate_language_text(lang, i, 80), lang)
        for i in range(30)
        for lang in SYLLABLES
    ]
    rows += [
        (None, generate_language_text("aa", 0, 80), "aa"),
        (1, "unlabelled", None),
        (2, None, "cc"),
    ]
    return train_dictionaries(make_labelled_df(spark, [*rows, (3, "123", "dd")]))


def collect_predictions(spark, texts, dictionaries):
    result = identify_language(make_documents_df(spark, enumerate(texts)), dictionaries)
    return [tuple(row)[2:] for row in sorted(result.collect())]


def test_training_uses_only_labelled_texts_with_letters(dictionaries):
    assert sorted(dictionaries) == ["aa", "bb"]


def test_identifies_short_long_and_uppercase_texts(spark, dictionaries):
    texts = [
        generate_language_text("aa", 99, 6),
        generate_language_text("bb", 99, 100_000),
        generate_language_text("bb", 98, 30).upper(),
    ]
    predictions = collect_predictions(spark, texts, dictionaries)
    assert [lang for lang, _, _ in predictions] == ["aa", "bb", "bb"]
    assert all(0.1 < score <= 1 and not rejected for _, score, rejected in predictions)


def test_prediction_uses_entire_text(spark, dictionaries):
    text = f"{generate_language_text('aa', 99, 2_000)} {generate_language_text('bb', 99, 20_000)}"
    assert collect_predictions(spark, [text], dictionaries)[0][0] == "bb"


def test_texts_without_letters_are_undetermined(spark, dictionaries):
    texts = [None, None, "", " 12 ?! 😀 ²"]
    assert collect_predictions(spark, texts, dictionaries) == [("und", 0.0, True)] * 4


def test_tie_is_rejected_but_reports_first_language(spark, dictionaries):
    assert collect_predictions(spark, ["漢字"], dictionaries) == [("aa", 0.0, True)]


def test_single_language_is_scored_against_no_dictionary_baseline(spark, dictionaries):
    predictions = collect_predictions(
        spark,
        [generate_language_text("aa", 99, 40), "漢字"],
        {"aa": dictionaries["aa"]},
    )
    assert [rejected for _, _, rejected in predictions] == [False, True]


def test_handles_empty_inputs(spark, dictionaries):
    assert train_dictionaries(make_labelled_df(spark, [])) == {}
    assert collect_predictions(spark, ["text"], {}) == [("und", 0.0, True)]
    assert collect_predictions(spark, [], dictionaries) == []


def test_handles_conflicting_columns(spark, dictionaries):
    docs_df = corpora.with_conflicting_columns(
        make_documents_df(spark, [(None, "kalo")]), "score"
    )
    result = identify_language(docs_df, dictionaries)
    corpora.assert_conflicting_columns_preserved(
        result, "doc_id", "text", "lang_pred", "score", "rejected"
    )


def test_held_out_documents_are_identified_without_label_leakage(
    spark, sample_dir, tmp_path
):
    true_labels = dict(
        corpora.read_table_rows(sample_dir, "documents", "doc_id", "lang")
    )
    rows = document_languages(spark, sample_dir).collect()
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.97
    assert sum(row.rejected for row in rows) / len(rows) < 0.03

    corrupted_label = when(is_held_out(), "xx").otherwise(col("lang"))
    corrupted_df = read_table(spark, sample_dir, "documents").withColumn(
        "lang", corrupted_label
    )
    rerun_df = document_languages(
        spark, corpora.write_table(tmp_path, "documents", corrupted_df)
    )
    assert sort_rows(rerun_df.collect()) == sort_rows(rows)
