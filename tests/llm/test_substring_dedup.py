"""Tests for passage deduplication against a reference that counts every sliding window."""

import random

import pytest

from tests.llm import corpora, plain
from tests.llm.corpora import make_documents_df, sort_rows, generate_text
from vitalstream.llm.queries import repeated_passages
from vitalstream.llm.substring_dedup import remove_repeated_passages


def assert_dedup_matches_reference(spark, docs, window=50, **options):
    result = remove_repeated_passages(
        make_documents_df(spark, docs), window, **options
    ).collect()
    expected = []
    for (doc_id, text), removed_positions in zip(
        docs, plain.find_duplicate_word_positions(docs, window)
    ):
        words = plain.split_on_whitespace(text)
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        expected.append(
            (
                doc_id,
                remaining_words,
                len(words),
                len(removed_positions),
                plain.positions_to_spans(removed_positions),
            )
        )
    actual = [
        (
            doc_id,
            plain.split_on_whitespace(text),
            n_words,
            n_removed,
            list(map(tuple, spans)),
        )
        for doc_id, text, n_words, n_removed, spans in result
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert all((row.doc_id, row.text) in docs for row in result if not row.n_removed)


def test_handles_edge_case_documents(spark):
    assert_dedup_matches_reference(spark, corpora.make_edge_case_documents())


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = make_documents_df(spark, [(2, " Start\n a b  c\tend.\n"), (1, "a b c")])
    texts = dict(
        remove_repeated_passages(docs_df, window=3).select("doc_id", "text").collect()
    )
    assert texts == {1: "a b c", 2: " Start\n end.\n"}


def test_keeps_duplicates_shorter_than_window(spark):
    docs = [
        (1, generate_text(1, 50)),
        (2, f"v {generate_text(1, 49)} w"),
        (3, f"x {generate_text(1, 50)} y"),
    ]
    removed_counts_df = remove_repeated_passages(make_documents_df(spark, docs)).select(
        "doc_id", "n_removed"
    )
    assert dict(removed_counts_df.collect()) == {1: 0, 2: 0, 3: 50}


def test_merges_overlapping_matches_from_different_documents(spark):
    """Document 3's first window matches document 2, and its second window matches document 1."""
    docs = [
        (1, generate_text(1, 50)),
        (2, f"x {generate_text(1, 49)} y"),
        (3, f"x {generate_text(1, 50)} y"),
    ]
    removed_counts_df = remove_repeated_passages(make_documents_df(spark, docs)).select(
        "doc_id", "n_removed"
    )
    assert dict(removed_counts_df.collect()) == {1: 0, 2: 0, 3: 51}


@pytest.mark.parametrize(
    ("window", "segments_per_sort"), [(1, 5_000), (12, 5_000), (12, 7)]
)
def test_handles_bucket_skew_from_two_word_vocabulary(spark, window, segments_per_sort):
    docs = [(i % 50, generate_text(i, 10 + i, vocabulary=2)) for i in range(60)]
    assert_dedup_matches_reference(
        spark, docs, window, segments_per_sort=segments_per_sort
    )


def test_deduplicates_high_frequency_passage(spark):
    doc_ids = random.Random(1).sample(range(10_000), 600)
    shared_passages = [
        (
            corpora.apply_random_edits(generate_text(0, 120), i, i % 2)
            if i % 3 == 0
            else ""
        )
        for i in doc_ids
    ]
    docs = [
        (i, f"{generate_text(i + 1, i % 40)} {passage} {generate_text(-i - 1, 9)}")
        for i, passage in zip(doc_ids, shared_passages)
    ]
    assert_dedup_matches_reference(spark, docs, segments_per_sort=20)


def test_handles_empty_input(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_handles_conflicting_columns(spark):
    docs_df = corpora.with_conflicting_columns(
        make_documents_df(spark, [(1, "a b"), (2, "a b")]), "N_WORDS"
    )
    result = remove_repeated_passages(docs_df, window=2)
    added_columns = ("n_words", "n_removed", "removed_spans")
    corpora.assert_conflicting_columns_preserved(
        result, "doc_id", "text", *added_columns
    )


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    docs = corpora.read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = []
    for (doc_id, text), removed_positions in zip(
        docs, plain.find_duplicate_word_positions(docs)
    ):
        words = plain.split_on_whitespace(text)
        remaining_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        expected.append(
            (doc_id, len(words), len(removed_positions), plain.sha256(remaining_text))
        )
    assert sort_rows(repeated_passages(spark, sample_dir).collect()) == sort_rows(
        expected
    )
