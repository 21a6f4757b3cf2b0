"""Test that the Jaccard join matches all-pairs connected components for any ``boundary`` value."""

import pytest

from tests.llm import corpora, plain
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    sort_rows,
    generate_text,
)
from vitalstream.llm import jaccard_join
from vitalstream.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from vitalstream.llm.queries import near_duplicate_components


def expected_rows(docs, threshold_pct=75, width=5):
    component_ids = plain.compute_component_ids(docs, threshold_pct, width)
    return sort_rows(
        (doc_id, len(plain.shingle_set(text, width)), component_id)
        for (doc_id, text), component_id in zip(docs, component_ids)
    )


def assert_components_match_reference(
    spark, docs, threshold_pct=75, width=5, **options
):
    result_df = find_near_duplicates(
        make_documents_df(spark, docs), threshold_pct, width, **options
    )
    actual = result_df.select("doc_id", "n_shingles", "component_id").collect()
    assert sort_rows(actual) == expected_rows(docs, threshold_pct, width)


def test_edge_case_documents_match_reference(spark):
    docs = corpora.make_edge_case_documents()
    assert_components_match_reference(
        spark, [*docs, (99, apply_random_edits(dict(docs)[14], 1, 500))]
    )


def test_threshold_is_inclusive_and_matches_are_transitive(spark):
    shingle_counts = {5: 75, 4: 100, 3: 133, 2: 178, 1: 56}
    docs = [
        (doc_id, generate_text(1, num_shingles + 4))
        for doc_id, num_shingles in shingle_counts.items()
    ]
    result_df = find_near_duplicates(make_documents_df(spark, docs)).select(
        "doc_id", "component_id"
    )
    assert dict(result_df.collect()) == {5: 3, 4: 3, 3: 3, 2: 2, 1: 1}


@pytest.mark.parametrize("boundary", [0, 12, 1_000])
def test_small_and_large_sets_near_threshold_match_reference(spark, boundary):
    docs = [
        (i, apply_random_edits(generate_text(i % 40, 3 + i % 40, 60), i, i % 9))
        for i in range(400)
    ]
    assert_components_match_reference(spark, docs, width=1, boundary=boundary)


def test_large_sparse_cluster_with_multiple_pivots_and_tiles(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_SETS", 16)
    monkeypatch.setattr(jaccard_join, "OPEN_COMPARISONS_PER_ENTRY", 0)
    similar_docs = [
        (i, apply_random_edits(generate_text(0, 150), i, 5 + i % 4)) for i in range(200)
    ]
    exact_duplicates = [(1_000 + i, generate_text(1, 30)) for i in range(100)]
    assert_components_match_reference(spark, similar_docs + exact_duplicates)


def test_keeps_one_row_per_component(spark):
    text = generate_text(1, 100)
    docs = [
        (7, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (8, ""),
        (9, None),
    ]
    deduplicated_df = drop_near_duplicates(
        corpora.with_conflicting_columns(make_documents_df(spark, docs), "is_first")
    )
    corpora.assert_conflicting_columns_preserved(
        deduplicated_df, "doc_id", "text", "is_first"
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [3, 8, 9]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_rejects_fifty_percent_threshold(spark):
    with pytest.raises(ValueError, match="above 50"):
        find_near_duplicates(make_documents_df(spark, []), percent=50)


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    docs = corpora.read_table_rows(sample_dir, "documents", "doc_id", "text")
    actual = near_duplicate_components(spark, sample_dir).collect()
    assert sort_rows(actual) == expected_rows(docs)
