"""Tests for suffix sorting and byte-level deduplication against brute-force references."""

import os
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpora, plain
from tests.llm.corpora import make_documents_df, sort_rows, generate_text
from vitalstream.llm.induced_sorting import MemoryBudget, iter_sorted_suffixes
from vitalstream.llm.queries import repeated_bytes
from vitalstream.llm.suffix_dedup import remove_repeated_bytes


def expected_rows(docs, width=200):
    for (doc_id, text), removed_positions in zip(
        docs, plain.find_duplicate_byte_positions(docs, width)
    ):
        text_bytes = (text or "").encode()
        remaining_bytes = bytes(
            byte for pos, byte in enumerate(text_bytes) if pos not in removed_positions
        )
        yield doc_id, text, remaining_bytes, len(text_bytes), len(
            removed_positions
        ), plain.positions_to_spans(removed_positions)


def assert_dedup_matches_reference(spark, docs, width=200, **options):
    result = remove_repeated_bytes(
        make_documents_df(spark, docs), width, **options
    ).collect()
    actual = [(*row[:-1], list(map(tuple, row.removed_spans))) for row in result]
    assert sort_rows(actual) == sort_rows(expected_rows(docs, width))


@settings(max_examples=150, deadline=None, database=None)
@given(
    unit=st.lists(st.integers(1, 3), max_size=60),
    copies=st.integers(1, 4),
    budget=st.builds(
        MemoryBudget, st.sampled_from([32, 1 << 20]), st.sampled_from([3, 16, 1024])
    ),
)
def test_suffix_and_lcp_arrays_match_brute_force(unit, copies, budget):
    text = [*unit * copies, 0]
    expected_order = sorted(range(len(text)), key=lambda pos: text[pos:], reverse=True)
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(expected_order, expected_order[1:])
    ]
    positions, lcp_lengths = zip(
        *iter_sorted_suffixes(np.array(text, np.int16), 4, budget)
    )
    assert np.concatenate(positions).tolist() == expected_order
    assert np.concatenate(lcp_lengths).tolist() == [0, *expected_lcp]


def test_sort_peak_memory_is_below_one_third_of_suffix_array_size():
    text = np.append(np.random.default_rng(1).integers(1, 5, 1_000_000, np.int16), 0)
    tracemalloc.start()
    pages = iter_sorted_suffixes(
        text, 5, MemoryBudget(memory_bytes=1 << 17, page_size=2_048)
    )
    position_sum = sum(int(positions.sum()) for positions, _ in pages)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert position_sum == sum(range(len(text)))
    assert peak_bytes < 8 * len(text) / 3


def test_handles_edge_case_documents(spark):
    assert_dedup_matches_reference(spark, corpora.make_edge_case_documents())


def test_matches_do_not_cross_document_boundaries(spark):
    text = generate_text(1, 80)[:400]
    docs = [(1, text), (2, text[:199]), (3, text[199:300]), (4, text[200:])]
    removed_counts_df = remove_repeated_bytes(make_documents_df(spark, docs, 1)).select(
        "doc_id", "n_removed"
    )
    assert dict(removed_counts_df.collect()) == {1: 200, 2: 0, 3: 0, 4: 200}


@pytest.mark.parametrize("width", [8, 40])
def test_handles_two_word_vocabulary_with_disk_spill(spark, width):
    docs = [(i, generate_text(i, 10 + i, vocabulary=2)) for i in range(60)]
    assert_dedup_matches_reference(spark, docs, width, budget=MemoryBudget(1_000, 256))


def test_deduplicates_high_frequency_passage(spark):
    shared_passages = [
        corpora.apply_random_edits(generate_text(0, 80), i, i % 2) if i % 3 == 0 else ""
        for i in range(450)
    ]
    docs = [
        (i, f"{generate_text(i + 1, i % 40)} {passage}")
        for i, passage in enumerate(shared_passages)
    ]
    assert_dedup_matches_reference(spark, docs)


def test_handles_empty_input(spark):
    assert remove_repeated_bytes(make_documents_df(spark, [])).collect() == []


def test_handles_conflicting_columns(spark):
    docs_df = corpora.with_conflicting_columns(
        make_documents_df(spark, [(1, "x" * 300)]), "kept"
    )
    added_columns = ("kept", "n_bytes", "n_removed", "removed_spans")
    corpora.assert_conflicting_columns_preserved(
        remove_repeated_bytes(docs_df), "doc_id", "text", *added_columns
    )


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    docs = corpora.read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, n_bytes, n_removed, len(spans), plain.sha256(remaining_bytes))
        for doc_id, _, remaining_bytes, n_bytes, n_removed, spans in expected_rows(docs)
    ]
    assert sort_rows(repeated_bytes(spark, sample_dir).collect()) == sort_rows(expected)
