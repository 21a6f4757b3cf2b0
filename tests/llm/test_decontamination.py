"""Test benchmark n-gram matching, which runs without Python UDFs, against a brute-force lookup."""

import pytest

from tests.llm import corpora, plain
from tests.llm.corpora import make_documents_df, sort_rows, generate_text
from vitalstream.frames import create_local_df
from vitalstream.llm.decontamination import (
    remove_benchmark_spans,
    drop_contaminated,
    find_contamination,
)
from vitalstream.llm.queries import benchmark_overlap

# Synthetic benchmark items: long, short, duplicated, without words, and with a null ID.
BENCHMARK_ITEMS = [
    (10, generate_text(1, 30).upper().replace(" ", ", ")),
    (9, generate_text(1, 14)),
    (9, generate_text(1, 14)),
    (3, "One?"),
    (4, "É é İ"),
    (5, "ab_ab"),
    (6, "?!"),
    (7, None),
    (None, generate_text(8, 13)),
    (11, " ".join(corpora.generate_words(2, 60_000)[-13:])),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_local_df(spark, items, "item_id BIGINT, text STRING")


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_edge_case_documents_and_items_match_reference(spark, max_broadcast_bytes):
    docs = corpora.make_edge_case_documents()
    matches = plain.find_benchmark_matches([text for _, text in docs], BENCHMARK_ITEMS)
    expected = [
        (
            *doc,
            num_words,
            len(hit_positions),
            plain.positions_to_spans(hit_positions),
            sorted(item_ids),
            bool(hit_positions) and 20 * len(hit_positions) >= num_words,
        )
        for doc, (num_words, hit_positions, item_ids) in zip(docs, matches)
    ]
    result_df = find_contamination(
        make_documents_df(spark, docs),
        make_benchmark_df(spark),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    actual = [
        (*row[:4], list(map(tuple, row.hit_spans)), *row[5:])
        for row in result_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_exactly_five_percent_overlap_is_contaminated(spark):
    docs = [
        (1, f"{generate_text(1, 13)} {generate_text(20, 247)}"),
        (2, f"{generate_text(1, 13)} {generate_text(20, 248)}"),
    ]
    docs += [(3, generate_text(1, 12)), (4, None)]
    clean_df = drop_contaminated(
        make_documents_df(spark, docs), make_benchmark_df(spark)
    )
    assert sort_rows(clean_df.collect()) == docs[1:]


def test_removes_spans_from_original_text(spark):
    docs = [(1, "> Keep, AB-ab! This. one"), (2, "Clean."), (3, None), (4, "one")]
    clean_df = remove_benchmark_spans(
        make_documents_df(spark, docs), make_benchmark_df(spark)
    )
    assert dict(clean_df.collect()) == {
        1: "> Keep, This. ",
        2: "Clean.",
        3: None,
        4: "",
    }


def test_handles_empty_tables(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark)
        ).collect()
        == []
    )
    result_df = find_contamination(
        make_documents_df(spark, [(1, "one")]), make_benchmark_df(spark, [])
    )
    assert tuple(result_df.first()) == (1, "one", 1, 0, [], [], False)


def test_preserves_conflicting_columns(spark):
    docs_df = corpora.with_conflicting_columns(
        make_documents_df(spark, [(1, "one")]), "n_hit"
    )
    result_df = find_contamination(
        docs_df, corpora.with_conflicting_columns(make_benchmark_df(spark), "doc_id")
    )
    added_columns = ("n_words", "n_hit", "hit_spans", "item_ids", "contaminated")
    corpora.assert_conflicting_columns_preserved(
        result_df, "doc_id", "text", *added_columns
    )


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    doc_ids, texts = zip(
        *corpora.read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    items = corpora.read_table_rows(sample_dir, "benchmark", "item_id", "text")
    expected = []
    for doc_id, (num_words, hit_positions, item_ids) in zip(
        doc_ids, plain.find_benchmark_matches(texts, items)
    ):
        digest = plain.sha256(",".join(sorted(map(str, item_ids))))
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= num_words
        expected.append(
            (
                doc_id,
                num_words,
                len(hit_positions),
                len(item_ids),
                digest,
                is_contaminated,
            )
        )
    assert any(row[-1] for row in expected)
    assert sort_rows(benchmark_overlap(spark, sample_dir).collect()) == sort_rows(
        expected
    )
