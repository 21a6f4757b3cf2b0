"""Tests that each pipeline stage is applied and that clean documents pass through unchanged."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm import corpora, plain
from tests.llm.corpora import generate_language_text
from vitalstream.frames import create_local_df

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"

# Synthetic benchmark question.
BENCHMARK_QUESTION = generate_language_text("bb", 500, 30)


def write_benchmark(spark, data_dir) -> str:
    benchmark_df = create_local_df(
        spark, [(1, BENCHMARK_QUESTION)], "item_id BIGINT, text STRING"
    )
    return corpora.write_table(data_dir, "benchmark", benchmark_df)


def make_document(doc_id, text, lang=None):
    return (doc_id, text, lang, "crawl", None if text is None else len(text))


def test_removes_injected_defects_and_preserves_clean_documents(spark, tmp_path):
    clean_docs = [
        make_document(i, generate_language_text(lang, i, 200), lang)
        for i, lang in enumerate(["aa", "bb"] * 10)
    ]
    unique_text = generate_language_text("aa", 600, 120)
    duplicate_passage = generate_language_text("aa", 4, 60)
    dirty_docs = [
        make_document(100, "12345 67890"),
        make_document(101, None, "aa"),
        make_document(102, "漢字"),
        clean_docs[0],
        make_document(103, clean_docs[1][1]),
        make_document(104, corpora.apply_random_edits(clean_docs[2][1], 1, 3)),
        make_document(105, f"{duplicate_passage} {unique_text}"),
        make_document(106, duplicate_passage),
        make_document(
            107, f"{generate_language_text('bb', 700, 100)} {BENCHMARK_QUESTION}"
        ),
    ]
    corpora.write_table(
        tmp_path, "documents", create_local_df(spark, clean_docs + dirty_docs, SCHEMA)
    )
    result = corpus_pipeline.run(spark, write_benchmark(spark, tmp_path))

    expected_docs = [*clean_docs, make_document(105, unique_text)]
    token_ids = [
        ids
        for _, _, ids, _ in plain.reference_round_trip(row[:2] for row in expected_docs)
    ]
    assert result.columns == [*COLUMNS, "token_ids", "n_tokens", "decoded"]
    rows = sorted(map(tuple, result.drop("decoded").collect()))
    assert rows == [(*row, ids, len(ids)) for row, ids in zip(expected_docs, token_ids)]


EDGE_CASE_DOCS = [
    make_document(1, None),
    make_document(2, ""),
    make_document(None, generate_language_text("aa", 1, 30), "aa"),
    *[make_document(3, generate_language_text("bb", 2, 30), "bb")] * 2,
    make_document(5, generate_language_text("aa", 3, 30_000), "aa"),
]


@pytest.mark.parametrize(
    "name, kept_ids",
    [
        ("language_id", [3, 3, 5, None]),
        ("near_duplicates", [1, 2, 3, 5, None]),
        ("substring_dedup", [1, 2, 3, 3, 5, None]),
        ("decontamination", [1, 2, 3, 3, 5, None]),
        ("bpe_encoding", [1, 2, 3, 3, 5, None]),
    ],
)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, tmp_path, name, kept_ids
):
    stage = dict(corpus_pipeline.STAGES)[name]
    data_dir = write_benchmark(spark, tmp_path)
    conflicting_columns = [
        "score",
        "rejected",
        "is_first",
        "n_words",
        "n_removed",
        "contaminated",
    ]
    docs_df = corpora.with_conflicting_columns(
        create_local_df(spark, EDGE_CASE_DOCS, SCHEMA), *conflicting_columns
    )

    rows = stage(spark, docs_df, data_dir).collect()
    assert sorted((row.doc_id for row in rows), key=plain.nulls_last) == kept_ids
    assert {tuple(row)[: len(docs_df.columns)] for row in rows} <= set(
        map(tuple, docs_df.collect())
    )

    empty_df = stage(spark, docs_df.filter(lit(False)), data_dir)
    assert (
        empty_df.columns[: len(docs_df.columns)] == docs_df.columns
        and empty_df.isEmpty()
    )


@pytest.mark.parametrize("name", ["language_id", "substring_dedup", "bpe_encoding"])
def test_stage_uses_one_python_worker_per_task(spark, tmp_path, capsys, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    stage(
        spark, create_local_df(spark, EDGE_CASE_DOCS, SCHEMA), str(tmp_path)
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
