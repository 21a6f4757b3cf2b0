"""Test that winnowing in Spark matches the sequential algorithm and meets its detection guarantee."""

import re
from statistics import mean

import pytest
import xxhash

from tests.llm import corpora, plain
from tests.llm.corpora import make_documents_df, sort_rows, generate_text
from vitalstream.llm.fingerprints import with_fingerprint
from vitalstream.llm.queries import fingerprint_sensitivity

SPARK_SEED = 42


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def sequential_marks(
    text: str | None, gram: int = 5, window: int = 8
) -> list[tuple[int, int]]:
    tokens = re.findall(r"[^\s⺀-鿿]+|[⺀-鿿]", (text or "").lower(), re.ASCII)
    if not tokens:
        return []
    token_hashes = [
        xxhash.xxh64_intdigest(token.encode(), SPARK_SEED) for token in tokens
    ]
    token_hashes += [0] * (gram - len(token_hashes))
    rolling_hash, hashes = 0, []
    for pos, incoming in enumerate(token_hashes):
        outgoing = token_hashes[pos - gram] if pos >= gram else 0
        rolling_hash = ((rolling_hash ^ outgoing << gram - 1) << 1 ^ incoming) % 2**64
        hashes.append(to_signed_int64(rolling_hash))
    indexed_hashes = list(enumerate(hashes[gram - 1 :]))
    windows = plain.sliding_windows(indexed_hashes, min(window, len(indexed_hashes)))
    return sorted(
        {
            min(candidates, key=lambda entry: (entry[1] >> 32, -entry[0]))
            for candidates in windows
        }
    )


def collect_fingerprints_by_id(spark, docs, *sizes):
    rows = with_fingerprint(make_documents_df(spark, docs), *sizes).collect()
    return {row.doc_id: list(map(tuple, row.fingerprint)) for row in rows}


@pytest.mark.parametrize("sizes", [(5, 8), (1, 1), (3, 20)])
def test_edge_case_documents_match_reference(spark, sizes):
    docs = list(enumerate(text for _, text in corpora.make_edge_case_documents()))
    assert collect_fingerprints_by_id(spark, docs, *sizes) == {
        doc_id: sequential_marks(text, *sizes) for doc_id, text in docs
    }


def test_ties_select_rightmost_hash(spark):
    fingerprint = collect_fingerprints_by_id(spark, [(1, "same " * 14)])[1]
    assert [position for position, _ in fingerprint] == [7, 8, 9]


def test_detects_every_twelve_word_overlap(spark):
    words = corpora.generate_words(0, 100)
    docs = [
        (
            start,
            f"{generate_text(start + 1, 9)} {' '.join(words[start : start + 12])} x y",
        )
        for start in range(89)
    ]
    fingerprints = collect_fingerprints_by_id(spark, [*docs, (-1, " ".join(words))])
    for start, _ in docs:
        assert {
            (position - 9 + start, value) for position, value in fingerprints[start]
        } & set(fingerprints[-1])


def test_preserves_conflicting_columns(spark):
    docs_df = corpora.with_conflicting_columns(
        make_documents_df(spark, [(1, "a b")]), "fingerprint"
    )
    corpora.assert_conflicting_columns_preserved(
        with_fingerprint(docs_df), "doc_id", "text", "fingerprint"
    )


def expected_report(docs):
    def jaccard_similarity(a: list, b: list) -> float:
        hashes_a = {value for _, value in a}
        hashes_b = {value for _, value in b}
        return (
            len(hashes_a & hashes_b) / len(hashes_a | hashes_b)
            if hashes_a | hashes_b
            else 1.0
        )

    def sort_key(doc: tuple) -> tuple:
        return plain.nulls_last(doc[0]), to_signed_int64(
            xxhash.xxh64_intdigest(doc[1].encode(), SPARK_SEED)
        )

    sorted_docs = sorted(
        ((doc_id, text or "") for doc_id, text in docs), key=sort_key, reverse=True
    )
    for (doc_id, text), (_, next_text) in zip(
        sorted_docs, sorted_docs[1:] + sorted_docs[:1]
    ):
        half_length = len(text) // 2
        edited_text = text[: len(text) - half_length] + next_text[:half_length]
        original_fp, edited_fp, next_fp = map(
            sequential_marks, (text, edited_text, next_text)
        )
        serialized = [
            " ".join(f"{pos}:{value % 2**64:X}" for pos, value in fp)
            for fp in (original_fp, edited_fp)
        ]
        similarities = jaccard_similarity(original_fp, edited_fp), jaccard_similarity(
            original_fp, next_fp
        )
        yield doc_id, len(text), plain.sha256(edited_text), *serialized, *similarities


@pytest.mark.parametrize(
    "docs", [[], [(1, "a b c")], corpora.make_edge_case_documents()], ids=len
)
def test_report_matches_reference_on_edge_cases(spark, tmp_path, docs):
    input_dir = corpora.write_table(
        tmp_path, "documents", make_documents_df(spark, docs)
    )
    actual = fingerprint_sensitivity(spark, input_dir).collect()
    assert sort_rows(actual) == sort_rows(expected_report(docs))


def test_report_results_and_plan_on_sample_data(spark, sample_dir, capsys):
    report_df = fingerprint_sensitivity(spark, sample_dir)
    report_df.explain()
    plan = capsys.readouterr().out
    rows = report_df.collect()
    docs = corpora.read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert sort_rows(rows) == sort_rows(expected_report(docs))
    assert (
        mean(row.near_edited for row in rows)
        > 0.3
        > 0.01
        > mean(row.near_next for row in rows)
    )
    assert (
        plan.count("Exchange") == 1
        and "SinglePartition" not in plan
        and "Python" not in plan
    )
    assert plan.count("regexp_extract_all") == 2
