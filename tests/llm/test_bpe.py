"""Test BPE encoding and decoding against the ``tokenizers`` library, which merges word by word."""

import json
import random
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest

from tests.llm import corpora, plain
from tests.llm.corpora import make_documents_df, sort_rows
from tests.llm.plain import reference_round_trip, tokenizer_path
from vitalstream.frames import create_local_df
from vitalstream.llm import bpe
from vitalstream.llm.queries import token_round_trip
from vitalstream.llm.tables import TOKENIZER_FILE, load_corpus_vocabulary

# Fragments for building synthetic texts that cover normalization and pre-tokenization edge cases.
TEXT_FRAGMENTS = [
    *"aaa 'sIİΣß1٣.!\n\t\x00\x1c\x85\xa0 　́‍😀漢각",
    *[
        "'ll",
        "the",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
        "  ",
    ],
]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_documents_match_reference(spark, name):
    rng = random.Random(1)
    docs = [(i, "".join(rng.choices(TEXT_FRAGMENTS, k=i % 30))) for i in range(2_000)]
    docs += [
        *corpora.make_edge_case_documents(),
        (1, "a" * 5_001),
        (2, "!" * 333 + "ha" * 999),
    ]
    vocabulary = bpe.Vocabulary.load(tokenizer_path(name))
    encoded_df = bpe.encode(
        make_documents_df(spark, docs), vocabulary, index_bytes=20_000
    )
    actual = bpe.decode(encoded_df, vocabulary).collect()
    assert sort_rows(actual) == sort_rows(reference_round_trip(docs, name))
    assert name == TOKENIZER_FILE or all(
        row.decoded == (row.text or "") for row in actual
    )
    round_trip_rows = bpe.round_trip(
        make_documents_df(spark, docs), vocabulary, index_bytes=20_000
    ).collect()
    assert sort_rows(round_trip_rows) == sort_rows(actual)


@pytest.mark.parametrize("docs", [[], [(1, None)], [(1, " ")]], ids=repr)
def test_empty_or_blank_input_produces_no_tokens(spark, docs):
    vocabulary = load_corpus_vocabulary()
    actual = bpe.decode(
        bpe.encode(make_documents_df(spark, docs), vocabulary), vocabulary
    ).collect()
    assert sort_rows(actual) == [(*doc, [], "") for doc in docs]
    assert (
        bpe.round_trip(make_documents_df(spark, docs), vocabulary).collect() == actual
    )


def test_round_trip_uses_single_python_udf(spark, capsys):
    bpe.round_trip(
        make_documents_df(spark, [(1, "a b")]), load_corpus_vocabulary()
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == plan.count("coded(") == 1


def test_decode_skips_unknown_token_ids(spark):
    token_ids_df = create_local_df(
        spark, [(None,), ([0, None, -5, 10**6, 1],)], "token_ids ARRAY<INT>"
    )
    decoded = bpe.decode(token_ids_df, load_corpus_vocabulary()).collect()
    assert [row.decoded for row in decoded] == ["", '! "']


def test_preserves_conflicting_columns(spark):
    docs_df = corpora.with_conflicting_columns(
        make_documents_df(spark, [(1, "a b")]), "token_ids"
    )
    result_df = bpe.encode(docs_df, load_corpus_vocabulary())
    corpora.assert_conflicting_columns_preserved(
        result_df, "doc_id", "text", "token_ids"
    )


def test_rejects_tokenizer_with_dropout(tmp_path):
    spec = json.loads(Path(tokenizer_path()).read_text(encoding="utf-8"))
    spec["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="not a plain"):
        bpe.Vocabulary.load(str(tmp_path / "random.json"))


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    docs = corpora.read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(token_ids),
            plain.sha256(" ".join(map(str, token_ids))),
            plain.sha256(decoded),
        )
        for doc_id, _, token_ids, decoded in reference_round_trip(docs)
    ]
    assert sort_rows(token_round_trip(spark, sample_dir).collect()) == sort_rows(
        expected
    )


def test_task_releases_unused_memory_after_last_batch():
    batches = [pa.array([b"some words"])] * 3
    vocabulary = load_corpus_vocabulary()
    with patch.object(pa, "default_memory_pool") as mock_pool:
        assert (
            len(list(bpe._encode_batches(iter(batches), vocabulary, bpe.INDEX_BYTES)))
            == 3
        )
    mock_pool.return_value.release_unused.assert_called_once_with()
