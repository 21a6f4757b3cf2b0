"""Small synthetic corpora and related test helpers."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from vitalstream.frames import create_local_df

Doc = tuple[int | None, str | None]

# Column names the operators use internally, including a duplicate and a dotted name.
CONFLICTING_COLUMNS = [
    "rank",
    "tag",
    "spans",
    "cut",
    "first",
    "words",
    "key",
    "carried_0",
    "rank",
    "a.b",
]

# Syllables for two synthetic languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "pe"],
    "bb": ["str", "ich", "und", "erz", "öff"],
}


def generate_language_text(lang: str, seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


def generate_words(seed: int, num_words: int, vocabulary: int = 10**6) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary):x}" for _ in range(num_words)]


def generate_text(seed: int, num_words: int, vocabulary: int = 10**6) -> str:
    return " ".join(generate_words(seed, num_words, vocabulary))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = generate_words(
            rng.random(), rng.randrange(2)
        )
    return " ".join(words)


def make_edge_case_documents() -> list[Doc]:
    """Build documents with nulls, blanks, duplicate rows and IDs, Unicode, periodic and long text."""
    passage = generate_text(1, 70)
    long_text = generate_text(2, 60_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, f"{generate_text(3, 20)} {passage} {generate_text(4, 20)}"),
        (5, passage.replace(" ", "\n\t ")),
        (6, passage.upper()),
        (7, f"{generate_text(5, 60)} and again {generate_text(5, 60)}"),
        (8, generate_text(6, 55)),
        (8, generate_text(6, 55)),
        (8, f"{generate_text(7, 3)} {passage}"),
        (None, f"{passage} {generate_text(8, 60)}"),
        (None, generate_text(8, 60)),
        (None, None),
        (-3, f"É é İ ΟΔΟΣ \x00\x1f 😀 漢字 {generate_text(9, 52)}"),
        (9, f"é É İ οδος \x00\x1f 😁 漢字 {generate_text(9, 52)}"),
        (10, "ab " * 400),
        (11, "ab " * 70),
        (12, "é" * 101),
        (13, "z" * 200),
        (14, long_text),
        (15, long_text[261_900:262_700]),
        (16, "one"),
        (17, "ONE "),
        (2**62, generate_text(6, 50)),
    ]


def make_documents_df(
    spark: SparkSession, docs: Iterable[Doc], num_partitions: int = 3
) -> DataFrame:
    return create_local_df(spark, docs, "doc_id BIGINT, text STRING").repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in [*CONFLICTING_COLUMNS, *extra_columns]),
    )


def assert_conflicting_columns_preserved(df: DataFrame, *other_columns: str) -> None:
    """Assert that the conflicting columns are unchanged and the rest are exactly ``other_columns``."""
    indices = [i for i, name in enumerate(df.columns) if name in CONFLICTING_COLUMNS]
    assert [df.columns[i] for i in indices] == CONFLICTING_COLUMNS
    assert [name for name in df.columns if name not in CONFLICTING_COLUMNS] == list(
        other_columns
    )
    assert {row[i] for row in df.collect() for i in indices} == {"mine"}


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        Path(data_dir) / f"{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def write_table(data_dir: Path, table_name: str, table: DataFrame | pa.Table) -> str:
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    pq.write_table(arrow_table, data_dir / f"{table_name}.parquet")
    return str(data_dir)
