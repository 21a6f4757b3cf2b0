"""Finding and removing benchmark text in training documents, with built-in functions only.

The windows of the benchmark become a set keyed by hash, which is broadcast. Every window of every
document probes it while the text is scanned, and a hit counts only if the words are equal too. So
nothing but hits is shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_prepend,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from vitalstream.llm.columns import (
    DOC_KEY,
    PassthroughColumns,
    bind,
    lowercase_text,
    text_or_empty,
    with_doc_key,
)
from vitalstream.llm.staging import materialize

WINDOW_WORDS = 13

# A document is contaminated if at least this share of its words is hit.
CONTAMINATED_PERCENT = 5

# A benchmark whose windows take more than this is joined by a shuffle instead.
MAX_BROADCAST_BYTES = 128 << 20

# ASCII characters other than letters and digits. Everything else belongs to words.
_SEPARATOR_CHARS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Mark the words of documents that lie in a window of a ``benchmark`` (``item_id``, ``text``).

    A window is ``window`` consecutive words of an item, or the whole of a shorter item. Words are
    compared with A-Z in lower case, and ASCII punctuation parts them. Adds ``n_words``, ``n_hit``,
    ``hit_spans`` (maximal runs of hit words, from 0, without their stop), ``item_ids`` (sorted) and
    ``contaminated``: some words are hit, and at least ``percent`` of them.

    Null and empty texts have no words, on either side; others are read whole, whatever their
    length. Each document is judged by its text alone, so null and repeated ids don't matter.
    Repeated items count once, and an item with a null id hits words but isn't listed. An empty
    benchmark hits nothing, and no documents give no rows.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    carried = PassthroughColumns(docs, "doc_id", "text")
    keyed = with_doc_key(carried.rows)
    hits = _find_matches(
        keyed,
        materialize(_build_benchmark_windows(benchmark, window)),
        max_broadcast_bytes,
    )

    nothing = {
        name: array().cast(dict(hits.dtypes)[name])
        for name in ("hit_spans", "item_ids")
    }
    result = (
        keyed.withColumn(
            "n_words", regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("long")
        )
        .join(materialize(hits), DOC_KEY, "left")
        .withColumns({name: coalesce(name, empty) for name, empty in nothing.items()})
        .withColumn("n_hit", coalesce("n_hit", lit(0)).cast("long"))
    )
    enough = 100 * col("n_hit") >= percent * col("n_words")
    result = result.withColumn("contaminated", (col("n_hit") > 0) & enough)
    return carried.restore(
        result, "n_words", "n_hit", "hit_spans", "item_ids", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """The documents that ``find_contamination`` doesn't call contaminated, unchanged."""
    carried = PassthroughColumns(docs, "doc_id", "text")
    judged = find_contamination(carried.rows, benchmark, **options)
    return carried.restore(judged.filter("NOT contaminated"))


def remove_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """All documents, without each word that is hit and the separators after it. Null stays null."""
    carried = PassthroughColumns(docs, "doc_id", "text")
    judged = find_contamination(carried.rows, benchmark, **options)
    gap_starts = array_prepend(col("hit_spans.stop"), 0)
    gap_stops = array_append(col("hit_spans.start"), col("n_words").cast("int"))
    gaps = bind(
        regexp_extract_all("text", lit(f"{_WORD_PATTERN}[{_SEPARATOR_CHARS}]*"), 0),
        lambda pieces: zip_with(
            gap_starts,
            gap_stops,
            lambda start, stop: F.slice(pieces, start + 1, stop - start),
        ),
    )
    cut = concat_ws(
        "", regexp_extract("text", f"^[{_SEPARATOR_CHARS}]*", 0), flatten(gaps)
    )
    text = when(col("n_hit") > 0, cut).otherwise(col("text"))
    return carried.restore(judged.withColumn("text", text))


def _words() -> Column:
    return regexp_extract_all(lowercase_text(), lit(_WORD_PATTERN), 0).alias("words")


def _explode_windows(rows: DataFrame, *keys: str) -> DataFrame:
    """A row for each ``window`` of ``length`` consecutive ``words``, with its ``start``."""
    count = greatest(F.size("words") - col("length") + 1, lit(0))
    starts = posexplode(array_repeat(lit(True), count)).alias("start", "placeholder")
    window = F.slice("words", col("start") + 1, col("length")).alias("window")
    return rows.select("*", starts).select(*keys, "start", window)


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Each distinct ``window`` of each ``item_id``, with its ``hash``."""
    items = benchmark.select("item_id", _words()).filter(F.size("words") > 0)
    length = least(F.size("words"), lit(window))
    windows = _explode_windows(items.withColumn("length", length), "item_id")
    return windows.select(
        xxhash64("window").alias("hash"), "window", "item_id"
    ).distinct()


def _find_matches(
    docs: DataFrame, listed: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """``n_hit``, ``hit_spans`` and ``item_ids`` of each document that has a listed window."""
    row_bytes = octet_length(array_join("window", "")) + 16 * F.size("window") + 96
    sizes = (
        listed.groupBy(F.size("window").alias("length")).agg(F.sum(row_bytes)).collect()
    )
    hash_set = listed.groupBy("hash").agg(collect_set("window").alias("listed_windows"))
    fits = sum(size for _, size in sizes) <= max_broadcast_bytes
    hash_set = broadcast(hash_set) if fits else materialize(hash_set)

    lengths = lit([length for length, _ in sizes]).cast("ARRAY<INT>")
    words = docs.select(*DOC_KEY, _words()).withColumn("length", explode(lengths))
    verified = (
        _explode_windows(words, *DOC_KEY)
        .withColumn("hash", xxhash64("window"))
        .join(hash_set, "hash")
        .filter(array_contains("listed_windows", col("window")))
    )
    covered = sequence("start", col("start") + F.size("window") - 1)
    return (
        verified.join(listed, ["hash", "window"])
        .groupBy(DOC_KEY)
        .agg(
            sort_array(array_distinct(flatten(collect_set(covered)))).alias(
                "hit_words"
            ),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        .withColumns(
            {
                "n_hit": F.size("hit_words"),
                "hit_spans": _positions_to_spans(col("hit_words")),
            }
        )
        .drop("hit_words")
    )


def _positions_to_spans(numbers: Column) -> Column:
    """Sorted, distinct numbers as spans of consecutive ones."""
    starts = F.filter(numbers, lambda n, i: ~get(numbers, i - 1).eqNullSafe(n - 1))
    lasts = F.filter(numbers, lambda n, i: ~get(numbers, i + 1).eqNullSafe(n + 1))
    return zip_with(
        starts,
        lasts,
        lambda start, last: struct(start.alias("start"), (last + 1).alias("stop")),
    )
