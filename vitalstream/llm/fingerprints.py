"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003), as column expressions.

A rolling hash is computed for every n-gram of ``gram`` tokens. The minimum of every ``window``
consecutive hashes is selected with its position, taking the rightmost on ties. Two texts that share
``gram + window - 1`` consecutive tokens are guaranteed to share a selected hash, whose positions
locate the match. Fingerprinting requires no shuffle and no Python UDFs.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_repeat,
    bitwise_not,
    coalesce,
    concat,
    concat_ws,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    shiftleft,
    size,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from vitalstream.llm.columns import PassthroughColumns, bind, text_or_empty

NGRAM_TOKENS = 5
WINDOW_NGRAMS = 8

# A token is a word, or a single Chinese or Japanese character, since those scripts have no spaces.
_TOKEN_PATTERN = r"[^\s⺀-鿿]+|[⺀-鿿]"

# Hashes in a window are compared on their upper 32 bits. The lower 32 bits hold the inverted
# position, so a single minimum also breaks ties in favour of the rightmost hash.
_POSITION_MASK = 2**32 - 1


def with_fingerprint(
    docs: DataFrame, gram: int = NGRAM_TOKENS, window: int = WINDOW_NGRAMS
) -> DataFrame:
    """Add a ``fingerprint`` column by applying ``winnow`` to ``text``.

    The fingerprint depends only on the full text, so duplicate rows get identical fingerprints and
    nulls in other columns have no effect. Null and empty texts get an empty fingerprint, and an
    empty input returns no rows.
    """
    passthrough = PassthroughColumns(docs, "text")
    result = passthrough.rows.withColumn(
        "fingerprint", winnow(text_or_empty(), gram, window)
    )
    return passthrough.restore(result, "fingerprint")


def winnow(
    text: Column, gram: int = NGRAM_TOKENS, window: int = WINDOW_NGRAMS
) -> Column:
    """Return the selected n-grams in order, each as a ``hash`` and zero-based start ``position``.

    Positions are token offsets. Case and whitespace differences are ignored. A text with fewer than
    ``gram`` tokens forms a single n-gram, and one with fewer than ``window`` n-grams forms a single
    window.
    """
    if not 1 <= gram <= 32 or window < 1:
        raise ValueError("A gram has 1 to 32 tokens, and a window at least one gram")
    tokens = regexp_extract_all(lower(text), lit(_TOKEN_PATTERN), 0)
    token_hashes = transform(tokens, lambda token: xxhash64(token))
    ngram_hashes = bind(token_hashes, lambda hashes: _rolling_hashes(hashes, gram))
    return bind(ngram_hashes, lambda hashes: _window_minima(hashes, window))


def get_distinct_hashes(fingerprint: Column) -> Column:
    """Return the distinct hashes of a fingerprint."""
    return array_distinct(fingerprint["hash"])


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two ``get_distinct_hashes`` arrays, or 1 if both are empty."""

    def ratio(overlap: Column) -> Column:
        return coalesce(
            try_divide(overlap, size(left) + size(right) - overlap), lit(1.0)
        )

    return bind(size(array_intersect(left, right)), ratio)


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated ``position:hash`` entries with hexadecimal hashes."""
    entries = transform(
        fingerprint, lambda x: concat_ws(":", x["position"], F.hex(x["hash"]))
    )
    return array_join(entries, " ")


def _window_starts(values: Column, width: int) -> Column:
    """Return the first element of each sliding window of ``width`` values."""
    return F.slice(values, 1, greatest(size(values) - width + 1, lit(1)))


def _rolling_hashes(token_hashes: Column, gram: int) -> Column:
    """Compute each rolling hash ``h = (h ^ outgoing << gram - 1) << 1 ^ incoming`` in closed form."""

    def hash_ngrams(padded: Column) -> Column:
        def hash_at(_: Column, i: Column) -> Column:
            terms = [shiftleft(padded[i + j], gram - 1 - j) for j in range(gram)]
            return reduce(lambda acc, term: acc.bitwiseXOR(term), terms)

        return transform(_window_starts(token_hashes, gram), hash_at)

    pad_length = greatest(gram - size(token_hashes), lit(0))
    return bind(
        concat(token_hashes, array_repeat(lit(0).cast("long"), pad_length)), hash_ngrams
    )


def _window_minima(hashes: Column, window: int) -> Column:
    def select_minima(keys: Column) -> Column:
        starts = _window_starts(keys, window)
        return transform(starts, lambda _, i: array_min(F.slice(keys, i + 1, window)))

    def decode_key(key: Column) -> Column:
        position = bitwise_not(key).bitwiseAND(_POSITION_MASK).cast("int")
        return struct(position.alias("position"), hashes[position].alias("hash"))

    keys = transform(
        hashes, lambda value, i: value.bitwiseOR(_POSITION_MASK).bitwiseXOR(i)
    )
    return transform(array_distinct(bind(keys, select_minima)), decode_key)
