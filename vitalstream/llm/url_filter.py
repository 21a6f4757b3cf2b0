"""URL filtering against an allowlist/blocklist of any size.

Each list entry is normalised to a host and path key, and each URL is expanded into the few
candidate keys it could match. A blocked Bloom filter drops nearly all candidates during the scan,
and a hash join with the list removes the remaining false positives.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    arrow_udf,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    left,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    rtrim,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    xxhash64,
    zip_with,
)

from vitalstream.functions.text import ascii_lower
from vitalstream.llm.columns import PassthroughColumns, bind
from vitalstream.llm.staging import hint_merge_join, materialize
from vitalstream.session import register_pickle_by_value

ALLOW, BLOCK = "allow", "block"

# 16 bits per entry gives a false positive rate of about 0.5%.
BITS_PER_ENTRY = 16

# Bloom filter size cap. A larger list only sends more false positives to the join.
MAX_FILTER_BYTES = 64 << 20

# Larger lists use a shuffle hash join instead of a broadcast join.
MAX_BROADCAST_BYTES = 32 << 20

_BITS_PER_KEY = 5

# Captures a URL's host, path and query, from the first "://" up to the fragment.
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(\?[^#]*)?"

# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|gclid|fbclid)(=|$)"


class BlockedBloomFilter:
    """A Bloom filter over a DataFrame's ``key`` column. Lookups may return false positives.

    All bits for a key are in one 64-bit block, so a probe reads a single word of memory. Blocks are
    built on the executors, and only the finished filter is collected and broadcast.
    """

    def __init__(self, keys: DataFrame, size_bytes: int):
        self._blocks = max(1, min(size_bytes, MAX_FILTER_BYTES) // 8)
        block, mask = self._address(col("key"))
        block_masks = (
            keys.groupBy(block.alias("block")).agg(bit_or(mask).alias("bits")).toArrow()
        )
        words = np.zeros(self._blocks, np.int64)
        words[block_masks["block"].to_numpy()] = block_masks["bits"].to_numpy()
        self._words = keys.sparkSession.sparkContext.broadcast(words)

    def might_contain(self, key: Column) -> Column:
        register_pickle_by_value()
        words = self._words

        @arrow_udf("BOOLEAN")
        def all_set(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            for blocks, masks in batches:
                yield pa.array(~words.value[blocks.to_numpy()] & masks.to_numpy() == 0)

        # Mark as nondeterministic so Catalyst doesn't push the filter to the other side of a join.
        return all_set.asNondeterministic()(*self._address(key))

    def _address(self, key: Column) -> tuple[Column, Column]:
        """Return a key's block index (from the high hash bits) and bit mask (from the low bits)."""
        key_hash = xxhash64(key)
        bit_positions = [
            shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
        ]
        masks = [
            call_function("shiftleft", lit(1).cast("long"), p.cast("int"))
            for p in bit_positions
        ]
        block = shiftrightunsigned(key_hash, 32) % self._blocks
        return block, reduce(lambda a, b: a.bitwiseOR(b), masks)


def canonical_url(url: Column) -> Column:
    """Normalise a URL by removing the parts that don't identify the page.

    Strips the scheme, user info, default port, trailing host dot, trailing slashes, tracking
    parameters and fragment. Lowercases the host and sorts the remaining query parameters.
    """
    host, path, query = _parts(url)
    params = split(regexp_replace(query, r"^\?", ""), "&")
    canonical_params = sort_array(
        F.filter(params, lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN))
    )
    base_url = concat(
        regexp_replace(host, r"^.*@|\.?(:80|:443)?\z", ""), rtrim(path, lit("/"))
    )
    return concat_ws("?", base_url, nullif(array_join(canonical_params, "&"), lit("")))


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_urls: DataFrame | None = None,
    bits_per_entry: int = BITS_PER_ENTRY,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its matching ``rule`` and a ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule matches its
    host and all subdomains when its path is a prefix of the URL's path. The longest rule takes
    precedence; ties go to ``block``, then to the rule that sorts last. If no rule matches, ``rule``
    is null and the page is allowed, unless it matches a ``url`` in ``blocked_urls`` after both are
    canonicalised.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. URLs may have any
    length, and duplicate rows get identical results. Entries with a null field or no host are
    ignored, and the rest are deduplicated. An empty list allows everything, and empty ``pages``
    produces empty output.
    """
    entries = materialize(_entries(rules, blocked_urls))
    stats = entries.agg(
        count("*").alias("entries"),
        coalesce(F.sum(2 * octet_length("key") + 96), lit(0)).alias("bytes"),
        collect_set(struct("labels", "path_length")).alias("shapes"),
    ).first()
    bloom = BlockedBloomFilter(entries, stats.entries * bits_per_entry // 8)
    join_strategy = (
        "broadcast" if stats.bytes <= max_broadcast_bytes else "shuffle_hash"
    )

    passthrough = PassthroughColumns(pages, "url")
    parsed = passthrough.rows.withColumn(
        "address", coalesce(col("url").cast("string"), lit(""))
    )
    host, path, _ = _parts(col("address"))
    parsed = parsed.withColumns({"host": host, "path": path})
    keys = _candidate_rule_keys([shape for shape in stats.shapes if shape.labels])
    if blocked_urls is not None:
        keys = array_append(keys, canonical_url(col("address")))
    precedence = struct(coalesce(length("rule"), lit(0)), "verdict", "rule")
    best_matches = (
        parsed.select("address", explode(keys).alias("key"))
        .filter(bloom.might_contain(col("key")))
        .join(entries.hint(join_strategy), "key")
        .groupBy("address")
        .agg(F.max(precedence).alias("winner"))
    )
    # Materialize because Spark only splits a skewed join key if neither side is an aggregation.
    classified = parsed.join(
        hint_merge_join(materialize(best_matches)), "address", "left"
    ).withColumns(
        {"rule": col("winner.rule"), "verdict": coalesce("winner.verdict", lit(ALLOW))}
    )
    return passthrough.restore(classified, "host", "path", "rule", "verdict")


def _parts(url: Column) -> tuple[Column, Column, Column]:
    host, path, query = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    return ascii_lower(host), path, query


def _entries(rules: DataFrame, blocked_urls: DataFrame | None) -> DataFrame:
    """Build the lookup table by ``key``. Rules also include their host label count and path length."""
    host = ascii_lower(col("host"))
    valid_rules = rules.filter((col("host") != "") & col("path").isNotNull())
    entries = valid_rules.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        _rule_key(host, col("path")).alias("key"),
        concat(host, "path").alias("rule"),
        "verdict",
        size(split("host", r"\.")).alias("labels"),
        length("path").alias("path_length"),
    )
    if blocked_urls is not None:
        valid_urls = blocked_urls.filter(_parts(col("url"))[0] != "")
        url_entries = valid_urls.select(
            canonical_url(col("url")).alias("key"), lit(BLOCK).alias("verdict")
        )
        entries = entries.unionByName(url_entries, allowMissingColumns=True)
    return entries.distinct()


def _rule_key(host: Column, path: Column) -> Column:
    # "#" never appears in a host, path or canonical URL, so this delimiter prevents key collisions.
    return concat(host, lit("#"), path)


def _candidate_rule_keys(shapes: list[tuple[int, int]]) -> Column:
    """Build candidate keys from ``host`` and ``path`` for each (label count, path length) shape."""
    label_counts, path_lengths = (
        lit([shape[i] for shape in shapes]).cast("ARRAY<INT>") for i in (0, 1)
    )

    def build_keys(labels: Column) -> Column:
        def build_key(label_count: Column, path_length: Column) -> Column:
            domain = array_join(F.slice(labels, -label_count, label_count), ".")
            return _rule_key(domain, left("path", path_length))

        return zip_with(label_counts, path_lengths, build_key)

    return array_distinct(bind(split("host", r"\."), build_keys))
