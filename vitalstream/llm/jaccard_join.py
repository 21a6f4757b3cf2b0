"""Cluster near-duplicate documents with an exact Jaccard self-join on their word shingles.

The join is size-aware (after Deng, Tao and Li, 2018) and uses prefix filtering, with each set's
shingles ordered by corpus frequency, rarest first:

1. Sets whose prefix overlaps too little with the rest of the corpus are pruned, and identical sets
   are deduplicated.
2. Small sets enumerate every 2-subset of their prefix. Large sets scan the posting lists of their
   prefix shingles. The size boundary between the two minimizes the estimated cost.
3. Within a posting list, each set is first compared with one pivot. Connected sets need no further
   comparison, so a large cluster of near-duplicates costs about one comparison per member.
4. The remaining unconnected pairs are compared in tiles of bounded size.

No step introduces false negatives. Shingles are identified by 64-bit hashes.
"""

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    log2,
    max_by,
    monotonically_increasing_id,
    nullif,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)

from vitalstream.llm.columns import (
    DOC_KEY,
    NULL_ID_RANK,
    PassthroughColumns,
    text_bytes,
    with_doc_key,
)
from vitalstream.llm.shingles import Shingling, JaccardThreshold
from vitalstream.llm.staging import hint_merge_join, materialize, materialize_scoped
from vitalstream.operators.graph import connected_components

SHINGLE_WORDS = 5
MIN_PERCENT = 75

# Posting lists are compared in tiles of about this many sets per side.
TILE_SETS = 500

# Pivot rounds stop once at most this many comparisons remain per posting list entry.
OPEN_COMPARISONS_PER_ENTRY = 20

_ENTRY_COLUMNS = ("node", "group", "size", "reach", "probes")


def find_near_duplicates(
    docs: DataFrame,
    percent: int = MIN_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    boundary: int | None = None,
) -> DataFrame:
    """Cluster near-duplicates, adding ``n_shingles``, ``component_id`` and ``is_first``.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``percent``.
    Text is split on ASCII whitespace, with A-Z lowercased, and a text with fewer than
    ``shingle_words`` words forms a single shingle. ``component_id`` is the smallest id in the
    document's connected component, and ``is_first`` flags the document with that id, with ties
    broken by text hash. ``boundary`` is the minimum size of a large set. It affects only
    performance and defaults to a cost-based estimate.

    Null texts and texts with no words have no shingles and no matches; other texts are never
    truncated. Null ids sort last, so ``component_id`` is null only if every id in the component is
    null. Duplicate rows get identical results. An empty input returns no rows.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    keyed_docs = with_doc_key(passthrough.rows)
    components = _compute_components(
        keyed_docs, JaccardThreshold(percent), shingle_words, boundary
    )
    result = keyed_docs.join(hint_merge_join(components), DOC_KEY)
    return passthrough.restore(result, "n_shingles", "component_id", "is_first")


def drop_near_duplicates(
    docs: DataFrame, percent: int = MIN_PERCENT, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep each component's first document unchanged, picking an arbitrary row if it is duplicated."""
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    keyed_docs = with_doc_key(passthrough.rows)
    representatives = _compute_components(
        keyed_docs, JaccardThreshold(percent), shingle_words
    ).filter("is_first")
    distinct_docs = keyed_docs.dropDuplicates(DOC_KEY)
    return passthrough.restore(
        distinct_docs.join(hint_merge_join(representatives), DOC_KEY, "left_semi")
    )


def _compute_components(
    docs: DataFrame,
    threshold: JaccardThreshold,
    shingle_words: int,
    boundary: int | None = None,
) -> DataFrame:
    """Return materialized component assignments, with one row per distinct document key."""
    spark = docs.sparkSession
    texts = docs.select(*DOC_KEY, text_bytes().alias("text"))

    def run_self_join() -> DataFrame:
        shingling = Shingling(texts, shingle_words)
        flagged_docs = materialize_scoped(
            spark, lambda: _flag_candidates(shingling.prefixes(texts, threshold))
        )
        candidates = texts.join(
            hint_merge_join(flagged_docs.filter("is_suspect")), DOC_KEY, "left_semi"
        )
        doc_digests, nodes = _assign_node_ids(shingling.sets(candidates))
        entries = materialize_scoped(spark, lambda: _lists(nodes, threshold, boundary))
        groups = _find_connected_components(entries, nodes, threshold)
        return _assign_component_ids(
            flagged_docs, doc_digests.join(hint_merge_join(groups), "digest")
        )

    return materialize_scoped(spark, run_self_join)


def _assign_component_ids(flagged_docs: DataFrame, doc_groups: DataFrame) -> DataFrame:
    """Label each group with its smallest document id. Ungrouped documents become singletons."""
    doc_key = struct(*DOC_KEY)
    doc_groups = materialize(doc_groups.select(*DOC_KEY, "group"))
    first_keys = materialize(
        doc_groups.groupBy("group").agg(F.min(doc_key).alias("first"))
    )
    all_docs = doc_groups.join(hint_merge_join(first_keys), "group").unionByName(
        flagged_docs, allowMissingColumns=True
    )
    first_key = coalesce(F.max("first"), doc_key)
    return all_docs.groupBy(DOC_KEY).agg(
        F.max("n_shingles").alias("n_shingles"),
        nullif(first_key["rank"], lit(NULL_ID_RANK)).alias("component_id"),
        (first_key == doc_key).alias("is_first"),
    )


def _flag_candidates(prefixes: DataFrame) -> DataFrame:
    """Set ``is_suspect`` where a prefix shares enough shingles with the others to allow a match."""
    prefixes = materialize(prefixes.withColumn("row_no", monotonically_increasing_id()))
    by_shingle = prefixes.select("row_no", explode("prefix").alias("shingle")).groupBy(
        "shingle"
    )
    shingle_counts = by_shingle.agg(
        count("*").alias("rows"), F.min("row_no").alias("row_no")
    )
    unshared_counts = (
        shingle_counts.filter("rows = 1")
        .groupBy("row_no")
        .agg(count("*").alias("private"))
    )
    return prefixes.join(hint_merge_join(unshared_counts), "row_no", "left").selectExpr(
        *DOC_KEY,
        "size AS n_shingles",
        "size > 0 AND nvl(private, 0) <= max_private AS is_suspect",
    )


def _assign_node_ids(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the documents with their set ``digest``, and the deduplicated sets with a ``node`` id."""
    sets = materialize(sets)
    nodes = (
        sets.filter("shingles IS NOT NULL").drop(*DOC_KEY).dropDuplicates(["digest"])
    )
    return sets.drop("shingles"), materialize(
        nodes.withColumn("node", monotonically_increasing_id())
    )


def _lists(
    nodes: DataFrame, threshold: JaccardThreshold, boundary: int | None
) -> DataFrame:
    """Build the posting lists, with an entry for each set in every ``list`` where it could match.

    Two matching sets co-occur in the list for their first common shingle or, if both are small,
    their first two. ``reach`` is then an upper bound on their overlap: the set size minus the
    shingles skipped so far. Entries with ``probes`` false are small sets in a single-shingle list,
    indexed only so that large sets can find them.
    """
    sets = nodes.select("node", size("shingles").cast("long").alias("size"), "shingles")
    sets = sets.withColumn("spare", col("size") - threshold.min_overlap(col("size")))
    prefix = posexplode(F.slice("shingles", 1, col("spare").cast("int") + 2))
    postings = sets.select("node", "size", "spare", prefix.alias("position", "shingle"))
    lengths = (
        postings.groupBy("shingle").agg(count("*").alias("length")).filter("length > 1")
    )
    shared_postings = materialize(
        postings.join(hint_merge_join(materialize(lengths)), "shingle")
    )
    boundary = _choose_size_boundary(shared_postings) if boundary is None else boundary

    def make_entry(n_skipped: Column, is_probe: Column) -> Column:
        max_overlap = (col("size") - n_skipped).alias("reach")
        return struct("node", "size", max_overlap, is_probe.alias("probes")).alias(
            "entry"
        )

    can_match_large_set = 100 * col("size") >= threshold.percent * boundary
    shingle_entries = shared_postings.filter(
        can_match_large_set & (col("position") <= col("spare"))
    ).select(
        col("shingle").alias("list"),
        make_entry(col("position"), col("size") >= boundary),
    )
    prefix_shingles = collect_list(struct("position", "shingle")).alias("own")
    subset_entries = (
        shared_postings.filter(col("size") < boundary)
        .groupBy("node", "size")
        .agg(prefix_shingles)
        .withColumn("a", explode("own"))
        .withColumn("b", explode("own"))
        .filter("a.position < b.position")
        .select(
            xxhash64("a.shingle", "b.shingle"),
            make_entry(col("b.position") - 1, lit(True)),
        )
    )
    return shingle_entries.union(subset_entries).selectExpr(
        "list", "entry.*", "entry.node AS group"
    )


def _choose_size_boundary(shared_postings: DataFrame) -> int:
    """Return the lowest-cost set size for switching from subset enumeration to posting list scans.

    A subset costs one entry. A shingle costs one entry per pivot needed to resolve its list, assumed
    to be logarithmic in the list length. Sizes are bucketed in steps of about 20%.
    """
    set_costs = shared_postings.groupBy("node", "size").agg(
        (count("*") * (count("*") - 1) / 2).alias("subsets"),
        F.sum(1 + log2("length")).alias("scans"),
    )
    size_buckets = set_costs.groupBy(floor(4 * log2("size"))).agg(
        F.max("size").alias("largest"),
        F.sum(col("subsets") - col("scans")).alias("extra"),
    )
    rows = sorted(size_buckets.select("largest", "extra").collect())
    costs = itertools.accumulate(row.extra for row in rows)
    return min([(0.0, 0), *zip(costs, (row.largest + 1 for row in rows))])[1]


def _find_connected_components(
    entries: DataFrame, nodes: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Assign each ``node`` a ``group`` that identifies its connected component.

    During the pivot rounds, a group only takes the label of an adjacent group. Sets with the same
    label are therefore connected, which is enough to skip comparing them. Groups that still have
    edges between them are merged at the end.
    """
    groups = nodes.selectExpr("node", "digest", "node AS group")
    edge_batches = []
    max_comparisons = OPEN_COMPARISONS_PER_ENTRY * entries.count()
    prev_comparisons = float("inf")
    for iteration in itertools.count():
        edge_batches.append(
            _verify_pairs(
                _generate_pivot_pairs(entries, threshold, iteration), nodes, threshold
            )
        )
        group_mapping = materialize(
            edge_batches[-1].groupBy("a_group").agg(F.max("b_group"))
        )
        groups = _reassign_groups(groups, group_mapping)
        entries = materialize(_reassign_groups(entries, group_mapping))
        lists = materialize(_find_multi_group_lists(entries))
        comparisons = (
            lists.agg(F.sum(col("outsiders") * 1.0 * col("length"))).first()[0] or 0
        )
        if comparisons <= max_comparisons or comparisons > prev_comparisons / 2:
            break
        entries = entries.join(hint_merge_join(lists), "list", "left_semi")
        prev_comparisons = comparisons
    if comparisons:
        pairs = _generate_remaining_pairs(
            entries.join(hint_merge_join(lists), "list"), threshold
        )
        edge_batches.append(_verify_pairs(pairs, nodes, threshold))

    groups = materialize(groups)
    edges = reduce(lambda acc, df: acc.union(df), edge_batches).select("a", "b")
    for side in ("a", "b"):
        endpoint_groups = groups.selectExpr(f"node AS {side}", f"group AS {side}_end")
        edges = edges.join(hint_merge_join(endpoint_groups), side)
    cross_group_edges = edges.filter("a_end <> b_end").selectExpr(
        "a_end AS a", "b_end AS b"
    )
    return _reassign_groups(
        groups, materialize(connected_components(cross_group_edges))
    )


def _to_join_side(
    entries: DataFrame, name: str, *extra_cols: Column | str
) -> DataFrame:
    return entries.select("list", struct(*_ENTRY_COLUMNS).alias(name), *extra_cols)


def _is_candidate_pair(threshold: JaccardThreshold) -> Column:
    """Return whether entries ``a`` and ``b`` of the same posting list need a full comparison."""
    can_match = threshold.links(
        least("a.reach", "b.reach"), col("a.size"), col("b.size")
    )
    return expr("a.group <> b.group AND (a.probes OR b.probes)") & can_match


def _select_pairs(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "a.node AS a", "b.node AS b", "a.group AS a_group", "b.group AS b_group"
    )


def _generate_pivot_pairs(
    entries: DataFrame, threshold: JaccardThreshold, iteration: int
) -> DataFrame:
    """Pair each set with the pivot it co-occurs with in the most posting lists.

    A list's first pivot is the set with the smallest fraction of rarer shingles, which in a cluster
    of edited copies is the original. Later pivots are chosen pseudorandomly.
    """
    score = xxhash64("node", lit(iteration)) / 2.0**100
    score = score if iteration else score + col("reach") / col("size")
    pivot_cols = (max_by(name, score).alias(name) for name in _ENTRY_COLUMNS)
    pivots = materialize(entries.filter("probes").groupBy("list").agg(*pivot_cols))
    joined = _to_join_side(entries, "a").join(
        hint_merge_join(_to_join_side(pivots, "b")), "list"
    )
    by_pair = _select_pairs(joined.filter(_is_candidate_pair(threshold))).groupBy(
        "a", "b", "a_group", "b_group"
    )
    best_pivot = F.max(struct("count", "b", "b_group")).alias("best")
    best_pairs = by_pair.count().groupBy("a", "a_group").agg(best_pivot)
    return best_pairs.select("a", "best.b", "a_group", "best.b_group")


def _find_multi_group_lists(entries: DataFrame) -> DataFrame:
    """Return lists spanning multiple groups, with the largest group and the entry count outside it."""
    group_counts = entries.groupBy("list", "group").agg(
        count("*").alias("entries"), F.max("probes").alias("probed")
    )
    lists = group_counts.groupBy("list").agg(
        F.sum("entries").alias("length"),
        (F.sum("entries") - F.max("entries")).alias("outsiders"),
        max_by("group", "entries").alias("largest_group"),
        F.max("probed").alias("probed"),
    )
    return lists.filter("outsiders > 0 AND probed").drop("probed")


def _generate_remaining_pairs(
    entries: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Pair entries outside each list's largest group with the rest of the list in a tiled join."""

    def make_tile_keys(
        axis: str, count_col: str, other_axis: str, other_count_col: str
    ) -> list[Column]:
        n_tiles, n_other_tiles = (
            ceil(col(name) / TILE_SETS) for name in (count_col, other_count_col)
        )
        tile_index = pmod(xxhash64("node"), n_tiles).alias(axis)
        return [
            tile_index,
            explode(sequence(lit(0), n_other_tiles - 1)).alias(other_axis),
        ]

    entries = materialize(
        entries.withColumn("inside", col("group") == col("largest_group"))
    )
    smaller_group_entries = entries.filter("NOT inside")
    left = _to_join_side(
        smaller_group_entries,
        "a",
        *make_tile_keys("row", "outsiders", "column", "length"),
    )
    right = _to_join_side(
        entries, "b", "inside", *make_tile_keys("column", "length", "row", "outsiders")
    )
    joined = left.join(right, ["list", "row", "column"]).filter(
        "inside OR a.node < b.node"
    )
    return _select_pairs(joined.filter(_is_candidate_pair(threshold))).distinct()


def _verify_pairs(
    pairs: DataFrame, nodes: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return the candidate pairs whose full shingle sets meet the Jaccard threshold."""
    pairs_with_sets = pairs
    for side in ("a", "b"):
        sets = nodes.selectExpr(f"node AS {side}", f"shingles AS {side}_set")
        pairs_with_sets = pairs_with_sets.join(hint_merge_join(sets), side)
    overlap = size(array_intersect("a_set", "b_set")).cast("long")
    is_match = threshold.links(overlap, size("a_set").cast("long"), size("b_set"))
    return materialize(pairs_with_sets.filter(is_match).select(pairs.columns))


def _reassign_groups(rows: DataFrame, group_mapping: DataFrame) -> DataFrame:
    """Relabel the ``group`` column using a mapping from source group to target group.

    ``group_mapping`` must be materialized, or Spark can't split a skewed group across tasks.
    """
    joined = rows.join(
        hint_merge_join(group_mapping.toDF("group", "target")), "group", "left"
    )
    return joined.withColumn("group", coalesce("target", "group")).drop("target")
