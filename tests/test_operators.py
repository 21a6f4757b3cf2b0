"""Tests for sliced windows, as-of joins and graph traversals against pure Python references."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, row_number

from tests.building import timestamp_at
from tests.comparing import assert_rows_equal, collect_rows
from vitalstream.frames import create_local_df
from vitalstream.operators.as_of import (
    AsOfSide,
    join_next,
    join_previous,
    with_lookback_aggregates,
)
from vitalstream.operators.graph import connected_components, find_reachable_nodes
from vitalstream.operators.ordered import (
    SLICE_ROWS_SETTING,
    Ordered,
    running_max,
    nearest_non_null,
    running_sum,
)


def generate_skewed_rows(num_rows: int, seed: int = 0) -> list[tuple]:
    """Generate rows with mostly null values and two hot keys, one with all timestamps tied."""
    rng = Random(seed)
    rows = []
    for row_id in rng.sample(range(num_rows), num_rows):
        key = rng.choice(["hot", "hot", "tied", "tied", f"cold-{row_id % 20}"])
        timestamp = timestamp_at(0 if key == "tied" else rng.randrange(200))
        rows.append(
            (key, timestamp, row_id, rng.randrange(99) if row_id % 97 < 3 else None)
        )
    return rows


def make_events_df(spark, rows):
    return create_local_df(
        spark, rows, "key STRING, time TIMESTAMP, id BIGINT, value BIGINT"
    )


@pytest.fixture
def sampled_slices(spark):
    """Make slices larger than their sample size so that boundaries are randomly sampled."""
    spark.conf.set(SLICE_ROWS_SETTING, 64)
    yield
    spark.conf.unset(SLICE_ROWS_SETTING)


def test_sliced_windows_match_unsliced_results(spark, sampled_slices):
    rows = generate_skewed_rows(3_000)
    value_col = col("value")
    ordered = Ordered.of(make_events_df(spark, rows), ["key"], ["time", "id"])
    assert ordered.is_sliced
    result_df = (
        ordered.looking_back(
            32, lambda df, w: df.withColumn("lagged", lag("id", 32).over(w))
        )
        .before(
            sum=running_sum(value_col),
            top=running_max(value_col),
            previous=nearest_non_null(value_col),
        )
        .after(next=nearest_non_null(value_col))
        .rows.select("id", "lagged", "sum", "top", "previous", "next")
    )

    expected = []
    for key in {row[0] for row in rows}:
        _, _, ids, values = zip(*sorted(row for row in rows if row[0] == key))
        for index, row_id in enumerate(ids):
            preceding = [value for value in values[:index] if value is not None]
            following = [value for value in values[index + 1 :] if value is not None]
            expected.append(
                {
                    "id": row_id,
                    "lagged": ids[index - 32] if index >= 32 else None,
                    "sum": sum(preceding),
                    "top": max(preceding, default=None),
                    "previous": preceding[-1] if preceding else None,
                    "next": following[0] if following else None,
                }
            )
    assert_rows_equal(collect_rows(result_df), expected)


def test_window_partition_size_is_bounded_for_hot_keys(spark, sampled_slices):
    ordered = Ordered.of(
        make_events_df(spark, generate_skewed_rows(6_000)), ["key"], ["time", "id"]
    )
    numbered = ordered.looking_back(
        1, lambda df, w: df.withColumn("place", row_number().over(w))
    )
    assert numbered.rows.agg(F.max("place")).first()[0] < 128


def test_query_plan_stays_small_with_thousands_of_slices(spark, small_slices, capsys):
    df = spark.range(150_000).withColumn("key", lit("hot"))
    numbered_df = Ordered.of(df, ["key"], ["id"]).before(place=running_sum(lit(1))).rows
    numbered_df.explain()
    assert len(capsys.readouterr().out) < 30_000
    assert numbered_df.filter("place <> id").isEmpty()


@pytest.mark.parametrize("join, pick", [(join_previous, max), (join_next, min)])
def test_as_of_joins_include_events_with_equal_timestamps(
    spark, small_slices, join, pick
):
    rows = generate_skewed_rows(700, seed=1)
    events = generate_skewed_rows(300, seed=2)
    left, right = (
        AsOfSide(make_events_df(spark, side), "key", "time", "id")
        for side in (rows, events)
    )
    matches = dict(join(left, right, "event").select("id", "event.id").collect())
    for key, time, row_id, _ in rows:
        candidates = [
            e[1:3] for e in events if e[0] == key and pick(e[1], time) == time
        ]
        assert matches[row_id] == (pick(candidates)[1] if candidates else None)


@pytest.mark.parametrize("join, pick", [(join_previous, max), (join_next, min)])
def test_as_of_self_joins_match_events_by_predicate(spark, small_slices, join, pick):
    rows = generate_skewed_rows(1_500)
    left = AsOfSide(make_events_df(spark, rows), "key", "time", "id")
    joined_df = join(left, col("value").isNotNull(), "event")
    matches = dict(joined_df.select("id", "event.id").collect())
    events = [row for row in rows if row[3] is not None]
    for key, time, row_id, value in rows:
        candidates = [
            e[1:3] for e in events if e[0] == key and pick(e[1], time) == time
        ]
        if value is not None:
            candidates = [
                sort_key
                for sort_key in candidates
                if pick(sort_key, (time, row_id)) != sort_key
            ]
        assert matches[row_id] == (pick(candidates)[1] if candidates else None)


def test_lookback_window_includes_start_and_excludes_end(spark, small_slices):
    rows = generate_skewed_rows(300, seed=1)
    events = generate_skewed_rows(700, seed=2)
    left, right = (
        AsOfSide(make_events_df(spark, side), "key", "time", "id")
        for side in (rows, events)
    )
    result_df = with_lookback_aggregates(
        left, right, 7, {"ids": col("id")}, {"first": col("id") > 500}
    )
    expected = []
    for key, time, row_id, _ in rows:
        window_events = [
            e for e in events if e[0] == key and 0 < (time - e[1]).total_seconds() <= 7
        ]
        first_time = min((e[1] for e in window_events if e[2] > 500), default=None)
        expected.append(
            {"id": row_id, "ids": sum(e[2] for e in window_events), "first": first_time}
        )
    assert_rows_equal(collect_rows(result_df.select("id", "ids", "first")), expected)


def test_connected_components_finds_chains_stars_and_cycles_across_tasks(spark):
    nodes = [f"node-{i}" for i in Random(0).sample(range(2_000), 2_000)]
    chain = nodes[:900]
    star = nodes[900:1_700]
    cycle = nodes[1_700:1_800]
    pairs = nodes[1_800:]
    edges = [*zip(chain, chain[1:]), *((spoke, star[0]) for spoke in star)]
    edges += [*zip(cycle, cycle[1:] + cycle[:1]), *zip(pairs[::2], pairs[1::2])]
    components_df = connected_components(
        create_local_df(spark, edges * 2, "a STRING, b STRING"), 150
    )

    nodes_by_component = defaultdict(set)
    for node, component in components_df.collect():
        nodes_by_component[component].add(node)
    expected = [chain, star, cycle, *zip(pairs[::2], pairs[1::2])]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_find_reachable_nodes_follows_long_and_merging_paths(spark):
    rng = Random(0)
    successors = {node: node + rng.randint(1, 4) for node in range(300)}
    edges = [(node, successors.get(node), node in (3, 150)) for node in range(304)]
    expected = set()
    for node in (3, 150):
        while node is not None:
            expected.add(node)
            node = successors.get(node)
    reachable_df = find_reachable_nodes(
        create_local_df(spark, edges, "node INT, next INT, is_start BOOLEAN")
    )
    assert sorted(row.node for row in reachable_df.collect()) == sorted(expected)
