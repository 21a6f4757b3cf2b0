"""Graph algorithms whose iteration count is logarithmic in the path length."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from vitalstream.session import register_pickle_by_value
from vitalstream.storage.staging import stage

EDGES_PER_TASK = 200_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each node of the undirected ``(a, b)`` edges with a representative ``component`` node.

    Each iteration merges every node into the lowest-hash node that any task finds it connected to,
    then keeps only the edges between different components. Nodes are rehashed in each iteration, so
    the graph contracts by a constant factor regardless of its shape. Edges are range-partitioned
    evenly, which spreads a high-degree node's edges across several tasks.
    """
    register_pickle_by_value()
    node_type = dict(edges_df.dtypes)["a"]
    edges_df = stage(edges_df.select("a", "b").distinct())
    mappings: list[DataFrame] = []
    while edge_count := edges_df.count():
        bidirectional_df = edges_df.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        )
        hashes = {
            column: xxhash64(column, lit(len(mappings)))
            for column in ("a", "b", "component")
        }
        mapping_df = (
            bidirectional_df.repartitionByRange(
                math.ceil(2 * edge_count / edges_per_task), "a", "b"
            )
            .withColumns({"a_place": hashes["a"], "b_place": hashes["b"]})
            .mapInArrow(
                _find_local_components, f"node {node_type}, component {node_type}"
            )
            .groupBy("node")
            .agg(min_by("component", hashes["component"]).alias("component"))
        )
        mappings.append(stage(mapping_df))
        for endpoint in ("a", "b"):
            edges_df = _map_to_components(edges_df, endpoint, mappings[-1])
        cross_edges_df = (
            edges_df.filter("a <> b")
            .selectExpr("least(a, b)", "greatest(a, b)")
            .toDF("a", "b")
        )
        edges_df = stage(cross_edges_df.distinct())

    components_df = mappings.pop() if mappings else edges_df.toDF("node", "component")
    for previous_mapping_df in reversed(mappings):
        components_df = _map_to_components(
            previous_mapping_df, "component", components_df
        )
    return components_df.select("node", "component")


def _map_to_components(
    df: DataFrame, column: str, components_df: DataFrame
) -> DataFrame:
    """Replace the node in ``column`` with its component, if it has one."""
    mapping_df = components_df.selectExpr(f"node AS {column}", "component AS _target")
    joined_df = df.join(mapping_df, column, "left")
    return joined_df.withColumn(column, coalesce("_target", column)).drop("_target")


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-hash node it is connected to within one partition."""
    edge_batches = list(batches)
    if not edge_batches:
        return
    edges = pa.concat_batches(edge_batches)
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    hashes = np.empty(len(endpoints.dictionary), dtype=np.int64)
    hashes[endpoints.indices] = np.concatenate([edges["a_place"], edges["b_place"]])
    hash_order = np.argsort(hashes)
    a, b = np.split(np.argsort(hash_order)[endpoints.indices], 2)

    root = np.arange(len(hash_order))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    nodes = endpoints.dictionary.take(hash_order)
    yield pa.record_batch({"node": nodes, "component": nodes.take(root)})


def find_reachable_nodes(edges_df: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from an ``is_start`` node by following ``next`` pointers.

    Every non-null ``next`` must be a node, and the graph must be acyclic. Uses pointer jumping:
    each iteration doubles both the distance covered and the jump length, and prunes unreached nodes
    with no incoming edge.
    """
    edges_df = stage(edges_df.selectExpr("node", "next", "is_start AS reached"))
    while not edges_df.filter("reached AND next IS NOT NULL").isEmpty():
        incoming_df = edges_df.groupBy(col("next").alias("node")).agg(
            F.max("reached").alias("arrived")
        )
        next_hop_df = edges_df.selectExpr("node AS via", "next AS beyond")
        edges_df = stage(
            edges_df.join(incoming_df, "node", "left")
            .filter("reached OR arrived IS NOT NULL")
            # Join terminal nodes to themselves to avoid skew from null join keys.
            .join(next_hop_df, coalesce("next", "node") == col("via"))
            .selectExpr("node", "beyond AS next", "reached OR arrived AS reached")
        )
    return edges_df.filter("reached").select("node")
