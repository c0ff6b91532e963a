"""Connected components of a graph of any size and diameter."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from sheafmill.operators.skew import join_by_key
from sheafmill.session import (
    Materializer,
    interim_tables,
    materialize,
    materialize_with_stats,
)

# Graphs with at most this many edges are small enough to process in a single task.
MAX_EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame,
    max_edges_per_task: int = MAX_EDGES_PER_TASK,
    store: Materializer = materialize,
) -> DataFrame:
    """Return (node, component) for the nodes in an undirected edge list (a, b).

    Each component is labelled with its minimum node id. While the graph is large, each node is
    merged into its lowest-hash neighbour, which shrinks the graph by a constant factor per
    iteration regardless of topology (randomised contraction: Boegeholz, Brand and Todor, ICDE
    2020). Each iteration is materialized to shared storage, so query plans stay short and executor
    loss costs at most one iteration. Only the final result, written via `store`, is retained.
    """
    with interim_tables(edges.sparkSession) as temp_store:
        edges, edge_count, _ = materialize_with_stats(
            edges.toDF("a", "b").filter(col("a") != col("b")), temp_store
        )
        leader_mappings = []
        while edge_count > max_edges_per_task:
            leader_mappings.append(
                temp_store(_choose_leaders(edges, seed=len(leader_mappings)))
            )
            edges, edge_count, _ = materialize_with_stats(
                _contract_edges(edges, leader_mappings[-1]), temp_store
            )

        labels = (
            edges.coalesce(1)
            .mapInArrow(_union_find, edges.schema)
            .toDF("node", "component")
        )
        if not leader_mappings:
            return store(labels)
        for leaders in reversed(leader_mappings):
            labelled = join_by_key(
                leaders, labels.toDF("leader", "component"), ["leader"], "left"
            )
            component = coalesce("component", "leader").alias("component")
            labels = temp_store(labelled.select("node", component))
        min_nodes = temp_store(
            labels.groupBy("component").agg(F.min("node").alias("name"))
        )
        relabelled = join_by_key(labels, min_nodes, ["component"])
        return store(relabelled.select("node", col("name").alias("component")))


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = array("a", "b")
    candidates = edges.withColumn("node", explode(endpoints)).withColumn(
        "option", explode(endpoints)
    )
    min_by_hash = F.min(struct(xxhash64(lit(seed), "option"), "option"))
    return candidates.groupBy("node").agg(min_by_hash["option"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each edge's endpoints with their leaders, dropping self-loops and duplicates."""
    for endpoint in "ab":
        edges = join_by_key(
            edges, leaders.toDF(endpoint, f"leader_{endpoint}"), [endpoint]
        )
    a, b = col("leader_a"), col("leader_b")
    return (
        edges.filter(a != b)
        .select(least(a, b), greatest(a, b))
        .toDF("a", "b")
        .distinct()
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents, schema = {}, None

    def find_root(node):
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for batch in batches:
        schema = batch.schema
        for endpoints in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            min_root, max_root = sorted(map(find_root, endpoints))
            parents[max_root] = min_root
    if parents:
        yield pa.record_batch(
            [list(parents), [find_root(node) for node in parents]], schema=schema
        )
