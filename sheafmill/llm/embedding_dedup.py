"""Near-duplicate embedding detection using one HNSW graph per bounded-size shard.

Identical vectors are deduplicated first. Each label's vectors are hash-partitioned into shards,
and a graph is built per shard. Each pair of shards in a label is searched in one task, where each
queries the other's graph. A task returns counts and a spanning forest, never the pairs themselves.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from sheafmill.llm.hnsw import NO_NODE, Graph
from sheafmill.llm.rows import attach
from sheafmill.llm.vectors import as_matrix, is_valid_vector, normalize_rows
from sheafmill.operators.components import connected_components
from sheafmill.operators.skew import join_by_key
from sheafmill.session import Materializer, interim_tables, materialize

_GROUP_KEYS = ["label", "dimensions"]
_POINTS_PER_BATCH = 256

# The graph computes cosine similarities in single precision.
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class GraphSearchConfig:
    """Shard size, graph parameters and recall requirements for the search.

    Before searching, each task measures recall against brute force on `audit_queries` sampled
    queries and as many synthetic probes, each just within the threshold of a point. The beam width
    doubles until both sets reach `min_recall`. A beam as wide as the shard is an exhaustive search.
    """

    shard_rows: int = 8192
    degree: int = 16
    build_beam: int = 40
    first_beam: int = 32
    audit_queries: int = 256
    min_recall: float = 0.998


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.98,
    config: GraphSearchConfig = GraphSearchConfig(),
) -> DataFrame:
    """Add `n_links`, `component_id` and `kept` to rows of (vec_id, embedding, label).

    Vectors with the same label and dimension are linked if the search finds them and their
    double-precision cosine similarity is at least `threshold`. `component_id` is the minimum vec_id
    in the connected component, and the row with that id is kept. A row has no links if its id or
    label is null, or its vector is null, zero, or has a null or non-finite element. Duplicate rows
    link to each other. Different vectors with the same id form one node, with link counts summed.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    vec_id = col("vec_id")
    is_valid = (
        vec_id.isNotNull() & col("label").isNotNull() & is_valid_vector("embedding")
    )
    content_hashes = {
        f"hash_{seed}": xxhash64(lit(seed), "label", "embedding") for seed in (1, 2)
    }
    with interim_tables(embeddings.sparkSession) as store:
        nodes = store(
            embeddings.select("vec_id", "label", "embedding")
            .filter(is_valid)
            .groupBy("label", "embedding")
            .agg(F.min(vec_id).cast("bigint").alias("node"), count("*").alias("copies"))
            .withColumns(content_hashes | {"dimensions": size("embedding")})
        )
        matches = store(
            _search_shards(
                store(_build_graphs(nodes, config, store)), threshold, config
            )
        )
        components = connected_components(matches.select("node", "root"), store=store)
        n_links = coalesce("links", lit(0)) + col("copies") - 1
        assignments = materialize(
            nodes.join(
                matches.groupBy("node").agg(F.sum("links").alias("links")),
                "node",
                "left",
            )
            .join(components, "node", "left")
            .select(*content_hashes, n_links, coalesce("component", "node"))
            .toDF(*content_hashes, "n_links", "component_id")
        )
    join_keys = {name: when(is_valid, value) for name, value in content_hashes.items()}
    return (
        attach(embeddings, assignments, join_keys)
        .withColumn("n_links", coalesce("n_links", lit(0)))
        .withColumn("component_id", coalesce("component_id", vec_id))
        .withColumn("kept", vec_id.eqNullSafe(col("component_id")))
    )


class RangeSearch:
    """Finds all graph points within a cosine similarity threshold of a query, with no top-k limit.

    Graph edges within the threshold group the points into clusters. A query whose beam gets near a
    cluster is verified against all its members, so the beam can be narrower than a duplicate group.
    A beam saturated with matches may have missed more, so its query is verified against all points.
    """

    def __init__(self, points: np.ndarray, layers: list[np.ndarray], threshold: float):
        self._points = points
        self._graph = Graph(points, layers)
        self._threshold = threshold
        self._near = np.cos(2 * np.arccos(threshold)) - _ROUNDING_TOLERANCE
        self._clump = np.arange(len(points))
        for neighbours in layers[0].T:
            similarities = np.einsum("ij,ij->i", points, points[neighbours])
            is_match = (neighbours != NO_NODE) & (similarities >= threshold)
            _union_sets(self._clump, np.flatnonzero(is_match), neighbours[is_match])
        self._members = dict(_group_by_key(self._clump, np.arange(len(points))))

    def links(
        self, queries: np.ndarray, beam_width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the verified (query, point) index pairs for each batch of queries."""
        for start in range(0, len(queries), self._graph.batch_size):
            batch = queries[start : start + self._graph.batch_size]
            matched_queries = [np.zeros(0, int)]
            matched_points = [np.zeros(0, int)]
            for query_indices, point_indices in self._candidates(batch, beam_width):
                similarities = batch[query_indices] @ self._points[point_indices].T
                rows, columns = np.nonzero(similarities >= self._threshold)
                matched_queries.append(start + query_indices[rows])
                matched_points.append(point_indices[columns])
            yield np.concatenate(matched_queries), np.concatenate(matched_points)

    def audited_beam(self, queries: np.ndarray, config: GraphSearchConfig) -> int:
        """Return a beam width, doubling it until it reaches `min_recall` or covers all points."""
        rng = np.random.default_rng(0)
        sampled_queries = queries[rng.permutation(len(queries))[: config.audit_queries]]
        centres = rng.choice(self._points, config.audit_queries)
        radius = 0.99 * np.sqrt(1 - self._threshold**2)
        probes = normalize_rows(
            centres + radius * normalize_rows(rng.normal(size=centres.shape))
        )
        beam_width = config.first_beam
        while beam_width < len(self._points):
            if all(
                self._recall(sample, beam_width) >= config.min_recall
                for sample in (probes, sampled_queries)
            ):
                break
            beam_width *= 2
        return beam_width

    def _recall(self, queries: np.ndarray, beam_width: int) -> float:
        expected = (queries @ self._points.T >= self._threshold).sum(axis=1)
        found = sum(
            np.bincount(indices, minlength=len(expected))
            for indices, _ in self.links(queries, beam_width)
        )
        return (
            (found[expected > 0] / expected[expected > 0]).mean()
            if expected.any()
            else 1.0
        )

    def _candidates(
        self, batch: np.ndarray, beam_width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if beam_width >= len(self._points):
            yield np.arange(len(batch)), np.arange(len(self._points))
            return
        nodes, similarities = self._graph.search(batch, beam_width)
        is_saturated = similarities.min(axis=1) >= self._threshold - _ROUNDING_TOLERANCE
        if is_saturated.any():
            yield np.flatnonzero(is_saturated), np.arange(len(self._points))
        rows, columns = np.nonzero(
            (similarities >= self._near) & ~is_saturated[:, None]
        )
        encoded_pairs = np.unique(self._clump[nodes[rows, columns]] * len(batch) + rows)
        for cluster_id, query_indices in _group_by_key(
            *np.divmod(encoded_pairs, len(batch))
        ):
            yield query_indices, self._members[cluster_id]


def _build_graphs(
    nodes: DataFrame, config: GraphSearchConfig, store: Materializer
) -> DataFrame:
    """Build a graph per shard, adding `shards`, `shard`, `place` (index) and `links` (edges)."""

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("hash_2")
        points = normalize_rows(as_matrix(shard["embedding"]))
        graph = Graph.build(points, config.degree, config.build_beam)
        indices = range(len(shard))
        links = [
            np.concatenate([layer[i] for layer in graph.layers if i < len(layer)])
            for i in indices
        ]
        shard = shard.append_column("place", pa.array(indices, pa.int32()))
        return shard.append_column("links", pa.array(links, pa.list_(pa.int32())))

    num_shards = ceil(count("*") / config.shard_rows).alias("shards")
    sharded_df = join_by_key(
        nodes, store(nodes.groupBy(_GROUP_KEYS).agg(num_shards)), _GROUP_KEYS
    )
    sharded_df = sharded_df.withColumn("shard", pmod("hash_1", "shards")).drop("hash_1")
    schema = f"{sharded_df.schema.toNullable().toDDL()}, place int, links array<int>"
    return (
        sharded_df.groupBy(*_GROUP_KEYS, "shard")
        .applyInArrow(build_shard_graph, schema)
        .drop("hash_2")
    )


def _search_shards(
    graphs: DataFrame, threshold: float, config: GraphSearchConfig
) -> DataFrame:
    """Search each pair of shards and return (node, links, root), counting each match only once."""

    def search_shard_pair(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        same_shard = key[-2] == key[-1]
        shards = [
            table.sort_by("place")
            for table in ([left] if same_shard else [left, right])
        ]
        combined = pa.concat_tables(
            table.select(["node", "copies"]) for table in shards
        )
        nodes, copies = (column.to_numpy() for column in combined.columns)
        link_counts = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        for a, b in _find_links_bidirectional(shards, threshold, config):
            np.add.at(link_counts, a, copies[b])
            np.add.at(link_counts, b, copies[a])
            _union_sets(roots, a, b)
        return pa.table(
            {"node": nodes, "links": link_counts, "root": nodes[roots]}
        ).filter(link_counts > 0)

    shard = col("shard")
    payload_cols = ["place", "node", "copies", "embedding", "links"]
    right_shard = explode(sequence(shard, col("shards") - 1))
    left_shard = explode(sequence(lit(0).cast("bigint"), shard))
    keys = [*_GROUP_KEYS, "first", "second"]
    left_df = graphs.select(*_GROUP_KEYS, shard, right_shard, *payload_cols).toDF(
        *keys, *payload_cols
    )
    right_df = graphs.select(*_GROUP_KEYS, left_shard, shard, *payload_cols).toDF(
        *keys, *payload_cols
    )
    shard_pairs = left_df.groupBy(keys).cogroup(right_df.groupBy(keys))
    return shard_pairs.applyInArrow(
        search_shard_pair, "node bigint, links bigint, root bigint"
    )


def _find_links_bidirectional(
    shards: list[pa.Table], threshold: float, config: GraphSearchConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the unique links within one shard or between two shards.

    Links are (lower, higher) row indices into the concatenated `shards`. Graph search is not
    symmetric, so both directions are searched and a match in either one counts.
    """
    left = shards[0]
    right = shards[-1]
    same_shard = len(shards) == 1
    adjacency = np.zeros((len(left), len(right)), bool)
    if same_shard:
        for a, b in _find_links(left, left, threshold, config):
            adjacency[np.minimum(a, b), np.maximum(a, b)] = a != b
    else:
        for a, b in _find_links(left, right, threshold, config):
            adjacency[a, b] = True
        for b, a in _find_links(right, left, threshold, config):
            adjacency[a, b] = True
    for start in range(0, len(left), _POINTS_PER_BATCH):
        a, b = np.nonzero(adjacency[start : start + _POINTS_PER_BATCH])
        yield start + a, b if same_shard else len(left) + b


def _find_links(
    query_shard: pa.Table,
    index_shard: pa.Table,
    threshold: float,
    config: GraphSearchConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    if len(query_shard) and len(index_shard):
        adjacency_lists = [
            links.values.to_numpy().reshape(-1, 2 * config.degree)
            for links in index_shard["links"]
        ]
        levels = range(len(adjacency_lists[0]))
        layers = [
            np.stack([links[level] for links in adjacency_lists if level < len(links)])
            for level in levels
        ]
        index = RangeSearch(
            normalize_rows(as_matrix(index_shard["embedding"])), layers, threshold
        )
        queries = normalize_rows(as_matrix(query_shard["embedding"]))
        yield from index.links(queries, index.audited_beam(queries, config))


def _group_by_key(
    keys: np.ndarray, values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(values[order], starts[1:]))


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of each (a, b) pair in place, so `roots` holds each set's minimum element."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
