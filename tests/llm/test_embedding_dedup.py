import numpy as np
import pytest

from sheafmill.llm.embedding_dedup import (
    GraphSearchConfig,
    RangeSearch,
    cluster_embeddings,
)
from sheafmill.llm.hnsw import Graph
from sheafmill.llm.vectors import normalize_rows
from tests import brute_force
from tests.llm.corpus import (
    EMBEDDINGS_SCHEMA,
    assert_conflicting_columns_preserved,
    make_invalid_vectors,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

RESULT_COLUMNS = "vec_id", "n_links", "component_id", "kept"


def make_synthetic_vectors() -> np.ndarray:
    """Return random vectors, near and exact duplicates, a large loose cluster and a long chain."""
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(900, 32))
    angles = np.arange(25)[:, None] * 0.12
    parts = [
        base_vectors,
        3 * (base_vectors[:150] + 0.2 * rng.normal(size=(150, 32))),
        base_vectors[[200] * 40 + [3, 3]],
        base_vectors[300] + 0.13 * rng.normal(size=(400, 32)),
        np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1],
    ]
    return rng.permutation(np.vstack(parts))


@pytest.mark.parametrize("shard_rows", [8192, 300])
def test_clusters_match_brute_force(table, shard_rows):
    vectors = make_synthetic_vectors()
    labels = (np.arange(len(vectors)) % 7 == 0).astype(int)
    normalized = normalize_rows(vectors)
    adjacency = (normalized @ normalized.T >= 0.98) & (labels[:, None] == labels)
    components = brute_force.components(np.argwhere(adjacency).tolist())
    expected = [
        (i, int(adjacency[i].sum()) - 1, min_id, i == min_id)
        for i, min_id in components.items()
    ]
    df = table(
        EMBEDDINGS_SCHEMA, *zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    )
    assert_rows_equal(
        cluster_embeddings(df, 0.98, GraphSearchConfig(shard_rows)).select(
            *RESULT_COLUMNS
        ),
        expected,
    )


def crowd_with_a_fringe() -> np.ndarray:
    """Return a dense cluster far larger than the beam width, plus outliers linked to one member each."""
    rng = np.random.default_rng(3)
    directions = normalize_rows(rng.normal(size=(1200, 63)))
    angles = np.repeat([0.05, 0.248], [1200, 80])[:, None]
    return np.hstack(
        [np.cos(angles), np.sin(angles) * np.vstack([directions, directions[:80]])]
    )


def touching_crowds() -> np.ndarray:
    """Return six dense clusters, each linked to the next by one pair of vectors with saturated beams."""
    centres = 0.23 * np.arange(6)
    angles = np.concatenate(
        [centres.repeat(200), centres[:-1] + 0.016, centres[1:] - 0.016]
    )
    noise = 0.002 * np.random.default_rng(4).normal(size=(len(angles), 62))
    return np.column_stack([np.cos(angles), np.sin(angles), noise])


@pytest.mark.parametrize("shard_rows", [8192, 400])
@pytest.mark.parametrize("make_vectors", [crowd_with_a_fringe, touching_crowds])
def test_finds_links_at_dense_cluster_boundaries(table, make_vectors, shard_rows):
    normalized = normalize_rows(make_vectors())
    link_counts = (normalized @ normalized.T >= 0.98).sum(axis=1) - 1
    expected = [(i, count, 0, i == 0) for i, count in enumerate(link_counts.tolist())]
    df = table(
        EMBEDDINGS_SCHEMA,
        *((i, vector, 1) for i, vector in enumerate(normalized.tolist()))
    )
    assert_rows_equal(
        cluster_embeddings(df, 0.98, GraphSearchConfig(shard_rows)).select(
            *RESULT_COLUMNS
        ),
        expected,
    )


def test_hnsw_search_finds_nearest_neighbours():
    points, queries = np.split(
        normalize_rows(np.random.default_rng(1).normal(size=(3100, 16))), [3000]
    )
    graph = Graph.build(points, degree=16, beam=40)
    neighbours, _ = graph.search(queries, beam=32)
    assert [len(layer) for layer in graph.layers] == [3000, 187, 11]
    assert (neighbours[:, :5] == np.argsort(-queries @ points.T)[:, :5]).mean() > 0.97


def test_beam_widens_until_low_quality_graph_meets_recall_target():
    points = normalize_rows(np.random.default_rng(2).normal(size=(1000, 48)))
    index = RangeSearch(points, Graph.build(points, degree=4, beam=8).layers, 0.98)
    beam_width = index.audited_beam(points, GraphSearchConfig(first_beam=2))

    def compute_recall(width):
        return sum(len(matches) for matches, _ in index.links(points, width)) / len(
            points
        )

    assert compute_recall(2) < 0.8 and compute_recall(beam_width) > 0.99


def test_invalid_and_incompatible_rows_have_no_links(table):
    invalid = [
        (i, vector, 1) for i, vector in enumerate(make_invalid_vectors(2) * 2, 100)
    ]
    incompatible = [
        (1, [1.0, 1.0], None),
        (2, [1.0, 1.0], None),
        (3, [1.0, 1.0], 2),
        (4, [1.0] * 3, 1),
    ]
    linked = [
        (5, [1.0, 1.0], 1),
        (5, [1.0, 1.0], 1),
        (6, [1e300] * 2, 1),
        (7, [1e-300] * 2, 1),
    ]
    singletons = [*invalid, *incompatible, (None, [1.0, 1.0], 1), (8, [1.0], 1)]
    clusters_df = cluster_embeddings(
        with_conflicting_columns(table(EMBEDDINGS_SCHEMA, *singletons, *linked))
    )
    expected = [(i, 0, i, True) for i, *_ in singletons] + [
        (i, 3, 5, i == 5) for i, *_ in linked
    ]
    assert_rows_equal(clusters_df.select(*RESULT_COLUMNS), expected)
    assert_conflicting_columns_preserved(clusters_df)


def test_empty_input_returns_no_rows(table):
    assert cluster_embeddings(table(EMBEDDINGS_SCHEMA)).collect() == []
