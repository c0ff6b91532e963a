from collections import defaultdict

import numpy as np
import pytest

from sheafmill.llm.multi_index import Codebooks
from sheafmill.llm.neighbours import IndexSearchConfig, nearest_neighbours
from tests.llm.corpus import (
    EMBEDDINGS_SCHEMA,
    make_invalid_vectors,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def test_traversal_visits_each_cell_once_in_distance_order():
    rng = np.random.default_rng(0)
    codebooks = Codebooks.fit(rng.normal(size=(300, 7)), centroids=9)
    query = rng.normal(size=7)
    cell_distances = np.add.outer(*codebooks.distances(query)).ravel()
    assert list(codebooks.traverse(query)) == np.argsort(cell_distances).tolist()


@pytest.mark.parametrize("spread", [0.2, 5.0], ids=["clustered", "scattered"])
def test_recall_against_brute_force_holds_beyond_audit_sample(table, spread):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 24)).repeat(100, axis=0) + spread * rng.normal(
        size=(3000, 24)
    )
    vectors *= rng.uniform(0.5, 2, (3000, 1))
    df = table(
        EMBEDDINGS_SCHEMA,
        *((i, vector, 0) for i, vector in enumerate(vectors.tolist())),
    )
    config = IndexSearchConfig(
        audit_queries=60, sample_values=24_000, block_rows=700, lane_queries=100
    )
    hits_by_query = defaultdict(list)
    neighbours_df = nearest_neighbours(df.filter("vec_id % 10 = 0"), df, 20, config)
    for row in sorted(neighbours_df.collect()):
        hits_by_query[row.query_id].append(row)

    assert sorted(hits_by_query) == list(range(0, 3000, 10))
    true_positives = 0
    for query_id, hits in hits_by_query.items():
        scores = vectors @ vectors[query_id]
        ids = [hit.vec_id for hit in hits]
        scores[query_id] = -np.inf
        assert [hit["rank"] for hit in hits] == list(range(1, 21))
        assert [hit.score for hit in hits] == pytest.approx(
            sorted(scores[ids], reverse=True)
        )
        true_positives += len(set(ids) & set(np.argsort(-scores)[:20]))
    assert true_positives / (20 * len(hits_by_query)) >= 0.9


def test_breaks_ties_by_smallest_id_in_oversized_cell(table):
    df = table(EMBEDDINGS_SCHEMA, *((i, [0.1, 0.7, 0.3], 0) for i in range(500)))
    queries_df = df.filter("vec_id IN (1, 400)")
    neighbours_df = nearest_neighbours(
        queries_df, df, 3, IndexSearchConfig(block_rows=50)
    )
    expected = [(1, 1, 0), (1, 2, 2), (1, 3, 3), (400, 1, 0), (400, 2, 1), (400, 3, 2)]
    assert_rows_equal(neighbours_df.drop("score"), expected)


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(table):
    vectors = [(1, [1.0, 0.0]), (2, [3.0, 1.0]), (2, [3.0, 1.0]), (3, [-1.0, 0.0])]
    vectors += [(4, [2.0]), (5, [4.0]), (6, [1.0] * 3), (None, [9.0, 9.0])]
    vectors += enumerate(make_invalid_vectors(2), 10)
    df = with_conflicting_columns(
        table(EMBEDDINGS_SCHEMA, *((*row, None) for row in vectors))
    )
    expected = [(1, 1, 2, 3), (1, 2, 2, 3), (1, 3, 3, -1), (2, 1, 1, 3), (2, 2, 3, -3)]
    expected += [(4, 1, 5, 8), (5, 1, 4, 8)]
    assert_rows_equal(
        nearest_neighbours(df.filter("NOT vec_id <=> 3"), df, 20), expected
    )


def test_empty_input_returns_no_rows(table):
    non_empty_df = table(EMBEDDINGS_SCHEMA, (1, [1.0], 0))
    empty_df = table(EMBEDDINGS_SCHEMA)
    assert nearest_neighbours(non_empty_df, empty_df, 5).collect() == []
    assert nearest_neighbours(empty_df, non_empty_df, 5).collect() == []
