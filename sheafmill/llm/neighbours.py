"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Cells are concatenated and split into blocks of bounded size, so a large cell spans many blocks.
Each query probes cells until it reaches a budget of entries, and is routed only to those cells'
blocks, where the entries are ranked exactly. The budget is calibrated against brute-force search.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, lit, size, xxhash64
from pyspark.sql.types import StructType

from sheafmill.llm.multi_index import Codebooks
from sheafmill.llm.rows import bounded_sample, map_rows, cogroup_with_salting, uniform
from sheafmill.llm.vectors import as_matrix, is_valid_vector
from sheafmill.operators.groups import first_rows_per_key
from sheafmill.session import Materializer, interim_tables, materialize
from sheafmill.sources.inputs import create_empty_df

_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double, cell bigint"
_SCORES_PER_BATCH = 2**22


@dataclass(frozen=True)
class IndexSearchConfig:
    """Settings for building and searching the index.

    Codebooks are trained on whole vectors totalling at most `sample_values` values (16 MB), and
    target `rows_per_cell` with at most `max_centroids` per subvector. The search budget is the
    smallest that achieves `recall` on a sample of `audit_queries` queries. Each task ranks about
    `block_rows` entries for about `lane_queries` queries at a time.
    """

    recall: float = 0.96
    audit_queries: int = 256
    sample_values: int = 2**21
    rows_per_cell: int = 16
    max_centroids: int = 1024
    block_rows: int = 8192
    lane_queries: int = 4096


def nearest_neighbours(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    config: IndexSearchConfig = IndexSearchConfig(),
) -> DataFrame:
    """Return the approximate top `k` candidates per query as (query_id, rank, vec_id, score).

    Both inputs have (vec_id, embedding). The score is the exact inner product in double precision;
    ranks start at 1, and ties go to the smaller vec_id. A query is compared only with candidates of
    the same dimension and a different id; if there are fewer than `k`, all are returned. A row is
    dropped if its id is null, or its vector is null or zero or has a null or non-finite component.
    Duplicate candidates are ranked separately. Queries are deduplicated by id, keeping the
    lexicographically smallest vector.
    """
    spark = queries_df.sparkSession
    dim = size("embedding")
    with interim_tables(spark) as store:
        candidates_df = _filter_valid_vectors(candidates_df)
        min_embedding = F.min("embedding").alias("embedding")
        queries_df = store(
            _filter_valid_vectors(queries_df).groupBy("vec_id").agg(min_embedding)
        )
        hit_dfs = [
            _search_blocks(
                queries_df.filter(dim == n),
                candidates_df.filter(dim == n),
                n,
                k,
                config,
                store,
            )
            for (n,) in queries_df.select(dim).distinct().collect()
        ]
        top_k_df = _top_k_hits(
            reduce(
                DataFrame.union,
                hit_dfs,
                create_empty_df(spark, StructType.fromDDL(_HITS_SCHEMA)),
            ),
            k,
        )
        rank = col("row_no").alias("rank")
        return materialize(top_k_df.select("query_id", rank, "vec_id", "score"))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.filter(col("vec_id").isNotNull() & is_valid_vector("embedding"))
    return valid_df.select(col("vec_id").cast("bigint"), "embedding")


def _top_k_hits(hits_df: DataFrame, k: int) -> DataFrame:
    return first_rows_per_key(hits_df, ["query_id"], [desc("score"), "vec_id"], k)


def _search_blocks(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    dim: int,
    k: int,
    config: IndexSearchConfig,
    store: Materializer,
) -> DataFrame:
    """Return each block's top hits for queries and candidates of dimension `dim`."""
    candidate_count = candidates_df.count()
    query_count = queries_df.count()
    draw = uniform(0, "vec_id")
    if not candidate_count:
        return create_empty_df(
            queries_df.sparkSession, StructType.fromDDL(_HITS_SCHEMA)
        )
    sample_rows = max(1, config.sample_values // dim)
    sample = bounded_sample(candidates_df, sample_rows, draw, candidate_count).toArrow()
    vectors = as_matrix(
        (sample if len(sample) else candidates_df.limit(1).toArrow())["embedding"]
    )
    num_centroids = min(
        config.max_centroids,
        math.ceil(math.sqrt(candidate_count / config.rows_per_cell)),
    )
    codebooks = Codebooks.fit(vectors, num_centroids)

    @arrow_udf("bigint")
    def get_cell_ids(embeddings: pa.Array) -> pa.Array:
        return pa.array(codebooks.cells_of(as_matrix(embeddings)))

    entries_df = store(candidates_df.withColumn("cell", get_cell_ids("embedding")))
    cells, counts = entries_df.groupBy("cell").count().toArrow().columns
    cell_sizes = np.zeros(codebooks.cell_count, np.int64)
    cell_sizes[cells.to_numpy()] = counts.to_numpy()

    query_sample = bounded_sample(
        queries_df, config.audit_queries, draw, query_count
    ).toArrow()
    budget = max(
        k + 1,
        _estimate_search_budget(
            query_sample, entries_df, codebooks, cell_sizes, k, config.recall
        ),
    )
    block_rows = math.ceil(
        candidate_count / math.ceil(candidate_count / config.block_rows)
    )
    parallelism = queries_df.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = queries_df.repartition(
        max(parallelism, query_count // config.lane_queries), "vec_id"
    )
    probes_df = store(
        _route_queries_to_blocks(
            repartitioned_df, codebooks, cell_sizes, budget, block_rows
        )
    )
    blocks_df = _assign_blocks(entries_df, cell_sizes, block_rows)

    def rerank(queries: pa.Table, block: pa.Table) -> pa.Table:
        return _rank_entries(queries, block.sort_by("cell"), k)

    load_per_query = lit(1 / config.lane_queries)
    cogrouped = cogroup_with_salting(
        probes_df, blocks_df, "block", load_per_query, ["vec_id"], store
    )
    return cogrouped.applyInArrow(rerank, _HITS_SCHEMA)


def _estimate_search_budget(
    queries: pa.Table,
    entries_df: DataFrame,
    codebooks: Codebooks,
    cell_sizes: np.ndarray,
    k: int,
    recall: float,
) -> int:
    """Estimate how many entries a query must scan to reach `recall`, using brute-force search."""

    def rank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rank_entries(queries, pa.table(batch), k).to_batches()

    ground_truth = _top_k_hits(
        entries_df.mapInArrow(rank_batches, _HITS_SCHEMA), k
    ).toArrow()
    query_ids = ground_truth["query_id"].to_numpy()
    cells = ground_truth["cell"].to_numpy()
    budgets = []
    for query_id, query in zip(
        queries["vec_id"].to_pylist(), as_matrix(queries["embedding"])
    ):
        distances = np.add.outer(*codebooks.distances(query)).ravel()
        order = np.argsort(distances)
        true_cells = cells[query_ids == query_id]
        last_tied = (
            np.searchsorted(distances[order], distances[true_cells], side="right") - 1
        )
        budgets.extend(
            cell_sizes[order].cumsum()[last_tied] - cell_sizes[true_cells] + 1
        )
    return int(np.quantile(budgets, recall, method="higher")) if budgets else 0


def _assign_blocks(
    entries_df: DataFrame, cell_sizes: np.ndarray, block_rows: int
) -> DataFrame:
    starts = cell_sizes.cumsum() - cell_sizes

    @arrow_udf("bigint")
    def get_block_ids(cells: pa.Array, hashes: pa.Array) -> pa.Array:
        cell_ids = cells.to_numpy()
        return pa.array(
            (starts[cell_ids] + hashes.to_numpy() % cell_sizes[cell_ids]) // block_rows
        )

    return entries_df.withColumn("block", get_block_ids("cell", xxhash64("vec_id")))


def _route_queries_to_blocks(
    queries_df: DataFrame,
    codebooks: Codebooks,
    cell_sizes: np.ndarray,
    budget: int,
    block_rows: int,
) -> DataFrame:
    """Return one row per query and block to search, listing the cells to probe in that block."""

    def generate_probes(rows: Iterator[tuple]) -> Iterator[tuple]:
        counts = cell_sizes.tolist()
        ends = cell_sizes.cumsum().tolist()
        for query_id, embedding in rows:
            query, cells_by_block, entry_count = np.array(embedding, np.float64), {}, 0
            for cell in filter(counts.__getitem__, codebooks.traverse(query)):
                first = ends[cell] - counts[cell]
                last = ends[cell] - 1
                for block in range(first // block_rows, last // block_rows + 1):
                    cells_by_block.setdefault(block, []).append(cell)
                if (entry_count := entry_count + counts[cell]) >= budget:
                    break
            yield from (
                (block, query_id, query, cells)
                for block, cells in cells_by_block.items()
            )

    schema = "block bigint, vec_id bigint, embedding array<double>, cells array<int>"
    return map_rows(queries_df, generate_probes, schema)


def _rank_entries(queries: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Return each query's exact top `k` entries, limited to its `cells` if that column exists."""
    query_ids = [np.zeros(0, np.int64)]
    indices = [np.zeros(0, np.int64)]
    scores = [np.zeros(0)]
    if len(entries):
        ids = entries["vec_id"].to_numpy()
        vectors = as_matrix(entries["embedding"])
        max_abs = np.abs(vectors).max()
        for batch in queries.to_batches(max(1, _SCORES_PER_BATCH // len(ids))):
            query_vectors = as_matrix(batch["embedding"])
            products = _compute_inner_products(
                batch, query_vectors, entries["cell"].to_numpy(), vectors
            )
            for query_id, query, approx in zip(
                batch["vec_id"].to_pylist(), query_vectors, products
            ):
                approx[ids == query_id] = -np.inf
                # Matmul rounding varies by position, so rescore the shortlist with sequential sums.
                threshold = np.partition(approx, -k)[-k] if len(approx) > k else -np.inf
                tolerance = 1e-12 * max_abs * np.abs(query).sum()
                shortlist = np.flatnonzero(
                    (approx >= threshold - tolerance) & (approx > -np.inf)
                )
                exact = (vectors[shortlist] * query).cumsum(axis=1)[:, -1]
                top_k = np.lexsort((ids[shortlist], -exact))[:k]
                query_ids.append(np.full(len(top_k), query_id))
                indices.append(shortlist[top_k])
                scores.append(exact[top_k])
    hits = entries.select(["vec_id", "cell"]).take(np.concatenate(indices))
    columns = [
        np.concatenate(query_ids),
        hits["vec_id"],
        np.concatenate(scores),
        hits["cell"],
    ]
    return pa.table(columns, names=["query_id", "vec_id", "score", "cell"])


def _compute_inner_products(
    queries: pa.RecordBatch,
    query_vectors: np.ndarray,
    cells: np.ndarray,
    vectors: np.ndarray,
) -> np.ndarray:
    """Score each inverted list against the queries probing it. Entries must be sorted by cell."""
    if "cells" not in queries.column_names:
        return query_vectors @ vectors.T
    probed_cells = pc.list_flatten(queries["cells"]).to_numpy()
    order = np.argsort(probed_cells)
    query_indices = np.arange(len(queries)).repeat(
        pc.list_value_length(queries["cells"])
    )[order]
    cell_ids, starts = np.unique(probed_cells[order], return_index=True)
    bounds = zip(
        np.searchsorted(cells, cell_ids), np.searchsorted(cells, cell_ids, side="right")
    )
    products = np.full((len(query_vectors), len(vectors)), -np.inf)
    for rows, (start, end) in zip(np.split(query_indices, starts[1:]), bounds):
        products[rows, start:end] = query_vectors[rows] @ vectors[start:end].T
    return products
