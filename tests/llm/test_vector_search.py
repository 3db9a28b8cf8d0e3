"""Test M-tree search against a brute-force reference."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PythonException

from linkreel.llm import mtree, queries, vector_search
from tests.llm.corpora import sorted_rows, run_sql_statement
from tests.support import multiset, make_df, rows

RNG = np.random.default_rng(0)
CLUSTERED_VECTORS = np.repeat(RNG.integers(-900, 900, (40, 8)), 50, 0) + RNG.integers(
    -9, 9, (2000, 8)
)
VECTOR_DATASETS = {
    "clustered": CLUSTERED_VECTORS,
    "full of ties": RNG.integers(-1, 2, (600, 3)),
    "all equal": np.ones((300, 4), np.int64),
    "of all lengths": RNG.integers(-9, 9, (500, 5)) * RNG.integers(0, 1000, (500, 1)),
    "beyond floating point": 2**29 + RNG.integers(0, 3, (300, 4)),
    "fewer than k": RNG.integers(-9, 9, (3, 2)),
}


def reference_top_k(candidates, query_id, query, k) -> list[tuple[int, int]]:
    scored = [
        (-sum(a * b for a, b in zip(query, v)), i)
        for i, v in candidates
        if i != query_id
    ]
    return [(vec_id, -score) for score, vec_id in sorted(scored)[:k]]


def search(vectors, page_size, k=5):
    ids = np.random.default_rng(1).permutation(len(vectors))
    max_squared_norm = mtree.squared_norms(vectors).max()
    searcher = mtree.BestFirstSearch(ids[::20], vectors[::20], k, max_squared_norm)
    return ids, searcher, searcher.run(mtree.bulk_load(ids, vectors, page_size))


def make_vectors_df(spark, vector_rows):
    schema = "vec_id long, vector array<long>, tree int, block int, score int, lot int"
    return make_df(spark, [(*row, 0, 0, 0, 0) for row in vector_rows], schema)


@pytest.mark.parametrize("page_size", [2, 16])
@pytest.mark.parametrize("shape", VECTOR_DATASETS)
def test_single_tree_returns_exact_top_k(shape, page_size):
    ids, _, neighbors = search(VECTOR_DATASETS[shape], page_size)
    candidates = list(zip(ids.tolist(), VECTOR_DATASETS[shape].tolist()))
    assert list(zip(*(column.tolist() for column in neighbors))) == [
        (query_index, *neighbor)
        for query_index, query in enumerate(candidates[::20])
        for neighbor in reference_top_k(candidates, *query, 5)
    ]


def test_pruning_skips_most_dot_products_for_clustered_vectors():
    _, searcher, _ = search(CLUSTERED_VECTORS, page_size=16)
    assert searcher.products < 0.25 * len(CLUSTERED_VECTORS) * len(searcher.queries)


def test_multi_tree_index_returns_exact_top_k_for_edge_case_rows(spark):
    vector_rows = [
        *enumerate(VECTOR_DATASETS["full of ties"].tolist()),
        (0, [5, 5, 5]),
        (700, []),
        (710, [9]),
    ]
    vector_rows += [(720, [1, 2, 3, 4, 5])] * 2
    query_rows = [row for row in vector_rows if row[0] % 10 == 0]
    index = vector_search.build_index(
        make_vectors_df(spark, vector_rows), tree_size=100, page_size=8
    )
    neighbors_df = vector_search.top_k(
        index, make_vectors_df(spark, query_rows), k=7, block_size=20
    )
    assert rows(neighbors_df) == Counter(
        (query_id, rank, *neighbor)
        for query_id, query in query_rows[:-1]
        for rank, neighbor in enumerate(
            reference_top_k(vector_rows, query_id, query, 7), 1
        )
    )


def test_invalid_embeddings_are_dropped(spark):
    invalid_vectors = [None, [None, 1.0], [math.nan, 1.0], [1.0, math.inf], [-math.inf]]
    vector_rows = [
        (1, [0.5, -0.0001]),
        (2, []),
        (None, [1.0]),
        *((9, vector) for vector in invalid_vectors),
    ]
    valid_df = vector_search.quantize_embeddings(
        make_df(spark, vector_rows, "vec_id long, embedding array<float>")
    )
    assert sorted_rows(valid_df) == [(1, [512, -1]), (2, [])]
    neighbors_df = vector_search.top_k(
        vector_search.build_index(valid_df, tree_size=1), valid_df, 10
    )
    assert rows(neighbors_df) == multiset((1, 1, 2, 0), (2, 1, 1, 0))


def test_empty_index_or_queries_return_no_rows(spark):
    vectors_df = make_vectors_df(spark, [(1, [1]), (2, [2])])
    empty_df = make_vectors_df(spark, [])
    assert (
        vector_search.top_k(
            vector_search.build_index(empty_df), vectors_df, 3
        ).collect()
        == []
    )
    assert (
        vector_search.top_k(
            vector_search.build_index(vectors_df), empty_df, 3
        ).collect()
        == []
    )


def test_rejects_vector_that_could_overflow(spark):
    with pytest.raises(PythonException, match="64 bits"):
        vector_search.build_index(make_vectors_df(spark, [(1, [2**40])]))


def test_sample_matches_reference_sql(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    expected = run_sql_statement(folder, "nearest_embeddings")
    assert sorted_rows(queries.nearest_embeddings(spark, folder)) == expected != []
