"""Test the impact index against brute-force scoring of every vector."""

import math

import numpy as np
import pytest

from candlemill.llm import queries, queries_sql
from candlemill.llm.impact_index import ImpactIndex
from candlemill.llm.search import quantise, top_k
from tests.helpers import assert_rows_equal, collect_sorted
from tests.llm.helpers import EMBEDDINGS_SCHEMA, run_embedding_sql, table

VECTOR_GENERATORS = {
    "dense": lambda rng: rng.normal(0, 32, (1500, 64)),
    "ties": lambda rng: rng.integers(-1, 2, (1500, 3)),
    "negative": lambda rng: np.vstack(
        [-np.ones((20, 8)), rng.integers(1, 99, (900, 8))]
    ),
    "sparse": lambda rng: 99
    * rng.pareto(2, (1500, 40))
    * (rng.random((1500, 40)) < 0.1),
    "huge": lambda rng: 10**9 + rng.integers(-3, 4, (600, 8)),
    "zero": lambda rng: np.zeros((200, 4)),
}


@pytest.mark.parametrize("shape", VECTOR_GENERATORS)
def test_index_returns_exact_top_k(shape):
    rng = np.random.default_rng(0)
    vectors = VECTOR_GENERATORS[shape](rng).astype(np.int64)
    ids = rng.permutation(len(vectors))
    index = ImpactIndex.build(ids, vectors)
    read_fractions = []
    for query_id, query in zip(ids[:40], vectors):
        hits = index.search(query, 5, query_id)
        expected = sorted(
            (-score, vec_id)
            for score, vec_id in zip(vectors @ query, ids)
            if vec_id != query_id
        )[:5]
        assert list(zip(-hits.scores, hits.ids)) == expected
        read_fractions.append(hits.share_read)
    if shape in ("dense", "sparse"):
        assert np.mean(read_fractions) < 0.8


def test_results_are_independent_of_shard_and_block_size(spark, data_root):
    folder = f"{data_root}/sf0.1"
    expected = run_embedding_sql(folder, queries_sql.SEARCH_EMBEDDINGS)
    assert_rows_equal(queries.search_embeddings(spark, folder), expected)
    vectors_df = quantise(queries.read(spark, folder, "embeddings"))
    assert_rows_equal(
        top_k(vectors_df.where("vec_id % 50 = 0"), vectors_df, 5, 15_000, 900), expected
    )


def test_edge_case_rows(spark):
    invalid_vectors = [None, [None, 1.0], [math.nan, 1], [-math.inf, 1]]
    valid_rows = [
        (0, [1.0, -0.001]),
        *[(2, [1.0, 0])] * 2,
        (1, [1.0]),
        (3, []),
        (4, [-1.0, 0, 9]),
    ]
    rows = [*valid_rows, (None, [9.0, 9]), *enumerate(invalid_vectors, 10)]
    vectors_df = quantise(table(spark, EMBEDDINGS_SCHEMA, rows))
    assert collect_sorted(
        top_k(vectors_df.where("vec_id % 10 = 0"), vectors_df, 9)
    ) == [
        (0, 1, 1, 65536),
        (0, 2, 2, 65536),
        (0, 3, 2, 65536),
        (0, 4, 3, 0),
        (0, 5, 4, -65536),
    ]


def test_ranking_is_exact_for_any_finite_magnitude(spark):
    large_vectors = [
        [1.0, 0],
        [2e7, 0],
        [0, 1e30],
        [1.0, 1e30],
        [2.0, 1e30],
        [-1e300, -1e30],
        [1e17, -1],
    ]
    rows = list(
        enumerate(
            large_vectors + np.random.default_rng(0).normal(size=(200, 2)).tolist()
        )
    )
    quantised = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows
    }
    expected = []
    for query_id in range(10):
        scores = [
            (-math.sumprod(quantised[query_id], quantised[vec_id]), vec_id)
            for vec_id in quantised
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:5], 1):
            expected.append(
                (query_id, rank, vec_id, -score if abs(score) < 2**63 else None)
            )
    assert (0, 2, 1, 256 * 256 * 20_000_000) in expected
    vectors_df = quantise(table(spark, EMBEDDINGS_SCHEMA, rows))
    assert (
        collect_sorted(top_k(vectors_df.where("vec_id < 10"), vectors_df, 5, 200))
        == expected
    )


def test_empty_input(spark):
    empty_df = quantise(table(spark, EMBEDDINGS_SCHEMA, []))
    assert top_k(empty_df, empty_df, 5).collect() == []
