"""Test cover-tree similarity search against brute-force pairwise cosine similarity."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from candlemill.llm import queries, queries_sql
from candlemill.llm.cover_tree import CoverTree, chord_distance, find_linked_nodes
from candlemill.llm.embedding_dedup import (
    group_embeddings,
    pruning_ratio,
    find_similar_pairs,
)
from tests.helpers import assert_rows_equal, get_physical_plan, collect_sorted
from tests.llm.helpers import (
    EMBEDDINGS_SCHEMA,
    run_embedding_sql,
    brute_force_component_ids,
    table,
)


def make_clustered_vectors(seed, count, dimensions):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, dimensions))[rng.integers(6, size=count)]
    noise_scale = rng.choice([0, 1e-9, 0.02, 0.15, 3], (count, 1))
    return centres + noise_scale * rng.normal(size=centres.shape)


def cosine_similarities(left, right):
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


@pytest.mark.parametrize("dimensions", [1, 2, 5, 64])
@pytest.mark.parametrize("threshold", [0.3, 0.98])
def test_traversal_covers_each_similar_pair_exactly_once(dimensions, threshold):
    vectors = make_clustered_vectors(dimensions, 300, dimensions)
    left = CoverTree.build(vectors[:180])
    for right in (left, CoverTree.build(vectors[180:])):
        pair_counts = np.zeros((len(left.order), len(right.order)), int)
        for left_nodes, right_nodes in find_linked_nodes(left, right, threshold):
            for a, b in zip(left_nodes, right_nodes):
                pair_counts[
                    left.start[a] : left.stop[a], right.start[b] : right.stop[b]
                ] += 1
        assert np.array_equal(
            pair_counts, cosine_similarities(left.vectors, right.vectors) >= threshold
        )


def test_levels_are_nested_and_radius_bound_halves_per_level():
    tree = CoverTree.build(make_clustered_vectors(0, 200, 3))
    distances = chord_distance(cosine_similarities(tree.vectors, tree.vectors))
    depth = {0: 0}
    for node, (start, stop) in enumerate(zip(tree.start, tree.stop)):
        assert distances[start, start:stop].max() <= tree.radius[node] + 1e-7
        assert tree.radius[node] <= 2 / 2 ** depth[node] + 1e-7
        if len(children := tree.below(node)):
            assert [start, *tree.stop[children]] == [*tree.start[children], stop]
            depth |= dict.fromkeys(children, depth[node] + 1)


def test_groups_match_brute_force_when_label_is_partitioned(spark, strained):
    dense_cluster = [1, 2, 3, 4] + 0.01 * np.random.default_rng(2).normal(size=(90, 4))
    vectors = np.vstack([make_clustered_vectors(1, 210, 4), dense_cluster])
    labels = np.arange(300) % 10 == 0
    adjacency = (cosine_similarities(vectors, vectors) >= 0.98) & (
        labels[:, None] == labels
    )
    component_ids = brute_force_component_ids(range(300), lambda a, b: adjacency[a, b])
    rows = zip(range(300), vectors.tolist(), labels.astype(int).tolist())
    actual = group_embeddings(table(spark, EMBEDDINGS_SCHEMA, rows), leaf_points=20)
    expected = [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(300)
    ]
    assert sorted(map(tuple, actual.collect())) == expected


def test_well_separated_clusters_are_pruned_at_top_level(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(100, 64))[rng.integers(100, size=3900)]
    outliers = rng.normal(size=(100, 64))
    vectors = np.vstack([centres + 0.15 * rng.normal(size=centres.shape), outliers])
    embeddings = table(
        spark,
        EMBEDDINGS_SCHEMA,
        [(n, vector, 0) for n, vector in enumerate(vectors.tolist())],
    )
    assert pruning_ratio(embeddings, leaf_points=200) >= 0.9
    n_links = (cosine_similarities(vectors, vectors) >= 0.98).sum(axis=1) - 1
    actual = group_embeddings(embeddings, leaf_points=200)
    assert collect_sorted(actual, "vec_id", "n_links") == list(enumerate(n_links))


def test_heavily_duplicated_vectors_are_salted(spark, strained):
    rows = [(n, [1.0, n % 3 - 1], 0) for n in range(90)]
    actual = group_embeddings(table(spark, EMBEDDINGS_SCHEMA, rows))
    assert "_salt" in get_physical_plan(actual)
    assert collect_sorted(actual) == [(n, 29, n % 3, n < 3) for n in range(90)]


def test_long_chain_of_distinct_vectors_is_salted(spark, strained):
    angles = 0.15 * np.arange(40)
    rows = [
        (n, [math.cos(angle), math.sin(angle)], 0) for n, angle in enumerate(angles)
    ]
    actual = group_embeddings(table(spark, EMBEDDINGS_SCHEMA, rows))
    assert re.search(
        r"hashpartitioning\(component#\w+, _salt", get_physical_plan(actual)
    )
    assert collect_sorted(actual) == [
        (n, 1 + (0 < n < 39), 0, n == 0) for n in range(40)
    ]


def test_similar_pairs_match_brute_force(spark):
    vectors = np.unique(make_clustered_vectors(3, 120, 3), axis=0)
    rows = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    actual = find_similar_pairs(
        table(spark, EMBEDDINGS_SCHEMA, rows), leaf_points=30
    ).collect()
    similarities = cosine_similarities(vectors, vectors)
    expected_pairs = np.argwhere(np.triu(similarities >= 0.98, 1)).tolist()
    assert sorted(sorted(row[:2]) for row in actual) == expected_pairs
    assert all(math.isclose(cosine, similarities[a, b]) for a, b, cosine in actual)


def test_handles_nulls_duplicates_and_edge_case_vectors(spark):
    unit_vector = [1.0, 0, 0, 0]
    threshold_vector = [49.0, 9, 3, 3]
    unmatchable = [
        None,
        [],
        [0.0] * 4,
        [1, None, 0, 0],
        [1, math.nan, 0, 0],
        [math.inf, 0, 0, 0],
        [1.0],
    ]
    rows = [
        *[(1, unit_vector, 7)] * 2,
        (2, threshold_vector, 7),
        (3, [2.0**1000, 0, 0, 0], 7),
        (None, unit_vector, 7),
        (4, unit_vector, 8),
        *((n, unit_vector, None) for n in (5, 6)),
        *((n, vector, 7) for n, vector in enumerate(unmatchable, 10)),
    ]
    actual = Counter(
        map(tuple, group_embeddings(table(spark, EMBEDDINGS_SCHEMA, rows)).collect())
    )
    linked_rows = [(n, 4, 1, n == 1) for n in (1, 1, 2, 3, None)]
    assert actual == Counter(
        [*linked_rows, *((n, 0, n, True) for n in (4, 5, 6, *range(10, 17)))]
    )


def test_handles_empty_input(spark):
    assert group_embeddings(table(spark, EMBEDDINGS_SCHEMA, [])).collect() == []


def test_query_matches_reference_sql(spark, data_root):
    folder = f"{data_root}/sf0.01"
    expected = run_embedding_sql(folder, queries_sql.GROUP_SIMILAR_EMBEDDINGS)
    assert_rows_equal(queries.group_similar_embeddings(spark, folder), expected)
