import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.comparing import rows
from tests.llm.corpus import embedding_table, read_table_rows
from tests.llm.plainly import reference_components
from tramlake.llm import queries
from tramlake.llm.cover_tree import TOLERANCE, angles, build_tree, find_close_node_pairs
from tramlake.llm.embedding_duplicates import embedding_classes

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def generate_clustered_vectors(seed, count, dim):
    rng = np.random.default_rng(seed)
    noise_scale = rng.choice([0, 1e-9, 0.02, 0.2, 1], (count, 1))
    points = rng.choice(rng.normal(size=(6, dim)), count) + noise_scale * rng.normal(
        size=(count, dim)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def brute_force_duplicates(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum() - 1, component, vec_id == component)
        for vec_id, component in components
    ]


def get_node_points(tree, node):
    return tree.order[tree.start[node] : tree.start[node] + tree.size[node]]


def test_cover_tree_satisfies_nesting_covering_and_radius_invariants():
    points = generate_clustered_vectors(0, 400, 3)
    tree = build_tree(points)
    depth = np.zeros(len(tree.start))
    for node in np.flatnonzero(tree.size > 1):
        children = tree.children(np.array([node]))
        depth[children] = depth[node] + 1
        assert (
            np.concatenate(
                [get_node_points(tree, child) for child in children]
            ).tolist()
            == get_node_points(tree, node).tolist()
        )
        assert (
            angles(
                points[get_node_points(tree, node)] @ tree.points[tree.start[node]]
            ).max()
            <= tree.radius[node] + TOLERANCE
        )
    assert (tree.radius <= math.pi / 2**depth + TOLERANCE).all()


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 10_000),
    st.integers(2, 200),
    st.sampled_from([1, 2, 3, 32]),
    st.sampled_from([-0.5, 0.7, 0.95]),
)
def test_dual_tree_traversal_yields_each_close_pair_once(seed, count, dim, min_cosine):
    left_points, right_points = np.array_split(
        generate_clustered_vectors(seed, count, dim), 2
    )
    left_tree = build_tree(left_points)
    right_tree = build_tree(right_points)
    pair_counts = np.zeros((len(left_points), len(right_points)), int)
    for batch in find_close_node_pairs(left_tree, right_tree, min_cosine):
        for left_node, right_node in zip(*batch):
            pair_counts[
                np.ix_(
                    get_node_points(left_tree, left_node),
                    get_node_points(right_tree, right_node),
                )
            ] += 1
    assert (pair_counts == (left_points @ right_points.T >= min_cosine)).all()


def test_dense_cluster_yields_single_node_pair():
    cluster = 1 + np.random.default_rng(0).normal(0, 0.01, (2000, 8))
    tree = build_tree(cluster / np.linalg.norm(cluster, axis=1, keepdims=True))
    assert [
        (a.tolist(), b.tolist()) for a, b in find_close_node_pairs(tree, tree, 0.95)
    ] == [([0], [0])]


@pytest.mark.parametrize(("length", "block_vectors"), [(4, 15), (24, 8192)])
def test_clusters_match_brute_force_in_single_or_multiple_blocks(
    spark, length, block_vectors
):
    vectors = generate_clustered_vectors(1, 600, length) * np.random.default_rng(
        2
    ).choice([0.5, 1, 3], (600, 1))
    clusters_df = embedding_classes(
        spark.createDataFrame(embedding_table(vectors.tolist())),
        block_vectors=block_vectors,
    )
    assert rows(clusters_df, *RESULT_COLUMNS) == brute_force_duplicates(vectors)


def test_invalid_vectors_are_singletons_and_threshold_is_inclusive(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    at_threshold = [[1, 0, 0, 0, 0], [19, 6, 1, 1, 1]]
    valid_vectors = [
        [1e300, 1e300],
        [1e-300, 1e-300],
        [1.0, 1.0, 0.0],
        *at_threshold,
        [0.0, -2.0],
        [0.0, -2.0],
        [1.0, 1.0],
    ]
    table = embedding_table(invalid_vectors + valid_vectors, [*range(17), 17, 17, None])
    actual = rows(
        embedding_classes(
            spark.createDataFrame(table).withColumn("n_links", lit("old"))
        ),
        *RESULT_COLUMNS,
    )
    assert actual[:13] == [(vec_id, 0, vec_id, True) for vec_id in (None, *range(12))]
    assert [row[:3] for row in actual[13:]] == [
        (12, 1, 12),
        (13, 1, 12),
        (14, 0, 14),
        (15, 1, 15),
        (16, 1, 15),
        (17, 1, 17),
        (17, 1, 17),
    ]


def test_embedding_duplicates_query_matches_brute_force(spark, sample_dir):
    vectors = np.array(
        [
            vector
            for _, vector in sorted(
                read_table_rows(sample_dir, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    assert rows(
        queries.embedding_duplicates(spark, sample_dir)
    ) == brute_force_duplicates(vectors)
