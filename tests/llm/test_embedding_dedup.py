import math
from collections import Counter

import numpy as np
import pytest

from fetemart.llm.embedding_dedup import (
    find_candidate_rows,
    find_near_duplicate_vectors,
    principal_axes,
)
from fetemart.llm.jobs import embedding_near_duplicates, read_table
from tests.llm.support import components, sample_folder, with_clashing_columns


def embeddings(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    )


def brute_force_clusters(rows, threshold=0.98):
    ids, vectors, labels = map(np.array, zip(*rows))
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (vectors @ vectors.T >= threshold)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    roots = components(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    return sorted(
        (vec_id, degree, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    )


@pytest.mark.parametrize(
    ("width", "threshold", "block_rows"),
    [(70, 0.98, 40), (3, 0.98, 7), (20, 0.5, 2048)],
)
def test_near_duplicates_match_brute_force(spark, width, threshold, block_rows):
    rng = np.random.default_rng(width)
    centroids = rng.normal(size=(40, width)) * np.linspace(2, 0.2, width)
    vectors = centroids[np.minimum(rng.integers(0, 60, 900), 39)] + rng.normal(
        0, 0.19, (900, width)
    )
    vectors[:100] = vectors[100]
    vectors[200:] *= rng.uniform(0.01, 100, (700, 1))
    rows = list(
        zip(
            (rng.permutation(900) - 450).tolist(),
            vectors.tolist(),
            rng.integers(0, 2, 900).tolist(),
        )
    )
    result_df = find_near_duplicate_vectors(
        embeddings(spark, rows), threshold, block_rows
    )
    assert sorted(result_df.collect()) == brute_force_clusters(rows, threshold)


def test_sample_embeddings_match_brute_force(spark):
    result_df = embedding_near_duplicates(spark, sample_folder("sf0.1"))
    assert (
        result_df.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert sorted(result_df.collect()) == brute_force_clusters(
        read_table(spark, sample_folder("sf0.1"), "embeddings").collect()
    )


def test_handles_invalid_vectors_and_edge_case_rows(large_table_spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    invalid_rows = [
        (100 + index, vector, 1) for index, vector in enumerate(invalid_vectors)
    ]
    singleton_rows = [
        (50, [1.0, 0.0], None),
        (51, [1.0, 0.0], None),
        (52, [1.0, 0.0], 2),
        (53, [1.0, 0.0, 0.0], 1),
    ]
    duplicate_rows = [
        (3, [1.0, 0.0], 1),
        (3, [1.0, 0.0], 1),
        (2, [1e300, -0.0], 1),
        (4, [1e-300, 0.0], 1),
    ]
    boundary_rows = [
        (7, [0.0, -5.0, 0.0], 1),
        (8, [0.0, -4.0, 3.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    result_df = find_near_duplicate_vectors(
        embeddings(
            large_table_spark,
            invalid_rows + singleton_rows + duplicate_rows + boundary_rows,
        ),
        threshold=0.8,
    )
    expected = [
        (vec_id, 0, vec_id, True) for vec_id, _, _ in invalid_rows + singleton_rows
    ]
    expected += [(vec_id, 3, 2, vec_id == 2) for vec_id, _, _ in duplicate_rows]
    assert Counter(result_df.collect()) == Counter(
        [*expected, (7, 1, 7, True), (8, 1, 7, False), (None, 0, None, True)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).collect() == []


def test_first_principal_axis_has_maximum_variance(spark):
    vectors = np.random.default_rng(0).normal(size=(500, 4)) * [1, 1, 9, 1]
    axes = principal_axes(
        spark.createDataFrame(
            [(vector,) for vector in vectors.tolist()], "vector array<double>"
        )
    )
    np.testing.assert_allclose(axes.T @ axes, np.eye(4), atol=1e-12)
    assert abs(axes[2, 0]) > 0.99


def test_candidates_include_pairs_matching_only_in_trailing_dimensions():
    vectors = np.eye(100, dtype=np.float32)[[0, 1, 50, 99, 99]]
    row_indices, column_indices = find_candidate_rows(vectors, vectors, 0.98, same=True)
    assert (row_indices.tolist(), column_indices.tolist()) == ([3], [4])
