import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from starcast.llm import clustering
from starcast.llm.clustering import k_means, quantize
from starcast.llm.va_file import QuantizationGrid, candidate_centroid_mask
from tests.llm import brute_force
from tests.llm.samples import CONFLICTING_COLUMN_NAMES
from tests.support import create_df

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def make_clustered_vectors(count, dimensions):
    rng = np.random.default_rng(dimensions)
    centres = rng.integers(-400, 400, (5, dimensions))
    return centres[rng.integers(0, 5, count)] + rng.integers(
        -150, 150, (count, dimensions)
    )


def assert_equals_brute_force(result, vectors, k, rounds):
    centroids, assignments = brute_force.k_means(vectors, k, rounds)
    assert result.centroids.tolist() == centroids
    assert sorted(result.assignments.collect()) == sorted(
        (vec_id, *assignment) for vec_id, assignment in assignments.items()
    )


@pytest.mark.parametrize("bits", [1, 3, 8])
def test_cells_bound_vectors_and_pruning_keeps_nearest_centroids(spark, bits):
    vectors = make_clustered_vectors(500, 11)
    grid = QuantizationGrid.fit(
        create_df(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA), bits
    )
    cells = grid.decode(grid.encode(vectors)).astype(int)
    assert (np.take_along_axis(grid.marks, cells, 1) <= vectors.T).all()
    assert (np.take_along_axis(grid.marks, cells + 1, 1) >= vectors.T).all()

    centroids = vectors[[0, 1, 2, 3, 4, 5, 0]]
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    is_nearest = distances == distances.min(axis=1, keepdims=True)
    assert candidate_centroid_mask(cells, grid.lookup_tables(centroids))[
        is_nearest
    ].all()


def test_clusters_are_exact_and_late_rounds_fetch_few_vectors(spark, monkeypatch):
    monkeypatch.setattr(clustering, "BUCKET_COMPONENTS", (8000, 8000))
    vectors = dict(enumerate(make_clustered_vectors(1500, 16).tolist()))
    result = k_means(
        create_df(spark, list(vectors.items()), VECTORS_SCHEMA), k=5, rounds=5
    )
    assert_equals_brute_force(result, vectors, k=5, rounds=5)
    assert result.fetched[0] == len(vectors)
    assert result.fetched[-1] < len(vectors) / 3


@pytest.mark.parametrize("k", [4, 50])
def test_ties_resolve_to_first_centroid_and_empty_clusters_keep_centroids(spark, k):
    vectors = {vec_id: [[0, 0], [-2, 0], [-1, 0]][vec_id % 3] for vec_id in range(30)}
    result = k_means(
        create_df(spark, list(vectors.items()), VECTORS_SCHEMA), k, rounds=3, bits=2
    )
    assert_equals_brute_force(result, vectors, k, rounds=3)


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (-(2**63), [0.5, -0.0001]),
        (2, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (2, [0.0, 3.0]),
    ]
    invalid_embeddings = [
        None,
        [],
        [1.0],
        [1.0] * 3,
        [1.0, None],
        [math.nan, 0.0],
        [0.0, -math.inf],
    ]
    rows = [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_embeddings, 10)]
    embeddings_df = create_df(spark, rows, "vec_id long, embedding array<double>")
    conflicting_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("other"))
    vectors_df = quantize(
        embeddings_df.withColumns(conflicting_columns | {"vector": lit(0)}),
        dimensions=2,
    )
    result = k_means(vectors_df.withColumns(conflicting_columns), k=1)
    assert_equals_brute_force(
        result, {-(2**63): [512, -1], 2: [1024, 1024]}, k=1, rounds=10
    )


def test_empty_input_returns_no_rows_and_large_values_raise_overflow(spark):
    result = k_means(create_df(spark, [], VECTORS_SCHEMA), k=3)
    assert (len(result.centroids), result.assignments.collect()) == (0, [])
    with pytest.raises(OverflowError):
        k_means(create_df(spark, [(1, [2**40]), (2, [0])], VECTORS_SCHEMA), k=1)
