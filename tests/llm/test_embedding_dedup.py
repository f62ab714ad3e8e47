"""Test the pivot index against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from salesops.llm.embedding_dedup import PivotIndex, near_duplicate_vectors
from salesops.llm.queries import near_duplicate_embeddings
from tests.llm.support import read_column_by_id, label_connected_components

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosines(rng, vectors, cosines):
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * np.sum(orthogonal * vectors, axis=1, keepdims=True)
    )
    return vectors * cosines[:, None] + orthogonal * np.sqrt(1 - cosines**2)[:, None]


def compute_actual_and_expected(spark, vectors, labels, **options):
    table = pa.table(
        {"vec_id": range(len(vectors)), "embedding": list(vectors), "label": labels}
    )
    actual = sorted(
        near_duplicate_vectors(spark.createDataFrame(table), **options).collect()
    )
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    return actual, {
        n: set(np.flatnonzero(row).tolist()) - {n} for n, row in enumerate(adjacency)
    }


@pytest.mark.parametrize("lean", [0, 0.15], ids=["even", "lopsided"])
def test_high_recall_and_no_false_positives_near_threshold(spark, lean):
    rng = np.random.default_rng(7)
    base = l2_normalize(l2_normalize(rng.normal(size=(2500, 64))) + lean)
    vectors = np.vstack(
        [base, rotate_to_cosines(rng, base, rng.uniform(0.925, 0.94, len(base)))]
    )
    actual, neighbors = compute_actual_and_expected(
        spark, vectors, np.zeros(len(vectors), int)
    )
    labels = label_connected_components(neighbors)
    assert all(
        n_links <= len(neighbors[n]) and labels[component_id] == labels[n]
        for n, n_links, component_id, _ in actual
    )
    assert sum(row.n_links for row in actual) >= 0.97 * sum(
        map(len, neighbors.values())
    )


def test_links_are_counted_once_across_tiles(spark, small_blocks):
    rng = np.random.default_rng(8)
    centroids = np.repeat(l2_normalize(rng.normal(size=(3, 16))), 30, axis=0)
    vectors = rotate_to_cosines(rng, centroids, rng.uniform(0.93, 1, len(centroids)))
    vectors = np.vstack([vectors, vectors[:20], 2 * vectors[:5]])
    exhaustive_index = PivotIndex(described=4, posted=4, most_pivots=4)
    labels = np.arange(len(vectors)) % 2
    actual, neighbors = compute_actual_and_expected(
        spark, vectors, labels, index=exhaustive_index
    )
    expected = sorted(label_connected_components(neighbors).items())
    assert actual == [
        (n, len(neighbors[n]), component_id, n == component_id)
        for n, component_id in expected
    ]


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0, 0.0], 1)]
    rows += [(23, [1.0, 0.0], 2), (None, [1.0, 0.0], 1)]
    linked_rows = [
        (30, [1.0, 0.0], 1),
        (30, [1.0, 0.0], 1),
        (31, [1e300, 1e299], 1),
        (32, [1e-300, 0.0], 1),
    ]
    df = spark.createDataFrame(rows + linked_rows, SCHEMA).selectExpr(
        "*", "0 AS id", "0 AS vector"
    )
    expected = [(n, 0, n, True) for n, _, _ in rows[:-1]]
    expected += [(n, 2, 30, n == 30) for n in (30, 31, 32)]
    assert sorted(near_duplicate_vectors(df).collect()) == expected


def test_returns_one_row_per_vector_for_sample_and_empty_input(spark, sample):
    ids = read_column_by_id(sample, "embeddings", "label")
    rows = near_duplicate_embeddings(spark, sample).collect()
    assert sorted(row.vec_id for row in rows) == sorted(ids)
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).isEmpty()
