from collections import Counter

import numpy as np
import pytest

from tenorline.llm.cross_polytope import (
    hadamard_transform,
    probe_buckets,
    normalize_rows,
)
from tenorline.llm.embedding_duplicates import (
    CrossPolytopeSpec,
    cluster_embedding_duplicates,
)
from tests.llm.support import smallest_reachable, with_clashing_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def test_hadamard_transform_is_orthonormal_with_uniform_magnitudes():
    matrix = hadamard_transform(np.eye(64))
    assert np.allclose(matrix @ matrix.T, np.eye(64)) and np.allclose(
        np.abs(matrix), 1 / 8
    )


@pytest.mark.parametrize("size", [3, 64, 300])
def test_recall_at_similarity_threshold(size):
    spec = CrossPolytopeSpec()
    rng = np.random.default_rng(size)
    left = normalize_rows(rng.normal(size=(2000, size)))
    noise = rng.normal(size=(2000, size))
    orthogonal = normalize_rows(
        noise - (noise * left).sum(axis=1, keepdims=True) * left
    )
    right = spec.threshold * left + (1 - spec.threshold**2) ** 0.5 * orthogonal
    left_buckets, right_buckets = (
        probe_buckets(vectors, spec.n_tables, spec.n_hashes, spec.n_probes, 0)
        for vectors in (left, right)
    )
    assert (left_buckets[:, :, None] == right_buckets[:, None]).any(
        axis=(1, 2)
    ).mean() >= 0.995
    assert all(len(set(buckets)) == len(buckets) for buckets in left_buckets.tolist())


def test_edges_and_components_match_brute_force(spark, as_on_a_cluster):
    rng = np.random.default_rng(1)
    dense_cluster = rng.normal(size=64) + 0.14 * rng.normal(size=(150, 64))
    random_walk = rng.normal(size=64) + np.cumsum(
        0.15 * rng.normal(size=(30, 64)), axis=0
    )
    vectors = np.vstack(
        [
            dense_cluster,
            random_walk,
            np.tile(dense_cluster[0], (200, 1)),
            3 * random_walk[:5],
            rng.normal(size=(100, 64)),
        ]
    )
    vectors = rng.permutation(vectors).astype(np.float32)
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    normalized = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    roots = smallest_reachable(
        list(range(len(normalized))), np.argwhere(adjacency).tolist()
    )
    embeddings_df = spark.createDataFrame(
        list(zip(range(len(normalized)), vectors.tolist(), labels.tolist())),
        EMBEDDINGS_SCHEMA,
    )
    clusters_df = cluster_embedding_duplicates(
        embeddings_df, CrossPolytopeSpec(n_tables=10, block_rows=32), within="label"
    )
    assert sorted(clusters_df.collect()) == [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
        (23, [1.0, 2.0], 2),
    ]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e-40, 2e-40], 1),
        (None, [1e38, 2e38], 1),
    ]
    embeddings_df = with_clashing_columns(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), "vector", "n_links"
    )
    duplicates = [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
        (None, 3, 30, False),
    ]
    assert Counter(
        map(
            tuple, cluster_embedding_duplicates(embeddings_df, within="label").collect()
        )
    ) == Counter(singletons + duplicates)


def test_handles_empty_input(spark):
    assert (
        cluster_embedding_duplicates(
            spark.createDataFrame([], EMBEDDINGS_SCHEMA)
        ).count()
        == 0
    )
