import math

import numpy as np
import pytest

from snapsight.llm import jobs
from snapsight.llm.vector_dedup import SubspaceJoin, find_near_duplicate_vectors
from tests.helpers import values
from tests.llm.helpers import reference_components, table

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_dedup(rows, min_cosine):
    ids, vectors, labels = (np.array(column) for column in zip(*sorted(rows)))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= min_cosine)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    roots = reference_components(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    degrees = zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    return [
        (vec_id, degree, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, degree in degrees
    ]


@pytest.mark.parametrize(
    "dims, join",
    [
        (64, SubspaceJoin()),
        (
            10,
            SubspaceJoin(
                min_cosine=0.97, block_dims=3, cell_vectors=8, tile_vectors=40
            ),
        ),
    ],
)
def test_clusters_near_threshold_match_brute_force(spark, dims, join):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(60, dims))[np.minimum(rng.integers(0, 90, 600), 59)]
    vectors = centroids + rng.normal(size=centroids.shape) * rng.uniform(
        0.08, 0.2, (600, 1)
    )
    vectors = np.vstack([vectors * rng.uniform(0.1, 9, (600, 1)), *[vectors[:4]] * 30])
    rows = list(zip(range(720), vectors.tolist(), rng.integers(0, 2, 720).tolist()))
    expected = brute_force_dedup(rows, join.min_cosine)
    assert 100 < sum(degree > 0 for _, degree, _, _ in expected) < 700
    assert (
        values(find_near_duplicate_vectors(table(spark, rows, SCHEMA), join))
        == expected
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [
        *((vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)),
        (12, [1.0, 2.0], None),
        (13, [1.0, 2.0], None),
        (14, [1.0, 2.0, 0.0], 1),
        (15, [1.0, 2.0], 2),
        (20, [1.0, 2.0], 1),
        (20, [1.0, 2.0], 1),
        (21, [1e300, 2e300], 1),
        (21, [math.nan, 1.0], 7),
        (22, [1e-300, 2e-300], 1),
        (None, [1.0, 2.0], 1),
    ]
    assert values(find_near_duplicate_vectors(table(spark, rows, SCHEMA))) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(16)),
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
    ]


def test_empty_table(spark):
    assert find_near_duplicate_vectors(table(spark, [], SCHEMA)).count() == 0


def test_job_matches_brute_force(spark, small_dir):
    rows = values(jobs.read_table(spark, small_dir, "embeddings"))
    assert values(jobs.embedding_duplicates(spark, small_dir)) == brute_force_dedup(
        rows, 0.98
    )
