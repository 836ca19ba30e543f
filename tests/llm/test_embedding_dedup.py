import math

import numpy as np
import pyarrow as pa
import pytest

from fraudsieve.llm.embedding_dedup import (
    RandomProjectionConfig,
    choose_prefix_length,
    find_near_duplicate_vectors,
)
from fraudsieve.runtime import create_local_df
from tests.llm import made_up

SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vector(vector):
    if (
        not vector
        or any(value is None or not math.isfinite(value) for value in vector)
        or not any(vector)
    ):
        return None
    scaled = np.array(vector) / np.abs(vector).max()
    return scaled / np.linalg.norm(scaled)


def brute_force_dedup(rows):
    unit_vectors = [normalize_vector(vector) for _, vector, _ in rows]

    def is_near_duplicate(i, j):
        comparable = (
            unit_vectors[i] is not None
            and unit_vectors[j] is not None
            and len(unit_vectors[i]) == len(unit_vectors[j])
        )
        return (
            comparable
            and rows[i][2] == rows[j][2] is not None
            and unit_vectors[i] @ unit_vectors[j] >= 0.98
        )

    indices = range(len(rows))
    adjacency = np.array(
        [[i != j and is_near_duplicate(i, j) for j in indices] for i in indices]
    )
    min_ids = np.array(
        [math.inf if vec_id is None else vec_id for vec_id, _, _ in rows], float
    )
    for _ in rows:
        min_ids = np.minimum(
            min_ids, np.where(adjacency, min_ids, math.inf).min(axis=1)
        )
    for (vec_id, _, _), degree, min_id in zip(
        rows, adjacency.sum(axis=1).tolist(), min_ids
    ):
        component = None if math.isinf(min_id) else int(min_id)
        yield vec_id, degree, component, vec_id == component


def vectors():
    rng = np.random.default_rng(0)
    centre = rng.normal(size=16)
    isolated_vectors = rng.normal(size=(120, 16))
    arc = [[math.cos(0.19 * step), math.sin(0.19 * step)] for step in range(9)]
    valid_rows = [
        *((centre + rng.normal(size=16) * 0.13, 0) for _ in range(150)),
        *((vector, i % 3) for i, vector in enumerate(isolated_vectors)),
        *(
            (3 * vector + rng.normal(size=16) * 0.5, i % 3)
            for i, vector in enumerate(isolated_vectors[:60])
        ),
        *((vector, 1) for vector in arc),
        *[(centre, 0)] * 5,
        (centre * 1e300, 0),
        (centre * 1e-300, 0),
        (centre, 7),
        (-centre, 0),
        *[(centre, None)] * 2,
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(list(map(float, vector)), label) for vector, label in valid_rows] + [
        (vector, 1) for vector in invalid_vectors
    ]
    rows_with_ids = [
        (vec_id, *row) for vec_id, row in zip(rng.permutation(len(rows)).tolist(), rows)
    ]
    return [
        *rows_with_ids,
        rows_with_ids[200],
        (None, rows_with_ids[0][1], 0),
        (None, [5.0], 0),
    ]


@pytest.mark.parametrize(
    "settings",
    [RandomProjectionConfig(), RandomProjectionConfig(window=3, tile=20)],
    ids=["usual", "tiled"],
)
def test_degrees_and_components_match_brute_force(spark, settings):
    rows = vectors()
    vectors_df = made_up.with_conflicting_columns(
        create_local_df(spark, rows, SCHEMA).repartition(3), "id", "vector", "kept"
    )
    actual = find_near_duplicate_vectors(vectors_df, settings).collect()
    assert made_up.to_sorted_tuples(actual) == made_up.to_sorted_tuples(
        brute_force_dedup(rows)
    )


@pytest.mark.parametrize("count", [0, 10**4, 10**10])
def test_false_negative_rate_is_stable_across_dataset_sizes(count):
    bits, passes = RandomProjectionConfig().prefix_and_passes(count)
    assert (
        count / 2**bits <= 8
        and 1e-7 < (1 - (1 - math.acos(0.98) / math.pi) ** bits) ** passes <= 1e-6
    )


def test_signatures_accept_pairs_at_threshold_and_reject_unrelated_pairs():
    settings = RandomProjectionConfig()
    rng = np.random.default_rng(0)
    base, unrelated = np.linalg.qr(rng.normal(size=(3000, 48, 2))).Q.transpose(2, 0, 1)
    similar = 0.98 * base + math.sqrt(1 - 0.98**2) * unrelated
    signatures = (
        settings.keys(pa.array(list(embeddings)), 1)[1]
        for embeddings in (base, similar, unrelated)
    )
    base_signatures, *other_signatures = (
        np.array(signature.to_pylist()) for signature in signatures
    )
    similar_distances, unrelated_distances = (
        np.bitwise_count(base_signatures ^ other).sum(axis=1)
        for other in other_signatures
    )
    assert similar_distances.max() <= settings.max_flips() < unrelated_distances.min()


def test_handles_empty_input(spark):
    assert find_near_duplicate_vectors(create_local_df(spark, [], SCHEMA)).isEmpty()


def test_cosine_threshold_is_inclusive(spark):
    # The second vector's norm is exactly 100, so its cosine similarity to the first is 98 / 100.
    rows = [
        (1, [1.0, 0, 0, 0], 0),
        (2, [98.0, 18, 6, 6], 0),
        (3, [98.0, -18, -6, -6.0001], 0),
    ]
    actual = find_near_duplicate_vectors(create_local_df(spark, rows, SCHEMA)).collect()
    assert sorted(actual) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]


def make_correlated_vectors(count, mean_cosine=0.7, dim=64):
    """Generate unit vectors that share a common direction but are otherwise independent."""
    points = np.random.default_rng(count).normal(size=(count, dim)) * math.sqrt(
        (1 - mean_cosine) / dim
    )
    points[:, 0] += math.sqrt(mean_cosine)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_comparisons_scale_subquadratically_for_correlated_vectors(spark):
    settings = RandomProjectionConfig()
    comparisons = []
    for count in (2_000, 32_000):
        points = pa.array(list(make_correlated_vectors(count)))
        bits = choose_prefix_length(
            spark.createDataFrame(pa.table({"space": [0] * count, "vector": points})),
            settings,
        )
        prefixes = settings.keys(points, settings.passes(bits))[
            0
        ].values.to_numpy().reshape(count, -1) >> (62 - bits)
        bucket_sizes = np.concatenate(
            [np.unique(column, return_counts=True)[1] for column in prefixes.T]
        )
        comparisons.append((bucket_sizes * (bucket_sizes - 1) / 2).sum())
        assert (
            bucket_sizes[bucket_sizes > settings.window].sum()
            < 0.15 * bucket_sizes.sum()
        )
    assert math.log(comparisons[1] / comparisons[0], 16) < 1.4


def test_classifies_pairs_near_threshold_for_correlated_vectors(spark):
    points = make_correlated_vectors(1500)
    rng = np.random.default_rng(0)
    orthogonal = rng.normal(size=(400, 64))
    orthogonal -= (orthogonal * points[:400]).sum(axis=1, keepdims=True) * points[:400]
    angles = np.arccos(rng.uniform(0.978, 0.982, (400, 1)))
    perturbed = np.cos(angles) * points[:400] + np.sin(
        angles
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)
    points = np.vstack([points, perturbed])
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(points)), "embedding": list(points)})
    )
    adjacency = points @ points.T >= 0.98
    expected = [
        (vec_id, row.sum() - 1, row.argmax(), row.argmax() == vec_id)
        for vec_id, row in enumerate(adjacency)
    ]
    assert (
        sorted(find_near_duplicate_vectors(vectors_df, label_col=None).collect())
        == expected
    )
    assert 100 < sum(not is_kept for *_, is_kept in expected) < 300
