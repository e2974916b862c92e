import hashlib

import numpy as np
import pytest

from vitalstat.llm import centroids


def plain(vectors: np.ndarray, start: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    means = start.copy()
    for left in range(rounds, -1, -1):
        distances = ((vectors[:, None] - means[None]) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        for i in range(len(means) if left else 0):
            if (nearest == i).any():
                means[i] = vectors[nearest == i].sum(axis=0) // (nearest == i).sum()
    return nearest, distances.min(axis=1), means


def test_no_point_of_a_sphere_is_approached_by_more_than_the_bound():
    random = np.random.default_rng(0)
    gained = 0
    for _ in range(2000):
        size = random.integers(2, 5)
        centre, radius, old = random.normal(0, 5, size), abs(random.normal(0, 3)), random.normal(0, 5, (1, size))
        new = old + random.normal(0, random.choice([0.1, 1, 5]), (1, size))
        points = random.normal(0, 1, (100, size))
        points = centre + radius * points / np.linalg.norm(points, axis=1, keepdims=True)
        nearer = np.linalg.norm(points - old, axis=1) - np.linalg.norm(points - new, axis=1)
        bound = centroids.approach(centre, radius, old, new)[0]
        assert nearer.max() <= bound + 1e-9
        gained += bound < 0.9 * np.linalg.norm(new - old)
    assert gained > 500  # often less than the way itself


def test_bounds_spare_clear_vectors_and_change_no_result():
    random = np.random.default_rng(1)
    middles = random.integers(-2000, 2000, (8, 6))
    vectors = (np.repeat(middles, 200, axis=0) + random.integers(-60, 60, (1600, 6))).astype(np.int64)
    means = vectors[::200] + random.integers(-40, 40, (8, 6))
    state = centroids.assign(vectors, means)
    moved = means + random.integers(-20, 20, means.shape)
    radii = np.array([state[2][state[0] == i].max(initial=0) for i in range(8)])
    found, compared = centroids.reassign(vectors, moved, centroids.Move.between(means, moved, radii),
                                         state[0], state[2], state[3])
    exact = centroids.assign(vectors, moved)
    assert (found[0] == exact[0]).all() and (found[1] == exact[1]).all() and (found[3] <= exact[3] + 1e-6).all()
    assert compared.mean() < 0.1


@pytest.mark.parametrize("count", [1, 5, 40])
def test_clusters_equal_brute_force(spark, count):
    random = np.random.default_rng(count)
    vectors = random.integers(-3, 4, (600, 4)).astype(np.int64)  # many ties and repeated rows
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    df = spark.createDataFrame(rows, "vec_id long, vector array<int>").repartition(5)
    start = centroids.first_centroids(df, count, "2:")
    order = sorted(range(600), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    assert (start == vectors[order[:count]]).all()
    nearest, distance, means = plain(vectors, start, 5)
    assigned, found = centroids.cluster(df, start, 5)
    assert (found == means).all()
    got = {r["vec_id"]: r for r in centroids.describe(assigned, found).collect()}
    assert len(got) == 600
    for i in range(600):
        own = nearest == nearest[i]
        digest = hashlib.sha256(",".join(map(str, means[nearest[i]])).encode()).hexdigest()
        assert tuple(got[i]) == (i, nearest[i], distance[i], distance[own].sum(), distance.sum(), digest)


def test_odd_vectors(spark):
    rows = [(1, [0.5, -0.001]), (2, None), (3, [1.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]),
            (6, [float("inf"), 1.0]), (None, [0.5, 0.5]), (1, [0.5, -0.001])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, vector string")
    kept = centroids.whole_vectors(df, dimensions=2)
    assert sorted((r["vec_id"] or 0, r["vector"]) for r in kept.collect()) == [(0, [128, 128]), (1, [128, -1]), (1, [128, -1])]
    assigned, means = centroids.cluster(kept, centroids.first_centroids(kept, 40, ""), 2)
    assert len(means) == 3 and assigned.count() == 3
    none = kept.where("vec_id = 7")
    assert centroids.describe(*centroids.cluster(none, centroids.first_centroids(none, 40, ""))).count() == 0


def test_too_large_components_are_an_error(spark):
    df = spark.createDataFrame([(1, [1e30, 0.0])], "vec_id long, embedding array<float>")
    with pytest.raises(Exception, match="not supported"):
        centroids.whole_vectors(df, dimensions=2).collect()
