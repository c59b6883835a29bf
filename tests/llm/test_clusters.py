import hashlib

import numpy as np
import pytest

from pulsegrid.llm import clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance int"


def plain(rows, k, rounds, dims):
    """All distances, in whole numbers of any size."""
    kept = [(i, [int(np.floor(float(np.float32(x)) * 256)) for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and np.isfinite(x) for x in v)]
    kept.sort(key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in kept[:k]]

    def closest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(closest(v)[1], []).append(v)
        for n, vs in groups.items():
            centroids[n] = [sum(x) // len(vs) for x in zip(*vs, strict=True)]
    return {i: closest(v)[::-1] for i, v in kept}, centroids


def test_matches_brute_force_with_odd_rows(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=6) / 4 + i % 5).round(1).tolist()) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(40)]  # ties
    rows += [(400, None), (401, []), (402, [1.0] * 5), (403, [1.0] * 7), (404, [None] + [1.0] * 5),
             (405, [float("nan")] + [1.0] * 5), (406, [float("inf")] * 6), (407, [0.0] * 6)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)
    found, centroids = clusters.centroid_clusters(table, k=12, rounds=3, dimensions=6)
    expected, means = plain(rows, 12, 3, 6)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found.collect()} == expected
    assert centroids.tolist() == means


@pytest.mark.parametrize("k", [1, 2, 9, 40])
def test_the_walk_finds_the_first_of_the_nearest(k):
    rng = np.random.default_rng(k)
    for spread in (2, 9, 400):
        vectors, centroids = (rng.integers(-spread, spread, (n, 3)) for n in (500, k))
        apart = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        cluster, distance = clusters.nearest(vectors, centroids)
        assert (cluster == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_few_vectors_none_and_huge_ones(spark):
    table = spark.createDataFrame([(1, [1e30, 0.0]), (None, [0.0, 0.0]), (1, [1e30, 0.0])], "vec_id long, embedding array<float>")
    found, centroids = clusters.centroid_clusters(table, dimensions=2)
    assert len(centroids) == 3 and sorted(r["distance"] for r in found.collect()) == [0, 0, 0]
    found, centroids = clusters.centroid_clusters(table.limit(0), dimensions=2)
    assert found.count() == 0 == len(centroids)


def test_the_job_adds_up_distances(spark, tmp_path):
    table = spark.createDataFrame([(i, [float(i % 50)] * 64, 0) for i in range(200)], "vec_id long, embedding array<float>, label int")
    for name, rows in (("all", table), ("none", table.limit(0))):
        rows.write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
    rows = clusters.vector_clusters_job(spark, f"{tmp_path}/all").collect()
    assert len(rows) == 200 and {r["inertia"] for r in rows} == {sum(r["distance"] for r in rows)}
    assert sum({r["cluster"]: r["cluster_inertia"] for r in rows}.values()) == rows[0]["inertia"]
    assert clusters.vector_clusters_job(spark, f"{tmp_path}/none").count() == 0
