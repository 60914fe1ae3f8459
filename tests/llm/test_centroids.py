import hashlib
import itertools
import math

import numpy as np
import pytest
from conftest import data_dir

from custodia.llm import centroids as ct


def brute_force(rows, k=16, rounds=3, size=64):
    """k-means in plain integers, straight from the definition."""
    kept = [(i, [math.floor(64 * float(x)) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in kept]
    for _ in range(rounds):
        for c, group in itertools.groupby(sorted(zip((n for _, n in assign()), (v for _, v in kept))), key=lambda g: g[0]):
            members = [v for _, v in group]
            centroids[c] = [sum(x) // len(members) for x in zip(*members)]
    found = assign()
    total = [sum(d for d, n in found if n == c) for c in range(len(centroids))]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, n, d, total[n], sum(total), names[n]) for (i, _), (d, n) in zip(kept, found))


def result(df):
    return sorted(tuple(r) for r in df.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256").collect())


def test_curve_visits_every_point_in_steps_of_one():
    for axes, bits in ((2, 4), (3, 3), (5, 2), (4, 1)):
        points = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
        place = ct.hilbert_order(points, bits)
        assert sorted(place.tolist()) == list(range(len(points)))
        assert (np.abs(np.diff(points[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_boxes_keep_the_nearest_centroid_and_drop_others():
    rng = np.random.default_rng(2)
    centroids = rng.integers(-90, 90, (12, 6))
    boxes = np.sort(centroids[rng.integers(0, 12, 300)] + rng.integers(-30, 30, (2, 300, 6)), axis=0)
    possible = ct.candidates(*boxes, centroids)
    inside = rng.integers(boxes[0], boxes[1] + 1, (40, 300, 6))
    best = ((inside[:, :, None] - centroids) ** 2).sum(axis=3).argmin(axis=2)
    assert possible[np.arange(300), best].all() and possible.mean() < 0.5


def test_equals_brute_force_on_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(ct, "BLOCK", 5)
    rng = np.random.default_rng(7)
    middles = rng.normal(size=(9, 8))
    rows = [(i, (middles[i % 9] + 0.1 * rng.normal(size=8)).tolist()) for i in range(300)]
    rows += [(400 + i, rows[3][1]) for i in range(60)] + [rows[5], rows[5]]
    rows += [(900, None), (901, []), (902, [1.0] * 7), (903, [None] + [1.0] * 7), (904, [math.nan] * 8), (905, [math.inf] + [0.0] * 7),
             (906, [0.0] * 8), (907, [-1e6] * 8), (-3, [1e5] * 8)]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<double>, cluster int, distance string").repartition(3)
    assert result(ct.cluster_vectors(df, 11, 3, 8)) == brute_force(rows, 11, 3, 8)


def test_few_rows_and_extreme_components(spark):
    schema = "vec_id long, embedding array<double>"
    assert ct.cluster_vectors(spark.createDataFrame([], schema)).count() == 0
    few = [(1, [0.5] * 64), (2, [0.5] * 64)]
    assert result(ct.cluster_vectors(spark.createDataFrame(few, schema))) == brute_force(few)
    far = ct.cluster_vectors(spark.createDataFrame([(i, [1e300 * (-1) ** i] * 64) for i in range(8)], schema), k=1, rounds=0).collect()
    assert sorted(r.distance for r in far) == [0] * 4 + [64 * (2 * ct.LIMIT) ** 2] * 4
    assert {r.inertia for r in far} == {ct.LONG}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_stored_embeddings(spark, tables):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir(tables)}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert result(ct.embedding_clusters(spark, data_dir(tables))) == brute_force(rows)
