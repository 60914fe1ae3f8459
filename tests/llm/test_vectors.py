import numpy as np

from custodia.llm import top_k as tk
from custodia.llm import vector_links as vl


def made_vectors(size=24, n=400):
    """Made-up vectors in clusters whose cosines lie around the threshold."""
    rng = np.random.default_rng(4)
    rows = []
    for _ in range(n // 10):
        base = rng.standard_normal(size)
        for spread in rng.uniform(0, 0.6, 10):
            rows.append((base + spread * rng.standard_normal(size)).astype(np.float32).tolist())
    rows += [rows[0], rows[0], [2 * x for x in rows[1]], None, [0.0] * size, [float("nan")] * size, [None] * size, [], [1.0, 2.0], [2.0, 4.0]]
    return list(enumerate(rows))


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vl, "CHUNK", 60)
    monkeypatch.setattr(vl, "TILE", 17)
    rows = made_vectors()
    good = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)}
    links = {i: {j for j, w in good.items() if j != i and len(v) == len(w) and v @ w / np.sqrt((v @ v) * (w @ w)) >= 0.9}
             for i, v in good.items()}
    group = {i: i for i, _ in rows}
    for _ in rows:
        group = {i: min([group[i], *(group[j] for j in links.get(i, ()))]) for i in group}
    got = vl.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {
        i: (len(links.get(i, ())), group[i], group[i] == i) for i, _ in rows}


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(tk, "CANDIDATE_BLOCK", 90)
    monkeypatch.setattr(tk, "QUERY_BLOCK", 4)
    rng = np.random.default_rng(1)
    x = np.concatenate((rng.integers(-9, 10, (300, 30)), np.full((6, 30), 4)))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + [(900, [1, 2])], "vec_id long, x array<long>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in tk.top_k(df, df.where("vec_id % 50 = 0")).collect()}
    want = {}
    for q in range(0, 306, 50):
        order = sorted((-int(s), i) for i, s in enumerate(x @ x[q]) if i != q)[:5]
        want |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(order)}
    assert got == want


def test_empty_tables(spark):
    assert vl.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    none = spark.createDataFrame([], "vec_id long, x array<long>")
    assert tk.top_k(none, none).count() == 0


def test_vectors_of_one_slab_travel_once(spark):
    """Each vector went to a task for every few thousand others near it."""
    ids = spark.range(9000).withColumnRenamed("id", "vec_id")
    slabs = ids.selectExpr("vec_id", "2 AS size", "0 AS block", "5 AS slab")
    assert vl.task_rows(ids.selectExpr("vec_id", "array(1f, 2f) AS embedding", "1L AS copies"), slabs).count() == 9000
