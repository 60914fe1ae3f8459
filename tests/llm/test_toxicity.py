import random

import pyarrow as pa
from pyspark.sql import functions as F

from custodia.llm import toxicity
from custodia.llm.toxicity import CUTOFF, fit_toxicity, score_toxicity

DOCS, LABELS = "doc_id long, text string", "doc_id long, toxic int"


def made_up(n, seed=3):
    """Invented words; toxic texts hold one or two of ten that clean ones never have."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        toxic = int(i % 5 == 0)
        words = [f"ba{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}o" for _ in range(rng.randrange(5, 60))]
        for _ in range(2 * toxic):
            words.insert(rng.randrange(len(words)), f"gru{chr(97 + rng.randrange(10))}zk")
        rows.append((i, " ".join(words), toxic))
    return rows


def test_unseen_texts_are_told_apart(spark):
    rows = made_up(1500)
    docs = spark.createDataFrame([r[:2] for r in rows], DOCS)
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows if i % 4], LABELS)
    scores = {r.doc_id: r.score for r in score_toxicity(docs, fit_toxicity(docs, labels), ["doc_id"]).collect()}
    unseen = [(scores[i] >= CUTOFF, bool(toxic)) for i, _, toxic in rows if i % 4 == 0]
    assert sum(a == b for a, b in unseen) >= 0.97 * len(unseen)


def test_odd_rows_and_clashing_columns(spark):
    """Without labels the fixed lexicons decide; every row comes back with its own columns."""
    docs = spark.createDataFrame([(1, None, 7), (2, "", 7), (2, "", 7), (3, "You stupid, worthless moron!", None),
                                  (4, "a plain sentence " * 20_000, 7)], f"{DOCS}, toxic int")
    model = fit_toxicity(docs, spark.createDataFrame([], LABELS))
    out = score_toxicity(docs, model, docs.columns).collect()
    assert sorted((r.doc_id, r.toxic is None) for r in out) == [(1, False), (2, False), (2, False), (3, True), (4, False)]
    assert all(0 <= r.score <= 1 and (r.score >= CUTOFF) == (r.doc_id == 3) for r in out)
    assert score_toxicity(docs.where("false"), model, ["doc_id"]).count() == 0


def test_long_texts_reach_python_in_small_batches(spark, monkeypatch):
    """Made-up texts of 20 KB each: 2,000 of them are not held in memory at once."""
    def sizes(model):
        def run(batches):
            for batch in batches:
                yield pa.record_batch([batch.column(1).slice(0, 1), pa.array([batch.nbytes / 1e6])], names=["_0", "score"])
        return run
    monkeypatch.setattr(toxicity, "_scores", sizes)
    docs = spark.range(0, 2000, 1, 1).select(F.col("id").alias("doc_id"), F.expr("repeat('made up ', 2500)").alias("text"))
    got = [r.score for r in toxicity.score_toxicity(docs, None, ["doc_id"]).collect()]
    assert sum(got) > 40 and max(got) < 5
