from collections import Counter

from pyspark.sql import functions as F

from custodia.llm.groups import Scratch
from custodia.llm.source_mix import mix_sources, mixed_documents

SCHEMA = "doc_id long, text string, source string"


def mixed(docs):
    lines, pieces = mix_sources(docs, Scratch(docs.sparkSession, "source-mix"), block_words=64)
    taken = pieces.groupBy("place", "line_start").agg(F.sum("words").alias("taken"))
    both = lines.withColumn("filled", F.col("size") > 0).join(taken.withColumn("filled", F.lit(True)),
                                                              ["place", "line_start", "filled"], "left")
    return {r.doc_id: r for r in both.collect()}


def test_targets_are_met_and_reruns_agree(spark):
    """Made-up documents: one source holds most words, one is too small for its share, one has no name."""
    rows = [(i, "w " * (i % 40 + 1), "big" if i % 10 else "a-small") for i in range(600)]
    rows += [(1000 + i, "x\ty " * 30, None) for i in range(50)]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = mixed(docs)
    assert len(out) == len(rows)
    size, taken, target = Counter(), Counter(), {}
    for r in out.values():
        assert (r.taken or 0) <= 2 * r.size
        size[r.place] += r.size
        taken[r.place] += r.taken or 0
        target[r.place] = r.target
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1
    for place, wanted in target.items():
        assert wanted <= 2 * size[place] + 1e-6
        assert abs(taken[place] - wanted) <= 0.02 * wanted + 128
    assert mixed(docs.repartition(7)) == out


def test_texts_without_words_are_never_taken(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "a"), (3, " \n", None), (4, "one two", "a"), (4, "one two", "a")], SCHEMA)
    lines, _ = mix_sources(docs, Scratch(spark, "source-mix"))
    assert sorted((r.doc_id, r.size) for r in lines.collect()) == [(1, 0), (2, 0), (3, 0), (4, 2), (4, 2)]
    assert {r.doc_id for r in mixed_documents(docs).collect()} == {4}


def test_columns_may_clash_and_tables_be_empty(spark):
    docs = spark.createDataFrame([(1, "one two three", "a", 5, "x")], f"{SCHEMA}, size int, place string")
    assert {(r.doc_id, r.size, r.place) for r in mixed_documents(docs).collect()} == {(1, 5, "x")}
    empty = mixed_documents(docs.where("false"))
    assert empty.columns == docs.columns and empty.count() == 0


def test_documents_come_interleaved(spark):
    docs = spark.createDataFrame([(k, f"w{k} " * 1024, "ab"[k % 2]) for k in range(60)], SCHEMA)
    got = "".join(r.source for r in mixed_documents(docs).select("source").collect())
    assert (got.count("a"), got.count("b")) == (60, 30)
    assert all("b" in got[k:k + 6] for k in range(len(got) - 5))
