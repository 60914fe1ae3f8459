"""From raw documents to training ids: filter, remove repetition, mix the sources, encode.

Each stage takes ``(spark, docs, tables)``: what the stage before kept, and the folder of the stored
tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm import line_dedup, pieces, shingle_join, source_mix, toxicity
from custodia.llm.groups import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the classifier, trained on the stored labels, doesn't take as toxic."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    score = "score" + "_" * max(map(len, docs.columns))
    scored = toxicity.score_toxicity(docs, model, docs.columns, score)
    return scored.where(F.col(score) < toxicity.CUTOFF).select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without lines that resemble an earlier line."""
    return line_dedup.drop_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One row of each group that shares at least 80 % of its five-word shingles, that of the smallest ``doc_id``.

    Each text is judged on its own, also where several have one ``doc_id`` or none.
    """
    key = F.xxhash64("doc_id", "text").alias("doc_id")
    groups = shingle_join.similar_groups(docs.select(key, "text")).select("doc_id", "component_id").distinct()
    named = docs.select(key, F.struct(F.col("doc_id").isNull(), "doc_id").alias("name")).distinct()
    kept = groups.join(named, "doc_id").groupBy("component_id").agg(F.min_by("doc_id", F.struct("name", "doc_id")).alias("doc_id"))
    rows = line_dedup.single_rows(docs.select(key, F.struct(*docs.columns).alias("row")))
    return rows.join(kept, "doc_id", "left_semi").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The sources at their target weights; a document can come twice."""
    return source_mix.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """``doc_id, ids, n_ids, restored`` of every document of the mix."""
    return pieces.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_lines),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mix", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The result of all stages, each written before the next one reads it."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.write(stage(spark, docs, tables), name)
    return docs
