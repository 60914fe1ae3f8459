"""Near-duplicate vectors by a subspace pigeonhole join.

Unit vectors of cosine ``t`` lie at squared distance ``2 - 2t``. After a rotation that spreads
distances evenly, the dimensions are split into blocks, each with its share of this budget: a linked
pair keeps within the share in at least one block. Each block is joined by range: vectors are laid
out in slabs along the block's first coordinate, as wide as the block's radius, and a slab meets
itself and the next one. The union of the candidates is verified exactly, in double precision.

Slabs are cut into chunks, and a task compares two chunks with matrix products, so no task holds a
whole slab and no pair is ever written: a task returns link counts and a spanning forest. A vector travels
to a task for each chunk it meets, so chunks are as large as a task's memory allows, and vectors travel in
the precision they are stored in.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from custodia.llm.groups import Scratch, components, spanning_links

COSINE = 0.9
BLOCKS = 4
CHUNK = 1 << 15  # vectors on one side of a task
TILE = 1024      # vectors on one side of a distance matrix

#: Vectors that can link: no NULL, NaN or infinite component, and not zero.
USABLE = ("size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')) "
          "AND exists(embedding, x -> x != 0)")


@lru_cache(maxsize=8)
def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def _edges(size: int) -> list[int]:
    return [size * k // min(BLOCKS, size) for k in range(min(BLOCKS, size) + 1)]


def _units(rows: np.ndarray) -> np.ndarray:
    most = np.maximum(rows.max(axis=1, keepdims=True), -rows.min(axis=1, keepdims=True))
    scaled = rows / most  # squares of extreme components would overflow
    scaled /= np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]
    return scaled


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.asarray(column.flatten()).astype(np.float64).reshape(-1, size)


def _slabs(cosine: float):
    """For each vector and block: the slab along the block's first rotated coordinate."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch.column(1).value_lengths())
            for size in np.unique(sizes).tolist():
                rows = batch.filter(pa.array(sizes == size))
                edges = _edges(size)
                turned = _units(_matrix(rows.column(1), size)) @ _rotation(size)
                for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                    radius = np.sqrt((2 - 2 * cosine) * (b - a) / size) * (1 + 1e-6) + 1e-9
                    slab = np.floor(turned[:, a] / radius).astype(np.int32)
                    fixed = [pa.array(np.full(len(slab), x, np.int32)) for x in (size, k)]
                    yield pa.record_batch([rows.column(0), *fixed, pa.array(slab)], names=["vec_id", "size", "block", "slab"])
    return run


def _task_links(cosine: float):
    """``a, b, n``: link counts (``b`` is NULL) and spanning links of the pairs of two chunks."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        size, block = table["size"][0].as_py(), table["block"][0].as_py()
        ids, copies = table["vec_id"].to_numpy(), table["copies"].to_numpy()
        units = _units(_matrix(pa.concat_arrays(table["embedding"].chunks), size))
        turned, edges = units @ _rotation(size), _edges(size)
        side = table["side"].to_numpy()
        left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        alone = table["same"][0].as_py()
        right = left if alone else right
        counts, found = np.zeros(len(ids), dtype=np.int64), []

        def near(x: np.ndarray, y: np.ndarray, k: int) -> np.ndarray:
            p, q = turned[x, edges[k]:edges[k + 1]], turned[y, edges[k]:edges[k + 1]]
            budget = (2 - 2 * cosine) * (edges[k + 1] - edges[k]) / size + 1e-9
            return (p ** 2).sum(1)[:, None] + (q ** 2).sum(1) - 2 * p @ q.T <= budget

        for i in range(0, len(left), TILE):
            for j in range(i if alone else 0, len(right), TILE):
                x, y = left[i:i + TILE], right[j:j + TILE]
                linked = near(x, y, block)
                if alone and i == j:
                    linked &= np.triu(np.ones(linked.shape, dtype=bool), 1)
                rows, columns = linked.any(axis=1), linked.any(axis=0)
                x, y, linked = x[rows], y[columns], linked[np.ix_(rows, columns)]
                linked &= units[x] @ units[y].T >= cosine
                for k in range(block):  # a pair counts in the first block that finds it
                    if linked.any():
                        linked &= ~near(x, y, k)
                counts[x] += linked @ copies[y]
                counts[y] += copies[x] @ linked
                a, b = spanning_links(linked)
                both = np.concatenate((x, y))
                found.append(np.stack((ids[both[a]], ids[both[b]])))
        some = np.flatnonzero(counts)
        links = np.concatenate([*found, np.zeros((2, 0), np.int64)], axis=1)
        return pa.table({"a": pa.array(np.concatenate((ids[some], links[0]))),
                         "b": pa.array(np.concatenate((ids[some], links[1])), mask=np.arange(len(some) + links.shape[1]) < len(some)),
                         "n": pa.array(np.concatenate((counts[some], np.zeros(links.shape[1], np.int64))))})
    return run


def task_rows(classes: DataFrame, slabs: DataFrame) -> DataFrame:
    """The vectors of each task: a row for each vector and chunk that it meets."""
    key = ["size", "block", "slab"]
    chunks = slabs.groupBy(*key).agg(F.ceil(F.count("*") / CHUNK).alias("n"))
    dealt = slabs.join(chunks, key)
    for name, step in (("n_before", 1), ("n_after", -1)):
        dealt = dealt.join(chunks.select("size", "block", (F.col("slab") + step).alias("slab"), F.col("n").alias(name)), key, "left")
    dealt = dealt.withColumn("c", F.expr("pmod(xxhash64(vec_id), n)"))
    # Chunks of a slab by each other (from = slab, to = slab), and by those of the next slab.
    parts = F.expr("""flatten(array(
        transform(sequence(c, n - 1), j -> struct(0 AS side, false AS next, slab AS low, c AS i, j AS j)),
        transform(filter(sequence(0L, c), i -> i < c), i -> struct(1 AS side, false AS next, slab AS low, i AS i, c AS j)),
        transform(filter(sequence(0L, coalesce(n_after, 0L)), j -> j < n_after), j -> struct(0 AS side, true AS next, slab AS low, c AS i, j AS j)),
        transform(filter(sequence(0L, coalesce(n_before, 0L)), i -> i < n_before), i -> struct(1 AS side, true AS next, slab - 1 AS low, i AS i, c AS j))))""")
    return (dealt.select("vec_id", "size", "block", F.explode(parts).alias("p")).select("vec_id", "size", "block", "p.*")
            .withColumn("same", F.expr("NOT next AND i = j")).join(classes, "vec_id"))


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding``).

    Vectors of equal length link when their cosine reaches ``cosine``. A vector that is NULL, empty,
    zero or has a NULL or non-finite component links with nothing. Equal vectors are compared once
    and link with each other. ``component_id`` is the smallest id that links lead to.
    """
    scratch = Scratch(vectors.sparkSession, "vector-links")
    if vectors.schema["embedding"].dataType.elementType != FloatType():
        vectors = vectors.withColumn("embedding", F.col("embedding").cast("array<double>"))
    vectors = vectors.select("vec_id", "embedding")
    classes = scratch.write(vectors.where(USABLE).groupBy("embedding").agg(
        F.min("vec_id").cast("long").alias("vec_id"), F.count("*").alias("copies")), "classes")
    slabs = scratch.write(classes.select("vec_id", "embedding").mapInArrow(
        _slabs(cosine), "vec_id long, size int, block int, slab int"), "slabs")

    tasks = task_rows(classes, slabs)
    found = scratch.write(tasks.groupBy("size", "block", "low", "next", "i", "j").applyInArrow(
        _task_links(cosine), "a long, b long, n long"), "links")
    counts = found.where("b IS NULL").groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("others"))
    groups = components(found.where("b IS NOT NULL").select("a", "b"), scratch).withColumnRenamed("node", "vec_id")
    named = (classes.join(counts, "vec_id", "left").join(groups, "vec_id", "left")
             .select("embedding", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "vec_id").alias("component_id")))
    out = vectors.join(named, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").cast("long").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_links(spark: SparkSession, tables: str) -> DataFrame:
    """Links and groups of all stored embeddings."""
    return link_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
