"""Exact top-k search by inner product, with columnar branch and bound.

A task holds a block of candidates in vertical layout, one row per dimension. For each query it adds
up products a few dimensions at a time. What the remaining dimensions can still change is bounded by
the norms of both vectors' rests; candidates that can't reach the k best any more are dropped, and
the survivors compacted. Queries and candidates are both dealt out in blocks, so tasks stay bounded
and every query meets every block once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

K = 5
SCALE = 256
STEP = 8                 # dimensions added at a time
QUERY_BLOCK = 512
CANDIDATE_BLOCK = 8192
EVERY = 50               # rows whose id this divides are queries


def best_of_block(ids: np.ndarray, columns: np.ndarray, rest: np.ndarray, query_id: int, query: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the block's ``k`` best for ``query``, ties to smaller ids.

    ``columns`` is dimensions by candidates; ``rest[s]`` has the candidates' norms from dimension
    ``s * STEP`` on. The query's own row doesn't count.
    """
    alive, left = np.flatnonzero(ids != query_id), np.sqrt(np.append(np.cumsum((query.astype(float) ** 2)[::-1])[::-1], 0))
    score = np.zeros(len(alive), dtype=columns.dtype)
    for s, low in enumerate(range(0, len(query), STEP)):
        part = columns[low:low + STEP]
        score = score + query[low:low + STEP] @ (part if len(alive) == part.shape[1] else part[:, alive])
        high = min(low + STEP, len(query))
        if len(alive) > k and high < len(query):
            slack = left[high] * rest[s + 1][alive] * (1 + 1e-9) + 1
            reach = np.partition(score - slack, len(alive) - k)[len(alive) - k]
            keep = score + slack >= reach
            if keep.sum() < 0.8 * len(alive):
                alive, score = alive[keep], score[keep]
    order = np.lexsort((ids[alive], -score))[:k]
    return ids[alive][order], score[order]


def _search(k: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        size = table["size"][0].as_py()
        values = np.asarray(pa.concat_arrays(table["x"].chunks).flatten()).reshape(-1, size)
        top = float(np.abs(values).max())
        values = values.astype(np.float64 if top * top * size < 2 ** 53 else np.int64)  # both are exact
        ids, asks = table["vec_id"].to_numpy(), table["asks"].to_numpy(zero_copy_only=False)
        columns, held = np.ascontiguousarray(values[~asks].T), ids[~asks]
        squares = np.cumsum((columns.astype(float) ** 2)[::-1], axis=0)[::-1]
        rest = [np.sqrt(squares[s]) for s in range(0, size, STEP)]
        found = [(q, *best_of_block(held, columns, rest, q, v, k)) for q, v in zip(ids[asks].tolist(), values[asks], strict=True)]
        return pa.table({"query_id": pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64)),
                         "vec_id": pa.array(np.concatenate([f[1] for f in found] + [ids[:0]])),
                         "score": pa.array(np.concatenate([f[2] for f in found] + [values[:0, 0]]).astype(np.int64))})
    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``queries`` the ``k`` rows of ``vectors`` with the
    largest inner product, without the row of the same id; fewer if there are fewer.

    Both have ``vec_id long, x array<long>``; scores must fit a long. Only vectors of equal length are
    compared. Ties go to the smaller id.
    """
    number = {name: df.count() for name, df in (("q", queries), ("c", vectors))}
    q_blocks, c_blocks = -(-number["q"] // QUERY_BLOCK) or 1, -(-number["c"] // CANDIDATE_BLOCK) or 1
    place = "pmod(xxhash64(vec_id), {})"
    held = vectors.select("vec_id", "x", F.lit(False).alias("asks"), F.explode(F.expr(f"sequence(0L, {q_blocks - 1}L)")).alias("q"),
                          F.expr(place.format(c_blocks)).alias("c"))
    asked = queries.select("vec_id", "x", F.lit(True).alias("asks"), F.expr(place.format(q_blocks)).alias("q"),
                           F.explode(F.expr(f"sequence(0L, {c_blocks - 1}L)")).alias("c"))
    found = held.unionByName(asked).withColumn("size", F.size("x")).groupBy("size", "q", "c").applyInArrow(
        _search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The nearest embeddings of every fiftieth one, on components in steps of 1/256."""
    usable = "size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    whole = spark.read.parquet(f"{tables}/embeddings.parquet").where(usable).select(
        "vec_id", F.expr(f"transform(embedding, x -> floor({SCALE} * double(x)))").alias("x"))
    return top_k(whole, whole.where(f"vec_id % {EVERY} = 0"))
