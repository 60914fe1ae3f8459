"""k-means on whole numbers, with zone maps over vectors in the order of a space-filling curve.

Each task orders its vectors along a Hilbert curve, so that neighbours in the order are near each other, and
cuts them into small blocks that carry the least and greatest value of each component. Such a box shows which
centroids can be nearest to any vector in it; a block's vectors are compared with these only. The comparison
is exact. The blocks are written once and serve all rounds.

The curve runs through the inner products with the first centroids: vectors that agree in them mostly share
their nearest centroid. Ordering within tasks needs no shuffle, and one vector that fills a third of the table
does no harm.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm.groups import Scratch

SIZE = 64             # components of the vectors that are clustered
SCALE = 64            # steps per unit
CENTROIDS = 16
ROUNDS = 3
LIMIT = 1 << 27       # components are held within this, so that squared distances fit 64 bits
BLOCK = 32            # vectors in a block
CURVE_BITS = 64
LONG = (1 << 63) - 1


def hilbert_order(points: np.ndarray, bits: int) -> np.ndarray:
    """The place on the Hilbert curve of points (rows) whose coordinates have ``bits`` bits.

    Turns coordinates into the curve's index with the exchanges and inversions of Skilling's method.
    """
    axes, one = points.T.astype(np.uint64).copy(), np.uint64(1)
    for high in (one << np.uint64(b) for b in range(bits - 1, 0, -1)):
        low = high - one
        for axis in axes:
            above, swap = (axis & high) != 0, (axes[0] ^ axis) & low
            axis ^= np.where(above, np.uint64(0), swap)
            axes[0] ^= np.where(above, low, swap)
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turn = np.zeros(axes.shape[1], dtype=np.uint64)
    for b in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> np.uint64(b) & one, (one << np.uint64(b)) - one, np.uint64(0))
    axes ^= turn
    place = np.zeros(axes.shape[1], dtype=np.uint64)
    for b in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << one | axis >> np.uint64(b) & one
    return place


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, width)


def _places(centroids: np.ndarray):
    """Adds each vector's place on the curve."""
    axes = centroids[:CURVE_BITS // 4].astype(float)
    bits = min(CURVE_BITS // len(axes), 16)
    reach = np.sqrt((axes ** 2).sum(axis=1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _rows(batch.column(1), centroids.shape[1]).astype(float)
            size = np.sqrt((vectors ** 2).sum(axis=1))[:, None] * reach
            cosines = vectors @ axes.T / np.where(size > 0, size, 1)
            steps = np.clip((cosines + 1) / 2 * (1 << bits), 0, (1 << bits) - 1).astype(np.uint64)
            yield pa.record_batch([*batch.columns, pa.array(hilbert_order(steps, bits).view(np.int64))], names=["vec_id", "x", "place"])
    return run


def _blocks(width: int):
    """Cuts ordered vectors into blocks, with the corners of the box around each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors, starts = _rows(batch.column(1), width), np.arange(0, len(batch), BLOCK)
            edges = np.append(starts, len(batch)).astype(np.int32)
            yield pa.record_batch({
                "ids": pa.ListArray.from_arrays(pa.array(edges), batch.column(0)),
                "x": pa.ListArray.from_arrays(pa.array(edges * width), pa.array(vectors.ravel())),
                "low": pa.FixedSizeListArray.from_arrays(pa.array(np.minimum.reduceat(vectors, starts).ravel()), width).cast(pa.list_(pa.int32())),
                "high": pa.FixedSizeListArray.from_arrays(pa.array(np.maximum.reduceat(vectors, starts).ravel()), width).cast(pa.list_(pa.int32()))})
    return run


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Which centroids (columns) can be nearest to a vector in each box (rows).

    A centroid is out when the one nearest to the box's middle is nearer to the whole box. The difference of
    their squared distances is linear, so it is least in a corner.
    """
    low, high, at = low.astype(float), high.astype(float), centroids.astype(float)
    norms, middle = (at ** 2).sum(axis=1), (low + high) / 2
    rival = (norms - 2 * middle @ at.T).argmin(axis=1)
    out = np.empty((len(low), len(at)), dtype=bool)
    for c in range(len(at)):
        slope = 2 * (at[rival] - at[c])
        least = norms[c] - norms[rival] + np.where(slope > 0, low * slope, high * slope).sum(axis=1)
        out[:, c] = least <= 1e-9 * (norms[c] + norms[rival] + np.abs(slope * np.maximum(np.abs(low), np.abs(high))).sum(axis=1))
    return out


def nearest(vectors: np.ndarray, block: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, ties to the smaller number, and the squared distance."""
    top = max(int(np.abs(vectors).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    exact = np.float64 if 4 * top * top * centroids.shape[1] < 2 ** 53 else np.int64  # both are exact
    vectors, centroids = vectors.astype(exact), centroids.astype(exact)
    possible = candidates(low, high, centroids)
    best, distance = np.zeros(len(vectors), dtype=np.int32), np.full(len(vectors), np.iinfo(np.int64).max)
    for c, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[block, c])
        gap = ((vectors[rows] - centroid) ** 2).sum(axis=1).astype(np.int64)
        nearer = gap < distance[rows]
        best[rows[nearer]], distance[rows[nearer]] = c, gap[nearer]
    return best, distance


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
    width = centroids.shape[1]
    for batch in batches:
        if len(batch):
            vectors = _rows(batch.column(1), width)
            block = np.repeat(np.arange(len(batch)), batch.column(0).value_lengths().to_numpy())
            yield batch.column(0).flatten(), vectors, *nearest(vectors, block, *(_rows(batch.column(k), width) for k in (2, 3)), centroids)


def _sums(centroids: np.ndarray):
    """Each centroid's number of vectors and their sums by component, once for each task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, total = np.zeros(len(centroids), dtype=np.int64), np.zeros(centroids.shape, dtype=np.int64)
        for _, vectors, cluster, _ in _assigned(batches, centroids):
            number += np.bincount(cluster, minlength=len(centroids))
            order = np.argsort(cluster, kind="stable")
            found, starts = np.unique(cluster[order], return_index=True)
            total[found] += np.add.reduceat(vectors[order].astype(np.int64), starts)
        cluster, part = np.divmod(np.arange(total.size), total.shape[1])
        yield pa.record_batch({"cluster": pa.array(cluster), "part": pa.array(part), "n": pa.array(number[cluster]), "total": pa.array(total.ravel())})
    return run


def _distances(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _assigned(batches, centroids):
            yield pa.record_batch([ids, pa.array(cluster), pa.array(distance)], names=["vec_id", "cluster", "distance"])
    return run


def cluster_vectors(vectors: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS, size: int = SIZE, seed: int = 1) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of each usable row of ``vectors``.

    ``vectors`` has ``vec_id long, embedding``; other columns are ignored. Rows are left out whose vector is NULL,
    has another number of components than ``size``, or holds a NULL or non-finite one. Components are rounded down
    to steps of 1/64 and held within 2^27 steps. The first centroids are the ``k`` rows whose id hashes lowest with ``seed``;
    fewer rows give fewer centroids. Each round moves every centroid to the mean of its vectors, rounded down; one
    without vectors stays. Equal distances go to the centroid with the smaller number, repeated rows count each
    time, sums of distances are held within a long, and an empty table gives an empty result.
    """
    scratch = Scratch(vectors.sparkSession, "centroids")
    usable = f"size(embedding) = {size} AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    whole = vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.expr(
        f"transform(embedding, x -> int(greatest(-{LIMIT}L, least({LIMIT}L, floor({SCALE} * double(x))))))").alias("x"))
    first = whole.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), "x").limit(k).collect()
    centroids = np.array([row.x for row in first], dtype=np.int64).reshape(-1, size)
    if not first:
        centroids = np.zeros((1, size), dtype=np.int64)

    blocks = scratch.write(whole.mapInArrow(_places(centroids), "vec_id long, x array<int>, place long").sortWithinPartitions("place")
                           .drop("place").mapInArrow(_blocks(size), "ids array<long>, x array<int>, low array<int>, high array<int>"), "blocks")
    for _ in range(rounds):
        sums = blocks.mapInArrow(_sums(centroids), "cluster long, part long, n long, total long").groupBy("cluster", "part").agg(
            F.sum("n").alias("n"), F.sum("total").alias("total"))
        for row in sums.where("n > 0").collect():  # k times size rows
            centroids[row.cluster, row.part] = row.total // row.n
    found = scratch.write(blocks.mapInArrow(_distances(centroids), "vec_id long, cluster int, distance long"), "distances")

    names = [(c, hashlib.sha256(",".join(map(str, x)).encode()).hexdigest()) for c, x in enumerate(centroids.tolist())]
    inertia = {row.cluster: int(row.inertia) for row in found.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(20, 0)")).alias("inertia")).collect()}
    totals = vectors.sparkSession.createDataFrame([(c, min(inertia.get(c, 0), LONG), min(sum(inertia.values()), LONG), name) for c, name in names],
                                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """All stored embeddings in sixteen clusters."""
    return cluster_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
