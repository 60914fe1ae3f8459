"""Connected components of a link table, and the intermediate tables such loops write."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.session import remove_own_path, workspace


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark) -> None:
    """Let rows reach Python in batches of at most 4 MB, unless the session has a limit of its own.

    Spark only counts rows by default, and 10,000 documents at a time take hundreds of MB in each task.
    The limit stays set, as an operator's result is computed when its caller reads it."""
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "4m")


class Scratch:
    """Intermediate tables of one operator run, under the shared checkpoint folder.

    A written table cuts the lineage: losing an executor costs a read, not the whole run.
    ``drop`` removes tables that this object wrote and nothing reads any more, and ``drop_others`` all but
    those named. With ``tidy``, the shuffle files of a write go as soon as it is done.
    """

    def __init__(self, spark, job: str, tidy: bool = False):
        self.spark, self.root, self.paths, self.tidy = spark, workspace(spark, job), {}, tidy

    def write(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{len(self.paths)}-{name}"
        before = self.spark.conf.get(SHUFFLE_CLEANUP, "false")
        self.spark.conf.set(SHUFFLE_CLEANUP, "true" if self.tidy else before)
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(table)] = (path, table)
        return table

    def drop(self, *tables: DataFrame) -> None:
        for table in tables:
            if path := self.paths.get(id(table), ("", None))[0]:
                remove_own_path(self.spark, path)

    def drop_others(self, *tables: DataFrame) -> None:
        self.drop(*(table for _, table in self.paths.values() if not any(table is kept for kept in tables)))


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``): the smallest node reachable.

    Alternates two star contractions: hang every larger neighbour of a node, then every smaller
    one, on the smallest node around it. The table never grows, a node with very many links is
    reduced by a partial minimum, and the number of rounds is logarithmic in practice. Links with
    a NULL end and links of a node with itself are ignored.
    """
    links = scratch.write(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(least, "a")
        small = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            joined.select("a", F.col("m").alias("b"))).where("a != b").distinct()
        after = scratch.write(small, "stars")
        now = after.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        scratch.drop(links)
        links = after
        if now == state:
            break
        state = now
    return (links.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))


def spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few links that connect the same nodes as the matrix ``linked`` (rows by columns) does.

    Nodes are numbered rows first, then columns. Each linked node but the first of its group comes
    back once, with the group's first node.
    """
    rows, columns = linked.shape
    over, under = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    part = linked[np.ix_(over, under)]
    if not part.size:
        return over, over
    a, b = over.copy(), np.full(len(under), rows + columns)
    while True:
        b = np.minimum(b, np.where(part, a[:, None], rows + columns).min(axis=0))
        low = np.minimum(a, np.where(part, b, rows + columns).min(axis=1))
        if (low == a).all():
            break
        a = low
    node, first = np.concatenate((over, rows + under)), np.concatenate((a, b))
    return node[node != first], first[node != first]
