"""Running aggregates over ordered groups that stay balanced when one group is huge.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one task, so a
login or entity holding a large share of all rows would stall the job. Here the window runs
per (key, bucket), where the bucket is a coarse, order-preserving function of the ordering
(for example the hour of a timestamp). Each bucket's total comes from an aggregate over the
windowed rows (already partitioned by key and bucket, so it adds no shuffle), the prefix
over earlier buckets from a window over one row per (key, bucket), and the two are combined
by a join back on (key, bucket). The result equals the single-window answer.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _on(cols: Sequence[str], null_safe: bool) -> Column:
    """Join condition between the rows and the renamed (``_p_``) bucket summary."""
    pairs = [(F.col(c), F.col(f"_p_{c}")) for c in cols]
    if null_safe:
        return reduce(lambda a, b: a & b, [x.eqNullSafe(y) for x, y in pairs])
    return reduce(lambda a, b: a & b, [x == y for x, y in pairs])


def running_extreme(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str],
                    value: Column, out: str, bucket: Column, agg: str = "max",
                    frame: str = "before", reverse: bool = False,
                    keys_nullable: bool = False) -> DataFrame:
    """Add ``out`` = ``agg`` (max or min) of ``value`` over the rows of the same group that
    come before the current row in ``order_by`` order (``frame='before'``, strictly earlier
    rows), or up to and including its peers (``frame='through'``). ``reverse`` walks the
    order from the end instead. NULL values are ignored; no earlier value gives NULL.

    ``bucket`` must not decrease along ``order_by`` (ascending): every row of an earlier
    bucket comes before every row of a later one. Group keys are joined with plain equality,
    which keeps the rows in place; pass ``keys_nullable=True`` when a key column can be NULL.
    """
    partition_by, order_by = list(partition_by), list(order_by)
    fn = F.max if agg == "max" else F.min
    pick = F.greatest if agg == "max" else F.least
    order = [F.col(c).desc() if reverse else F.col(c).asc() for c in order_by]
    w = Window.partitionBy(*partition_by, "_bucket").orderBy(*order)
    if frame == "before":
        w = w.rowsBetween(Window.unboundedPreceding, -1)
    else:
        w = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    inner = (df.withColumn("_bucket", bucket).withColumn("_value", value)
             .withColumn("_within", fn("_value").over(w)))
    buckets = inner.groupBy(*partition_by, "_bucket").agg(fn("_value").alias("_bv"))
    bucket_order = F.col("_bucket").desc() if reverse else F.col("_bucket").asc()
    bw = (Window.partitionBy(*partition_by).orderBy(bucket_order)
          .rowsBetween(Window.unboundedPreceding, -1))
    keys = partition_by + ["_bucket"]
    prior = buckets.select(*[F.col(c).alias(f"_p_{c}") for c in keys],
                           fn("_bv").over(bw).alias("_prior"))
    joined = inner.join(prior, _on(keys, keys_nullable), "left")
    return joined.select(*df.columns, pick(F.col("_within"), F.col("_prior")).alias(out))
