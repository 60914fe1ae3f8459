"""Mending a history whose periods overlap, so that it can be linked again without a purge.

At each instant the version that started last holds; when it ends, an older one that is still valid
resumes. The result follows from three facts about a key's versions in order of their starts:

* a version holds from its start until it ends or the next one starts;
* after it ends, something can resume only before the next start, and only if an earlier version
  reaches further (a *gap*);
* only versions that a later one interrupts (*wide* ones) can resume.

Gaps and wide versions are found with running extremes, which spread a key with very many versions
over many tasks, and only these few rows are joined. Clean histories pass through without a join of
versions at all.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from custodia.functions.timeparse import trunc_month
from custodia.operators.temporal import END, START, VersionedTable
from custodia.operators.windows import running_extreme


def _one_per_start(vt: VersionedTable) -> DataFrame:
    """History versions with a real period before the key's current row: one for each start, the
    longest, then the first by its other columns."""
    keys = list(vt.keys)
    others = [F.col(c).asc_nulls_first() for c in vt.columns if c not in (START, END)]
    first = Window.partitionBy(*keys, START).orderBy(F.desc(END), *others)
    live = vt.current.groupBy(*keys).agg(F.min(START).alias("_live"))
    return (vt.history.filter(F.col(END) > F.col(START)).distinct()
            .withColumn("_n", F.row_number().over(first)).filter(F.col("_n") == 1).drop("_n")
            .join(live, keys, "left")
            .filter(F.col("_live").isNull() | (F.col(START) < F.col("_live")))
            .withColumn(END, F.least(END, "_live")).drop("_live"))


def repair_history(vt: VersionedTable) -> VersionedTable:
    """``vt`` with a history that passes the period check; ``current`` stays as it is.

    A version keeps the periods in which it holds, one row for each, and is dropped if it never
    holds. Versions with a NULL or empty period are dropped, copies count once and gaps stay. From
    the start of a key's current row on, no history version holds. Repairing twice changes nothing
    more. NULL keys have no history.
    """
    keys = list(vt.keys)
    month = trunc_month(F.col(START))
    rows = running_extreme(_one_per_start(vt), keys, [START], F.col(START), "_next", bucket=month,
                           agg="min", frame="before", reverse=True)
    rows = running_extreme(rows, keys, [START], F.col(END), "_reach", bucket=month, agg="max",
                           frame="before")
    held = rows.withColumn(END, F.least(END, "_next"))
    gaps = (rows.filter((F.col("_reach") > F.col(END))
                        & (F.col("_next").isNull() | (F.col("_next") > F.col(END))))
            .select(*keys, F.col(START).alias("_start"), F.col(END).alias("_from"),
                    F.col("_next").alias("_to")))
    wide = rows.filter(F.col("_next") < F.col(END)).drop("_next", "_reach")
    # In a gap, the version that started last resumes first; an older one follows if it reaches further.
    newer = (Window.partitionBy(*keys, "_start").orderBy(F.desc(START))
             .rowsBetween(Window.unboundedPreceding, -1))
    resumed = (wide.join(gaps, keys)
               .filter((F.col(START) < F.col("_start")) & (F.col(END) > F.col("_from")))
               .withColumn("_from", F.greatest("_from", F.max(END).over(newer)))
               .withColumn(END, F.least(END, "_to")).filter(F.col("_from") < F.col(END))
               .withColumn(START, F.col("_from")))
    mended = held.select(*vt.columns).unionByName(resumed.select(*vt.columns))
    return replace(vt, history=mended, pending=None)
