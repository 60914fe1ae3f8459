"""Merging a feed of edits into a versioned table.

Each edit carries the full new image of the edited columns and a commit time as text. An
edit is rejected when its time does not parse (``bad_time``), its key has no current row
(``unknown_key``) or it is not strictly later than the key's current start at the moment
it is applied (``stale``). Applied edits set the edited columns, ``modified_date`` and
``sys_start`` to the edit's instant, and close the version they replace.

Edits of one key are applied in a fixed order, but the outcome has a closed form, so no
per-key loop or state machine is needed:

* In time order (batch merge), an edit applies exactly when its instant is later than the
  key's starting ``sys_start`` and it has the least change id among the key's edits with
  that instant.
* In arrival order (stream), an edit applies exactly when its instant is later than the
  starting ``sys_start`` and every earlier valid edit of the key.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.functions.timeparse import parse_commit_time, trunc_month
from custodia.operators.temporal import END, START, VersionedTable
from custodia.operators.windows import running_extreme
from custodia.session import workspace, write_table

EDITED_COLUMNS = ["first_name", "last_name", "email_address", "email_promotion"]
REJECT_COLUMNS = ["change_id", "business_entity_id", "reason"]


def _classify(vt: VersionedTable, changes: DataFrame, order: str) -> DataFrame:
    keys = list(vt.keys)
    upd = (changes.filter(F.col("op") == "UPDATE")
           .withColumn("instant", parse_commit_time(F.col("commit_time"))))
    starts = vt.current.select(*keys, F.col(START).alias("_s0"))
    j = upd.join(starts, keys, "left")
    usable = F.col("instant").isNotNull() & F.col("_s0").isNotNull()
    cand = j.filter(usable)
    if order == "time":
        # The first edit of each (key, instant) by change id; a partial aggregate, so many
        # deliveries of one hot edit are reduced before the shuffle.
        firsts = cand.groupBy(*keys, "instant").agg(F.min("change_id").alias("_first_id"))
        cand = (cand.join(firsts, [*keys, "instant"])
                .withColumn("_applies", (F.col("instant") > F.col("_s0"))
                            & (F.col("change_id") == F.col("_first_id")))
                .drop("_first_id"))
    else:
        cand = running_extreme(cand, keys, ["change_id"], F.col("instant"), "_prior",
                               bucket=F.floor(F.col("change_id") / F.lit(1 << 20)),
                               agg="max", frame="before")
        later = F.coalesce(F.col("instant") > F.col("_prior"), F.lit(True))
        cand = cand.withColumn("_applies", (F.col("instant") > F.col("_s0")) & later)
    rest = j.filter(~usable).withColumn("_applies", F.lit(False))
    allc = cand.unionByName(rest, allowMissingColumns=True)
    reason = (F.when(F.col("instant").isNull(), F.lit("bad_time"))
              .when(F.col("_s0").isNull(), F.lit("unknown_key"))
              .when(~F.col("_applies"), F.lit("stale")))
    return allc.withColumn("reason", reason)


def classify_changes(vt: VersionedTable, changes: DataFrame, order: str = "time") -> DataFrame:
    """Each edit with its ``instant``, the edited columns and the ``reason`` for which it is rejected,
    NULL if it applies."""
    return _classify(vt, changes, order).select(*REJECT_COLUMNS, "instant", *EDITED_COLUMNS)


def merge_changes(vt: VersionedTable, changes: DataFrame,
                  order: str = "time") -> tuple[VersionedTable, DataFrame]:
    """Apply ``changes`` (``op``, key, edited columns, ``commit_time`` text, ``change_id``)
    to ``vt``. ``order`` is ``"time"`` for the batch merge (per key by instant, then id) or
    ``"arrival"`` for change-id order. Returns the new table and the rejected edits with
    their reason. Read the rejects before the new table is saved: both rest on a folder of
    classified edits, with names and addresses in it, that goes away then."""
    # The classified edits feed the rejects, the new current rows and the closed versions;
    # writing them once keeps each of those from re-running the classification.
    folder = workspace(changes.sparkSession, "classified-edits")
    classified = write_table(classify_changes(vt, changes, order), folder)
    rejects = classified.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    new = apply_edits(vt, classified.filter(F.col("reason").isNull()))
    return replace(new, scratch=(*vt.scratch, folder)), rejects


def apply_edits(vt: VersionedTable, applied: DataFrame) -> VersionedTable:
    """``vt`` after edits that all apply, as ``classify_changes`` returns them."""
    keys = list(vt.keys)
    applied = applied.select(*keys, "change_id", "instant", *EDITED_COLUMNS)
    # Under either order the applied instants of a key increase strictly; each applied
    # version ends where the next applied one starts.
    applied = running_extreme(applied, keys, ["instant"], F.col("instant"), "_next",
                              bucket=trunc_month(F.col("instant")), agg="min",
                              frame="before", reverse=True)
    first = applied.groupBy(*keys).agg(F.min("instant").alias("_first"),
                                       F.max(F.struct("instant", *EDITED_COLUMNS)).alias("_last"))
    cols = vt.columns
    cur = vt.current.join(first, keys, "left")
    hit = F.col("_first").isNotNull()
    new_cur = cur.select(*[
        (F.when(hit, F.col(f"_last.{c}")).otherwise(F.col(c)) if c in EDITED_COLUMNS
         else F.when(hit, F.col("_last.instant")).otherwise(F.col(c)) if c in ("modified_date",
                                                                          START)
         else F.col(c)).alias(c) for c in cols])
    closed_original = cur.filter(hit).select(
        *[(F.col("_first") if c == END else F.col(c)).alias(c) for c in cols])
    base = vt.current.select(*keys, *[c for c in cols if c not in EDITED_COLUMNS
                                      and c not in keys and c not in ("modified_date", START,
                                                                      END)])
    closed_applied = (applied.filter(F.col("_next").isNotNull()).join(base, keys)
                      .withColumn("modified_date", F.col("instant"))
                      .withColumn(START, F.col("instant"))
                      .withColumn(END, F.col("_next"))
                      .select(*cols))
    closed = closed_original.unionByName(closed_applied)
    if not vt.versioning:
        return replace(vt, current=new_cur)
    pending = closed if vt.pending is None else vt.pending.unionByName(closed)
    return replace(vt, current=new_cur, history=vt.history.unionByName(closed), pending=pending)
