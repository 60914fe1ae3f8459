"""System-versioned tables: a current table and a history of closed versions.

Every row carries a validity period ``[sys_start, sys_end)``; the open end is
``9999-12-31 23:59:59.999999``. Each write is a pure function from one ``VersionedTable``
to the next: matched rows get new versions in ``current`` and their old versions are closed
at the statement's commit time and added to ``history``. All rows of one statement share
the commit time; a matched row gets a new version even when its value does not change.

Reads of the past ("as of") union current and history and keep the versions whose period
contains the instant. Filters on the period columns are pushed below the union into both
Parquet scans.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from custodia.functions.timeparse import open_end, trunc_month, ts_lit

START, END = "sys_start", "sys_end"
BACKFILL_START = "2010-01-01 00:00:00"


@dataclass(frozen=True)
class VersionedTable:
    """``current`` and ``history`` share one schema (data columns, then the period).
    ``pending`` holds the history rows added since the table was last saved; every current row
    changed since then has its old version among them. ``scratch`` names folders that the unsaved
    changes read, to be removed once they are saved."""

    current: DataFrame
    history: DataFrame
    keys: tuple[str, ...]
    versioning: bool = True
    pending: DataFrame | None = None
    scratch: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.current.columns)

    @property
    def data_columns(self) -> list[str]:
        return [c for c in self.current.columns if c not in (START, END)]


def _as_ts(ts) -> Column:
    if isinstance(ts, Column):
        return ts
    return ts_lit(str(ts))


def add_period(df: DataFrame, start: str = BACKFILL_START) -> DataFrame:
    """Add the period columns: existing rows are valid from ``start`` with an open end."""
    return df.withColumns({START: ts_lit(start), END: open_end()})


def enable_versioning(df: DataFrame, keys: Sequence[str], history: DataFrame | None = None,
                      check: bool = True) -> VersionedTable:
    """Link a history to a table with period columns: a new empty one, or an existing one
    when versioning is switched back on. With ``check``, refuses to link when the period
    consistency check finds any violation."""
    hist = history if history is not None else df.limit(0)
    vt = VersionedTable(df, hist.select(*df.columns), tuple(keys), True)
    if check:
        bad = check_consistency(vt)
        if bad.limit(1).count() > 0:
            raise ValueError("period consistency check failed; history not linked")
    return vt


def disable_versioning(vt: VersionedTable) -> VersionedTable:
    """Unlink history; both tables and the period columns remain."""
    return replace(vt, versioning=False)


def purge_history(vt: VersionedTable) -> VersionedTable:
    """Erase all history, leaving current rows alone. Refused while versioning is on."""
    if vt.versioning:
        raise ValueError("switch versioning off before purging history")
    empty = vt.history.limit(0)
    return replace(vt, history=empty, pending=None)


def scan_current(vt: VersionedTable, with_period: bool = False) -> DataFrame:
    """Current rows; the period columns are hidden unless asked for."""
    return vt.current if with_period else vt.current.select(*vt.data_columns)


def scan_history(vt: VersionedTable) -> DataFrame:
    return vt.history


def versions(vt: VersionedTable, collapse: bool = True) -> DataFrame:
    """Every stored version; exact copies collapse into one unless ``collapse`` is False."""
    allv = vt.current.unionByName(vt.history)
    return allv.distinct() if collapse else allv


def valid_at(ts) -> Column:
    t = _as_ts(ts)
    return (F.col(START) <= t) & (t < F.col(END))


def as_of(vt: VersionedTable, ts) -> DataFrame:
    """The versions valid at ``ts``: ``sys_start <= ts < sys_end``. An instant on a boundary
    belongs to the newer version; inverted periods are never valid."""
    t = _as_ts(ts)
    cur = vt.current.filter(valid_at(t))
    hist = vt.history.filter(valid_at(t))
    return cur.unionByName(hist).distinct()


def state_at(vt: VersionedTable, ts) -> DataFrame:
    """One row per key: its valid version at ``ts``, the one with the greatest start where
    stored history overlaps. A partial aggregate, so a key with many versions is reduced
    on the map side."""
    cols = vt.columns
    ordered = [START] + [c for c in cols if c != START]
    best = F.max(F.struct(*[F.col(c) for c in ordered])).alias("_v")
    return (as_of(vt, ts).groupBy(*vt.keys).agg(best)
            .select(*[F.col(f"_v.{c}").alias(c) for c in cols]))


def versions_between(vt: VersionedTable, t1, t2) -> DataFrame:
    """Versions valid at some instant of ``[t1, t2)``, exact copies collapsed."""
    a, b = _as_ts(t1), _as_ts(t2)
    cond = (F.col(START) < b) & (F.col(END) > a) & (F.col(END) >= F.col(START))
    return vt.current.filter(cond).unionByName(vt.history.filter(cond)).distinct()


def _new_versions(vt: VersionedTable, hit: Column, assignments: Mapping[str, Column],
                  commit_ts) -> tuple[DataFrame, DataFrame]:
    """(current after the statement, history rows it closes) for rows where ``hit``."""
    c = _as_ts(commit_ts)
    flagged = vt.current.withColumn("_hit", F.coalesce(hit, F.lit(False)))
    guard = F.when(F.col("_hit") & (F.col(START) > c),
                   F.raise_error(F.lit("commit time is earlier than a matched row's start")))
    cols = []
    for name in vt.columns:
        if name == START:
            expr = F.when(F.col("_hit"), F.coalesce(guard.cast("timestamp_ntz"), c)).otherwise(
                F.col(START))
        elif name in assignments:
            expr = F.when(F.col("_hit"), assignments[name]).otherwise(F.col(name))
        else:
            expr = F.col(name)
        cols.append(expr.alias(name))
    new_current = flagged.select(*cols)
    closed = (flagged.filter(F.col("_hit"))
              .select(*[(c if n == END else F.col(n)).alias(n) for n in vt.columns]))
    return new_current, closed


def _with_history(vt: VersionedTable, new_current: DataFrame, closed: DataFrame) -> VersionedTable:
    if not vt.versioning:
        return replace(vt, current=new_current)
    pending = closed if vt.pending is None else vt.pending.unionByName(closed)
    return replace(vt, current=new_current, history=vt.history.unionByName(closed),
                   pending=pending)


def versioned_update(vt: VersionedTable, where: Column, assignments: Mapping[str, Column],
                     commit_ts) -> VersionedTable:
    """``UPDATE current SET ... WHERE ...`` on a versioned table. The predicate and the new
    values are evaluated against the old row in one projection; a NULL predicate is false.
    Fails if ``commit_ts`` is earlier than a matched row's start."""
    new_current, closed = _new_versions(vt, where, assignments, commit_ts)
    return _with_history(vt, new_current, closed)


def _differs(a: Column, b: Column, null_safe: bool) -> Column:
    return ~a.eqNullSafe(b) if null_safe else (a.isNotNull() & b.isNotNull() & (a != b))


def changed_since(vt: VersionedTable, ts, cols: Sequence[str],
                  null_safe: bool = False) -> DataFrame:
    """Current rows joined to their state at ``ts`` where any of ``cols`` differs: key,
    then ``<col>_then`` and ``<col>_now`` for each column. Keys only in history, or
    created after ``ts``, are absent. By default a change to or from NULL is not a
    difference."""
    past = state_at(vt, ts).select(*vt.keys, *[F.col(c).alias(f"{c}_then") for c in cols])
    now = vt.current.select(*vt.keys, *[F.col(c).alias(f"{c}_now") for c in cols])
    diff = reduce(lambda x, y: x | y,
                  [_differs(F.col(f"{c}_then"), F.col(f"{c}_now"), null_safe) for c in cols])
    out = []
    for c in cols:
        out += [f"{c}_then", f"{c}_now"]
    return past.join(now, list(vt.keys)).filter(diff).select(*vt.keys, *out)


def repair_from(vt: VersionedTable, ts, cols: Sequence[str], commit_ts,
                null_safe: bool = False) -> VersionedTable:
    """Reset ``cols`` of current rows to their values at ``ts`` where they differ (an update
    from a join). Keys only in history are not revived and newer keys are left alone; the
    repair is itself versioned, so running it twice changes nothing the second time."""
    past = state_at(vt, ts).select(*vt.keys, *[F.col(c).alias(f"_then_{c}") for c in cols])
    joined = vt.current.join(past, list(vt.keys), "left")
    hit = reduce(lambda x, y: x | y,
                 [_differs(F.col(f"_then_{c}"), F.col(c), null_safe) for c in cols])
    joined_vt = replace(vt, current=joined.select(*vt.columns, *[f"_then_{c}" for c in cols]))
    new_current, closed = _new_versions(joined_vt, hit,
                                        {c: F.col(f"_then_{c}") for c in cols}, commit_ts)
    return _with_history(vt, new_current.select(*vt.columns), closed.select(*vt.columns))


def diff_between(vt: VersionedTable, t1, t2, compare: Sequence[str] | None = None) -> DataFrame:
    """Keys whose state differs between ``t1`` and ``t2``: ``added``, ``removed`` or
    ``changed`` (any compared column differs, NULL equal to NULL)."""
    compare = list(compare) if compare is not None else [
        c for c in vt.data_columns if c not in vt.keys]
    a = state_at(vt, t1).select(*vt.keys, *[F.col(c).alias(f"_a_{c}") for c in compare],
                                F.lit(True).alias("_in_a"))
    b = state_at(vt, t2).select(*vt.keys, *[F.col(c).alias(f"_b_{c}") for c in compare],
                                F.lit(True).alias("_in_b"))
    j = a.join(b, list(vt.keys), "full_outer")
    changed = reduce(lambda x, y: x | y,
                     [~F.col(f"_a_{c}").eqNullSafe(F.col(f"_b_{c}")) for c in compare])
    change = (F.when(F.col("_in_a").isNull(), F.lit("added"))
              .when(F.col("_in_b").isNull(), F.lit("removed"))
              .when(changed, F.lit("changed")))
    return j.select(*vt.keys, change.alias("change")).filter(F.col("change").isNotNull())


def check_consistency(vt: VersionedTable) -> DataFrame:
    """Versions breaking the period rules, as (keys..., sys_start, sys_end, rule):

    * ``null_bound``: a period bound is NULL;
    * ``inverted``: the period ends before it starts;
    * ``overlap``: among a key's well-formed versions ordered by (start, end), an earlier
      one ends after this one starts (a running maximum, so a long version covering two
      short ones reports both);
    * ``duplicate_current``: a key appears more than once in the current table.

    Gaps are allowed. Both tables are read once: the running maximum, and the number of current rows,
    are computed per (key, month of start) and carried from month to month in a small summary, so a key
    with a very long history does not end up in one task. Keys are taken as never NULL.
    """
    keys = list(vt.keys)
    rows = (vt.current.select(*keys, START, END, F.lit(1).alias("_current"))
            .unionByName(vt.history.select(*keys, START, END, F.lit(0).alias("_current"))))
    good = F.col(END) >= F.col(START)
    month = F.coalesce(trunc_month(F.col(START)), ts_lit(BACKFILL_START))
    earlier = (Window.partitionBy(*keys, "_month").orderBy(START, END)
               .rowsBetween(Window.unboundedPreceding, -1))
    rows = (rows.withColumn("_month", month).withColumn("_end", F.when(good, F.col(END)))
            .withColumn("_within", F.max("_end").over(earlier)))
    # Taking the month's maximum from the window's result lets both uses of ``rows`` share one shuffle.
    months = rows.groupBy(*keys, "_month").agg(F.max(F.greatest("_within", "_end")).alias("_end"),
                                               F.sum("_current").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.select(*keys, "_month", F.max("_end").over(before).alias("_prior"),
                           F.sum("_n").over(Window.partitionBy(*keys)).alias("_rows"))
    broken = F.array(
        F.when(F.col(START).isNull() | F.col(END).isNull(), F.lit("null_bound")),
        F.when(F.col(END) < F.col(START), F.lit("inverted")),
        F.when(good & (F.greatest("_within", "_prior") > F.col(START)), F.lit("overlap")),
        F.when((F.col("_current") == 1) & (F.col("_rows") > 1), F.lit("duplicate_current")))
    return (rows.join(months, [*keys, "_month"])
            .select(*keys, START, END, F.explode(F.array_compact(broken)).alias("rule")).distinct())
