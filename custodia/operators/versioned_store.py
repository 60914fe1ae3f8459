"""Saving a versioned table as generations of Parquet files.

Parquet files cannot be changed in place, so each saved write is a new generation::

    <root>/history/gen=N/   history rows added by write N (or all history, after a rewrite)
    <root>/current/gen=N/   the current table after write N
    <root>/_state/gen=N.json  written last; a generation without it was never committed

A store with ``buckets`` splits the current table by a hash of its key. A write then only saves the
buckets in which it changed a row (``current/gen=N/bucket=B``); the state names the generation that
holds each bucket. Many small writes leave many small history files, which ``merge_history`` joins.

``commit_series`` saves many commits at once. Each is a generation of its own, but its ``current/gen=N/``
only holds the rows that it changed; ``merge_history`` writes the current table whole again.

A store may start from existing tables (``base_current``, ``base_history``) that it reads but never
rewrites. One writer at a time is assumed; a retried write simply produces the next generation.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from custodia.functions.timeparse import open_end
from custodia.operators.temporal import END, START, VersionedTable
from custodia.session import list_dirs, list_files, read_text, remove_own_path, write_table, write_text


class VersionedStore:
    def __init__(self, spark: SparkSession, root: str, schema: StructType, keys,
                 base_current: str | None = None, base_history: str | None = None,
                 buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = tuple(keys)
        self.base_current = base_current
        self.base_history = base_history
        self.buckets = buckets
        self._written: list[str] = []
        self._partly_loaded = False

    # -- state -------------------------------------------------------------------------
    def _state_path(self, gen: int) -> str:
        return f"{self.root}/_state/gen={gen}.json"

    def generation(self) -> int:
        return max((int(f[4:-5]) for f in list_files(self.spark, f"{self.root}/_state")
                    if f.startswith("gen=") and f.endswith(".json")), default=0)

    def state(self, gen: int | None = None) -> dict:
        gen = self.generation() if gen is None else gen
        text = read_text(self.spark, self._state_path(gen)) if gen else None
        if text:
            return json.loads(text)
        return {"versioning": True, "history_from": 1, "base_history": True}

    def _current_paths(self, gen: int, state: dict) -> dict[int | None, str]:
        """Where the current table lies: by bucket, or as one folder under None."""
        held = state.get("current", gen)
        if isinstance(held, dict):
            return {int(b): f"{self.root}/current/gen={g}/bucket={b}" for b, g in held.items()}
        return {None: f"{self.root}/current/gen={held}"} if held else {}

    def _history_paths(self, gen: int, state: dict) -> list[str]:
        gens = [*state.get("merged", []), *range(int(state.get("history_from", 1)), gen + 1)]
        stored = set(list_dirs(self.spark, f"{self.root}/history"))
        return [f"{self.root}/history/gen={g}" for g in gens if f"gen={g}" in stored]

    def _read(self, *paths: str) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def _buckets_of(self, rows: DataFrame) -> list[int]:
        return [r.bucket for r in rows.select(self._bucket().alias("bucket")).distinct().collect()]

    # -- reading ------------------------------------------------------------------------
    def _read_generations(self, part: str, gens: range) -> DataFrame:
        """Rows of ``history`` or ``current`` saved by these writes, with their number as ``gen``."""
        stored = set(list_dirs(self.spark, f"{self.root}/{part}"))
        paths = [f"{self.root}/{part}/gen={g}" for g in gens if f"gen={g}" in stored]
        if not paths:
            return self._read().withColumn("gen", F.lit(0))
        schema = StructType([*self.schema.fields, StructField("gen", IntegerType())])
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/{part}").parquet(*paths)

    def _with_changes(self, current: DataFrame, gens: range) -> DataFrame:
        """``current`` after a series of commits: the rows of a key are those saved by the last commit that
        closed a version of it."""
        last = self._read_generations("history", gens).groupBy(*self.keys).agg(F.max("gen").alias("gen"))
        changed = self._read_generations("current", gens).join(last, [*self.keys, "gen"], "left_semi").drop("gen")
        return current.join(last, list(self.keys), "left_anti").unionByName(changed)

    def load(self, touching: DataFrame | None = None, gen: int | None = None) -> VersionedTable:
        """The stored table. With ``touching``, a table of keys, a store with buckets reads only the
        buckets of its current table in which these keys lie; what is then committed may change
        rows of these keys only. ``gen`` reads an earlier generation, as long as its files are kept."""
        gen = self.generation() if gen is None else gen
        st = self.state(gen)
        paths = self._current_paths(gen, st)
        since = st.get("changes_from")
        self._partly_loaded = touching is not None and None not in paths and bool(paths) and not since
        if self._partly_loaded:
            wanted = set(self._buckets_of(touching))
            paths = {b: p for b, p in paths.items() if b in wanted}
        if st.get("current", gen) == 0 and self.base_current:
            current = self._read(self.base_current)
        else:
            current = self._read(*paths.values())
        if since:
            current = self._with_changes(current, range(since, gen + 1))
        history = self._read(*self._history_paths(gen, st))
        if st.get("base_history", True) and self.base_history:
            history = self._read(self.base_history).unionByName(history)
        cols = [f.name for f in self.schema.fields]
        return VersionedTable(current.select(*cols), history.select(*cols), self.keys,
                              bool(st.get("versioning", True)))

    # -- writing ------------------------------------------------------------------------
    def _save(self, rows: DataFrame, path: str) -> None:
        rows.write.mode("overwrite").parquet(path)
        self._written.append(path)

    def _save_current(self, current: DataFrame, gen: int, changed: list[int] | None, held) -> int | dict:
        """Save the current table, or only its ``changed`` buckets; returns what the state says of it."""
        path = f"{self.root}/current/gen={gen}"
        if not self.buckets:
            self._save(current, path)
            return gen
        rows = current.withColumn("bucket", self._bucket())
        kept = {}
        if changed is not None:
            rows = rows.filter(F.col("bucket").isin(changed))
            kept = {b: g for b, g in held.items() if int(b) not in changed}
        # Rebalancing keeps a bucket's files few, and splits a bucket that is too large for one task.
        rows.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
        new = [d[7:] for d in list_dirs(self.spark, path) if d.startswith("bucket=")]
        self._written += [f"{path}/bucket={b}" for b in new]
        return kept | {b: gen for b in new}

    def commit(self, vt: VersionedTable, rewrite_history: bool = False,
               drop_base_history: bool = False, meta: dict | None = None) -> VersionedTable:
        """Save ``vt`` as the next generation: its pending history rows (or, with
        ``rewrite_history``, its whole history), then its current table, then the state.
        ``meta`` adds entries to the committed state (for example a stream's batch id).

        A store with buckets takes the keys of the pending rows as those whose current rows changed."""
        gen = self.generation() + 1
        prev = self.state(gen - 1)
        cols = [f.name for f in self.schema.fields]
        hist_path = f"{self.root}/history/gen={gen}"
        held, changed = prev.get("current", gen - 1), None
        if self._partly_loaded and (rewrite_history or vt.pending is None):
            raise ValueError("a table of which only some buckets were loaded can't be saved as a whole")
        if rewrite_history:
            self._save(vt.history.select(*cols), hist_path)
        elif vt.pending is not None:
            self._save(vt.pending.select(*cols), hist_path)
            if self.buckets and isinstance(held, dict) and not prev.get("changes_from"):
                changed = self._buckets_of(self._read(hist_path))
        current = held if changed == [] else self._save_current(vt.current.select(*cols), gen, changed, held)
        state = {
            "versioning": vt.versioning,
            "current": current,
            "merged": [] if rewrite_history else prev.get("merged", []),
            "history_from": gen if rewrite_history else int(prev.get("history_from", 1)),
            "base_history": (not (rewrite_history or drop_base_history)
                             and bool(prev.get("base_history", True))),
        }
        state.update(meta or {})
        write_text(self.spark, self._state_path(gen), json.dumps(state))
        for path in vt.scratch:
            remove_own_path(self.spark, path)
        return self.load()

    def commit_series(self, vt: VersionedTable, step: Callable[[Column], Column], steps: Sequence) -> VersionedTable:
        """Save the pending changes of ``vt`` as one commit for each of ``steps``, in ascending order.

        ``step`` gives the step of a time, for example its day; ``steps`` must have that of every change.
        The result is as if each step had been applied and committed alone, but the number of Spark jobs
        does not depend on the number of commits, and each saves only what it changed."""
        gen = self.generation()
        prev = self.state(gen)
        if self._partly_loaded or vt.pending is None:
            raise ValueError("a series of commits needs the whole table and its pending changes")
        steps, cols, keys = sorted(set(steps)), [f.name for f in self.schema.fields], list(self.keys)
        if not steps:
            return self.load()
        folder = f"{self.root}/_closed-{gen + 1}"
        closed = write_table(vt.pending.select(*cols), folder)
        number = F.broadcast(self.spark.createDataFrame([(s, gen + n) for n, s in enumerate(steps, 1)], closed.select(
            step(F.col(END)).alias("_step")).schema.add("gen", IntegerType())))
        ended = closed.withColumn("_step", step(F.col(END))).join(number, "_step").select(*cols, "gen")
        # What a commit leaves as current: versions that a later commit closes, and those never closed.
        passing = (closed.withColumn("_step", step(F.col(START))).where(F.col("_step") < step(F.col(END))).join(number, "_step")
                   .withColumn(END, open_end()).select(*cols, "gen"))
        lasting = vt.current.select(*cols).join(ended.groupBy(*keys).agg(F.max("gen").alias("gen")), keys).select(*cols, "gen")
        for part, rows in (("history", ended), ("current", passing.unionByName(lasting))):
            (rows.hint("rebalance", "gen").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("gen").parquet(f"{self.root}/{part}"))
            self._written += [f"{self.root}/{part}/gen={gen + n}" for n in range(1, len(steps) + 1)]
        state = prev | {"versioning": vt.versioning, "current": prev.get("current", gen), "changes_from": prev.get("changes_from", gen + 1)}
        for n in range(1, len(steps) + 1):
            write_text(self.spark, self._state_path(gen + n), json.dumps(state))
        for path in (folder, *vt.scratch):
            remove_own_path(self.spark, path)
        return self.load()

    def set_versioning(self, on: bool) -> VersionedTable:
        vt = self.load()
        return self.commit(replace(vt, versioning=on, pending=None))

    def merge_history(self) -> VersionedTable:
        """Join the history files of all writes since the last merge into few large ones. No version
        changes, and each is rewritten only once however often this runs. After a series of commits
        the current table is written whole first."""
        if self.state().get("changes_from"):
            self.commit(replace(self.load(), pending=None))
        gen = self.generation()
        st = self.state(gen)
        since = self._history_paths(gen, st | {"merged": []})
        if len(since) > 1:
            self._save(self._read(*since).hint("rebalance"), f"{self.root}/history/gen={gen + 1}")
            write_text(self.spark, self._state_path(gen + 1), json.dumps(st | {
                "current": st.get("current", gen), "merged": [*st.get("merged", []), gen + 1], "history_from": gen + 2}))
        return self.load()

    def erase_superseded(self) -> list[str]:
        """Remove stored files that the newest generation supersedes and that this store wrote
        itself; returns the superseded locations it did not write (earlier runs' files and
        base tables), which their owner must expire."""
        gen = self.generation()
        st = self.state(gen)
        keep = {*self._current_paths(gen, st).values(), *self._history_paths(gen, st),
                *(f"{self.root}/current/gen={g}" for g in range(st.get("changes_from") or gen + 1, gen + 1))}
        for p in [p for p in self._written if p not in keep]:
            remove_own_path(self.spark, p)
            self._written.remove(p)
        left = []
        for sub in ("current", "history"):
            for d in list_dirs(self.spark, f"{self.root}/{sub}"):
                p = f"{self.root}/{sub}/{d}"
                inside = [f"{p}/{b}" for b in list_dirs(self.spark, p) if b.startswith("bucket=")]
                if inside or not list_files(self.spark, p) or list_files(self.spark, p) == ["_SUCCESS"]:
                    left += [b for b in inside if b not in keep]
                elif p not in keep:
                    left.append(p)
        if not st.get("base_history", True) and self.base_history:
            left.append(self.base_history)
        if st.get("current", gen) != 0 and self.base_current:
            left.append(self.base_current)
        return left
