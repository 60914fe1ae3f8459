"""A store in buckets: small writes stay small, upkeep changes no version."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from custodia.operators import temporal
from custodia.operators.changes import apply_edits
from custodia.operators.versioned_store import VersionedStore
from custodia.plans.person_writes import person_store_upkeep
from custodia.schemas import PERSON_SCHEMA
from helpers import person_frame, person_row

START = dt.datetime(2026, 4, 1)


def files(root: str, sub: str) -> set[str]:
    return {str(p.relative_to(root)) for p in Path(root, sub).rglob("*.parquet")}


def versions(vt):
    return sorted(tuple(r) for r in vt.current.unionByName(vt.history).select("business_entity_id", "first_name", "sys_start", "sys_end").collect())


def test_one_row_edit_rewrites_one_bucket(spark, scratch):
    person_frame(spark, [person_row(k, "a") for k in range(200)]).write.parquet(f"{scratch}/person")
    store = VersionedStore(spark, f"{scratch}/store", PERSON_SCHEMA, ["business_entity_id"], base_current=f"{scratch}/person", buckets=8)
    vt, want = store.load(), {k: ["a"] for k in range(200)}
    for n in range(5):
        before = files(store.root, "current")
        key = spark.createDataFrame([(n,)], "business_entity_id long")
        vt = store.load(touching=key) if n else vt
        store.commit(temporal.versioned_update(vt, F.col("business_entity_id") == n, {"first_name": F.lit("b")}, START + dt.timedelta(days=n)))
        want[n].append("b")
        new = {Path(f).parent.name for f in files(store.root, "current") - before}
        assert len(new) == (1 if n else 8)
    stored = versions(store.load())
    assert sorted((k, name) for k, names in want.items() for name in names) == [r[:2] for r in stored]

    assert len(files(store.root, "history")) >= 5
    assert versions(store.merge_history()) == stored
    assert store.erase_superseded() == [f"{scratch}/person"]
    assert versions(store.load()) == stored
    assert len(files(store.root, "history")) == 1 and len(files(store.root, "current")) == 8
    assert versions(store.merge_history()) == stored and len(files(store.root, "history")) == 1

    # A table of which only some buckets were read can't replace the whole one.
    with pytest.raises(ValueError):
        store.commit(store.load(touching=spark.createDataFrame([(1,)], "business_entity_id long")))
    with pytest.raises(ValueError):
        store.commit(store.load(touching=spark.createDataFrame([(1,)], "business_entity_id long")), rewrite_history=True)
    again = VersionedStore(spark, store.root, PERSON_SCHEMA, ["business_entity_id"], buckets=8)
    assert versions(again.load()) == stored


def test_series_equals_one_commit_after_another(spark, scratch):
    """Made-up edits: some keys change on several days, one twice on a day; the fifth day changes nothing."""
    person_frame(spark, [person_row(k, "a", START + dt.timedelta(hours=k)) for k in range(9)]).write.parquet(f"{scratch}/person")
    edits = [(k, n, START + dt.timedelta(days=d, hours=h), f"n{n}", "l", None, 0)
             for n, (k, d, h) in enumerate([(1, 1, 3), (2, 1, 4), (1, 2, 1), (1, 2, 9), (3, 3, 5), (2, 4, 1), (0, 0, 7)])]
    edits = spark.createDataFrame(edits, "business_entity_id long, change_id long, instant timestamp_ntz, first_name string, "
                                  "last_name string, email_address string, email_promotion int")
    one, many = (VersionedStore(spark, f"{scratch}/{name}", PERSON_SCHEMA, ["business_entity_id"], base_current=f"{scratch}/person", buckets=4)
                 for name in ("one", "many"))
    days = [(START + dt.timedelta(days=d)).date() for d in range(6)]
    for day in days:
        one.commit(apply_edits(one.load(), edits.where(F.to_date("instant") == F.lit(day))))
    many.commit_series(apply_edits(many.load(), edits), F.to_date, days)
    assert many.generation() == one.generation() == len(days)
    for gen in range(len(days) + 1):
        assert versions(many.load(gen=gen)) == versions(one.load(gen=gen))
        assert many.load(gen=gen).current.count() == 9

    stored = versions(many.load())
    assert many.erase_superseded() == [] and versions(many.load()) == stored
    assert versions(many.merge_history()) == stored
    assert many.erase_superseded() == [f"{scratch}/person"] and versions(many.load()) == stored
    assert len(files(many.root, "history")) == 1 and len(files(many.root, "current")) <= 4


def test_upkeep_takes_as_many_jobs_for_many_days_as_for_few(spark, scratch):
    """Made-up edits, one for each day."""
    def jobs(days: int) -> int:
        folder = f"{scratch}/{days}"
        person_frame(spark, [person_row(k, "a") for k in range(5)]).write.parquet(f"{folder}/person.parquet")
        person_frame(spark, []).write.parquet(f"{folder}/person_history.parquet")
        spark.createDataFrame(
            [(d, d % 5, "UPDATE", "b", "c", None, 0, f"{START + dt.timedelta(days=d)}", "crm") for d in range(days)],
            "change_id long, business_entity_id long, op string, first_name string, last_name string, email_address string, "
            "email_promotion int, commit_time string, source_system string").write.parquet(f"{folder}/person_changes.parquet")
        spark.sparkContext.setJobGroup(folder, "upkeep")
        try:
            assert person_store_upkeep(spark, folder).count() == 5 + days
            return len(spark.sparkContext.statusTracker().getJobIdsForGroup(folder))
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs(30) < jobs(5) + 25
