"""Versioned-table semantics on hand-built versions, plus the tamper-and-repair walk-through."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from custodia.operators import temporal
from custodia.operators.temporal import VersionedTable
from custodia.operators.versioned_store import VersionedStore
from custodia.plans import person_queries
from custodia.schemas import PERSON_KEY, PERSON_SCHEMA
from conftest import data_dir
from helpers import BACKFILL, OPEN, person_frame, person_row

D = dt.datetime


def vt_of(spark, current, history=()):
    cur = person_frame(spark, list(current))
    hist = person_frame(spark, list(history)) if history else cur.limit(0)
    return VersionedTable(cur, hist, tuple(PERSON_KEY))


def names(df, col="first_name"):
    return sorted((r.business_entity_id, r[col]) for r in df.collect())


def test_as_of_boundaries(spark):
    t = D(2026, 2, 1)
    vt = vt_of(spark, [person_row(1, "new", start=t)], [person_row(1, "old", end=t)])
    assert names(temporal.as_of(vt, "2026-02-01 00:00:00")) == [(1, "new")]
    assert names(temporal.as_of(vt, "2026-01-31 23:59:59.999999")) == [(1, "old")]
    assert names(temporal.as_of(vt, "2009-12-31 00:00:00")) == []


def test_update_semantics(spark):
    vt = vt_of(spark, [person_row(1, "Maren"), person_row(2, None), person_row(3, "Maren ")])
    new = temporal.versioned_update(vt, F.col("first_name") == "Maren",
                                    {"first_name": F.lit("Marin")}, "2026-03-29 00:00:00")
    cur = {r.business_entity_id: r for r in new.current.collect()}
    assert cur[1].first_name == "Marin" and cur[1].sys_start == D(2026, 3, 29)
    assert cur[2].first_name is None and cur[2].sys_start == BACKFILL
    assert cur[3].first_name == "Maren "
    hist = new.history.collect()
    assert [(r.business_entity_id, r.first_name, r.sys_end) for r in hist] == [
        (1, "Maren", D(2026, 3, 29))]


def test_update_same_value_still_versions(spark):
    vt = vt_of(spark, [person_row(1, "A")])
    new = temporal.versioned_update(vt, F.lit(True), {"first_name": F.lit("A")},
                                    "2026-03-01 00:00:00")
    assert new.history.count() == 1


def test_update_before_row_start_fails(spark):
    vt = vt_of(spark, [person_row(1, "A", start=D(2026, 3, 5))])
    new = temporal.versioned_update(vt, F.lit(True), {"first_name": F.lit("B")},
                                    "2026-03-01 00:00:00")
    with pytest.raises(Exception):
        new.current.collect()


def test_repair_rules(spark):
    t_bad, t_clean = D(2026, 2, 1), "2026-01-15 00:00:00"
    current = [person_row(1, "TAMPERED", start=t_bad), person_row(2, None, start=t_bad),
               person_row(3, "same"), person_row(5, "new key", start=D(2026, 2, 2))]
    history = [person_row(1, "Ana", end=t_bad), person_row(2, "Bo", end=t_bad),
               person_row(4, "deleted", end=t_bad)]
    vt = vt_of(spark, current, history)
    repaired = temporal.repair_from(vt, t_clean, ["first_name"], "2026-03-01 00:00:00")
    assert names(repaired.current) == [(1, "Ana"), (2, None), (3, "same"), (5, "new key")]
    assert repaired.pending.count() == 1
    again = temporal.repair_from(repaired, t_clean, ["first_name"], "2026-03-02 00:00:00")
    assert again.pending.count() == 1
    assert names(again.current) == names(repaired.current)
    safe = temporal.repair_from(vt, t_clean, ["first_name"], "2026-03-01 00:00:00", null_safe=True)
    assert names(safe.current)[1] == (2, "Bo")


def test_consistency_rules(spark):
    cur = [person_row(1, "a", start=D(2026, 1, 1)), person_row(3, "c"), person_row(3, "c2")]
    hist = [person_row(1, "long", start=D(2025, 1, 1), end=D(2025, 12, 1)),
            person_row(1, "s1", start=D(2025, 2, 1), end=D(2025, 3, 1)),
            person_row(1, "s2", start=D(2025, 4, 1), end=D(2025, 5, 1)),
            person_row(2, "gap1", start=D(2025, 1, 1), end=D(2025, 2, 1)),
            person_row(2, "gap2", start=D(2025, 3, 1), end=D(2025, 4, 1)),
            person_row(2, "inv", start=D(2025, 9, 1), end=D(2025, 8, 1))]
    got = sorted((r.business_entity_id, r.sys_start.month, r.rule)
                 for r in temporal.check_consistency(vt_of(spark, cur, hist)).collect())
    assert got == [(1, 2, "overlap"), (1, 4, "overlap"), (2, 9, "inverted"),
                   (3, 1, "duplicate_current"), (3, 1, "overlap")]
    clean = vt_of(spark, [person_row(1, "x")])
    assert temporal.check_consistency(clean).count() == 0


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 40), st.integers(0, 40)),
                min_size=1, max_size=12))
def test_overlap_matches_brute_force(spark, spans):
    base = D(2025, 1, 1)
    rows = [person_row(k, f"v{i}", start=base + dt.timedelta(days=7 * a),
                       end=base + dt.timedelta(days=7 * max(a, b)))
            for i, (k, a, b) in enumerate(spans)]
    vt = vt_of(spark, [person_row(9, "cur")], rows)
    got = {(r.business_entity_id, r.sys_start, r.sys_end)
           for r in temporal.check_consistency(vt).collect() if r.rule == "overlap"}
    want = set()
    for k in {r[0] for r in rows}:
        vs = sorted((r[11], r[12]) for r in rows if r[0] == k)
        for i, (s, e) in enumerate(vs):
            if any(pe > s for _, pe in vs[:i]):
                want.add((k, s, e))
    assert got == want


def test_purge_then_as_of_omits_changed_keys(spark):
    t = D(2026, 2, 1)
    vt = vt_of(spark, [person_row(1, "new", start=t), person_row(2, "kept")],
               [person_row(1, "old", end=t)])
    with pytest.raises(ValueError):
        temporal.purge_history(vt)
    purged = temporal.purge_history(temporal.disable_versioning(vt))
    assert names(temporal.as_of(purged, "2026-01-15 00:00:00")) == [(2, "kept")]


def test_store_generations_and_erase(spark, scratch):
    store = VersionedStore(spark, os.path.join(scratch, "store"), PERSON_SCHEMA, PERSON_KEY)
    vt = store.commit(vt_of(spark, [person_row(1, "A"), person_row(2, "B")]))
    vt = store.commit(temporal.versioned_update(vt, F.col("business_entity_id") == 1,
                                                {"first_name": F.lit("C")},
                                                "2026-01-01 00:00:00"))
    assert store.generation() == 2 and vt.history.count() == 1
    erased = vt.current.filter("business_entity_id <> 1")
    store.commit(replace(vt, current=erased, history=vt.history.filter("business_entity_id <> 1"),
                         pending=None), rewrite_history=True)
    left = store.erase_superseded()
    assert left == []
    for sub in ("current", "history"):
        assert sorted(os.listdir(os.path.join(scratch, "store", sub))) == ["gen=3"]
    final = store.load()
    assert final.history.count() == 0 and names(final.current) == [(2, "B")]


def test_tamper_look_back_repair_walkthrough(spark):
    """Version the table, overwrite one name, count as of before, repair, check again."""
    d = data_dir("sf0.01")
    plain = spark.read.parquet(f"{d}/person.parquet").drop("sys_start", "sys_end")
    vt = temporal.enable_versioning(temporal.add_period(plain), PERSON_KEY)
    assert temporal.scan_current(vt).columns == plain.columns
    before = {r.first_name: r["count"] for r in plain.groupBy("first_name").count().collect()}
    victim = max(before, key=before.get)
    bad = temporal.versioned_update(vt, F.col("first_name") == victim,
                                    {"first_name": F.lit("TAMPERED")}, "2026-02-01 00:00:00")
    after = {r.first_name: r["count"] for r in bad.current.groupBy("first_name").count().collect()}
    assert after["TAMPERED"] == before[victim] and sum(after.values()) == sum(before.values())
    assert bad.history.count() == before[victim]
    past = {r.first_name: r["count"]
            for r in temporal.as_of(bad, "2026-01-15 00:00:00").groupBy("first_name")
            .count().collect()}
    assert past == before
    fixed = temporal.repair_from(bad, "2026-01-15 00:00:00", ["first_name"],
                                 "2026-03-01 00:00:00")
    now = {r.first_name: r["count"] for r in fixed.current.groupBy("first_name").count().collect()}
    assert now == before and fixed.history.count() == 2 * before[victim]
    assert temporal.check_consistency(fixed).count() == 0


def test_month_start_counts_sum_to_valid_versions(spark):
    d = data_dir("sf0.001")
    df = person_queries.person_name_counts_month_end(spark, d)
    vt = person_queries.person_table(spark, d)
    for t in person_queries.MONTH_STARTS:
        want = temporal.as_of(vt, t).count()
        got = df.filter(F.col("as_of") == F.lit(t).cast("timestamp_ntz")).agg(
            F.sum("count")).first()[0] or 0
        assert got == want
    assert OPEN.year == 9999


def test_erasure_audit_on_built_tables(spark, scratch):
    """Requested persons end with no stored rows; repeated, row-less and NULL-key requests
    are each reported once, and persons without a request are not listed."""
    from custodia.plans.person_writes import person_erase_subjects, person_erasure_audit
    from custodia.schemas import PERSON_CHANGES_SCHEMA

    t1, t2 = D(2025, 1, 1), D(2025, 6, 1)
    current = [person_row(1, "A", start=t2), person_row(4, "D")]
    history = [person_row(1, "A0", end=t1), person_row(1, "A1", start=t1, end=t2),
               person_row(2, "B0", end=t1), person_row(4, "D0", end=BACKFILL)]
    changes = [(1, 1, "ERASE", None, None, None, None, "2026-03-01 00:00:00", "crm"),
               (2, 1, "ERASE", None, None, None, None, "2026-03-02 00:00:00", "crm"),
               (3, 2, "ERASE", None, None, None, None, "2026-03-01 00:00:00", "web"),
               (4, 3, "ERASE", None, None, None, None, "2026-03-01 00:00:00", "web"),
               (5, None, "ERASE", None, None, None, None, "2026-03-01 00:00:00", "web"),
               (6, 4, "UPDATE", "E", None, None, None, "2026-03-01 00:00:00", "crm"),
               (7, 4, None, None, None, None, None, None, None)]
    person_frame(spark, current).write.parquet(os.path.join(scratch, "person.parquet"))
    person_frame(spark, history).write.parquet(os.path.join(scratch, "person_history.parquet"))
    spark.createDataFrame(changes, PERSON_CHANGES_SCHEMA).write.parquet(
        os.path.join(scratch, "person_changes.parquet"))

    got = sorted((tuple(r) for r in person_erasure_audit(spark, scratch).collect()),
                 key=lambda r: (r[0] is None, r[0] or 0))
    assert got == [(1, 1, 2, 0, 0), (2, 0, 1, 0, 0), (3, 0, 0, 0, 0), (None, 0, 0, 0, 0)]
    kept = person_erase_subjects(spark, scratch)
    assert [r.business_entity_id for r in kept.collect()] == [4]
