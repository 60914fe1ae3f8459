"""Column functions, the balanced running window, sessions and the change merge."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from custodia.functions.patterns import wildcard_regex
from custodia.functions.timeparse import parse_commit_time, trunc_hour
from custodia.operators import changes, reports
from custodia.operators.temporal import VersionedTable
from custodia.operators.windows import running_extreme
from custodia.schemas import PERSON_CHANGES_SCHEMA, PERSON_KEY
from helpers import T0, person_frame, person_row, raw_frame, raw_record

D = dt.datetime


def test_commit_time_shapes(spark):
    cases = {
        "2026-03-14 10:22:31.1234567": D(2026, 3, 14, 10, 22, 31, 123456),
        " 2026-03-14 10:22:31 ": D(2026, 3, 14, 10, 22, 31),
        "2026-03-14 10:22:31.5": D(2026, 3, 14, 10, 22, 31, 500000),
        "14 Mar 2026": D(2026, 3, 14), "4 mAR 2026": D(2026, 3, 4),
        "2026-03-14": D(2026, 3, 14), "31 Feb 2026": None, "2026-13-01": None,
        "": None, "soon": None, None: None, "2026-03-14T10:22:31": None,
        "2026-03-14 24:00:00": None, "14 Foo 2026": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.ts for r in df.select("t", parse_commit_time(F.col("t")).alias("ts")).collect()}
    assert got == cases


def test_parse_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2026-03-08 02:30:00",)], "t string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = df.select(parse_commit_time(F.col("t")).alias("a"),
                        trunc_hour(parse_commit_time(F.col("t"))).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row.a == D(2026, 3, 8, 2, 30) and row.h == D(2026, 3, 8, 2)


def test_wildcard_regex_escapes():
    assert wildcard_regex("a.b*") == "\\Aa\\.b[^/]*\\z"


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 300)), min_size=1, max_size=40))
def test_running_extreme_matches_single_window(spark, points):
    df = spark.createDataFrame([(g, t, i) for i, (g, t) in enumerate(points)], "g int, t int, i int")
    out = running_extreme(df, ["g"], ["t", "i"], F.col("t"), "prev",
                          bucket=F.floor(F.col("t") / 50), agg="max", frame="before")
    got = {r.i: r.prev for r in out.collect()}
    for i, (g, t) in enumerate(points):
        earlier = [t2 for j, (g2, t2) in enumerate(points) if g2 == g and (t2, j) < (t, i)]
        assert got[i] == (max(earlier) if earlier else None)


def test_sessions_gap_rule(spark):
    times = [0, 10, 40, 71, 100, 200]  # minutes; 40 -> 71 is over 30, 71 -> 100 is 29
    recs = [raw_record(event_time=T0 + dt.timedelta(minutes=m), audit_file_offset=i)
            for i, m in enumerate(times)]
    recs.append(raw_record(event_time=T0 + dt.timedelta(minutes=230), audit_file_offset=99))
    got = sorted((r.session_start, r.session_end, r.events)
                 for r in reports.sessions(raw_frame(spark, recs)).collect())

    def m(x):
        return T0 + dt.timedelta(minutes=x)

    assert got == [(m(0), m(40), 3), (m(71), m(100), 2), (m(200), m(230), 2)]


def _changes(spark, rows):
    return spark.createDataFrame(
        [(cid, key, "UPDATE", name, "L", "e@x", 1, ts, "crm") for cid, key, name, ts in rows],
        PERSON_CHANGES_SCHEMA)


def _simulate(current, rows, order):
    """Apply edits one at a time, the way the rules describe them."""
    start = {k: s for k, s in current}
    applied, rejected = {}, {}
    valid = []
    for cid, key, name, ts in rows:
        if ts is None:
            rejected[cid] = "bad_time"
        elif key not in start:
            rejected[cid] = "unknown_key"
        else:
            valid.append((cid, key, name, ts))
    seq = sorted(valid, key=(lambda r: (r[3], r[0])) if order == "time" else (lambda r: r[0]))
    for cid, key, name, ts in seq:
        if ts > start[key]:
            start[key] = ts
            applied[key] = name
        else:
            rejected[cid] = "stale"
    return applied, rejected, start


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(0, 10_000), st.sampled_from(["time", "arrival"]))
def test_merge_matches_one_at_a_time(spark, seed, order):
    rnd = random.Random(seed)
    base = D(2026, 1, 1)
    current = [(k, base + dt.timedelta(days=rnd.randint(0, 3))) for k in (1, 2, 3)]
    rows = []
    for cid in rnd.sample(range(1, 100), 10):
        day = rnd.choice([None, 0, 1, 2, 3, 4, 5])
        ts = None if day is None else (base + dt.timedelta(days=day)).strftime("%Y-%m-%d")
        rows.append((cid, rnd.choice([1, 2, 3, 4]), f"n{cid}", ts))
    parsed = [(c, k, n, None if t is None else dt.datetime.strptime(t, "%Y-%m-%d"))
              for c, k, n, t in rows]
    applied, rejected, start = _simulate(current, parsed, order)
    vt = VersionedTable(person_frame(spark, [person_row(k, "orig", start=s) for k, s in current]),
                        person_frame(spark, [person_row(9, "x")]).limit(0), tuple(PERSON_KEY))
    new, rej = changes.merge_changes(vt, _changes(spark, rows), order=order)
    cur = {r.business_entity_id: r for r in new.current.collect()}
    for k, _ in current:
        assert cur[k].first_name == applied.get(k, "orig")
        assert cur[k].sys_start == start[k]
    assert {r.change_id: r.reason for r in rej.collect()} == rejected
    n_applied = sum(1 for c, k, n, t in parsed if c not in rejected)
    assert new.pending.count() == n_applied


def test_hot_login_sessions_split_by_hour_and_match_brute_force(spark):
    """A login holding a third of all rows: sessions stay exact, and the ordered scan runs per
    (group, hour) rather than per group."""
    recs = []
    rnd = random.Random(7)
    minutes = sorted(rnd.sample(range(0, 60 * 30), 300))
    for i, m in enumerate(minutes):
        recs.append(raw_record(event_time=T0 + dt.timedelta(minutes=m), audit_file_offset=i,
                               server_principal_name="svc_hot", session_id=1))
    for i in range(600):
        recs.append(raw_record(event_time=T0 + dt.timedelta(minutes=3 * i),
                               audit_file_offset=1000 + i,
                               server_principal_name=f"user_{i % 40}", session_id=2 + i % 5))
    df = raw_frame(spark, recs)
    got = sorted((r.server_principal_name, r.session_id, r.session_start, r.session_end, r.events)
                 for r in reports.sessions(df).collect())
    want = []
    groups = {}
    for r in recs:
        groups.setdefault((r["server_principal_name"], r["session_id"]), []).append(r["event_time"])
    for (name, sid), ts in groups.items():
        ts.sort()
        start = prev = ts[0]
        n = 0
        for t in ts:
            if t - prev > dt.timedelta(minutes=30):
                want.append((name, sid, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        want.append((name, sid, start, prev, n))
    assert got == sorted(want)
    plan = reports.sessions(df)._jdf.queryExecution().executedPlan().toString()
    assert "server_principal_name" in plan and "_b" in plan
    assert "windowspecdefinition(server_instance_name" in plan
