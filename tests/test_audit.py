"""Audit scope, validation, anti-join and batch loads on hand-built records."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from custodia.operators import audit
from custodia.operators.archive import AuditArchive
from custodia.operators.ingest import Quarantine, ingest_audit_batch
from custodia.schemas import ARCHIVE_COLUMNS, RAW_AUDIT_SCHEMA
from custodia.sources.audit_log import read_audit_log, select_segments
from helpers import T0, raw_frame, raw_record


def _archive_from(spark, scratch, records):
    path = os.path.join(scratch, "base")
    audit.project_audit(raw_frame(spark, records)).write.parquet(path)
    return path


def test_schema_filter_cases(spark):
    rows = [raw_record(schema_name=s, audit_file_offset=i)
            for i, s in enumerate(["sys", "SYS", "sysadmin", None, "sys ", "sales"])]
    df = raw_frame(spark, rows)
    exact = sorted(r.schema_name for r in audit.exclude_schemas(df).collect())
    folded = sorted(r.schema_name for r in audit.exclude_schemas(df, ignore_case=True).collect())
    assert exact == ["SYS", "sales", "sys ", "sysadmin"]
    assert folded == ["sales", "sys ", "sysadmin"]


def test_scope_is_exact(spark):
    rows = [raw_record(database_name=d, audit_file_offset=i)
            for i, d in enumerate(["crm", "CRM", "payroll", None, "ledger "])]
    got = sorted(r.database_name for r in audit.audit_scope(raw_frame(spark, rows)).collect())
    assert got == ["crm", "payroll"]


def test_new_records_anti_join_rules(spark, scratch):
    archived = [raw_record(event_time=T0, sequence_number=1, statement="old")]
    base = spark.read.parquet(_archive_from(spark, scratch, archived))
    batch = raw_frame(spark, [
        raw_record(event_time=T0, sequence_number=1, statement="different payload"),
        raw_record(event_time=T0, sequence_number=2, audit_file_offset=2),
        raw_record(event_time=T0 + dt.timedelta(seconds=1), audit_file_offset=3),
        raw_record(event_time=T0 + dt.timedelta(seconds=1), audit_file_offset=4),
        raw_record(event_time=None, audit_file_offset=5),
    ])
    got = audit.new_records(batch, base).collect()
    assert sorted(r.audit_file_offset for r in got) == [2, 3, 4, 5]


def test_batch_load_appends_new_and_replay_adds_nothing(spark, scratch):
    seed = [raw_record(event_time=T0, sequence_number=1)]
    archive = AuditArchive(spark, os.path.join(scratch, "archive"),
                           base_paths=[_archive_from(spark, scratch, seed)])
    quarantine = Quarantine(spark, os.path.join(scratch, "quarantine"))
    log = raw_frame(spark, [
        raw_record(event_time=T0, sequence_number=1, statement="changed"),
        raw_record(event_time=T0, sequence_number=2, audit_file_offset=2),
        raw_record(event_time=T0, sequence_number=2, audit_file_offset=2),
        raw_record(event_time=T0 - dt.timedelta(days=40), audit_file_offset=3),
        raw_record(action_id="TOOLONG", sequence_number=9, audit_file_offset=4),
        raw_record(database_name="tempdb", sequence_number=8, audit_file_offset=5),
    ])
    first = ingest_audit_batch(spark, log, archive, quarantine, os.path.join(scratch, "stg"))
    assert (first.appended, first.quarantined) == (3, 1)
    after = archive.read()
    assert after.count() == 4
    assert after.columns == ARCHIVE_COLUMNS + ["event_date"]
    assert dict(after.dtypes)["session_id"] == "smallint"
    second = ingest_audit_batch(spark, log, archive, quarantine, os.path.join(scratch, "stg"))
    assert (second.appended, second.quarantined) == (0, 0)
    assert archive.read().count() == 4
    assert not os.path.exists(os.path.join(scratch, "stg", first.load_id))
    # The archive is partitioned by event day.
    assert any(d.startswith("event_date=") for d in os.listdir(os.path.join(scratch, "archive")))


def test_rules_report_every_break(spark):
    rows = [raw_record(event_time=None, session_id=40000, action_id="ABCDE",
                       statement="x" * 4001, server_principal_sid=bytes(86),
                       object_name="n" * 129)]
    got = audit.with_rule_breaks(raw_frame(spark, rows)).first().rules
    assert got == ["event_time_null", "action_id_too_long", "session_id_out_of_range",
                   "name_too_long", "statement_too_long", "sid_too_long"]


def test_rule_lengths_count_code_points(spark):
    rows = [raw_record(object_name="é" * 128), raw_record(object_name="é" * 129)]
    got = [r.rules for r in audit.with_rule_breaks(raw_frame(spark, rows)).collect()]
    assert got == [[], ["name_too_long"]]


@pytest.mark.parametrize("bad", [{"event_time": None}, {"action_id": "FIVE5"},
                                 {"session_id": 40000}])
def test_conform_fails_and_writes_nothing(spark, scratch, bad):
    df = raw_frame(spark, [raw_record(), raw_record(audit_file_offset=2, **bad)])
    out = os.path.join(scratch, "out")
    with pytest.raises(Exception):
        audit.conform_audit(df).write.parquet(out)
    assert not os.path.exists(os.path.join(out, "_SUCCESS"))
    leftovers = [f for f in os.listdir(out) if f.endswith(".parquet")] if os.path.exists(out) else []
    assert leftovers == []


def test_conform_keeps_valid_rows_unchanged(spark):
    df = raw_frame(spark, [raw_record(schema_name="sales  "), raw_record(audit_file_offset=2)])
    got = audit.conform_audit(df).collect()
    assert len(got) == 2 and got[0].schema_name == "sales  "


def test_read_audit_log_no_match_gives_empty_full_schema(spark, scratch):
    raw_frame(spark, [raw_record()]).write.parquet(os.path.join(scratch, "landing"))
    df = read_audit_log(spark, os.path.join(scratch, "landing"), glob="*.nomatch")
    assert df.count() == 0 and df.schema == RAW_AUDIT_SCHEMA
    assert read_audit_log(spark, os.path.join(scratch, "landing"), glob="*.parquet").count() == 1


def test_select_segments_wildcards(spark):
    names = ["a/object_access_1_202603151200.audit", "a/x/object_access_1_202603151200.audit",
             "b/object_access_12_202603151200.audit", "b/object_access_3_202603160000.audit",
             "B/object_access_2_20260315.audit"]
    df = raw_frame(spark, [raw_record(file_name=n, audit_file_offset=i)
                           for i, n in enumerate(names)])
    got = sorted(r.file_name for r in select_segments(df, "*/object_access_?_20260315*.audit")
                 .collect())
    assert got == ["B/object_access_2_20260315.audit", "a/object_access_1_202603151200.audit"]


def test_distinct_events_collapse_copies_only(spark):
    rows = [raw_record(audit_file_offset=1), raw_record(audit_file_offset=2),
            raw_record(file_name="node-a/object_access_1_202603111200.audit"),
            raw_record(statement="other"), raw_record(target_server_principal_name="x"),
            raw_record(target_database_principal_name="x")]
    assert audit.distinct_events(raw_frame(spark, rows), ["statement"]).count() == 4


def test_plan_pushes_scope_filter_to_scan(spark, scratch):
    raw_frame(spark, [raw_record()]).write.parquet(os.path.join(scratch, "log"))
    df = audit.capture_scope(spark.read.schema(RAW_AUDIT_SCHEMA).parquet(
        os.path.join(scratch, "log"))).select("event_time", "database_name")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "In(database_name" in plan
    assert "ReadSchema: struct<event_time" in plan


def test_quarantine_unique_per_location(spark, scratch):
    q = Quarantine(spark, os.path.join(scratch, "q"))
    bad = audit.with_rule_breaks(raw_frame(spark, [raw_record(action_id="LONGER")]))
    assert q.add(bad, "l1") == 1 and q.add(bad, "l2") == 0
    assert q.read().filter(F.size("rules") == 1).count() == 1


def test_reload_is_idempotent_in_any_session_zone(spark, scratch):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        archive = AuditArchive(spark, os.path.join(scratch, "archive"))
        quarantine = Quarantine(spark, os.path.join(scratch, "quarantine"))
        log = raw_frame(spark, [raw_record(event_time=T0 + dt.timedelta(hours=h),
                                           audit_file_offset=h) for h in range(0, 48, 5)])
        first = ingest_audit_batch(spark, log, archive, quarantine, os.path.join(scratch, "s"))
        second = ingest_audit_batch(spark, log, archive, quarantine, os.path.join(scratch, "s"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert (first.appended, second.appended) == (10, 0)
