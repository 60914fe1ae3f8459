"""Streaming loads, restarts and live aggregates on landing files written by the tests."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

from custodia.operators import ingest
from custodia.operators.archive import AuditArchive
from custodia.operators.ingest import Quarantine
from custodia.operators.versioned_store import VersionedStore
from custodia.schemas import PERSON_CHANGES_SCHEMA, PERSON_KEY, PERSON_SCHEMA
from custodia.streaming import audit_stream, change_stream
from helpers import T0, person_frame, person_row, raw_frame, raw_record


def _land(spark, landing, name, records):
    raw_frame(spark, records).coalesce(1).write.parquet(os.path.join(landing, name))


def _run_load(spark, landing, archive, quarantine, checkpoint):
    stream = audit_stream.read_log_stream(spark, landing, glob="*.parquet", recursive=True)
    audit_stream.ingest_audit_stream(spark, stream, archive, quarantine, checkpoint,
                                     available_now=True).awaitTermination()


def test_stream_load_restart_and_lost_checkpoint(spark, scratch):
    landing = os.path.join(scratch, "landing")
    archive = AuditArchive(spark, os.path.join(scratch, "archive"))
    quarantine = Quarantine(spark, os.path.join(scratch, "quarantine"))
    f1 = "node-a/object_access_0_202603100000.audit"
    f2 = "node-a/object_access_1_202603100600.audit"
    _land(spark, landing, "s1", [
        raw_record(file_name=f1, audit_file_offset=1),
        raw_record(file_name=f1, audit_file_offset=2),
        raw_record(file_name=f1, audit_file_offset=3, action_id="TOOLONG", sequence_number=5),
    ])
    _run_load(spark, landing, archive, quarantine, os.path.join(scratch, "ck"))
    assert archive.read().count() == 2
    _land(spark, landing, "s2", [
        raw_record(file_name=f2, audit_file_offset=1),
        raw_record(file_name=f2, audit_file_offset=2, sequence_number=2),
        raw_record(file_name=f2, audit_file_offset=3, event_time=T0 - dt.timedelta(days=90)),
    ])
    _run_load(spark, landing, archive, quarantine, os.path.join(scratch, "ck"))
    assert archive.read().count() == 4
    assert quarantine.read().count() == 1
    _run_load(spark, landing, archive, quarantine, os.path.join(scratch, "ck-lost"))
    assert archive.read().count() == 4 and quarantine.read().count() == 1


def test_later_file_copy_of_same_key_is_a_replay_within_one_batch(spark, scratch):
    landing = os.path.join(scratch, "landing")
    archive = AuditArchive(spark, os.path.join(scratch, "archive"))
    quarantine = Quarantine(spark, os.path.join(scratch, "quarantine"))
    early = "node-a/object_access_0_202603100000.audit"
    late = "node-a/object_access_2_202603101200.audit"
    _land(spark, landing, "both", [
        raw_record(file_name=late, audit_file_offset=9, statement="later copy"),
        raw_record(file_name=early, audit_file_offset=1),
        raw_record(file_name=early, audit_file_offset=2),
    ])
    _run_load(spark, landing, archive, quarantine, os.path.join(scratch, "ck"))
    got = archive.read().collect()
    assert len(got) == 2 and {r.statement for r in got} == {"select 1"}


def test_a_replay_moves_keys_only(spark, scratch, monkeypatch):
    """Files loaded again hold nothing new, so their records need not be joined and staged again."""
    archive, quarantine = AuditArchive(spark, f"{scratch}/archive"), Quarantine(spark, f"{scratch}/quarantine")
    log = raw_frame(spark, [raw_record(sequence_number=i) for i in range(3)])
    assert ingest.ingest_audit_files(spark, log, archive, quarantine, f"{scratch}/stg", "a").appended == 3
    joined = []
    monkeypatch.setattr(ingest, "rows_of_files", lambda *a, join=ingest.rows_of_files: joined.append(a) or join(*a))
    assert ingest.ingest_audit_files(spark, log, archive, quarantine, f"{scratch}/stg", "b").appended == 0
    assert not joined and archive.read().count() == 3


def test_hourly_counts_and_bursts_count_copies_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    recs = [raw_record(event_time=T0 + dt.timedelta(minutes=i), succeeded=False,
                       audit_file_offset=i) for i in range(6)]
    copies = [dict(r, file_name="node-a/object_access_1_202603101800.audit") for r in recs]
    _land(spark, landing, "a", recs)
    _land(spark, landing, "b", copies + [raw_record(event_time=T0 + dt.timedelta(hours=1),
                                                    database_name="payroll")])
    stream = audit_stream.read_log_stream(spark, landing, glob="*.parquet", recursive=True,
                                          max_files_per_trigger=1)
    audit_stream.hourly_counts_stream(spark, stream, os.path.join(scratch, "hourly"),
                                      os.path.join(scratch, "ck1"),
                                      available_now=True).awaitTermination()
    hourly = sorted((r.window_start, r.database_name, r.events)
                    for r in spark.read.parquet(os.path.join(scratch, "hourly")).collect())
    assert hourly == [(T0, "crm", 6), (T0 + dt.timedelta(hours=1), "payroll", 1)]
    stream = audit_stream.read_log_stream(spark, landing, glob="*.parquet", recursive=True,
                                          max_files_per_trigger=1)
    audit_stream.failure_bursts_stream(spark, stream, os.path.join(scratch, "alerts"),
                                       os.path.join(scratch, "ck2"),
                                       available_now=True).awaitTermination()
    alerts = audit_stream.current_alerts(spark, os.path.join(scratch, "alerts")).collect()
    assert [(a.window_start, a.failures) for a in alerts] == [(T0, 6)]


def test_hourly_counts_restart_keeps_counts_exact(spark, scratch):
    landing = os.path.join(scratch, "landing")
    ck, out = os.path.join(scratch, "ck"), os.path.join(scratch, "hourly")
    first = [raw_record(event_time=T0 + dt.timedelta(minutes=i), audit_file_offset=i)
             for i in range(4)]

    def run():
        stream = audit_stream.read_log_stream(spark, landing, glob="*.parquet", recursive=True)
        audit_stream.hourly_counts_stream(spark, stream, out, ck,
                                          available_now=True).awaitTermination()
        return {(r.window_start, r.database_name): r.events
                for r in spark.read.parquet(out).collect()}

    _land(spark, landing, "a", first)
    assert run() == {(T0, "crm"): 4}
    later = [dict(r, file_name="node-a/object_access_1_202603101800.audit") for r in first]
    later.append(raw_record(event_time=T0 + dt.timedelta(minutes=30), sequence_number=7))
    _land(spark, landing, "b", later)
    assert run() == {(T0, "crm"): 5}


def test_edits_after_a_lost_checkpoint_are_applied(spark, scratch):
    person_frame(spark, [person_row(1, "A")]).write.parquet(f"{scratch}/person")
    store = VersionedStore(spark, f"{scratch}/store", PERSON_SCHEMA, PERSON_KEY, base_current=f"{scratch}/person")
    for k, name in enumerate(("B", "C")):
        spark.createDataFrame([(k, 1, "UPDATE", name, "L", None, 0, f"2026-01-0{k + 1}", "crm")],
                              PERSON_CHANGES_SCHEMA).write.parquet(f"{scratch}/feed{k}")
        stream = change_stream.read_change_stream(spark, f"{scratch}/feed{k}")
        change_stream.apply_change_stream(spark, stream, store, f"{scratch}/rejects", f"{scratch}/checkpoint{k}",
                                          available_now=True).awaitTermination()
    assert [r.first_name for r in store.load().current.collect()] == ["C"]


def test_change_stream_resumes_without_repeats(spark, scratch):
    base = os.path.join(scratch, "person")
    person_frame(spark, [person_row(1, "A"), person_row(2, "B")]).write.parquet(base)
    store = VersionedStore(spark, os.path.join(scratch, "store"), PERSON_SCHEMA, PERSON_KEY,
                           base_current=base)
    feed = os.path.join(scratch, "feed")

    def land(name, rows):
        spark.createDataFrame(
            [(cid, key, "UPDATE", fn, "L", None, 0, ts, "crm") for cid, key, fn, ts in rows],
            PERSON_CHANGES_SCHEMA).coalesce(1).write.parquet(os.path.join(feed, name))

    def run():
        stream = change_stream.read_change_stream(spark, feed, glob="*.parquet", recursive=True)
        change_stream.apply_change_stream(
            spark, stream.select(*PERSON_CHANGES_SCHEMA.fieldNames()), store,
            os.path.join(scratch, "rejects"), os.path.join(scratch, "ck"),
            available_now=True).awaitTermination()
        return {r.business_entity_id: r.first_name for r in store.load().current.collect()}

    land("p1", [(1, 1, "A2", "2026-01-01"), (2, 9, "X", "2026-01-01")])
    assert run() == {1: "A2", 2: "B"}
    land("p2", [(3, 1, "A3", "2025-12-01"), (4, 2, "B2", "14 Jan 2026")])
    assert run() == {1: "A2", 2: "B2"}
    assert run() == {1: "A2", 2: "B2"}
    assert store.load().history.count() == 2
    reasons = sorted(r.reason for r in spark.read.parquet(os.path.join(scratch, "rejects")).collect())
    assert reasons == ["stale", "unknown_key"]


def test_state_is_kept_in_rocksdb_in_any_session(spark, scratch):
    """A plain session keeps state in executor memory; the streams must not."""
    plain = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    before = spark.conf.get(audit_stream.STATE_STORE)
    spark.conf.set(audit_stream.STATE_STORE, plain)
    try:
        raw_frame(spark, [raw_record()]).write.parquet(f"{scratch}/landing")
        audit_stream.hourly_counts_stream(spark, audit_stream.read_log_stream(spark, f"{scratch}/landing", glob="*.parquet"),
                                          f"{scratch}/result", f"{scratch}/checkpoint", available_now=True).awaitTermination()
        assert spark.conf.get(audit_stream.STATE_STORE) == plain
    finally:
        spark.conf.set(audit_stream.STATE_STORE, before)
    kinds = {path.suffix for path in Path(f"{scratch}/checkpoint/state").rglob("*") if path.is_file()}
    assert ".zip" in kinds and ".delta" not in kinds
