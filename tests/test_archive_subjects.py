"""Erasure and tampering in the archive, exposure after attacks, and pseudonyms."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import pytest

from custodia.operators import exposure, pseudonyms, subject_erasure, tampering
from custodia.operators.archive import AuditArchive
from custodia.operators.audit import project_audit
from helpers import T0, person_frame, person_row, raw_frame, raw_record

# All statements below are made up for these tests.


def archive_rows(spark, records):
    return project_audit(raw_frame(spark, records))


def test_only_requested_keys_leave_the_texts(spark):
    texts = {
        "business_entity_id = 12": "business_entity_id = *",
        "x business_entity_id = 12 OR business_entity_id = 7 OR business_entity_id = 12;": "x business_entity_id = * OR business_entity_id = 7 OR business_entity_id = *;",
        "business_entity_id = 123": "business_entity_id = 123",
        "business_entity_id = 012": "business_entity_id = 012",
        "business_entity_id = 12business_entity_id = 9999999999999999999999": "business_entity_id = *business_entity_id = 9999999999999999999999",
        "business_entity_id =12 Business_entity_id = 12": "business_entity_id =12 Business_entity_id = 12",
        "business_entity_id = ": "business_entity_id = ", "": "", None: None}
    rows = archive_rows(spark, [raw_record(sequence_number=i, statement=t, additional_information=t) for i, t in enumerate(texts)] * 2)
    keys = spark.createDataFrame([(12,), (12,), (5,)], "k long")
    got = subject_erasure.erase_keys(rows, keys).collect()
    assert len(got) == 2 * len(texts)
    for r in got:
        old, new = list(texts.items())[r.sequence_number]
        assert (r.statement, r.additional_information, r._erased) == (new, new, old != new)


def test_only_days_that_name_a_person_are_rewritten(spark, scratch):
    days = [T0 + dt.timedelta(days=n) for n in range(3)]
    archive = AuditArchive(spark, f"{scratch}/archive")
    archive.append(archive_rows(spark, [raw_record(event_time=d, statement=f"business_entity_id = {n}") for n, d in enumerate(days)]))

    def files():
        return {p for p in Path(archive.path).rglob("*.parquet")}
    before, keys = files(), spark.createDataFrame([(1,)], "k long")
    assert subject_erasure.erase_subjects(archive, keys, f"{scratch}/staging") == 1
    assert {p.parent.name for p in before - files()} == {f"event_date={days[1]:%Y-%m-%d}"}
    assert sorted(r.statement[-1] for r in archive.read().collect()) == ["*", "0", "2"]
    assert not Path(f"{scratch}/staging").exists()
    after = files()
    assert subject_erasure.erase_subjects(archive, keys, f"{scratch}/again") == 0 and files() == after
    with pytest.raises(ValueError):
        subject_erasure.erase_subjects(AuditArchive(spark, archive.path, ["elsewhere"]), keys, f"{scratch}/x")


def test_altered_records(spark):
    log = [raw_record(), raw_record(file_name="node-a/copy"), raw_record(statement="a", object_name="x"), raw_record(sequence_number=2, statement=None),
           raw_record(event_time=None)]
    archived = {"same": raw_record(), "changed": raw_record(server_principal_name="other", action_id=None),
                "mixed": raw_record(statement="a"), "null": raw_record(sequence_number=2, statement=""), "not in the log": raw_record(sequence_number=9)}
    altered = tampering.altered_records(archive_rows(spark, [*archived.values(), archived["changed"]]), raw_frame(spark, log)).collect()
    assert sorted(r.changed_columns for r in altered) == [[], ["action_id", "server_principal_name"], ["action_id", "server_principal_name"], ["statement"]]
    copies = tampering.altered_records(archive_rows(spark, [*archived.values(), archived["changed"]]), raw_frame(spark, log * 3)).collect()
    assert sorted(copies, key=str) == sorted(altered, key=str)


def test_exposure_counts_from_the_attack_on(spark):
    def at(minutes, **over):
        return raw_record(event_time=T0 + dt.timedelta(minutes=minutes), **over)
    failed = [at(20 + n / 10, action_id="LGIF", succeeded=False, sequence_number=n) for n in range(5)]
    spread = [at(5 * n, action_id="LGIF", succeeded=False, server_principal_name="calm", sequence_number=n) for n in range(9)]
    reads = [at(19, statement="business_entity_id = 1"), at(20, statement="business_entity_id = 2 business_entity_id = 2"),
             at(30, statement="business_entity_id = 2"), at(31, statement="business_entity_id = 3"), at(32, statement="business_entity_id = 44"),
             at(33, statement="business_entity_id = 2", succeeded=False), at(34, statement="business_entity_id = 2", server_principal_name="calm")]
    log = raw_frame(spark, failed + spread + reads + [{**r, "file_name": "node-a/later"} for r in failed[:4] + reads])
    person = person_frame(spark, [person_row(1, "a"), person_row(2, "b")])
    got = exposure.exposed_persons(log, person, person_frame(spark, [person_row(3, "c")])).collect()
    start = T0 + dt.timedelta(minutes=20)
    assert sorted(tuple(r) for r in got) == [
        ("login_7", 2, start, start, T0 + dt.timedelta(minutes=30), 2, "p2@example.org"),
        ("login_7", 3, start, T0 + dt.timedelta(minutes=31), T0 + dt.timedelta(minutes=31), 1, None)]


@pytest.mark.parametrize("secret", [b"short", b"x" * 64, b"made up for this test " * 9])
def test_tokens_are_keyed(spark, secret):
    rows = spark.createDataFrame([(1, "Ann", "Ann"), (2, "ann", None), (3, "", "Ann"), (1, "Ann", "é")], "id long, a string, b string")
    copy = pseudonyms.pseudonymise(rows, {"id": "token", "a": "a"}, secret)
    with redirect_stdout(StringIO()) as plan:
        copy.explain("extended")
    assert secret.decode() not in plan.getvalue() and secret.hex() not in plan.getvalue()

    def token(name, value):
        return hmac.new(secret, f"{name}\0{value}".encode(), hashlib.sha256).hexdigest()
    assert [tuple(r) for r in copy.collect()] == [(token("id", r.id), token("a", r.a), r.b) for r in rows.collect()]
    with pytest.raises(ValueError):
        pseudonyms.pseudonymise(rows, {"a": "a"}, b"")
