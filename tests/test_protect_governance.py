"""Encryption round trips and key hygiene; security rules on hand-built inventories."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Row

from custodia.operators import governance, principals, protect
from custodia.plans import governance_queries
from custodia.schemas import (ASSET_GRANTS_SCHEMA, DATA_ASSETS_SCHEMA, GRANT_ALLOWLIST_SCHEMA,
                              OWNER_REGISTRY_SCHEMA, PRINCIPALS_SCHEMA)
from conftest import data_dir

# A throwaway key and a second wrong key, made up for the tests.
KEY = bytes.fromhex("000102030405060708090a0b0c0d0e0f")
WRONG = bytes(16)


def contacts(spark):
    return spark.createDataFrame([(1, "a@example.org", "555"), (2, None, "zoë"), (3, "", None)],
                                 "id long, email string, phone string")


def test_round_trip_and_lengths(spark):
    enc = protect.encrypt_columns(contacts(spark), ["email", "phone"], KEY)
    assert dict(enc.dtypes) == {"id": "bigint", "email": "binary", "phone": "binary"}
    rows = {r.id: r for r in enc.collect()}
    assert len(rows[1].email) == len("a@example.org") + 28
    assert len(rows[2].phone) == len("zoë".encode()) + 28
    assert rows[2].email is None and rows[3].phone is None
    back = protect.decrypt_columns(enc, ["email", "phone"], KEY)
    assert sorted(back.collect()) == sorted(contacts(spark).collect())


def test_wrong_key_strict_fails_lenient_nulls(spark):
    enc = protect.encrypt_columns(contacts(spark), ["email"], KEY)
    with pytest.raises(Exception):
        protect.decrypt_columns(enc, ["email"], WRONG).collect()
    lenient = protect.decrypt_columns(enc, ["email"], WRONG, strict=False)
    assert [r.email for r in lenient.collect()] == [None, None, None]


def test_key_not_in_plan_or_names(spark):
    enc = protect.encrypt_columns(contacts(spark), ["email"], KEY)
    plan = enc._jdf.queryExecution().toString()
    for needle in (KEY.hex(), KEY.hex().upper(), "000102030405"):
        assert needle not in plan
    assert enc.columns == ["id", "email", "phone"]


def test_progress_counts_from_data(spark):
    enc = protect.encrypt_columns(contacts(spark), ["email"], KEY)
    mixed = enc.selectExpr("id", "email", "cast(phone as binary) as phone")
    got = {r.column_name: r for r in protect.encryption_progress(mixed, ["email", "phone"],
                                                                  KEY).collect()}
    assert (got["email"].non_null, got["email"].encrypted) == (2, 2)
    assert got["email"].percent_complete == 100.0
    assert (got["phone"].non_null, got["phone"].encrypted) == (2, 0)
    empty = protect.encryption_progress(mixed.limit(0), ["email"], KEY).first()
    assert empty.non_null == 0 and empty.percent_complete is None


T = dt.datetime(2026, 1, 1)


def _assets(spark, rows):
    full = []
    for asset_id, owner, encrypted, sens in rows:
        full.append((asset_id, "node-a", "crm", "dbo", f"t{asset_id}", asset_id, "USER_TABLE",
                     owner, None, sens, encrypted, None, None, None, None, None, T, T))
    return spark.createDataFrame(full, DATA_ASSETS_SCHEMA)


def test_owner_rule_cases(spark):
    assets = _assets(spark, [(1, "dbo", True, None), (2, "DBO", True, None),
                             (3, "dbo ", True, None), (4, None, True, None),
                             (5, "dbo", True, None), (6, "alice", True, None)])
    reg = spark.createDataFrame([
        (1, "dbo", "x", T), (2, "dbo", "x", T), (3, "dbo", "x", T), (4, "dbo", "x", T),
        (6, "bob", "x", T), (6, "alice", "x", T), (6, "carol", "x", T - dt.timedelta(1)),
        (99, "dbo", "x", T)], OWNER_REGISTRY_SCHEMA)
    got = sorted(tuple(r) for r in governance.owner_mismatches(assets, reg).collect())
    assert got == [(2, "DBO", "dbo"), (3, "dbo ", "dbo"), (4, None, "dbo"), (5, "dbo", None)]


def test_assessment_fix_removes_exactly_that_finding(spark):
    assets = _assets(spark, [(1, "dbo", False, "personal"), (2, "eve", True, None)])
    reg = spark.createDataFrame([(1, "dbo", "x", T), (2, "dbo", "x", T)], OWNER_REGISTRY_SCHEMA)
    grants = spark.createDataFrame([(1, 1, "public", "SELECT", "GRANT", None, "dbo", T),
                                    (2, 2, "PUBLIC", "SELECT", "GRANT", None, "dbo", T)],
                                   ASSET_GRANTS_SCHEMA)
    allow = spark.createDataFrame([], GRANT_ALLOWLIST_SCHEMA)
    archive = spark.createDataFrame([Row(server_principal_name="app", database_name="crm",
                                         database_principal_name="dbo", event_time=T)])
    before = {(r.rule_id, r.subject)
              for r in governance.assess(assets, reg, grants, allow, archive).collect()}
    assert before == {("VA1245", "2"), ("VA1054", "1:SELECT"), ("VA1219", "1"),
                      ("VA1143", "app@crm")}
    allow2 = spark.createDataFrame([(1, "SELECT", "ciso", T, None)], GRANT_ALLOWLIST_SCHEMA)
    after = {(r.rule_id, r.subject)
             for r in governance.assess(assets, reg, grants, allow2, archive).collect()}
    assert before - after == {("VA1054", "1:SELECT")} and after <= before


def _principals(spark, rows):
    return spark.createDataFrame(
        [(pid, name, b"\x01", ptype, False, None, member_of, T, T)
         for pid, name, ptype, member_of in rows], PRINCIPALS_SCHEMA)


def test_role_closure_with_cycle_and_unknown_ids(spark):
    pr = _principals(spark, [(1, "alice", "SQL_LOGIN", [10, 10, 77]),
                             (10, "r10", "DATABASE_ROLE", [11]),
                             (11, "r11", "DATABASE_ROLE", [10, 12]),
                             (12, "sysadmin", "SERVER_ROLE", [])])
    got = sorted(tuple(r) for r in principals.role_closure(pr).collect())
    assert got == [(1, 10, 1), (1, 11, 2), (1, 12, 3), (10, 10, 2), (10, 11, 1), (10, 12, 2),
                   (11, 10, 1), (11, 11, 2), (11, 12, 1)]
    assert sorted(r.principal_id for r in principals.holders_of(pr, "sysadmin").collect()) == [
        1, 10, 11]


def test_effective_permissions_with_deny_and_public(spark):
    pr = _principals(spark, [(1, "alice", "SQL_LOGIN", [10]), (2, "bob", "WINDOWS_GROUP", []),
                             (10, "readers", "DATABASE_ROLE", []),
                             (3, "public", "SERVER_ROLE", [])])
    g = spark.createDataFrame([
        (1, 100, "readers", "SELECT", "GRANT", None, "dbo", T),
        (2, 100, "alice", "SELECT", "DENY", None, "dbo", T),
        (3, 200, "public", "SELECT", "GRANT", None, "dbo", T),
        (4, 300, "readers", "UPDATE", "GRANT", "col_a", "dbo", T),
        (5, 400, "bob", "DELETE", "GRANT_WITH_GRANT_OPTION", None, "dbo", T)],
        ASSET_GRANTS_SCHEMA)
    got = sorted(tuple(r) for r in principals.effective_permissions(pr, g).collect())
    assert got == [(1, 200, "SELECT"), (2, 200, "SELECT"), (2, 400, "DELETE")]


def test_effective_permissions_are_made_in_even_parts(spark, monkeypatch):
    """Made-up logins that all hold the public role, in three sets of roles; some are denied by name or role."""
    monkeypatch.setattr(principals, "ROWS_PER_TASK", 100)
    logins = [(i, f"l{i}", "SQL_LOGIN", [[], [900], [900, 901]][i % 3]) for i in range(60)]
    pr = _principals(spark, [*logins, (900, "r0", "DATABASE_ROLE", []), (901, "r1", "DATABASE_ROLE", [])])
    rows = [(a, "public", "GRANT") for a in range(50)] + [(a, f"l{a}", "DENY") for a in range(0, 50, 7)]
    rows += [(3, "r1", "DENY"), (70, "r0", "GRANT"), (70, "l4", "DENY"), (71, "l5", "GRANT"), (3, "l2", "GRANT"), (5, "l5", "GRANT")]
    g = spark.createDataFrame([(n, a, who, "SELECT", state, None, "dbo", T) for n, (a, who, state) in enumerate(rows)], ASSET_GRANTS_SCHEMA)
    names = {i: {f"l{i}", "public", *(f"r{x - 900}" for x in roles)} for i, _, _, roles in logins}
    held = {state: {(i, a, "SELECT") for i in names for a, who, s in rows if s == state and who in names[i]} for state in ("GRANT", "DENY")}
    got = principals.effective_permissions(pr, g)
    parts = [[tuple(r) for r in part] for part in got.rdd.glom().collect()]
    assert sorted(r for part in parts for r in part) == sorted(held["GRANT"] - held["DENY"])
    assert max(map(len, parts)) < 600


def test_encryption_needs_a_key(spark):
    with pytest.raises(ValueError, match="no encryption key"):
        governance_queries.person_encrypt_columns(spark, data_dir("sf0.001"))


def test_key_from_file_named_by_setting(spark, scratch):
    path = os.path.join(scratch, "data.key")
    with open(path, "w") as f:
        f.write(KEY.hex())
    assert protect.load_key(spark, path) == KEY
    spark.conf.set(protect.KEY_PATH_SETTING, path)
    try:
        enc = governance_queries.person_encrypt_columns(spark, data_dir("sf0.001"))
        back = protect.decrypt_columns(enc, ["email_address", "phone"], KEY)
        person = spark.read.parquet(f"{data_dir('sf0.001')}/person.parquet")
        assert back.exceptAll(person.select(*back.columns)).count() == 0
    finally:
        spark.conf.unset(protect.KEY_PATH_SETTING)
