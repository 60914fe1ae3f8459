"""Small hand-built inputs for the edge-case tests."""

from __future__ import annotations

import datetime as dt

from custodia.schemas import PERSON_SCHEMA, RAW_AUDIT_SCHEMA, RAW_COLUMNS

T0 = dt.datetime(2026, 3, 10, 12, 0, 0)


def raw_record(**over) -> dict:
    """One made-up raw audit record inside the audited scope; fields can be overridden."""
    base = {
        "event_time": T0, "sequence_number": 1, "action_id": "SL", "succeeded": True,
        "is_column_permission": False, "session_id": 60, "server_principal_id": 7,
        "session_server_principal_name": "login_7", "server_principal_name": "login_7",
        "server_principal_sid": b"\x01\x02", "database_principal_name": "user_7",
        "target_server_principal_name": None, "target_database_principal_name": None,
        "server_instance_name": "node-a", "database_name": "crm", "schema_name": "sales",
        "object_name": "orders", "statement": "select 1", "additional_information": None,
        "action_group": "SCHEMA_OBJECT_ACCESS_GROUP", "class_type": "U", "object_id": 11,
        "database_principal_id": 5, "permission_bitmask": None,
        "file_name": "node-a/object_access_0_202603101200.audit", "audit_file_offset": 1,
        "audit_schema_version": 1,
    }
    base.update(over)
    return base


def raw_frame(spark, records):
    return spark.createDataFrame([tuple(r[c] for c in RAW_COLUMNS) for r in records],
                                 RAW_AUDIT_SCHEMA)


OPEN = dt.datetime(9999, 12, 31, 23, 59, 59, 999999)
BACKFILL = dt.datetime(2010, 1, 1)


def person_row(key, first_name, start=BACKFILL, end=OPEN, **over) -> tuple:
    row = {"business_entity_id": key, "person_type": "customer", "title": None,
           "first_name": first_name, "middle_name": None, "last_name": f"last{key}",
           "suffix": None, "email_address": f"p{key}@example.org", "phone": None,
           "email_promotion": 0, "modified_date": BACKFILL, "sys_start": start, "sys_end": end}
    row.update(over)
    return tuple(row[f.name] for f in PERSON_SCHEMA.fields)


def person_frame(spark, rows):
    return spark.createDataFrame(rows, PERSON_SCHEMA)
