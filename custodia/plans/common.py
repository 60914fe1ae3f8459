"""Shared pieces of the ready-made jobs: table access and SQL fragments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custodia.schemas import EVENT_COLUMNS, RAW_COLUMNS
from custodia.sources.tables import read_table


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


RAW_LIST = ", ".join(RAW_COLUMNS)
EVENT_LIST = ", ".join(EVENT_COLUMNS)

# One row per event: distinct record content (all but the log location), time known.
EVENTS_CTE = (f"ev AS (SELECT DISTINCT {EVENT_LIST} FROM audit_records "
              f"WHERE event_time IS NOT NULL)")

# The records an audit load considers.
SCOPE_WHERE = ("database_name IN ('crm', 'payroll', 'ledger') "
               "AND action_group = 'SCHEMA_OBJECT_ACCESS_GROUP' "
               "AND schema_name IS NOT NULL AND schema_name <> 'sys'")

_NAMES = ["session_server_principal_name", "server_principal_name", "database_principal_name",
          "target_server_principal_name", "target_database_principal_name",
          "server_instance_name", "database_name", "schema_name", "object_name"]

# (rule, broken condition) in reporting order, for SQL.
RULES_SQL = [
    ("event_time_null", "event_time IS NULL"),
    ("sequence_number_null", "sequence_number IS NULL"),
    ("succeeded_null", "succeeded IS NULL"),
    ("is_column_permission_null", "is_column_permission IS NULL"),
    ("session_id_null", "session_id IS NULL"),
    ("server_principal_id_null", "server_principal_id IS NULL"),
    ("action_id_too_long", "coalesce(length(action_id) > 4, false)"),
    ("session_id_out_of_range", "coalesce(session_id NOT BETWEEN -32768 AND 32767, false)"),
    ("name_too_long", "(" + " OR ".join(f"coalesce(length({c}) > 128, false)" for c in _NAMES)
     + ")"),
    ("statement_too_long", "coalesce(length(statement) > 4000, false)"),
    ("additional_information_too_long", "coalesce(length(additional_information) > 4000, false)"),
    ("sid_too_long", "coalesce(octet_length(server_principal_sid) > 85, false)"),
]

ANY_RULE_SQL = "(" + " OR ".join(cond for _, cond in RULES_SQL) + ")"

ARCHIVE_SELECT_SQL = (
    "event_time, sequence_number, action_id, succeeded, is_column_permission, "
    "CAST(session_id AS SMALLINT) AS session_id, server_principal_id, "
    "session_server_principal_name, server_principal_name, server_principal_sid, "
    "database_principal_name, target_server_principal_name, target_database_principal_name, "
    "server_instance_name, database_name, schema_name, object_name, statement, "
    "additional_information")
