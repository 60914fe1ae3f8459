"""Declared schemas. Readers always impose these; nothing is inferred."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, DoubleType, IntegerType,
                               LongType, ShortType, StringType, StructField, StructType,
                               TimestampNTZType)


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# The 19 columns of an archived audit event, in archive order.
ARCHIVE_COLUMNS = [
    "event_time", "sequence_number", "action_id", "succeeded", "is_column_permission",
    "session_id", "server_principal_id", "session_server_principal_name",
    "server_principal_name", "server_principal_sid", "database_principal_name",
    "target_server_principal_name", "target_database_principal_name", "server_instance_name",
    "database_name", "schema_name", "object_name", "statement", "additional_information",
]

# Raw-only fields that exported log records carry after the archive columns.
RAW_ONLY_COLUMNS = [
    "action_group", "class_type", "object_id", "database_principal_id", "permission_bitmask",
    "file_name", "audit_file_offset", "audit_schema_version",
]

RAW_COLUMNS = ARCHIVE_COLUMNS + RAW_ONLY_COLUMNS

# Position of a record in the log; two rows with equal location are copies of one record.
LOCATION_COLUMNS = ["file_name", "audit_file_offset"]

# Everything that makes up an event's content: the raw record without its location.
EVENT_COLUMNS = [c for c in RAW_COLUMNS if c not in LOCATION_COLUMNS]

# The key on which loads decide whether a record is already archived.
ARCHIVE_KEY = ["event_time", "sequence_number"]

RAW_AUDIT_SCHEMA = _schema(
    ("event_time", TimestampNTZType()), ("sequence_number", IntegerType()),
    ("action_id", StringType()), ("succeeded", BooleanType()),
    ("is_column_permission", BooleanType()), ("session_id", IntegerType()),
    ("server_principal_id", IntegerType()), ("session_server_principal_name", StringType()),
    ("server_principal_name", StringType()), ("server_principal_sid", BinaryType()),
    ("database_principal_name", StringType()), ("target_server_principal_name", StringType()),
    ("target_database_principal_name", StringType()), ("server_instance_name", StringType()),
    ("database_name", StringType()), ("schema_name", StringType()),
    ("object_name", StringType()), ("statement", StringType()),
    ("additional_information", StringType()), ("action_group", StringType()),
    ("class_type", StringType()), ("object_id", IntegerType()),
    ("database_principal_id", IntegerType()), ("permission_bitmask", BinaryType()),
    ("file_name", StringType()), ("audit_file_offset", LongType()),
    ("audit_schema_version", IntegerType()),
)

ARCHIVE_SCHEMA = StructType(
    [StructField(f.name, ShortType() if f.name == "session_id" else f.dataType, True)
     for f in RAW_AUDIT_SCHEMA.fields if f.name in ARCHIVE_COLUMNS]
)

PERSON_COLUMNS = [
    "business_entity_id", "person_type", "title", "first_name", "middle_name", "last_name",
    "suffix", "email_address", "phone", "email_promotion", "modified_date", "sys_start",
    "sys_end",
]
PERIOD_COLUMNS = ["sys_start", "sys_end"]
PERSON_KEY = ["business_entity_id"]

PERSON_SCHEMA = _schema(
    ("business_entity_id", LongType()), ("person_type", StringType()), ("title", StringType()),
    ("first_name", StringType()), ("middle_name", StringType()), ("last_name", StringType()),
    ("suffix", StringType()), ("email_address", StringType()), ("phone", StringType()),
    ("email_promotion", IntegerType()), ("modified_date", TimestampNTZType()),
    ("sys_start", TimestampNTZType()), ("sys_end", TimestampNTZType()),
)

PERSON_CHANGES_SCHEMA = _schema(
    ("change_id", LongType()), ("business_entity_id", LongType()), ("op", StringType()),
    ("first_name", StringType()), ("last_name", StringType()),
    ("email_address", StringType()), ("email_promotion", IntegerType()),
    ("commit_time", StringType()), ("source_system", StringType()),
)

PRINCIPALS_SCHEMA = _schema(
    ("principal_id", IntegerType()), ("principal_name", StringType()), ("sid", BinaryType()),
    ("principal_type", StringType()), ("is_disabled", BooleanType()),
    ("default_database", StringType()), ("member_of", ArrayType(IntegerType())),
    ("created_at", TimestampNTZType()), ("modified_at", TimestampNTZType()),
)

DATA_ASSETS_SCHEMA = _schema(
    ("asset_id", LongType()), ("server_instance_name", StringType()),
    ("database_name", StringType()), ("schema_name", StringType()),
    ("object_name", StringType()), ("object_id", IntegerType()), ("object_type", StringType()),
    ("owner_name", StringType()), ("owner_sid", BinaryType()), ("sensitivity", StringType()),
    ("is_encrypted", BooleanType()), ("encryption_state", IntegerType()),
    ("key_algorithm", StringType()), ("key_length", IntegerType()),
    ("percent_complete", DoubleType()), ("row_count", LongType()),
    ("created_at", TimestampNTZType()), ("last_scanned_at", TimestampNTZType()),
)

OWNER_REGISTRY_SCHEMA = _schema(
    ("asset_id", LongType()), ("expected_owner", StringType()), ("registered_by", StringType()),
    ("registered_at", TimestampNTZType()),
)

ASSET_GRANTS_SCHEMA = _schema(
    ("grant_id", LongType()), ("asset_id", LongType()), ("grantee", StringType()),
    ("permission", StringType()), ("state", StringType()), ("column_name", StringType()),
    ("grantor", StringType()), ("granted_at", TimestampNTZType()),
)

GRANT_ALLOWLIST_SCHEMA = _schema(
    ("asset_id", LongType()), ("permission", StringType()), ("approved_by", StringType()),
    ("approved_at", TimestampNTZType()), ("expires_at", TimestampNTZType()),
)

TABLE_SCHEMAS = {
    "audit_records": RAW_AUDIT_SCHEMA,
    "audit_archive": ARCHIVE_SCHEMA,
    "person": PERSON_SCHEMA,
    "person_history": PERSON_SCHEMA,
    "person_changes": PERSON_CHANGES_SCHEMA,
    "principals": PRINCIPALS_SCHEMA,
    "data_assets": DATA_ASSETS_SCHEMA,
    "owner_registry": OWNER_REGISTRY_SCHEMA,
    "asset_grants": ASSET_GRANTS_SCHEMA,
    "grant_allowlist": GRANT_ALLOWLIST_SCHEMA,
}
