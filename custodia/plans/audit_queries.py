"""Read-only jobs over the raw audit log and the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custodia.operators import approx, audit, governance, reports
from custodia.operators.archive import retain_segments
from custodia.operators.exposure import exposed_persons
from custodia.operators.statements import statement_templates
from custodia.operators.tampering import altered_records
from custodia.plans.common import (ANY_RULE_SQL, EVENTS_CTE, RAW_LIST, RULES_SQL, SCOPE_WHERE,
                                   table)
from custodia.schemas import ARCHIVE_COLUMNS, RAW_COLUMNS
from custodia.sources.audit_log import select_segments

# The segment wildcard the segment reader is shown with: every instance's files of
# 15 March 2026, any rollover slot.
SEGMENT_PATTERN = "*/object_access_?_20260315*.audit"


def audit_read_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the log files whose names match ``SEGMENT_PATTERN``."""
    return select_segments(table(spark, tables_dir, "audit_records"), SEGMENT_PATTERN)


AUDIT_READ_SEGMENTS_SQL = f"""
SELECT {RAW_LIST} FROM audit_records
WHERE regexp_full_match(file_name, '[^/]*/object_access_[^/]_20260315[^/]*\\.audit')
"""


def audit_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (record, broken archive rule) in the whole log, scoped or not."""
    return audit.rule_violations(table(spark, tables_dir, "audit_records"))


AUDIT_RULE_VIOLATIONS_SQL = "\nUNION\n".join(
    f"SELECT file_name, audit_file_offset, '{rule}' AS rule FROM audit_records WHERE {cond}"
    for rule, cond in RULES_SQL)


def audit_scope_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object-access records of the audited databases."""
    return audit.audit_scope(table(spark, tables_dir, "audit_records")).select(*RAW_COLUMNS)


AUDIT_SCOPE_FILTER_SQL = f"""
SELECT {RAW_LIST} FROM audit_records
WHERE database_name IN ('crm', 'payroll', 'ledger') AND action_group = 'SCHEMA_OBJECT_ACCESS_GROUP'
"""


def audit_exclude_system_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records outside the system schema, matched exactly (NULL schema dropped)."""
    return audit.exclude_schemas(table(spark, tables_dir, "audit_records")).select(*RAW_COLUMNS)


AUDIT_EXCLUDE_SYSTEM_SCHEMAS_SQL = f"""
SELECT {RAW_LIST} FROM audit_records WHERE schema_name IS NOT NULL AND schema_name <> 'sys'
"""


def audit_exclude_system_schemas_ci(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records outside the system schema, ignoring letter case."""
    return audit.exclude_schemas(table(spark, tables_dir, "audit_records"),
                                 ignore_case=True).select(*RAW_COLUMNS)


AUDIT_EXCLUDE_SYSTEM_SCHEMAS_CI_SQL = f"""
SELECT {RAW_LIST} FROM audit_records WHERE schema_name IS NOT NULL AND lower(schema_name) <> 'sys'
"""


def audit_new_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoped log records whose (event_time, sequence_number) is not archived."""
    log = audit.capture_scope(table(spark, tables_dir, "audit_records"))
    return audit.new_records(log.select(*RAW_COLUMNS), table(spark, tables_dir, "audit_archive"))


AUDIT_NEW_RECORDS_SQL = f"""
SELECT {RAW_LIST} FROM audit_records r
WHERE {SCOPE_WHERE}
  AND NOT EXISTS (SELECT 1 FROM audit_archive a
                  WHERE a.event_time = r.event_time AND a.sequence_number = r.sequence_number)
"""


def audit_retain_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the four newest files of each server instance."""
    return retain_segments(table(spark, tables_dir, "audit_records"), keep=4)


AUDIT_RETAIN_SEGMENTS_SQL = f"""
WITH files AS (
  SELECT DISTINCT file_name, split_part(file_name, '/', 1) AS inst,
         regexp_extract(file_name, '(\\d{{12}})\\.[^/]*$', 1) AS stamp
  FROM audit_records),
kept AS (
  SELECT file_name FROM (
    SELECT file_name, row_number() OVER (PARTITION BY inst ORDER BY stamp DESC, file_name DESC) AS r
    FROM files) WHERE r <= 4)
SELECT {RAW_LIST} FROM audit_records WHERE file_name IN (SELECT file_name FROM kept)
"""


def audit_load_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoped records that break at least one archive rule, with the rules they break."""
    scoped = audit.capture_scope(table(spark, tables_dir, "audit_records"))
    _, quarantine = audit.split_valid(scoped.select(*RAW_COLUMNS))
    return quarantine


AUDIT_LOAD_QUARANTINE_SQL = f"""
SELECT {RAW_LIST},
       list_filter([{", ".join(f"CASE WHEN {c} THEN '{r}' END" for r, c in RULES_SQL)}],
                   lambda x: x IS NOT NULL) AS rules
FROM audit_records WHERE {SCOPE_WHERE} AND {ANY_RULE_SQL}
"""


def audit_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, distinct logins and failures per day, instance, database and action."""
    return reports.daily_activity(table(spark, tables_dir, "audit_records"))


AUDIT_DAILY_ACTIVITY_SQL = f"""
WITH {EVENTS_CTE}
SELECT CAST(event_time AS DATE) AS event_date, server_instance_name, database_name, action_id,
       count(*) AS events, count(DISTINCT server_principal_name) AS principals,
       count(*) FILTER (WHERE NOT succeeded) AS failed
FROM ev GROUP BY 1, 2, 3, 4
"""


def audit_object_access_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most accessed objects."""
    return reports.object_access_top(table(spark, tables_dir, "audit_records"), 20)


AUDIT_OBJECT_ACCESS_TOP_SQL = f"""
WITH {EVENTS_CTE},
c AS (SELECT server_instance_name, database_name, schema_name, object_name, count(*) AS events
      FROM ev WHERE action_group = 'SCHEMA_OBJECT_ACCESS_GROUP' AND object_name IS NOT NULL
      GROUP BY 1, 2, 3, 4)
SELECT CAST(row_number() OVER (ORDER BY events DESC, server_instance_name NULLS FIRST,
         database_name NULLS FIRST, schema_name NULLS FIRST, object_name NULLS FIRST) AS INTEGER) AS rank,
       server_instance_name, database_name, schema_name, object_name, events
FROM c ORDER BY rank LIMIT 20
"""


def audit_principal_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per login: volume, failures, objects touched and time range."""
    return reports.principal_activity(table(spark, tables_dir, "audit_records"))


AUDIT_PRINCIPAL_ACTIVITY_SQL = f"""
WITH {EVENTS_CTE},
objs AS (SELECT server_principal_id, count(*) AS objects FROM (
           SELECT DISTINCT server_principal_id, server_instance_name, database_name, object_id
           FROM ev WHERE action_group = 'SCHEMA_OBJECT_ACCESS_GROUP'
             AND server_instance_name IS NOT NULL AND database_name IS NOT NULL
             AND object_id IS NOT NULL) GROUP BY 1)
SELECT e.server_principal_id, min(server_principal_name) AS server_principal_name,
       count(*) AS events, count(*) FILTER (WHERE NOT succeeded) AS failed,
       coalesce(any_value(o.objects), 0) AS objects,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM ev e LEFT JOIN objs o ON e.server_principal_id IS NOT DISTINCT FROM o.server_principal_id
GROUP BY e.server_principal_id
"""


def audit_failed_access_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed actions per login, day and action group."""
    return reports.failed_access_report(table(spark, tables_dir, "audit_records"))


AUDIT_FAILED_ACCESS_REPORT_SQL = f"""
WITH {EVENTS_CTE}
SELECT server_principal_name, CAST(event_time AS DATE) AS event_date, action_group,
       count(*) AS failed, max(event_time) AS last_failure
FROM ev WHERE succeeded = false GROUP BY 1, 2, 3
"""


def audit_after_hours_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object access between 22:00 and 06:00 per login and database."""
    return reports.after_hours_access(table(spark, tables_dir, "audit_records"))


AUDIT_AFTER_HOURS_ACCESS_SQL = f"""
WITH {EVENTS_CTE}
SELECT server_principal_name, database_name, count(*) AS events,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM ev WHERE action_group = 'SCHEMA_OBJECT_ACCESS_GROUP'
  AND hour(event_time) IN (22, 23, 0, 1, 2, 3, 4, 5)
GROUP BY 1, 2
"""


def audit_late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records written to a segment that starts after their own time."""
    return reports.late_records(table(spark, tables_dir, "audit_records"))


_SEGMENT_START_SQL = ("strptime(regexp_extract(file_name, '(\\d{12})\\.[^/]*$', 1), "
                      "'%Y%m%d%H%M')")

AUDIT_LATE_RECORDS_SQL = f"""
WITH r AS (SELECT DISTINCT file_name, audit_file_offset, event_time,
                  {_SEGMENT_START_SQL} AS segment_start FROM audit_records)
SELECT file_name, audit_file_offset, event_time, segment_start,
       CAST(floor(epoch_us(segment_start - event_time) / 1000000) AS BIGINT) AS lateness_seconds
FROM r WHERE event_time IS NOT NULL AND event_time < segment_start
"""


def audit_exact_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records stored more than once, identical in all columns."""
    return reports.exact_replays(table(spark, tables_dir, "audit_records"))


AUDIT_EXACT_REPLAYS_SQL = f"""
SELECT file_name, audit_file_offset, count(*) AS copies
FROM audit_records GROUP BY {RAW_LIST} HAVING count(*) > 1
"""


def audit_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive keys carried by several distinct events."""
    return reports.key_collisions(table(spark, tables_dir, "audit_records"))


AUDIT_KEY_COLLISIONS_SQL = f"""
WITH {EVENTS_CTE}
SELECT event_time, sequence_number, count(*) AS variants
FROM ev GROUP BY 1, 2 HAVING count(*) > 1
"""


def audit_segment_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, time range and lateness of every log file."""
    return reports.segment_inventory(table(spark, tables_dir, "audit_records"))


AUDIT_SEGMENT_INVENTORY_SQL = f"""
SELECT file_name, split_part(file_name, '/', 1) AS server_instance_name,
       {_SEGMENT_START_SQL} AS segment_start, count(*) AS records,
       count(DISTINCT audit_file_offset) AS distinct_offsets,
       min(event_time) AS min_event_time, max(event_time) AS max_event_time,
       count(*) FILTER (WHERE event_time < {_SEGMENT_START_SQL}) AS late
FROM audit_records GROUP BY file_name
"""


def audit_permission_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role-membership and permission changes."""
    return reports.permission_changes(table(spark, tables_dir, "audit_records"))


AUDIT_PERMISSION_CHANGES_SQL = f"""
WITH {EVENTS_CTE}
SELECT event_time, sequence_number, server_principal_name, action_id,
       target_server_principal_name, database_name, object_name, succeeded
FROM ev WHERE action_group IN ('DATABASE_ROLE_MEMBER_CHANGE_GROUP',
                               'DATABASE_PERMISSION_CHANGE_GROUP')
"""


def disabled_principal_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity of logins marked disabled in the directory."""
    return reports.disabled_principal_activity(table(spark, tables_dir, "audit_records"),
                                               table(spark, tables_dir, "principals"))


DISABLED_PRINCIPAL_ACTIVITY_SQL = f"""
WITH {EVENTS_CTE}
SELECT p.principal_id, p.principal_name, count(*) AS events,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM ev JOIN principals p ON ev.server_principal_id = p.principal_id
WHERE p.is_disabled GROUP BY 1, 2
"""


def audit_impersonation_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work done under another identity than the session's login."""
    return reports.impersonation_activity(table(spark, tables_dir, "audit_records"))


AUDIT_IMPERSONATION_ACTIVITY_SQL = f"""
WITH {EVENTS_CTE}
SELECT session_server_principal_name, server_principal_name, count(*) AS events,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM ev WHERE session_server_principal_name IS NOT NULL
  AND session_server_principal_name IS DISTINCT FROM server_principal_name
GROUP BY 1, 2
"""


def sensitive_data_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who touched personal-data assets, per login and asset."""
    return reports.sensitive_data_access(table(spark, tables_dir, "audit_records"),
                                         table(spark, tables_dir, "data_assets"))


SENSITIVE_DATA_ACCESS_SQL = f"""
WITH {EVENTS_CTE}
SELECT ev.server_principal_name, a.asset_id, count(*) AS events,
       count(DISTINCT ev.action_id) AS actions,
       min(ev.event_time) AS first_seen, max(ev.event_time) AS last_seen
FROM ev JOIN data_assets a
  ON ev.server_instance_name = a.server_instance_name AND ev.database_name = a.database_name
 AND ev.object_id = a.object_id
WHERE ev.action_group = 'SCHEMA_OBJECT_ACCESS_GROUP' AND a.sensitivity = 'personal'
GROUP BY 1, 2
"""


def archive_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours without archived records, per server instance."""
    return reports.archive_coverage_gaps(table(spark, tables_dir, "audit_archive"))


ARCHIVE_COVERAGE_GAPS_SQL = """
WITH h AS (SELECT DISTINCT server_instance_name, date_trunc('hour', event_time) AS hour_start
           FROM audit_archive WHERE event_time IS NOT NULL),
s AS (SELECT server_instance_name, min(hour_start) AS lo, max(hour_start) AS hi FROM h GROUP BY 1),
e AS (SELECT server_instance_name, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_start
      FROM s)
SELECT server_instance_name, hour_start FROM e
WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.server_instance_name IS NOT DISTINCT FROM e.server_instance_name
                  AND h.hour_start = e.hour_start)
"""


def archive_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive keys held by several rows, with the number of distinct events among them."""
    return reports.archive_duplicate_keys(table(spark, tables_dir, "audit_archive"))


ARCHIVE_DUPLICATE_KEYS_SQL = """
WITH d AS (SELECT event_time, sequence_number, count(*) AS n FROM (
             SELECT DISTINCT * FROM audit_archive) GROUP BY 1, 2)
SELECT a.event_time, a.sequence_number, count(*) AS rows, any_value(d.n) AS distinct_events
FROM audit_archive a JOIN d ON a.event_time IS NOT DISTINCT FROM d.event_time
 AND a.sequence_number IS NOT DISTINCT FROM d.sequence_number
GROUP BY 1, 2 HAVING count(*) > 1
"""


def assets_never_accessed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables and views that no object-access record touched."""
    return governance.assets_never_accessed(table(spark, tables_dir, "data_assets"),
                                            table(spark, tables_dir, "audit_records"))


ASSETS_NEVER_ACCESSED_SQL = """
SELECT asset_id, database_name, schema_name, object_name, object_type FROM data_assets a
WHERE object_type IN ('USER_TABLE', 'VIEW')
  AND NOT EXISTS (SELECT 1 FROM audit_records r WHERE r.action_group = 'SCHEMA_OBJECT_ACCESS_GROUP'
                  AND r.server_instance_name = a.server_instance_name
                  AND r.database_name = a.database_name AND r.object_id = a.object_id)
"""


def subject_access_trail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged statement naming a known person key, with who ran it and when."""
    person_keys = (table(spark, tables_dir, "person").select("business_entity_id")
                   .unionByName(table(spark, tables_dir, "person_history")
                                .select("business_entity_id")))
    return reports.subject_access_trail(table(spark, tables_dir, "audit_records"), person_keys)


SUBJECT_ACCESS_TRAIL_SQL = f"""
WITH {EVENTS_CTE},
n AS (SELECT DISTINCT ev.*, TRY_CAST(k AS BIGINT) AS business_entity_id
      FROM ev, unnest(regexp_extract_all(statement, 'business_entity_id = (0|[1-9][0-9]*)', 1)) t(k)
      WHERE regexp_matches(statement, 'business_entity_id = ')),
keys AS (SELECT business_entity_id FROM person UNION SELECT business_entity_id FROM person_history)
SELECT n.business_entity_id, event_time, server_principal_name, action_id, database_name, object_name
FROM n WHERE n.business_entity_id IN (SELECT business_entity_id FROM keys)
  AND regexp_matches(statement, 'business_entity_id = ' || CAST(n.business_entity_id AS VARCHAR) || '([^0-9]|$)')
"""


def audit_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Working sessions: bursts of events per instance, session and login."""
    return reports.sessions(table(spark, tables_dir, "audit_records"))


AUDIT_SESSIONS_SQL = f"""
WITH {EVENTS_CTE},
o AS (SELECT server_instance_name, session_id, server_principal_name, event_time,
             lag(event_time) OVER (PARTITION BY server_instance_name, session_id, server_principal_name
                                   ORDER BY event_time) AS prev FROM ev),
f AS (SELECT *, CASE WHEN prev IS NULL OR event_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
      FROM o),
g AS (SELECT *, sum(s) OVER (PARTITION BY server_instance_name, session_id, server_principal_name
                             ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT server_instance_name, session_id, server_principal_name, min(event_time) AS session_start,
       max(event_time) AS session_end, count(*) AS events
FROM g GROUP BY server_instance_name, session_id, server_principal_name, sid
"""


def audit_distinct_principals_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct logins per database and day."""
    return approx.distinct_principals(table(spark, tables_dir, "audit_records"))


def audit_statement_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50/90/99th percentiles of statement length per action."""
    return approx.statement_length_quantiles(table(spark, tables_dir, "audit_records"))


def audit_frequent_objects_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects with at least one percent of all object-access records."""
    return approx.frequent_objects(table(spark, tables_dir, "audit_records"), 0.01)


AUDIT_FREQUENT_OBJECTS_APPROX_SQL = """
WITH a AS (SELECT server_instance_name, database_name, object_id, count(*) AS n
           FROM audit_records WHERE action_group = 'SCHEMA_OBJECT_ACCESS_GROUP' GROUP BY 1, 2, 3),
t AS (SELECT sum(n) AS total FROM a)
SELECT server_instance_name, database_name, object_id, n / total AS approx_share
FROM a, t WHERE n >= 0.01 * total
"""


def audit_activity_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login-hours scored against each login's usual hourly activity."""
    return approx.activity_anomaly_scores(table(spark, tables_dir, "audit_records"),
                                          table(spark, tables_dir, "principals"))


def archive_altered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived records that the retained log contradicts: a sign that the archive was altered after loading."""
    return altered_records(table(spark, tables_dir, "audit_archive"), table(spark, tables_dir, "audit_records"))


_COMPARED = [c for c in ARCHIVE_COLUMNS if c not in ("event_time", "sequence_number")]

ARCHIVE_ALTERED_RECORDS_SQL = f"""
WITH a AS (SELECT *, row_number() OVER () AS id FROM audit_archive),
p AS (SELECT a.id, {", ".join(f"a.{c} IS NOT DISTINCT FROM r.{c} AS {c}" for c in _COMPARED)}
      FROM a JOIN audit_records r ON a.event_time = r.event_time AND a.sequence_number = r.sequence_number),
g AS (SELECT id, bool_or({" AND ".join(_COMPARED)}) AS sound,
             list_filter([{", ".join(f"CASE WHEN NOT bool_or({c}) THEN '{c}' END" for c in _COMPARED)}],
                         lambda c: c IS NOT NULL) AS changed_columns FROM p GROUP BY id)
SELECT {", ".join(f"a.{c}" for c in ARCHIVE_COLUMNS)}, changed_columns FROM a JOIN g USING (id) WHERE NOT sound
"""


def breach_exposed_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After password guessing: which persons' data each attacked login has reached since, and where to
    notify them."""
    return exposed_persons(*(table(spark, tables_dir, name) for name in ("audit_records", "person", "person_history")))


BREACH_EXPOSED_PERSONS_SQL = f"""
WITH {EVENTS_CTE},
b AS (SELECT server_principal_name, time_bucket(INTERVAL 10 MINUTE, event_time) AS t FROM ev WHERE action_id = 'LGIF'
      GROUP BY ALL HAVING count(*) >= 5),
attack AS (SELECT server_principal_name, min(t) AS attacked_at FROM b GROUP BY 1),
keys AS (SELECT business_entity_id FROM person UNION SELECT business_entity_id FROM person_history),
e AS (SELECT ev.server_principal_name, attacked_at, event_time,
             unnest(list_distinct(regexp_extract_all(statement, 'business_entity_id = ([0-9]+)', 1))) AS k
      FROM ev JOIN attack USING (server_principal_name)
      WHERE succeeded AND action_group = 'SCHEMA_OBJECT_ACCESS_GROUP' AND event_time >= attacked_at)
SELECT server_principal_name, keys.business_entity_id, attacked_at, min(event_time) AS first_reached,
       max(event_time) AS last_reached, count(*) AS events, any_value(p.email_address) AS email_address
FROM e JOIN keys ON k = keys.business_entity_id::VARCHAR LEFT JOIN person p ON p.business_entity_id = keys.business_entity_id
GROUP BY 1, 2, 3
"""


def audit_statement_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged statement's template: how often it was run, by how many logins, and who began."""
    return statement_templates(table(spark, tables_dir, "audit_records"))
