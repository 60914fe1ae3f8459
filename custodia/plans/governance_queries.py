"""Security-rule jobs over the inventories, the principal directory and the archive, and
the column-encryption job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.operators import governance, principals, protect
from custodia.operators.asset_discovery import discover_personal
from custodia.operators.audit import distinct_events
from custodia.operators.least_privilege import missing_permissions, owner_work_needs
from custodia.plans.common import table
from custodia.session import workspace

# Contact columns of the person table that are encrypted at rest.
SENSITIVE_PERSON_COLUMNS = ["email_address", "phone"]


def owner_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule VA1245 findings."""
    return governance.owner_mismatches(table(spark, tables_dir, "data_assets"),
                                       table(spark, tables_dir, "owner_registry"))


_LATEST_REG = """latest AS (
  SELECT asset_id, expected_owner FROM owner_registry r
  WHERE registered_at = (SELECT max(registered_at) FROM owner_registry r2 WHERE r2.asset_id = r.asset_id))"""

OWNER_MISMATCHES_SQL = f"""
WITH {_LATEST_REG}
SELECT a.asset_id, a.owner_name,
       (SELECT min(expected_owner) FROM latest l WHERE l.asset_id = a.asset_id) AS expected_owner
FROM data_assets a
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.asset_id = a.asset_id AND l.expected_owner = a.owner_name)
"""


def privileged_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule VA1143: owner-context work per login and database in the archive."""
    return governance.privileged_usage(table(spark, tables_dir, "audit_archive"))


PRIVILEGED_USAGE_SQL = """
SELECT server_principal_name, database_name, count(*) AS events,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM audit_archive WHERE database_principal_name = 'dbo' GROUP BY 1, 2
"""


def public_grants_to_revoke(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule VA1054: unapproved public grants."""
    return governance.public_grants(table(spark, tables_dir, "asset_grants"),
                                    table(spark, tables_dir, "grant_allowlist"))


PUBLIC_GRANTS_TO_REVOKE_SQL = """
SELECT asset_id, permission, count(*) AS grants FROM asset_grants g
WHERE grantee = 'public' AND state IN ('GRANT', 'GRANT_WITH_GRANT_OPTION')
  AND NOT EXISTS (SELECT 1 FROM grant_allowlist a WHERE a.asset_id = g.asset_id
                  AND a.permission = g.permission)
GROUP BY 1, 2
"""


def unencrypted_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule VA1219 findings."""
    return governance.unencrypted_assets(table(spark, tables_dir, "data_assets"))


UNENCRYPTED_ASSETS_SQL = """
SELECT asset_id, server_instance_name, database_name, schema_name, object_name, is_encrypted
FROM data_assets WHERE NOT coalesce(is_encrypted, false)
"""


_ASSESSMENT_PARTS_SQL = f"""
WITH {_LATEST_REG},
owners AS (
  SELECT a.asset_id, a.owner_name,
         (SELECT min(expected_owner) FROM latest l WHERE l.asset_id = a.asset_id) AS expected_owner
  FROM data_assets a
  WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.asset_id = a.asset_id
                    AND l.expected_owner = a.owner_name)),
pub AS ({PUBLIC_GRANTS_TO_REVOKE_SQL}),
unenc AS ({UNENCRYPTED_ASSETS_SQL}),
priv AS ({PRIVILEGED_USAGE_SQL})"""


def security_assessment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four rules in one findings table."""
    return governance.assess(table(spark, tables_dir, "data_assets"),
                             table(spark, tables_dir, "owner_registry"),
                             table(spark, tables_dir, "asset_grants"),
                             table(spark, tables_dir, "grant_allowlist"),
                             table(spark, tables_dir, "audit_archive"))


SECURITY_ASSESSMENT_SQL = f"""{_ASSESSMENT_PARTS_SQL}
SELECT 'VA1245' AS rule_id, CAST(asset_id AS VARCHAR) AS subject,
       'owner ' || coalesce(owner_name, '(none)') || ', expected '
         || coalesce(expected_owner, '(unregistered)') AS detail,
       'Change the owner to the registered owner, or register the asset.' AS remediation
FROM owners
UNION ALL
SELECT 'VA1054', CAST(asset_id AS VARCHAR) || ':' || permission,
       CAST(grants AS VARCHAR) || ' unapproved grant(s) to public',
       'Revoke the permission from public or add it to the approved list.' FROM pub
UNION ALL
SELECT 'VA1219', CAST(asset_id AS VARCHAR),
       'not encrypted at rest: ' || coalesce(database_name, '') || '.' || coalesce(object_name, ''),
       'Turn on encryption at rest for the asset.' FROM unenc
UNION ALL
SELECT 'VA1143', coalesce(server_principal_name, '') || '@' || coalesce(database_name, ''),
       CAST(sum(events) AS VARCHAR) || ' event(s) as the database owner',
       'Use a least-privilege user for routine work.' FROM priv GROUP BY 2
"""


def unencrypted_personal_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal-data assets not encrypted at rest."""
    return governance.unencrypted_personal_assets(table(spark, tables_dir, "data_assets"))


UNENCRYPTED_PERSONAL_ASSETS_SQL = """
SELECT asset_id, database_name, schema_name, object_name, row_count FROM data_assets
WHERE sensitivity = 'personal' AND NOT coalesce(is_encrypted, false)
"""


def orphaned_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grants to names that are in no principal directory."""
    return governance.orphaned_grants(table(spark, tables_dir, "asset_grants"),
                                      table(spark, tables_dir, "principals"))


ORPHANED_GRANTS_SQL = """
SELECT grant_id, asset_id, grantee, permission, state FROM asset_grants
WHERE grantee NOT IN (SELECT principal_name FROM principals)
"""


def owner_unknown_principal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assets owned by neither the database owner nor a known principal."""
    return governance.owner_unknown_principal(table(spark, tables_dir, "data_assets"),
                                              table(spark, tables_dir, "principals"))


OWNER_UNKNOWN_PRINCIPAL_SQL = """
SELECT asset_id, owner_name FROM data_assets
WHERE owner_name IS NOT NULL AND owner_name <> 'dbo'
  AND owner_name NOT IN (SELECT principal_name FROM principals)
"""


def principal_role_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every role each principal holds, directly or through nested roles."""
    return principals.role_closure(table(spark, tables_dir, "principals"))


PRINCIPAL_ROLE_CLOSURE_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT p.principal_id, m AS role_id
  FROM principals p, unnest(p.member_of) t(m)
  WHERE m IN (SELECT principal_id FROM principals)),
r(principal_id, role_id, depth) AS (
  SELECT principal_id, role_id, 1 FROM e
  UNION
  SELECT r.principal_id, e.role_id, r.depth + 1 FROM r JOIN e ON r.role_id = e.principal_id
  WHERE r.depth < (SELECT count(*) FROM principals))
SELECT principal_id, role_id, CAST(min(depth) AS INTEGER) AS depth FROM r GROUP BY 1, 2
"""


_REACH_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT p.principal_id, m AS role_id
  FROM principals p, unnest(p.member_of) t(m)
  WHERE m IN (SELECT principal_id FROM principals)),
r(principal_id, role_id) AS (
  SELECT principal_id, role_id FROM e
  UNION
  SELECT r.principal_id, e.role_id FROM r JOIN e ON r.role_id = e.principal_id)"""


def effective_asset_permissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each login may do on each asset after roles, public and denials."""
    return principals.effective_permissions(table(spark, tables_dir, "principals"),
                                            table(spark, tables_dir, "asset_grants"))


EFFECTIVE_ASSET_PERMISSIONS_SQL = f"""{_REACH_SQL},
logins AS (SELECT principal_id, principal_name FROM principals
           WHERE principal_type LIKE '%LOGIN' OR principal_type LIKE '%GROUP'),
names AS (SELECT principal_id, principal_name AS name FROM logins
          UNION SELECT principal_id, 'public' FROM logins
          UNION SELECT r.principal_id, p.principal_name FROM r JOIN principals p ON r.role_id = p.principal_id
                WHERE r.principal_id IN (SELECT principal_id FROM logins)),
m AS (SELECT n.principal_id, g.asset_id, g.permission, g.state
      FROM asset_grants g JOIN names n ON g.grantee = n.name WHERE g.column_name IS NULL)
SELECT DISTINCT principal_id, asset_id, permission FROM m
WHERE state IN ('GRANT', 'GRANT_WITH_GRANT_OPTION')
EXCEPT
SELECT principal_id, asset_id, permission FROM m WHERE state = 'DENY'
"""


def unused_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grants that nobody they reach has used anywhere in the log: candidates to revoke."""
    return principals.unused_grants(*(table(spark, tables_dir, name) for name in
                                      ("principals", "asset_grants", "data_assets", "audit_records")))


UNUSED_GRANTS_SQL = f"""{_REACH_SQL},
names AS (SELECT principal_id, principal_name AS name FROM principals
          UNION SELECT principal_id, 'public' FROM principals
          UNION SELECT r.principal_id, p.principal_name FROM r JOIN principals p ON r.role_id = p.principal_id),
actions(permission, action_id) AS (VALUES ('SELECT', 'SL'), ('INSERT', 'IN'), ('UPDATE', 'UP'), ('DELETE', 'DL'),
                                          ('EXECUTE', 'EX'), ('REFERENCES', 'RF')),
used AS (SELECT DISTINCT n.name, a.asset_id, c.permission
         FROM audit_records l JOIN actions c ON l.action_id = c.action_id
         JOIN data_assets a ON l.server_instance_name = a.server_instance_name
              AND l.database_name = a.database_name AND l.object_id = a.object_id
         JOIN names n ON n.principal_id = l.server_principal_id
         WHERE l.succeeded AND l.action_group = 'SCHEMA_OBJECT_ACCESS_GROUP')
SELECT grant_id, asset_id, grantee, permission, granted_at FROM asset_grants g
WHERE column_name IS NULL AND state IN ('GRANT', 'GRANT_WITH_GRANT_OPTION')
  AND permission IN (SELECT permission FROM actions)
  AND NOT EXISTS (SELECT 1 FROM used u WHERE u.name = g.grantee AND u.asset_id = g.asset_id
                  AND u.permission = g.permission)
"""


def least_privilege_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The permissions each login lacks to do its logged owner-context work as an ordinary user."""
    directory = table(spark, tables_dir, "principals")
    needs = owner_work_needs(table(spark, tables_dir, "audit_records"), table(spark, tables_dir, "data_assets"), directory)
    return missing_permissions(needs, directory, table(spark, tables_dir, "asset_grants"))


LEAST_PRIVILEGE_PLAN_SQL = f"""{_REACH_SQL},
names AS (SELECT principal_id, principal_name AS name FROM principals
          UNION SELECT principal_id, 'public' FROM principals
          UNION SELECT r.principal_id, p.principal_name FROM r JOIN principals p ON r.role_id = p.principal_id),
actions(permission, action_id) AS (VALUES ('SELECT', 'SL'), ('INSERT', 'IN'), ('UPDATE', 'UP'), ('DELETE', 'DL'),
                                          ('EXECUTE', 'EX'), ('REFERENCES', 'RF')),
ev AS (SELECT DISTINCT * EXCLUDE (file_name, audit_file_offset) FROM audit_records
       WHERE event_time IS NOT NULL AND succeeded AND action_group = 'SCHEMA_OBJECT_ACCESS_GROUP'
         AND database_principal_name = 'dbo'),
assets AS (SELECT DISTINCT asset_id, server_instance_name, database_name, object_id FROM data_assets),
need AS (SELECT server_principal_id AS principal_id, asset_id, permission, count(*) AS events
         FROM ev JOIN actions USING (action_id) JOIN assets USING (server_instance_name, database_name, object_id)
         WHERE server_principal_id IN (SELECT principal_id FROM principals) GROUP BY ALL),
reached AS (SELECT n.principal_id, g.asset_id, g.permission, bool_or(g.state <> 'DENY') AS granted,
                   bool_or(g.state = 'DENY') AS denied
            FROM asset_grants g JOIN names n ON g.grantee = n.name WHERE g.column_name IS NULL GROUP BY ALL)
SELECT principal_id, asset_id, permission, events, coalesce(denied, false) AS denied
FROM need LEFT JOIN reached USING (principal_id, asset_id, permission)
WHERE denied OR NOT coalesce(granted, false)
"""


def privileged_principal_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity of every login holding sysadmin directly or through nested roles."""
    pr = table(spark, tables_dir, "principals")
    holders = principals.holders_of(pr, "sysadmin").select("principal_id", "principal_name")
    log = table(spark, tables_dir, "audit_records").join(
        holders.select(F.col("principal_id").alias("server_principal_id")), "server_principal_id", "left_semi")
    per = distinct_events(log, ["server_principal_id"]).groupBy(F.col("server_principal_id").alias("principal_id")).agg(
        F.count(F.lit(1)).alias("events"), F.max("event_time").alias("last_seen"))
    return (holders.join(per, "principal_id", "left")
            .select("principal_id", "principal_name",
                    F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"),
                    "last_seen"))


PRIVILEGED_PRINCIPAL_ACTIVITY_SQL = f"""{_REACH_SQL},
ev AS (SELECT DISTINCT * EXCLUDE (file_name, audit_file_offset) FROM audit_records
       WHERE event_time IS NOT NULL),
h AS (SELECT p.principal_id, p.principal_name FROM principals p
      WHERE p.principal_id IN (SELECT r.principal_id FROM r JOIN principals s ON r.role_id = s.principal_id
                               WHERE s.principal_name = 'sysadmin'))
SELECT h.principal_id, h.principal_name, count(ev.event_time) AS events,
       max(ev.event_time) AS last_seen
FROM h LEFT JOIN ev ON ev.server_principal_id = h.principal_id
GROUP BY 1, 2
"""


def person_encrypt_columns(spark: SparkSession, tables_dir: str,
                           key: bytes | None = None) -> DataFrame:
    """Encrypt the person table's contact columns and write the encrypted table.

    ``key`` is the 16-byte data key. Without one, the key is read from the file named by the
    ``spark.custodia.encryption.keyPath`` setting (only the location is in the session
    configuration). When that is unset too, nothing is written: text encrypted under a key that
    nobody keeps would be lost."""
    if key is None:
        key = protect.session_key(spark)
    if key is None:
        raise ValueError("no encryption key: pass one or set spark.custodia.encryption.keyPath")
    person = table(spark, tables_dir, "person")
    out = workspace(spark, "person-encrypted")
    protect.encrypt_columns(person, SENSITIVE_PERSON_COLUMNS, key).write.parquet(out)
    return spark.read.parquet(out)


def expired_grant_approvals(spark: SparkSession, tables_dir: str,
                            as_of: str = "2026-03-29 00:00:00") -> DataFrame:
    """Public grants still in place whose approval has expired by ``as_of``: the approval
    list carries expiry dates, which the revoke rule ignores, so these are the next grants
    to review. One row per (asset_id, permission) with the latest expiry and the number of
    public grant rows."""
    return governance.expired_approvals(table(spark, tables_dir, "asset_grants"),
                                        table(spark, tables_dir, "grant_allowlist"), as_of)


EXPIRED_GRANT_APPROVALS_SQL = """
WITH pub AS (SELECT asset_id, permission, count(*) AS grants FROM asset_grants
             WHERE grantee = 'public' AND state IN ('GRANT', 'GRANT_WITH_GRANT_OPTION')
             GROUP BY 1, 2),
ap AS (SELECT asset_id, permission, bool_or(expires_at IS NULL) AS open_ended,
              max(expires_at) AS expired_at FROM grant_allowlist GROUP BY 1, 2)
SELECT pub.asset_id, pub.permission, ap.expired_at, pub.grants
FROM pub JOIN ap ON pub.asset_id = ap.asset_id AND pub.permission = ap.permission
WHERE NOT ap.open_ended AND ap.expired_at < TIMESTAMP '2026-03-29 00:00:00'
"""


def dormant_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enabled logins idle for more than a week before the end of the log, or never seen:
    candidates for disabling."""
    return governance.dormant_logins(table(spark, tables_dir, "principals"),
                                     table(spark, tables_dir, "audit_records"))


DORMANT_LOGINS_SQL = """
WITH last AS (SELECT server_principal_id, max(event_time) AS last_seen FROM audit_records GROUP BY 1),
e AS (SELECT max(event_time) AS log_end FROM audit_records)
SELECT p.principal_id, p.principal_name, p.principal_type, l.last_seen
FROM principals p LEFT JOIN last l ON l.server_principal_id = p.principal_id, e
WHERE NOT p.is_disabled AND (p.principal_type LIKE '%LOGIN' OR p.principal_type LIKE '%GROUP')
  AND (l.last_seen IS NULL OR l.last_seen < e.log_end - INTERVAL 7 DAY)
"""


def personal_asset_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assets that probably hold personal data among those nobody has classified, learned from the
    classified ones. A fifth of these is kept out of the learning and scored too, to judge the scores."""
    return discover_personal(table(spark, tables_dir, "data_assets"), table(spark, tables_dir, "audit_records"))
