"""Security rules over inventories and the audit archive.

Four rules are implemented, each as a query that returns findings and changes nothing:

* VA1245 - an asset's recorded owner differs from the registered expected owner, or the
  asset has no registered owner;
* VA1143 - routine work done in the database-owner context;
* VA1054 - grants to the public role that are not on the approved list;
* VA1219 - data not encrypted at rest.

``assess`` puts them in one findings table ``(rule_id, subject, detail, remediation)`` that
can be re-run after each fix; fixing one input removes exactly that finding.
Text compares exactly: 'DBO' and 'dbo ' are not 'dbo'.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.functions.timeparse import ts_lit
from custodia.operators.audit import OBJECT_ACCESS_GROUP

OWNER_PRINCIPAL = "dbo"
PUBLIC_ROLE = "public"
GRANTING_STATES = ("GRANT", "GRANT_WITH_GRANT_OPTION")
FINDING_COLUMNS = ["rule_id", "subject", "detail", "remediation"]


def latest_registrations(registry: DataFrame) -> DataFrame:
    """Per asset, the registry rows with the greatest ``registered_at`` (ties kept)."""
    latest = registry.groupBy("asset_id").agg(F.max("registered_at").alias("registered_at"))
    return registry.join(latest, ["asset_id", "registered_at"], "left_semi")


def owner_mismatches(assets: DataFrame, registry: DataFrame) -> DataFrame:
    """Rule VA1245: (asset_id, owner_name, expected_owner) for assets whose owner matches no
    latest registration, or that have none (expected_owner NULL). Where several latest rows
    tie, matching any of them is a match and the smallest is reported."""
    reg = latest_registrations(registry).groupBy("asset_id").agg(
        F.min("expected_owner").alias("expected_owner"),
        F.collect_set("expected_owner").alias("_owners"))
    j = assets.select("asset_id", "owner_name").join(reg, "asset_id", "left")
    matched = F.coalesce(F.array_contains(F.col("_owners"), F.col("owner_name")), F.lit(False))
    return j.filter(~matched).select("asset_id", "owner_name", "expected_owner")


def privileged_usage(archive: DataFrame, principals: Sequence[str] = (OWNER_PRINCIPAL,)) -> DataFrame:
    """Rule VA1143: archive rows done as the owner, per (login, database); repeated rows
    count each time."""
    return (archive.filter(F.col("database_principal_name").isin(list(principals)))
            .groupBy("server_principal_name", "database_name")
            .agg(F.count(F.lit(1)).alias("events"), F.min("event_time").alias("first_seen"),
                 F.max("event_time").alias("last_seen")))


def public_grants(grants: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Rule VA1054: (asset_id, permission, grants) for public grants without an approval for
    the same asset and permission; the list to revoke."""
    pub = grants.filter((F.col("grantee") == PUBLIC_ROLE) & F.col("state").isin(*GRANTING_STATES))
    approved = allowlist.select("asset_id", "permission").distinct()
    return (pub.join(approved, ["asset_id", "permission"], "left_anti")
            .groupBy("asset_id", "permission").agg(F.count(F.lit(1)).alias("grants")))


def unencrypted_assets(assets: DataFrame) -> DataFrame:
    """Rule VA1219: assets whose ``is_encrypted`` is false or unknown."""
    return assets.filter(~F.coalesce(F.col("is_encrypted"), F.lit(False))).select(
        "asset_id", "server_instance_name", "database_name", "schema_name", "object_name",
        "is_encrypted")


def assess(assets: DataFrame, registry: DataFrame, grants: DataFrame, allowlist: DataFrame,
           archive: DataFrame) -> DataFrame:
    """All four rules as one findings table."""
    owners = owner_mismatches(assets, registry).select(
        F.lit("VA1245").alias("rule_id"), F.col("asset_id").cast("string").alias("subject"),
        F.concat(F.lit("owner "), F.coalesce(F.col("owner_name"), F.lit("(none)")),
                 F.lit(", expected "), F.coalesce(F.col("expected_owner"),
                                                  F.lit("(unregistered)"))).alias("detail"),
        F.lit("Change the owner to the registered owner, or register the asset.").alias(
            "remediation"))
    grants_f = public_grants(grants, allowlist).select(
        F.lit("VA1054").alias("rule_id"),
        F.concat(F.col("asset_id").cast("string"), F.lit(":"), F.col("permission")).alias(
            "subject"),
        F.concat(F.col("grants").cast("string"), F.lit(" unapproved grant(s) to public")).alias(
            "detail"),
        F.lit("Revoke the permission from public or add it to the approved list.").alias(
            "remediation"))
    unenc = unencrypted_assets(assets).select(
        F.lit("VA1219").alias("rule_id"), F.col("asset_id").cast("string").alias("subject"),
        F.concat(F.lit("not encrypted at rest: "), F.coalesce(F.col("database_name"), F.lit("")),
                 F.lit("."), F.coalesce(F.col("object_name"), F.lit(""))).alias("detail"),
        F.lit("Turn on encryption at rest for the asset.").alias("remediation"))
    # A NULL name is written as empty text; logins and databases that then read alike are one subject.
    subject = F.concat(F.coalesce("server_principal_name", F.lit("")), F.lit("@"),
                       F.coalesce("database_name", F.lit("")))
    priv = privileged_usage(archive).groupBy(subject.alias("subject")).agg(
        F.sum("events").alias("events")).select(
        F.lit("VA1143").alias("rule_id"), "subject",
        F.concat(F.col("events").cast("string"), F.lit(" event(s) as the database owner")).alias(
            "detail"),
        F.lit("Use a least-privilege user for routine work.").alias("remediation"))
    return owners.unionByName(grants_f).unionByName(unenc).unionByName(priv)


def orphaned_grants(grants: DataFrame, principals: DataFrame) -> DataFrame:
    """Grants whose grantee is no principal name (exact match)."""
    names = principals.select(F.col("principal_name").alias("grantee"))
    return grants.join(names, "grantee", "left_anti").select(
        "grant_id", "asset_id", "grantee", "permission", "state")


def owner_unknown_principal(assets: DataFrame, principals: DataFrame) -> DataFrame:
    """Assets owned by a name that is neither the database owner nor a known principal."""
    names = principals.select(F.col("principal_name").alias("owner_name"))
    own = assets.filter(F.col("owner_name").isNotNull() & (F.col("owner_name") != OWNER_PRINCIPAL))
    return own.join(names, "owner_name", "left_anti").select("asset_id", "owner_name")


def unencrypted_personal_assets(assets: DataFrame) -> DataFrame:
    """Personal-data assets not encrypted at rest."""
    return assets.filter((F.col("sensitivity") == "personal")
                         & ~F.coalesce(F.col("is_encrypted"), F.lit(False))).select(
        "asset_id", "database_name", "schema_name", "object_name", "row_count")


def assets_never_accessed(assets: DataFrame, log: DataFrame) -> DataFrame:
    """Tables and views that no object-access record touched."""
    touched = (log.filter(F.col("action_group") == OBJECT_ACCESS_GROUP)
               .select("server_instance_name", "database_name", "object_id").distinct())
    tables = assets.filter(F.col("object_type").isin("USER_TABLE", "VIEW"))
    return tables.join(touched, ["server_instance_name", "database_name", "object_id"],
                       "left_anti").select("asset_id", "database_name", "schema_name",
                                           "object_name", "object_type")


def expired_approvals(grants: DataFrame, allowlist: DataFrame, as_of) -> DataFrame:
    """(asset_id, permission, expired_at, grants) for public grants whose every approval
    expired before ``as_of`` (an approval without expiry never expires)."""
    t = ts_lit(as_of)
    pub = (grants.filter((F.col("grantee") == PUBLIC_ROLE)
                         & F.col("state").isin(*GRANTING_STATES))
           .groupBy("asset_id", "permission").agg(F.count(F.lit(1)).alias("grants")))
    approvals = allowlist.groupBy("asset_id", "permission").agg(
        F.max(F.col("expires_at").isNull()).alias("_open"),
        F.max("expires_at").alias("expired_at"))
    return (pub.join(approvals, ["asset_id", "permission"])
            .filter(~F.col("_open") & (F.col("expired_at") < t))
            .select("asset_id", "permission", "expired_at", "grants"))


def dormant_logins(principals: DataFrame, log: DataFrame, idle_days: int = 7) -> DataFrame:
    """Enabled logins never seen in ``log`` or idle for more than ``idle_days`` before the
    log's newest record: (principal_id, principal_name, principal_type, last_seen)."""
    last = log.groupBy(F.col("server_principal_id").alias("principal_id")).agg(
        F.max("event_time").alias("last_seen"))
    log_end = last.agg(F.max("last_seen")).scalar()
    logins = principals.filter(~F.col("is_disabled") & (
        F.col("principal_type").endswith("LOGIN") | F.col("principal_type").endswith("GROUP")))
    cutoff = log_end - F.expr(f"INTERVAL {int(idle_days)} DAYS")
    idle = F.col("last_seen").isNull() | (F.col("last_seen") < cutoff)
    return (logins.join(last, "principal_id", "left").filter(idle)
            .select("principal_id", "principal_name", "principal_type", "last_seen"))
