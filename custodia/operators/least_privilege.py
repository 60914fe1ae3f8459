"""What logins that work as the database owner would need to do the same work as ordinary users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.operators.audit import OBJECT_ACCESS_GROUP, distinct_events
from custodia.operators.governance import GRANTING_STATES, OWNER_PRINCIPAL, PUBLIC_ROLE
from custodia.operators.principals import PERMISSION_ACTIONS, role_closure

NEED = ["principal_id", "asset_id", "permission"]
PLACE = ["server_instance_name", "database_name", "object_id"]


def owner_work_needs(log: DataFrame, assets: DataFrame, principals: DataFrame) -> DataFrame:
    """``principal_id, asset_id, permission, events``: the permissions behind successful object access
    as the database owner, by known principals on listed assets. Copies of a record count once.

    Events are counted per object before the assets are joined, so a busy login adds few rows.
    """
    permission = F.create_map(*[F.lit(x) for name, action in PERMISSION_ACTIONS.items() for x in (action, name)])
    work = log.filter(F.col("succeeded") & (F.col("action_group") == OBJECT_ACCESS_GROUP)
                      & (F.col("database_principal_name") == OWNER_PRINCIPAL)
                      & F.col("action_id").isin(*PERMISSION_ACTIONS.values()))
    per_object = (distinct_events(work, ["server_principal_id", *PLACE, "action_id"])
                  .groupBy(F.col("server_principal_id").alias("principal_id"), *PLACE, permission[F.col("action_id")].alias("permission"))
                  .agg(F.count(F.lit(1)).alias("events")))
    return (per_object.join(principals, "principal_id", "left_semi")
            .join(assets.select("asset_id", *PLACE).distinct(), PLACE)
            .groupBy(*NEED).agg(F.sum("events").alias("events")))


def missing_permissions(needs: DataFrame, principals: DataFrame, grants: DataFrame) -> DataFrame:
    """The rows of ``needs`` that no whole-object grant covers, or that a denial forbids (``denied``).

    A grant or denial reaches a principal under its own name, that of a role it holds at any depth, or
    the public role. Only the few grants on a needed asset are looked at, so the public role, which
    every login holds, is never expanded.
    """
    own = principals.select("principal_id", F.col("principal_name").alias("grantee"))
    roles = role_closure(principals).join(own.withColumnRenamed("principal_id", "role_id"), "role_id")
    names = own.unionByName(roles.select("principal_id", "grantee")).distinct().withColumn("_held", F.lit(True))
    whole = grants.filter(F.col("column_name").isNull()).select("asset_id", "permission", "grantee", "state").distinct()
    decided = (needs.select(*NEED).join(whole, ["asset_id", "permission"]).join(names, ["principal_id", "grantee"], "left")
               .filter(F.col("_held") | (F.col("grantee") == PUBLIC_ROLE))
               .groupBy(*NEED).agg(F.max(F.col("state").isin(*GRANTING_STATES)).alias("_granted"),
                                   F.max(F.col("state") == "DENY").alias("_denied")))
    denied = F.coalesce("_denied", F.lit(False))
    return (needs.join(decided, NEED, "left").filter(denied | ~F.coalesce("_granted", F.lit(False)))
            .select(*NEED, "events", denied.alias("denied")))
