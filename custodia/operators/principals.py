"""Principals and roles: nested role membership and what it lets a login do.

Role membership is a graph (principal -> role it is a member of). Its transitive closure is
computed breadth-first with joins, one hop per round, each round adding only pairs not seen
before, so it ends after as many rounds as the longest shortest path, also when roles form
cycles. The principal directory is small and does not grow with the logs, so the edge list
is broadcast to every round's join when it is below a size bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.session import checkpoint_root, materialize

# Rounds between writes of the closure found so far, which cut the plan's lineage.
CHECKPOINT_EVERY = 8
# Rows of effective permissions that one task makes, about.
ROWS_PER_TASK = 20_000_000


def membership_edges(principals: DataFrame) -> DataFrame:
    """(principal_id, role_id) for each listed membership whose role exists; repeated ids in
    a list count once."""
    ids = principals.select(F.col("principal_id").alias("role_id"))
    edges = (principals.select("principal_id", F.explode_outer("member_of").alias("role_id"))
             .filter(F.col("role_id").isNotNull()).distinct())
    return edges.join(ids, "role_id", "left_semi").select("principal_id", "role_id")


def role_closure(principals: DataFrame) -> DataFrame:
    """(principal_id, role_id, depth): every role reachable through one or more membership
    edges, with the fewest edges. A principal that reaches itself through a cycle is listed.

    Breadth-first: each round joins only the pairs found in the round before to the edges
    and keeps the pairs not reached yet, so a pair is found first at its shortest depth. The
    new pairs are persisted for the next round. Lineage is cut by writing
    the pairs found so far to the shared checkpoint folder every ``CHECKPOINT_EVERY`` rounds
    and at the end.
    """
    checkpoint_root(principals.sparkSession)
    edges = membership_edges(principals).persist()
    step = edges.withColumnRenamed("principal_id", "_via")
    frontier = edges.withColumn("depth", F.lit(1))
    reached, n_new = frontier, edges.count()
    held = [edges]
    depth = 1
    while n_new > 0:
        seen = reached.select("principal_id", "role_id")
        nxt = (frontier.select("principal_id", F.col("role_id").alias("_via"))
               .join(step, "_via").select("principal_id", "role_id").distinct())
        frontier = (nxt.join(seen, ["principal_id", "role_id"], "left_anti")
                    .withColumn("depth", F.lit(depth + 1)).persist())
        held.append(frontier)
        n_new = frontier.count()
        reached = reached.unionByName(frontier)
        depth += 1
        if depth % CHECKPOINT_EVERY == 0:
            reached = materialize(reached, "role-closure-part")
    out = materialize(reached.select("principal_id", "role_id", F.col("depth").cast("int")),
                      "role-closure")
    for df in held:
        df.unpersist()
    return out


def holders_of(principals: DataFrame, role_name: str, closure: DataFrame | None = None) -> DataFrame:
    """Principals that reach the principal named exactly ``role_name`` (any depth)."""
    closure = closure if closure is not None else role_closure(principals)
    target = principals.filter(F.col("principal_name") == role_name).select(
        F.col("principal_id").alias("role_id"))
    ids = closure.join(target, "role_id", "left_semi").select("principal_id").distinct()
    return principals.join(ids, "principal_id", "left_semi")


def effective_permissions(principals: DataFrame, grants: DataFrame,
                          public_role: str = "public") -> DataFrame:
    """(principal_id, asset_id, permission) a login may use: through a whole-object GRANT to
    its own name, a role it reaches, or the public role, and not denied to any of those
    names for the same asset and permission."""
    logins = principals.filter(F.col("principal_type").endswith("LOGIN")
                               | F.col("principal_type").endswith("GROUP"))
    names_of = principals.select(F.col("principal_id").alias("role_id"),
                                 F.col("principal_name").alias("name"))
    # Logins with the same roles differ only by grants to their own names, so grants to roles and to
    # the public role are judged once for each set of roles, not for each login.
    roles = role_closure(principals).groupBy("principal_id").agg(F.array_sort(F.collect_set("role_id")).alias("roles"))
    members = (logins.select("principal_id").distinct().join(roles, "principal_id", "left")
               .withColumn("roles", F.coalesce("roles", F.array().cast(roles.schema["roles"].dataType))))
    kinds = members.select("roles").distinct()
    shared = (kinds.select("roles", F.explode("roles").alias("role_id")).join(names_of, "role_id").select("roles", "name")
              .unionByName(kinds.withColumn("name", F.lit(public_role))).distinct())
    own = logins.select(F.col("principal_id").alias("_id"), F.col("principal_name").alias("name")).distinct()
    # An id is wrapped, so that a missing one is kept like any other.
    own = own.join(members, F.col("_id").eqNullSafe(F.col("principal_id"))).select(
        "roles", "name", F.struct("principal_id").alias("login"))
    whole = (grants.filter(F.col("column_name").isNull())
             .select("asset_id", "permission", F.col("grantee").alias("name"),
                     F.coalesce(F.col("state").isin("GRANT", "GRANT_WITH_GRANT_OPTION"), F.lit(False)).alias("granted"),
                     F.coalesce(F.col("state") == "DENY", F.lit(False)).alias("denied")).distinct())
    matched = whole.join(shared, "name").unionByName(whole.join(own, "name"), allowMissingColumns=True)
    to_all = F.col("login").isNull()
    judged = (matched.groupBy("roles", "asset_id", "permission")
              .agg(F.max(to_all & F.col("granted")).alias("for_all"), F.max(to_all & F.col("denied")).alias("for_none"),
                   F.collect_set(F.when(F.col("granted"), F.col("login"))).alias("granted"),
                   F.collect_set(F.when(F.col("denied"), F.col("login"))).alias("denied"))
              .filter("NOT for_none AND (for_all OR size(granted) > 0)"))
    judged = materialize(judged, "judged-permissions")
    out = ["login.principal_id", "asset_id", "permission"]
    few = judged.filter("NOT for_all").withColumn("login", F.explode(F.array_except("granted", "denied"))).select(*out)
    return few.unionByName(_for_members(judged.filter("for_all"), members))


def _for_members(judged: DataFrame, members: DataFrame) -> DataFrame:
    """(principal_id, asset_id, permission) for each login with the ``roles`` of a row of ``judged`` that is not in
    its ``denied``. The result can have far more rows than both tables: it is made in even parts and not shuffled.
    The broadcast table holds one number for each login."""
    ids = F.collect_list("principal_id")
    people = F.broadcast(members.groupBy("roles").agg(
        F.when(F.max(F.col("principal_id").isNull()), F.array_append(ids, F.lit(None))).otherwise(ids).alias("people")))
    rows = (judged.groupBy("roles").count().join(people, "roles").agg(F.sum(F.col("count") * F.size("people"))).first()[0] or 0)
    parts = max(judged.sparkSession.sparkContext.defaultParallelism, rows // ROWS_PER_TASK + 1)
    return (judged.repartition(parts, "roles", "asset_id", "permission").join(people, "roles")
            .select(F.explode("people").alias("principal_id"), "asset_id", "permission", "denied")
            .filter(F.expr("size(denied) = 0 OR NOT array_contains(denied, named_struct('principal_id', principal_id))"))
            .drop("denied"))


# Action ids under which the audit log records the use of a permission.
PERMISSION_ACTIONS = {"SELECT": "SL", "INSERT": "IN", "UPDATE": "UP", "DELETE": "DL", "EXECUTE": "EX",
                      "REFERENCES": "RF"}


def unused_grants(principals: DataFrame, grants: DataFrame, assets: DataFrame, log: DataFrame,
                  public_role: str = "public") -> DataFrame:
    """Whole-object grants whose permission no principal they reach has used on their asset.

    Only permissions in ``PERMISSION_ACTIONS`` can be judged. The log is reduced to one row per
    principal, object and action before any join.
    """
    actions = F.create_map(*[F.lit(x) for pair in PERMISSION_ACTIONS.items() for x in reversed(pair)])
    place = ["server_instance_name", "database_name", "object_id"]
    used = (log.filter(F.col("succeeded") & (F.col("action_group") == "SCHEMA_OBJECT_ACCESS_GROUP")
                       & F.col("action_id").isin(*PERMISSION_ACTIONS.values()))
            .select(F.col("server_principal_id").alias("principal_id"), *place,
                    actions[F.col("action_id")].alias("permission")).distinct()
            .join(assets.select("asset_id", *place), place)
            .select("principal_id", "asset_id", "permission").distinct())
    own = principals.select("principal_id", F.col("principal_name").alias("grantee"))
    roles = role_closure(principals).join(own.withColumnRenamed("principal_id", "role_id"), "role_id")
    names = own.unionByName(roles.select("principal_id", "grantee")).distinct()
    public = (used.join(own, "principal_id", "left_semi").select("asset_id", "permission").distinct()
              .withColumn("grantee", F.lit(public_role)))
    reached = used.join(names, "principal_id").select("asset_id", "permission", "grantee").unionByName(public)
    judged = grants.filter(F.col("column_name").isNull() & F.col("state").isin("GRANT", "GRANT_WITH_GRANT_OPTION")
                           & F.col("permission").isin(*PERMISSION_ACTIONS))
    return (judged.join(reached, ["asset_id", "permission", "grantee"], "left_anti")
            .select("grant_id", "asset_id", "grantee", "permission", "granted_at"))
