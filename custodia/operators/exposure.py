"""Whose data a login has reached since someone tried to guess its password, and what it was shown."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.operators.audit import OBJECT_ACCESS_GROUP, distinct_events
from custodia.operators.reports import SUBJECT_KEY_PATTERN
from custodia.operators.temporal import END, START

FAILED_LOGIN = "LGIF"
ATTACK_FAILURES = 5
ATTACK_WINDOW = "10 minutes"


def password_attacks(log: DataFrame, failures: int = ATTACK_FAILURES, window: str = ATTACK_WINDOW) -> DataFrame:
    """``server_principal_name, attacked_at``: the start of each login's first window, aligned to the clock,
    with at least ``failures`` failed logins. Copies of a record count once."""
    return (distinct_events(log.filter(F.col("action_id") == FAILED_LOGIN), ["server_principal_name"])
            .groupBy("server_principal_name", F.window("event_time", window).start.alias("attacked_at"))
            .count().filter(F.col("count") >= failures)
            .groupBy("server_principal_name").agg(F.min("attacked_at").alias("attacked_at")))


def exposed_persons(log: DataFrame, person: DataFrame, history: DataFrame) -> DataFrame:
    """For each attacked login and each person whose data it has reached since the attack began:
    when first and last, in how many events, and the person's current e-mail address.

    Only successful object access whose statement names a person found in ``person`` or ``history``
    counts. Persons without a current row have no address. The attacks are few; the log's
    statements are read once and reduced to the keys that they name before any shuffle.
    """
    attacks = password_attacks(log)
    named = F.array_distinct(F.regexp_extract_all("statement", F.lit(SUBJECT_KEY_PATTERN), 1))
    access = log.filter(F.col("succeeded") & (F.col("action_group") == OBJECT_ACCESS_GROUP)
                        & F.col("statement").rlike(SUBJECT_KEY_PATTERN))
    reached = (distinct_events(access.join(attacks.select("server_principal_name"), "server_principal_name", "left_semi"),
                               ["server_principal_name"], derived={"_named": named})
               .join(attacks, "server_principal_name").filter(F.col("event_time") >= F.col("attacked_at"))
               .withColumn("business_entity_id", F.explode("_named")).withColumn(
                   "business_entity_id", F.col("business_entity_id").try_cast("bigint"))
               .groupBy("server_principal_name", "business_entity_id", "attacked_at")
               .agg(F.min("event_time").alias("first_reached"), F.max("event_time").alias("last_reached"),
                    F.count(F.lit(1)).alias("events")))
    known = (person.select("business_entity_id", "email_address")
             .unionByName(history.select("business_entity_id", F.lit(None).cast("string").alias("email_address")))
             .groupBy("business_entity_id").agg(F.max("email_address").alias("email_address")))
    return reached.join(known, "business_entity_id").select(
        "server_principal_name", "business_entity_id", "attacked_at", "first_reached", "last_reached", "events", "email_address")


def disclosed_values(log: DataFrame, versions: DataFrame, column: str) -> DataFrame:
    """For each login, person and value of ``column`` that a lookup has shown: when first and last.

    A lookup is a successful SELECT whose statement names the person's key; it shows every version of
    the person that was valid then. NULL values are left out. ``versions`` may hold copies and
    overlapping periods. Lookups of one person by one login within one version of a value are reduced
    by a partial aggregate, and adaptive execution splits the join where one person is looked up very often.
    """
    keys = F.array_distinct(F.regexp_extract_all("statement", F.lit(SUBJECT_KEY_PATTERN), 1))
    lookups = (log.filter(F.col("succeeded") & (F.col("action_id") == "SL") & F.col("event_time").isNotNull()
                          & F.col("statement").rlike(SUBJECT_KEY_PATTERN))
               .select("server_principal_name", "event_time", F.explode(keys).alias("key"))
               .select("server_principal_name", "event_time", F.col("key").try_cast("bigint").alias("business_entity_id"))
               .distinct())
    shown = versions.filter(F.col(column).isNotNull()).select("business_entity_id", column, START, END)
    return (lookups.join(shown, "business_entity_id")
            .filter((F.col(START) <= F.col("event_time")) & (F.col("event_time") < F.col(END)))
            .groupBy("server_principal_name", "business_entity_id", column)
            .agg(F.min("event_time").alias("first_shown"), F.max("event_time").alias("last_shown")))
