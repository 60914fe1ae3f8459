"""Activity reports over the audit log.

Reports that count events first collapse copies of a record (see
``custodia.operators.audit.distinct_events``), keeping only the columns the report uses.
Aggregations are ordinary ``groupBy`` with map-side partial aggregation, so a login that
produces a large share of the log is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from custodia.functions.fingerprint import content_fingerprint
from custodia.functions.segments import segment_instance, segment_start
from custodia.functions.timeparse import trunc_hour
from custodia.operators.audit import OBJECT_ACCESS_GROUP, distinct_events
from custodia.schemas import ARCHIVE_COLUMNS, RAW_COLUMNS

# Hours of the day (as stored, no zone change) that count as outside working hours.
AFTER_HOURS = (22, 23, 0, 1, 2, 3, 4, 5)
PERMISSION_CHANGE_GROUPS = ("DATABASE_ROLE_MEMBER_CHANGE_GROUP",
                            "DATABASE_PERMISSION_CHANGE_GROUP")
SESSION_GAP_SECONDS = 30 * 60


def _span(col: str = "event_time"):
    return [F.min(col).alias("first_seen"), F.max(col).alias("last_seen")]


def daily_activity(log: DataFrame) -> DataFrame:
    ev = distinct_events(log, ["server_instance_name", "database_name", "action_id",
                               "server_principal_name", "succeeded"])
    return (ev.groupBy(F.to_date("event_time").alias("event_date"), "server_instance_name",
                       "database_name", "action_id")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.countDistinct("server_principal_name").alias("principals"),
                 F.count(F.when(~F.col("succeeded"), 1)).alias("failed")))


def object_access_top(log: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` objects with the most object-access events. The top-k is a distributed
    ``TakeOrderedAndProject``; only the ``n`` winners are ranked."""
    keys = ["server_instance_name", "database_name", "schema_name", "object_name"]
    ev = distinct_events(log, keys + ["action_group"])
    counts = (ev.filter((F.col("action_group") == OBJECT_ACCESS_GROUP)
                        & F.col("object_name").isNotNull())
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("events")))
    order = [F.desc("events")] + [F.asc_nulls_first(k) for k in keys]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *keys, "events")


def principal_activity(log: DataFrame) -> DataFrame:
    ev = distinct_events(log, ["server_principal_id", "server_principal_name", "succeeded",
                               "action_group", "server_instance_name", "database_name",
                               "object_id"])
    is_obj = F.col("action_group") == OBJECT_ACCESS_GROUP
    return (ev.groupBy("server_principal_id")
            .agg(F.min("server_principal_name").alias("server_principal_name"),
                 F.count(F.lit(1)).alias("events"),
                 F.count(F.when(~F.col("succeeded"), 1)).alias("failed"),
                 F.countDistinct(F.when(is_obj, F.col("server_instance_name")),
                                 F.when(is_obj, F.col("database_name")),
                                 F.when(is_obj, F.col("object_id"))).alias("objects"),
                 *_span())
            .select("server_principal_id", "server_principal_name", "events", "failed",
                    "objects", "first_seen", "last_seen"))


def failed_access_report(log: DataFrame) -> DataFrame:
    ev = distinct_events(log, ["server_principal_name", "action_group", "succeeded"])
    return (ev.filter(F.col("succeeded") == F.lit(False))
            .groupBy("server_principal_name", F.to_date("event_time").alias("event_date"),
                     "action_group")
            .agg(F.count(F.lit(1)).alias("failed"), F.max("event_time").alias("last_failure")))


def after_hours_access(log: DataFrame, hours=AFTER_HOURS) -> DataFrame:
    ev = distinct_events(log, ["server_principal_name", "database_name", "action_group"])
    return (ev.filter((F.col("action_group") == OBJECT_ACCESS_GROUP)
                      & F.hour("event_time").isin(list(hours)))
            .groupBy("server_principal_name", "database_name")
            .agg(F.count(F.lit(1)).alias("events"), *_span()))


def late_records(log: DataFrame) -> DataFrame:
    """Records whose time is earlier than the start of the segment they were written to."""
    late = (log.select("file_name", "audit_file_offset", "event_time")
            .withColumn("segment_start", segment_start(F.col("file_name")))
            .filter(F.col("event_time").isNotNull()
                    & (F.col("event_time") < F.col("segment_start")))
            .dropDuplicates(["file_name", "audit_file_offset"]))
    return late.withColumn("lateness_seconds",
                           F.timestamp_diff("SECOND", F.col("event_time"),
                                            F.col("segment_start")).cast("bigint"))


def exact_replays(log: DataFrame) -> DataFrame:
    """Records stored more than once, equal in every column (NULL equal to NULL). Rows are
    grouped on their location plus a fingerprint of their content."""
    fp = content_fingerprint([c for c in RAW_COLUMNS if c not in ("file_name",
                                                                  "audit_file_offset")])
    return (log.select("file_name", "audit_file_offset", fp.alias("_fp"))
            .groupBy("file_name", "audit_file_offset", "_fp")
            .agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1)
            .select("file_name", "audit_file_offset", "copies"))


def key_collisions(log: DataFrame) -> DataFrame:
    """Archive keys carried by more than one distinct event."""
    ev = distinct_events(log, [])
    return (ev.groupBy("event_time", "sequence_number")
            .agg(F.count(F.lit(1)).alias("variants"))
            .filter(F.col("variants") > 1))


def segment_inventory(log: DataFrame) -> DataFrame:
    start = segment_start(F.col("file_name"))
    return (log.select("file_name", "audit_file_offset", "event_time")
            .withColumn("segment_start", start)
            .groupBy("file_name")
            .agg(F.first(segment_instance(F.col("file_name"))).alias("server_instance_name"),
                 F.first("segment_start").alias("segment_start"),
                 F.count(F.lit(1)).alias("records"),
                 F.countDistinct("audit_file_offset").alias("distinct_offsets"),
                 F.min("event_time").alias("min_event_time"),
                 F.max("event_time").alias("max_event_time"),
                 F.count(F.when(F.col("event_time") < F.col("segment_start"), 1)).alias("late")))


def permission_changes(log: DataFrame) -> DataFrame:
    cols = ["server_principal_name", "action_id", "target_server_principal_name",
            "database_name", "object_name", "succeeded", "action_group"]
    ev = distinct_events(log, cols)
    return (ev.filter(F.col("action_group").isin(*PERMISSION_CHANGE_GROUPS))
            .select("event_time", "sequence_number", "server_principal_name", "action_id",
                    "target_server_principal_name", "database_name", "object_name",
                    "succeeded"))


def disabled_principal_activity(log: DataFrame, principals: DataFrame) -> DataFrame:
    disabled = principals.filter(F.col("is_disabled")).select(
        F.col("principal_id"), "principal_name")
    # Copies are looked for among the wanted logins' records only.
    wanted = log.join(disabled.select(F.col("principal_id").alias("server_principal_id")),
                      "server_principal_id", "left_semi")
    per = (distinct_events(wanted, ["server_principal_id"]).groupBy("server_principal_id")
           .agg(F.count(F.lit(1)).alias("events"), *_span()))
    return (per.join(disabled, per["server_principal_id"] == disabled["principal_id"])
            .select("principal_id", "principal_name", "events", "first_seen", "last_seen"))


def impersonation_activity(log: DataFrame) -> DataFrame:
    ev = distinct_events(log, ["session_server_principal_name", "server_principal_name"])
    return (ev.filter(F.col("session_server_principal_name").isNotNull()
                      & ~F.col("session_server_principal_name").eqNullSafe(
                          F.col("server_principal_name")))
            .groupBy("session_server_principal_name", "server_principal_name")
            .agg(F.count(F.lit(1)).alias("events"), *_span()))


def sensitive_data_access(log: DataFrame, assets: DataFrame) -> DataFrame:
    on = ["server_instance_name", "database_name", "object_id"]
    personal = assets.filter(F.col("sensitivity") == "personal").select("asset_id", *on)
    touching = (log.filter(F.col("action_group") == OBJECT_ACCESS_GROUP)
                .join(personal.select(*on), on, "left_semi"))
    access = distinct_events(touching, on + ["server_principal_name", "action_id"]).join(personal, on)
    return (access.groupBy("server_principal_name", "asset_id")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.countDistinct("action_id").alias("actions"), *_span()))


# A statement names person key N as 'business_entity_id = N' (N without leading zeros).
SUBJECT_KEY_PATTERN = r"business_entity_id = (0|[1-9][0-9]*)(?![0-9])"


def subject_access_trail(log: DataFrame, person_keys: DataFrame) -> DataFrame:
    """(key, event) pairs for every logged statement naming a known person key."""
    cols = ["server_principal_name", "action_id", "database_name", "object_name"]
    named = F.array_distinct(F.regexp_extract_all(F.col("statement"),
                                                  F.lit(SUBJECT_KEY_PATTERN), 1))
    ev = distinct_events(log, cols, derived={"_named": named})
    pairs = (ev.filter(F.size("_named") > 0)
             .select(F.explode("_named").alias("_n"), "event_time", *cols)
             .withColumn("business_entity_id", F.col("_n").try_cast("bigint"))
             .filter(F.col("business_entity_id").isNotNull()))
    keys = person_keys.select("business_entity_id").distinct()
    return pairs.join(keys, "business_entity_id", "left_semi").select(
        "business_entity_id", "event_time", *cols)


def sessions(log: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Working sessions per (instance, session, login): a new session starts at the first
    event and after any pause longer than ``gap_seconds`` (a pause of exactly that length
    does not split).

    The ordered scan runs per (group, hour), so a login that produces a large share of the
    log is spread over many tasks. Inside an hour, a pause is measured to the previous event
    of the same hour; for the hour's first event it is measured to the last event of the
    group's previous hour, found in a small table of one row per (group, hour). That table
    also carries, for hours without a start of their own, the latest start of an earlier
    hour. The group columns are never NULL in the log.
    """
    group = ["server_instance_name", "session_id", "server_principal_name"]
    gap = F.lit(gap_seconds * 1_000_000)
    ev = distinct_events(log, group).withColumn("_b", trunc_hour(F.col("event_time")))
    w = Window.partitionBy(*group, "_b").orderBy("event_time")
    pause = F.timestamp_diff("MICROSECOND", F.lag("event_time").over(w), F.col("event_time"))
    rows = (ev.withColumn("_inner_start", F.coalesce(pause > gap, F.lit(False)))
            .withColumn("_within", F.max(F.when(F.col("_inner_start"), F.col("event_time")))
                        .over(w.rangeBetween(Window.unboundedPreceding, Window.currentRow))))
    hours = rows.groupBy(*group, "_b").agg(
        F.min("event_time").alias("_first"), F.max("event_time").alias("_last"),
        F.max(F.when(F.col("_inner_start"), F.col("event_time"))).alias("_last_inner"))
    hw = Window.partitionBy(*group).orderBy("_b")
    before = hw.rowsBetween(Window.unboundedPreceding, -1)
    opens = F.lag("_last").over(hw).isNull() | (
        F.timestamp_diff("MICROSECOND", F.lag("_last").over(hw), F.col("_first")) > gap)
    summary = (hours.withColumn("_opens", opens)
               .withColumn("_hour_start", F.coalesce(
                   F.col("_last_inner"), F.when(F.col("_opens"), F.col("_first"))))
               .withColumn("_carry", F.max("_hour_start").over(before))
               .select(*[F.col(c).alias(f"_h_{c}") for c in group + ["_b"]], "_opens",
                       "_first", "_carry"))
    on = [F.col(c) == F.col(f"_h_{c}") for c in group + ["_b"]]
    joined = rows.join(summary, on, "left")
    start = F.coalesce(F.col("_within"), F.when(F.col("_opens"), F.col("_first")),
                       F.col("_carry"))
    return (joined.withColumn("session_start", start)
            .groupBy(*group, "session_start")
            .agg(F.max("event_time").alias("session_end"), F.count(F.lit(1)).alias("events"))
            .select(*group, "session_start", "session_end", "events"))


def archive_coverage_gaps(archive: DataFrame) -> DataFrame:
    """Hours between an instance's first and last archived hour with no archived record.
    Each instance's hour range is generated with ``sequence`` (its length is the time span
    in hours, not the data volume) and anti-joined to the hours that hold rows."""
    hours = archive.select("server_instance_name", trunc_hour(F.col("event_time")).alias(
        "hour_start")).filter(F.col("hour_start").isNotNull())
    present = hours.distinct()
    span = present.groupBy("server_instance_name").agg(F.min("hour_start").alias("lo"),
                                                       F.max("hour_start").alias("hi"))
    every = span.select("server_instance_name", F.explode(
        F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    # NULL instance names form their own group, so the match is null-safe.
    on = (every["server_instance_name"].eqNullSafe(present["server_instance_name"])
          & (every["hour_start"] == present["hour_start"]))
    return every.join(present, on, "left_anti")


def archive_duplicate_keys(archive: DataFrame) -> DataFrame:
    fp = content_fingerprint(ARCHIVE_COLUMNS)
    return (archive.select("event_time", "sequence_number", fp.alias("_fp"))
            .groupBy("event_time", "sequence_number")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("_fp").alias("distinct_events"))
            .filter(F.col("rows") > 1))
