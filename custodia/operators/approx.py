"""Cheap summaries of the whole log: distinct counts, quantiles, heavy hitters and a learned
model of each login's normal hourly activity.

All are single-pass aggregates with mergeable partial states (HyperLogLog++, quantile
summaries, counts), so they scale with the log and never gather a group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.functions.timeparse import trunc_hour
from custodia.operators.audit import OBJECT_ACCESS_GROUP, distinct_events

# Relative standard deviation of the HyperLogLog++ distinct counts (about 1%).
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def distinct_principals(log: DataFrame) -> DataFrame:
    """Approximate distinct non-NULL logins per (event_date, database_name)."""
    return (log.filter(F.col("event_time").isNotNull())
            .groupBy(F.to_date("event_time").alias("event_date"), "database_name")
            .agg(F.approx_count_distinct("server_principal_name", DISTINCT_RSD)
                 .cast("double").alias("approx_principals")))


def statement_length_quantiles(log: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of statement length (characters) per action."""
    q = F.percentile_approx(F.char_length("statement"), list(QUANTILES), QUANTILE_ACCURACY)
    return (log.filter(F.col("statement").isNotNull())
            .groupBy("action_id")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("action_id", "rows", *[F.col("_q")[i].cast("int").alias(name)
                                           for i, name in enumerate(["p50", "p90", "p99"])]))


def frequent_objects(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Objects drawing at least ``min_share`` of all object-access records, with their share.

    The per-object count is a partial aggregate whose size is the number of objects, not
    the number of records, so the shares are exact; the total is one aggregate value."""
    access = log.filter(F.col("action_group") == OBJECT_ACCESS_GROUP)
    per = access.groupBy("server_instance_name", "database_name", "object_id").agg(
        F.count(F.lit(1)).alias("_n"))
    total = per.agg(F.sum("_n").cast("double")).scalar()
    return (per.filter(F.col("_n") >= F.lit(min_share) * total)
            .select("server_instance_name", "database_name", "object_id",
                    (F.col("_n") / total).alias("approx_share")))


# A login-hour is flagged when its volume lies this many standard deviations above the
# login's usual volume for that hour of the day.
ANOMALY_Z = 3.0
ANOMALY_MIN_EVENTS = 10


def activity_anomaly_scores(log: DataFrame, principals: DataFrame) -> DataFrame:
    """Score each login's hourly activity against a model learned from the whole log.

    The model, per (login, hour of day), is the mean and standard deviation of the number
    of events in that hour over every day the log covers, days without events counting as
    zero. Sums and sums of squares give both without materialising the empty hours. Each
    observed login-hour gets ``score`` = (events - mean) / stddev, and ``is_anomalous``
    when the score is at least ``ANOMALY_Z`` and the hour holds at least
    ``ANOMALY_MIN_EVENTS`` events.
    """
    ev = distinct_events(log, ["server_principal_id"])
    hourly = (ev.groupBy("server_principal_id",
                         trunc_hour(F.col("event_time")).alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("events"))
              .withColumn("hour_of_day", F.hour("hour_start")))
    days = log.agg(F.countDistinct(F.to_date("event_time"))).first()[0] or 1
    model = (hourly.groupBy("server_principal_id", "hour_of_day")
             .agg(F.sum("events").alias("_s"), F.sum(F.col("events") * F.col("events")).alias("_ss"))
             .withColumn("expected", F.col("_s") / F.lit(float(days)))
             .withColumn("stddev", F.sqrt(F.greatest(
                 F.col("_ss") / F.lit(float(days)) - F.col("expected") * F.col("expected"),
                 F.lit(0.0))))
             .drop("_s", "_ss"))
    names = principals.select(F.col("principal_id").alias("server_principal_id"),
                              "principal_name", "principal_type")
    scored = (hourly.join(model, ["server_principal_id", "hour_of_day"])
              .withColumn("score", F.when(F.col("stddev") > 0,
                                          (F.col("events") - F.col("expected")) / F.col("stddev")))
              .withColumn("is_anomalous",
                          F.coalesce(F.col("score") >= ANOMALY_Z, F.lit(False))
                          & (F.col("events") >= ANOMALY_MIN_EVENTS)))
    return (scored.join(names, "server_principal_id", "left")
            .select("server_principal_id", "principal_name", "principal_type", "hour_start",
                    "events", "expected", "stddev", "score", "is_anomalous"))
