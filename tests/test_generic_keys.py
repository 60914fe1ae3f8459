"""Versioning, repair and consistency checks on tables other than the person table, with
other keys and attributes: the operators make no assumption about the schema."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from custodia.functions.timeparse import open_end
from custodia.operators import temporal
from custodia.operators.profile import value_counts, value_counts_as_of
from conftest import data_dir

# Expected BUILDING customers per scale.
BUILDING = {"sf0.001": 34, "sf0.01": 302}


@pytest.mark.parametrize("sf", sorted(BUILDING))
def test_customer_tamper_and_repair(spark, sf):
    customer = spark.read.parquet(f"{data_dir(sf)}/customer.parquet").select(
        "c_custkey", "c_mktsegment")
    vt = temporal.enable_versioning(temporal.add_period(customer), ["c_custkey"])
    baseline = {r.c_mktsegment: r["count"] for r in value_counts(customer, "c_mktsegment").collect()}
    assert baseline["BUILDING"] == BUILDING[sf] and len(baseline) == 5
    bad = temporal.versioned_update(vt, F.col("c_mktsegment") == "BUILDING",
                                    {"c_mktsegment": F.lit("TAMPERED")}, "2024-02-01 00:00:00")
    assert bad.history.count() == BUILDING[sf]
    past = {r.c_mktsegment: r["count"]
            for r in value_counts_as_of(bad, "c_mktsegment", "2024-01-15 00:00:00").collect()}
    assert past == baseline
    fixed = temporal.repair_from(bad, "2024-01-15 00:00:00", ["c_mktsegment"],
                                 "2024-03-01 00:00:00")
    now = {r.c_mktsegment: r["count"] for r in value_counts(fixed.current, "c_mktsegment").collect()}
    assert now == baseline and fixed.history.count() == 2 * BUILDING[sf]
    assert temporal.check_consistency(fixed).count() == 0


# Overlaps planted in the deep per-user history: one version in 97 stretched by two days.
OVERLAPS = {"sf0.001": 57, "sf0.01": 491}


@pytest.mark.parametrize("sf", sorted(OVERLAPS))
def test_deep_history_overlaps(spark, sf):
    events = spark.read.parquet(f"{data_dir(sf)}/events.parquet")
    w = Window.partitionBy("user_id").orderBy("ts")
    versions = events.select(
        "event_id", "user_id", "event_type", F.col("ts").alias("sys_start"),
        F.coalesce(F.lead("ts").over(w), open_end()).alias("sys_end"))
    stretched = versions.withColumn("sys_end", F.when(
        (F.col("event_id") % 97 == 0) & (F.year("sys_end") < 9999),
        F.col("sys_end") + F.expr("INTERVAL 2 DAYS")).otherwise(F.col("sys_end")))
    empty = versions.limit(0)
    clean = temporal.VersionedTable(empty, versions, ("user_id",))
    assert temporal.check_consistency(clean).count() == 0
    bad = temporal.VersionedTable(empty, stretched, ("user_id",))
    got = temporal.check_consistency(bad).filter(F.col("rule") == "overlap").count()
    assert got == OVERLAPS[sf]
    at = temporal.as_of(clean, "2024-01-15 00:00:00").count()
    assert at == spark.read.parquet(f"{data_dir(sf)}/events.parquet").select(
        "user_id").distinct().join(versions.filter(F.col("sys_start") <= "2024-01-15"),
                                   "user_id", "left_semi").count()
