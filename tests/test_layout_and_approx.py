"""Jobs without reference SQL: file layouts checked from Parquet metadata, approximate
summaries within their stated tolerance of exact answers, and the anomaly model against a
direct pandas computation."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from custodia.operators.archive import AuditArchive, cluster_table, compact_table
from custodia.plans import audit_queries
from custodia.schemas import ARCHIVE_COLUMNS, ARCHIVE_SCHEMA
from conftest import data_dir


def _files(path):
    return sorted(glob.glob(os.path.join(path, "**", "*.parquet"), recursive=True))


def test_compact_keeps_rows_and_compresses(spark, scratch):
    d = data_dir("sf0.01")
    archive = spark.read.parquet(f"{d}/audit_archive.parquet")
    out = os.path.join(scratch, "compact")
    got = compact_table(archive, out, codec="zstd")
    want = archive.withColumn("event_date", F.to_date("event_time"))
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert want.select(*got.columns).exceptAll(got).count() == 0
    files = _files(out)
    assert files and all("event_date=" in f for f in files)
    codecs = {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files}
    assert codecs == {"ZSTD"}


def test_cluster_files_have_disjoint_key_ranges(spark, scratch):
    d = data_dir("sf0.01")
    archive = spark.read.parquet(f"{d}/audit_archive.parquet").repartition(5)
    out = os.path.join(scratch, "cluster")
    rows = cluster_table(archive, out, files=6)
    got = rows.orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, archive.count() + 1))
    keys = [(r.event_time, r.sequence_number) for r in got]
    assert keys == sorted(keys)
    assert sorted(tuple(r) for r in rows.select(*ARCHIVE_COLUMNS).collect()) == sorted(
        tuple(r) for r in archive.select(*ARCHIVE_COLUMNS).collect())
    ranges = []
    for f in _files(out):
        t = pq.read_table(f, columns=["event_time", "sequence_number"]).to_pylist()
        if t:
            ks = [(x["event_time"], x["sequence_number"]) for x in t]
            ranges.append((min(ks), max(ks)))
    ranges.sort()
    assert len(ranges) > 1
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_cluster_positions_with_many_sequence_numbers(spark, scratch):
    """Made-up keys: few event times, each with sequence numbers spread over several files."""
    archive = spark.read.parquet(f"{data_dir('sf0.001')}/audit_archive.parquet").limit(1).select(*ARCHIVE_COLUMNS)
    keys = spark.range(600).selectExpr("timestamp_ntz'2026-03-01' + make_interval(0, 0, 0, 0, 0, id div 200) AS t",
                                       "int(id * 7 % 200) AS s")
    made = archive.crossJoin(keys).withColumn("event_time", F.col("t")).withColumn("sequence_number", F.col("s"))
    got = cluster_table(made, os.path.join(scratch, "keys"), files=5).orderBy("position").collect()
    found = [(r.event_time, r.sequence_number) for r in got]
    assert found == sorted(found) and [r.position for r in got] == list(range(1, 601))
    assert len(_files(os.path.join(scratch, "keys"))) > 2


def test_approximate_summaries_within_tolerance(spark):
    d = data_dir("sf0.01")
    log = spark.read.parquet(f"{d}/audit_records.parquet")
    exact = {(r.event_date, r.database_name): r.n for r in
             log.filter("event_time IS NOT NULL")
             .groupBy(F.to_date("event_time").alias("event_date"), "database_name")
             .agg(F.countDistinct("server_principal_name").alias("n")).collect()}
    approx = {(r.event_date, r.database_name): r.approx_principals for r in
              audit_queries.audit_distinct_principals_approx(spark, d).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    lengths = {}
    for r in log.filter("statement IS NOT NULL").select(
            "action_id", F.char_length("statement").alias("n")).collect():
        lengths.setdefault(r.action_id, []).append(r.n)
    for r in audit_queries.audit_statement_length_quantiles(spark, d).collect():
        vals = sorted(lengths[r.action_id])
        n = len(vals)
        assert r.rows == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = math.floor(q * n - 0.01 * n), math.ceil(q * n + 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and any(lo <= k <= hi for k in ranks)

    access = log.filter("action_group = 'SCHEMA_OBJECT_ACCESS_GROUP'")
    total = access.count()
    per = {(r.server_instance_name, r.database_name, r.object_id): r["count"]
           for r in access.groupBy("server_instance_name", "database_name", "object_id")
           .count().collect()}
    got = {(r.server_instance_name, r.database_name, r.object_id): r.approx_share
           for r in audit_queries.audit_frequent_objects_approx(spark, d).collect()}
    assert {k for k, n in per.items() if n >= 0.01 * total} <= set(got)
    assert all(per[k] >= 0.009 * total and abs(got[k] - per[k] / total) <= 0.001 for k in got)


def test_anomaly_scores_match_direct_computation(spark):
    d = data_dir("sf0.001")
    log = spark.read.parquet(f"{d}/audit_records.parquet").toPandas()
    ev = log[log.event_time.notna()].drop(columns=["file_name", "audit_file_offset"])
    keys = ev.apply(lambda col: col.map(repr))
    ev = ev.loc[keys.drop_duplicates().index].copy()
    ev["t"] = ev.event_time.astype("datetime64[us]")
    days = ev.t.dt.date.nunique()
    ev["hour_start"] = ev.t.dt.floor("h")
    hourly = ev.groupby(["server_principal_id", "hour_start"]).size().rename("events").reset_index()
    hourly["hod"] = hourly.hour_start.dt.hour
    stats = hourly.groupby(["server_principal_id", "hod"]).events.agg(
        s="sum", ss=lambda x: (x * x).sum()).reset_index()
    stats["mean"] = stats.s / days
    stats["std"] = (stats.ss / days - stats["mean"] ** 2).clip(lower=0) ** 0.5
    want = hourly.merge(stats, on=["server_principal_id", "hod"])
    got = audit_queries.audit_activity_anomaly_scores(spark, d).toPandas()
    assert len(got) == len(want)
    got["hour_start"] = got.hour_start.astype("datetime64[us]")
    merged = got.merge(want, on=["server_principal_id", "hour_start"], suffixes=("", "_w"))
    assert len(merged) == len(want)
    assert (merged.events == merged.events_w).all()
    assert ((merged.expected - merged["mean"]).abs() < 1e-9).all()
    assert ((merged.stddev - merged["std"]).abs() < 1e-9).all()


def test_load_reads_only_the_days_of_its_records(spark, scratch):
    """A batch with one record from a year ago skips the days between."""
    days = [dt.datetime(2025, 3, 1, 9), dt.datetime(2025, 9, 1, 9), dt.datetime(2026, 3, 1, 9)]
    rows = spark.createDataFrame([(t, n) for t in days for n in (1, 2)], "event_time timestamp_ntz, sequence_number int")
    whole = rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in ARCHIVE_SCHEMA.fields])
    archive = AuditArchive(spark, f"{scratch}/archive")
    archive.append(whole)
    keys = archive.keys_on_days(rows.filter(F.col("event_time") != F.lit(days[1])))
    assert sorted(tuple(r) for r in keys.collect()) == [(t, n) for t in (days[0], days[2]) for n in (1, 2)]
    assert "IN (2025-03-01,2026-03-01)" in keys._jdf.queryExecution().optimizedPlan().toString()
    assert archive.keys_on_days(rows.filter("false")).count() == 0
