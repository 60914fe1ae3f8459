"""Audit loads: move new log records into the archive without duplicating replays.

One load reads the retained log, keeps the audited scope, sends rule-breaking records to a
quarantine, stages the valid rows once, anti-joins them against the archive keys in the
batch's time range and appends what is new. Running the same load again appends nothing,
because every key it would add is already archived.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from custodia.functions.segments import segment_stamp
from custodia.operators.archive import AuditArchive, new_load_id, stage_batch
from custodia.functions.rules import broken_rules
from custodia.operators.audit import capture_scope, new_records, project_audit
from custodia.schemas import ARCHIVE_KEY, LOCATION_COLUMNS, RAW_AUDIT_SCHEMA, RAW_COLUMNS
from custodia.session import glob_exists, path_exists, remove_own_path

QUARANTINE_COLUMNS = RAW_COLUMNS + ["rules"]
QUARANTINE_SCHEMA = StructType(RAW_AUDIT_SCHEMA.fields + [
    StructField("rules", ArrayType(StringType()), True),
    StructField("segment_day", StringType(), True),
    StructField("load_id", StringType(), True)])


@dataclass
class LoadResult:
    load_id: str
    appended: int
    quarantined: int
    scoped: int = 0


LOAD_LOG_SCHEMA = StructType([
    StructField("load_id", StringType(), False), StructField("kind", StringType(), False),
    StructField("started_at", TimestampNTZType(), False),
    StructField("finished_at", TimestampNTZType(), False),
    StructField("scoped", LongType(), False), StructField("quarantined", LongType(), False),
    StructField("appended", LongType(), False)])


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class LoadLog:
    """One row per finished load (batch load or stream micro-batch): how many scoped records
    it read, quarantined and appended, and when it ran. For operating the loads: a load that
    appends nothing on a busy log, or quarantines a lot, shows up here."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def record(self, result: LoadResult, kind: str, started: dt.datetime) -> None:
        row = [(result.load_id, kind, started, _now(), int(result.scoped),
                int(result.quarantined), int(result.appended))]
        self.spark.createDataFrame(row, LOAD_LOG_SCHEMA).coalesce(1).write.mode(
            "append").parquet(self.path)

    def read(self) -> DataFrame:
        if path_exists(self.spark, self.path):
            return self.spark.read.schema(LOAD_LOG_SCHEMA).parquet(self.path)
        return self.spark.createDataFrame([], LOAD_LOG_SCHEMA)


class Quarantine:
    """Rule-breaking scoped records, kept once per log location however often a load
    re-reads the same file.

    Stored partitioned by the day of the log segment a record came from, then by load, so a
    load checks for earlier copies only in the days its own files cover instead of reading
    everything ever quarantined."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(QUARANTINE_SCHEMA).parquet(self.path)

    def read(self) -> DataFrame:
        if path_exists(self.spark, self.path):
            return self._stored().select(*QUARANTINE_COLUMNS)
        return self.spark.createDataFrame([], QUARANTINE_SCHEMA).select(*QUARANTINE_COLUMNS)

    def add(self, rows: DataFrame, load_id: str) -> int:
        """Append the records of ``rows`` whose location is not quarantined yet; returns
        how many were added (counted from the written files' footers)."""
        fresh = rows.select(*QUARANTINE_COLUMNS).withColumn("segment_day", _segment_day())
        if path_exists(self.spark, self.path):
            days = [r.segment_day for r in fresh.select("segment_day").distinct().collect()]
            if not days:
                return 0
            seen = (self._stored().filter(F.col("segment_day").isin(days))
                    .select(*LOCATION_COLUMNS).distinct())
            fresh = fresh.join(seen, LOCATION_COLUMNS, "left_anti")
        (fresh.withColumn("load_id", F.lit(load_id)).write.mode("append")
         .partitionBy("segment_day", "load_id").parquet(self.path))
        written = f"{self.path}/segment_day=*/load_id={load_id}"
        if not glob_exists(self.spark, written):
            return 0
        return self.spark.read.schema(RAW_AUDIT_SCHEMA).parquet(written).count()


def _segment_day() -> F.Column:
    """The yyyyMMdd day of the log segment a record came from ('none' without a stamp)."""
    day = F.substring(segment_stamp(F.col("file_name")), 1, 8)
    return F.when(day != "", day).otherwise(F.lit("none"))


def _stage_scoped(log: DataFrame, staging: str) -> DataFrame:
    """Write the scoped records once, each with the list of rules it breaks, and return the
    staged copy: the raw log is read a single time per load."""
    return stage_batch(capture_scope(log).select(*RAW_COLUMNS).withColumn("rules", broken_rules()),
                       staging)


def _append_new(archive: AuditArchive, new: DataFrame, staging: str) -> int:
    """Stage the rows ``new`` (19 archive columns), append them and return how many there were."""
    fresh = stage_batch(new, f"{staging}/new")
    appended = fresh.count()
    if appended:
        archive.append(fresh)
    return appended


def ingest_audit_batch(spark: SparkSession, log: DataFrame, archive: AuditArchive,
                       quarantine: Quarantine, staging_root: str,
                       load_id: str | None = None, load_log: LoadLog | None = None) -> LoadResult:
    """One whole load of ``log`` (raw records) into ``archive``.

    Several batch rows with one new key are all appended; a row whose key is archived is
    dropped even if its other values differ; nothing is de-duplicated. Staging is removed
    when the load ends; the load is recorded in ``load_log`` when one is given.
    """
    load_id = load_id or new_load_id()
    started = _now()
    staging = f"{staging_root.rstrip('/')}/{load_id}"
    try:
        staged = _stage_scoped(log, f"{staging}/scoped")
        scoped = staged.count()
        quarantined = quarantine.add(staged.filter(F.size("rules") > 0), load_id)
        valid = project_audit(staged.filter(F.size("rules") == 0))
        appended = _append_new(archive, new_records(valid, archive.keys_on_days(valid)), staging)
    finally:
        remove_own_path(spark, staging)
    result = LoadResult(load_id, appended, quarantined, scoped)
    if load_log is not None:
        load_log.record(result, "batch", started)
    return result


def _file_order() -> F.Column:
    """Log order of a record's file: the stamp in its name, then the name."""
    return F.struct(segment_stamp(F.col("file_name")).alias("s"), F.col("file_name").alias("f"))


def first_files(valid: DataFrame) -> DataFrame:
    """For each key the earliest file (``_first``) that has it: files are applied one after another, so a
    key first seen in one file makes the same key in every later file a replay.

    This is a partial aggregate, so even a record copied into a large share of the batch is
    reduced before the shuffle."""
    return valid.groupBy(*ARCHIVE_KEY).agg(F.min(_file_order()).alias("_first"))


def rows_of_files(valid: DataFrame, first: DataFrame) -> DataFrame:
    """The rows of ``valid`` whose key ``first`` has, from the file it names. The equi-join on the key is
    split by adaptive execution if one key is very large."""
    return (valid.join(first, ARCHIVE_KEY).filter(_file_order() == F.col("_first"))
            .select(*valid.columns))


def ingest_audit_files(spark: SparkSession, log: DataFrame, archive: AuditArchive,
                       quarantine: Quarantine, staging_root: str, load_id: str,
                       load_log: LoadLog | None = None) -> LoadResult:
    """Load a group of log files as if each file were loaded after the one before it.

    A row is appended when its key is neither archived nor carried by an earlier file of
    the group; rows of one file sharing a new key are all appended. Re-running a group
    appends nothing, which makes stream micro-batches safe to replay. What is new is decided on
    keys alone, so whole records are shuffled only where there is something to append.
    """
    started = _now()
    staging = f"{staging_root.rstrip('/')}/{load_id}"
    try:
        staged = _stage_scoped(log, f"{staging}/scoped")
        scoped = staged.count()
        quarantined = quarantine.add(staged.filter(F.size("rules") > 0), load_id)
        valid = staged.filter(F.size("rules") == 0)
        new_keys = stage_batch(new_records(first_files(valid), archive.keys_on_days(valid)), f"{staging}/keys")
        appended = 0 if new_keys.isEmpty() else _append_new(
            archive, project_audit(rows_of_files(valid, new_keys)), staging)
    finally:
        remove_own_path(spark, staging)
    result = LoadResult(load_id, appended, quarantined, scoped)
    if load_log is not None:
        load_log.record(result, "stream", started)
    return result
