"""Streaming jobs over audit log files as they land.

The log is read with the file source and its declared schema. Progress (which files were
read) and operator state live in the checkpoint, so a stopped job resumes where it left off.

* ``ingest_audit_stream`` - the continuous load. Each micro-batch is loaded with the same
  rules as a batch load, files applied in log order; ``foreachBatch`` may replay a batch
  after a failure, and the replay appends nothing because its keys are already archived.
  There is no watermark: a record of any age is accepted.
* ``hourly_counts_stream`` - events per database and hour, copies counted once, kept in
  checkpointed state and rewritten in full to a small result table after every batch.
* ``failure_bursts_stream`` - logins with many failed actions in a ten-minute window; an
  alert row is written whenever a window's count reaches or rises above the threshold.
* ``privileged_alerts_stream`` - one alert per scoped event done as the database owner,
  written by the exactly-once file sink.

Copies of a record are recognised by (event_time, sequence_number, content fingerprint);
with no watermark their state is kept for the life of the job, in RocksDB on the executors' disks
whatever state store the session uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from custodia.operators.archive import AuditArchive, new_load_id
from custodia.operators.audit import capture_scope, event_fingerprint
from custodia.operators.ingest import LoadLog, Quarantine, ingest_audit_files
from custodia.schemas import ARCHIVE_KEY, RAW_AUDIT_SCHEMA
from custodia.session import ROCKSDB_STATE_STORE

FAILURE_WINDOW = "10 minutes"
FAILURE_THRESHOLD = 5
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def read_log_stream(spark: SparkSession, landing_dir: str, glob: str = "*",
                    max_files_per_trigger: int | None = None, fmt: str = "parquet",
                    recursive: bool = False) -> DataFrame:
    """The audit log as a stream of files from ``landing_dir`` matching ``glob``
    (``recursive`` also finds files in sub-folders)."""
    reader = (spark.readStream.format(fmt).schema(RAW_AUDIT_SCHEMA)
              .option("pathGlobFilter", glob))
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(landing_dir)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)


def _start_with_state(spark: SparkSession, writer, available_now: bool, interval: str) -> StreamingQuery:
    """Start a stream that keeps state. A query copies the session's settings as it starts, so the
    session gets its own back at once."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB_STATE_STORE)
    try:
        return _trigger(writer, available_now, interval).start()
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def ingest_audit_stream(spark: SparkSession, stream: DataFrame, archive: AuditArchive,
                        quarantine: Quarantine, checkpoint: str, interval: str = "30 seconds",
                        available_now: bool = False,
                        load_log: LoadLog | None = None) -> StreamingQuery:
    """Start the continuous audit load of ``stream`` into ``archive``; each micro-batch is
    staged next to the checkpoint folder while it is loaded, and recorded in ``load_log``
    when one is given."""

    def load(batch: DataFrame, batch_id: int) -> None:
        ingest_audit_files(spark, batch, archive, quarantine, f"{checkpoint.rstrip('/')}-staging",
                           load_id=new_load_id(f"batch-{batch_id}"), load_log=load_log)

    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def _events(stream: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct events of a log stream, with ``cols``; copies are dropped across batches."""
    keyed = (stream.filter(F.col("event_time").isNotNull())
             .select(*ARCHIVE_KEY, *[c for c in cols if c not in ARCHIVE_KEY],
                     event_fingerprint().alias("_fp")))
    return keyed.dropDuplicates([*ARCHIVE_KEY, "_fp"])


def hourly_counts_stream(spark: SparkSession, stream: DataFrame, result_path: str,
                         checkpoint: str, interval: str = "1 minute",
                         available_now: bool = False) -> StreamingQuery:
    """Events per (hour, database); the whole current result is written after each batch."""
    counts = (_events(stream, ["database_name"])
              .groupBy(F.window("event_time", "1 hour").start.alias("window_start"),
                       "database_name")
              .agg(F.count(F.lit(1)).alias("events")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return _start_with_state(spark, writer, available_now, interval)


def failure_bursts_stream(spark: SparkSession, stream: DataFrame, alerts_path: str,
                          checkpoint: str, threshold: int = FAILURE_THRESHOLD,
                          interval: str = "1 minute", available_now: bool = False) -> StreamingQuery:
    """Alert rows (login, window_start, failures, batch_id) for ten-minute windows with at
    least ``threshold`` failed events; a window's alert is written again when late records
    raise its count."""
    failed = _events(stream, ["server_principal_name", "succeeded"]).filter(
        F.col("succeeded") == F.lit(False))
    counts = (failed.groupBy("server_principal_name",
                             F.window("event_time", FAILURE_WINDOW).start.alias("window_start"))
              .agg(F.count(F.lit(1)).alias("failures"))
              .filter(F.col("failures") >= threshold))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(alerts_path)

    writer = (counts.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return _start_with_state(spark, writer, available_now, interval)


def current_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The latest state of every alert written by ``failure_bursts_stream``."""
    alerts = spark.read.parquet(alerts_path)
    return (alerts.groupBy("server_principal_name", "window_start")
            .agg(F.max("failures").alias("failures")))


def privileged_alerts_stream(spark: SparkSession, stream: DataFrame, alerts_path: str,
                             checkpoint: str, owner: str = "dbo", interval: str = "30 seconds",
                             available_now: bool = False) -> StreamingQuery:
    """One alert per distinct scoped event done as ``owner``."""
    cols = ["server_principal_name", "database_name", "object_name", "action_id"]
    scoped = capture_scope(stream).filter(F.col("database_principal_name") == owner)
    alerts = _events(scoped, cols).select(*ARCHIVE_KEY, *cols)
    writer = (alerts.writeStream.outputMode("append").format("parquet")
              .option("path", alerts_path).option("checkpointLocation", checkpoint))
    return _start_with_state(spark, writer, available_now, interval)
