"""The audit archive and its maintenance jobs.

The archive is Parquet partitioned by ``event_date`` and only ever appended to. Appends are
range-partitioned on (event_date, event_time, sequence_number), which sends every row of one
key to one writer task and so into one file: a key's rows become visible all at once or not
at all. A load that is re-run after a crash therefore finds each key it already wrote in the
archive and skips it, which makes re-running any load harmless. An archive may sit on top of
earlier archive tables (``base_paths``): they are read as part of the archive but never
rewritten.

Loads read only the archive keys inside the batch's time range: ``event_time`` is part of
the key, so the restriction is exact, and it prunes ``event_date`` partitions and Parquet
row groups instead of joining against the whole archive.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType
from pyspark.sql.window import Window

from custodia.functions.segments import segment_instance, segment_stamp
from custodia.functions.timeparse import ts_lit
from custodia.schemas import ARCHIVE_COLUMNS, ARCHIVE_KEY, ARCHIVE_SCHEMA, RAW_COLUMNS
from custodia.session import path_exists

PARTITION_SCHEMA = StructType(ARCHIVE_SCHEMA.fields + [StructField("event_date", DateType(), True)])


def with_event_date(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", F.to_date("event_time"))


class AuditArchive:
    """An append-only archive of audit events at ``path``, optionally over read-only
    ``base_paths`` holding earlier archive tables with the 19 archive columns."""

    def __init__(self, spark: SparkSession, path: str, base_paths: Sequence[str] = ()):
        self.spark = spark
        self.path = path
        self.base_paths = list(base_paths)

    def _own(self) -> DataFrame:
        if path_exists(self.spark, self.path):
            return self.spark.read.schema(PARTITION_SCHEMA).parquet(self.path)
        return self.spark.createDataFrame([], PARTITION_SCHEMA)

    def read(self, start=None, end=None) -> DataFrame:
        """Archived rows (19 columns + ``event_date``), optionally only those with
        ``start <= event_time <= end``."""
        parts = [self._own()]
        for p in self.base_paths:
            parts.append(with_event_date(self.spark.read.schema(ARCHIVE_SCHEMA).parquet(p)))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        if start is not None:
            lo = ts_lit(start)
            out = out.filter((F.col("event_date") >= F.to_date(lo)) & (F.col("event_time") >= lo))
        if end is not None:
            hi = ts_lit(end)
            out = out.filter((F.col("event_date") <= F.to_date(hi)) & (F.col("event_time") <= hi))
        return out.select(*ARCHIVE_COLUMNS, "event_date")

    def keys_on_days(self, batch: DataFrame) -> DataFrame:
        """Archive keys of the days on which ``batch`` has events.

        One very old record adds its own day, not all the days since. The driver gets a row
        per calendar day of the batch."""
        days = (batch.filter(F.col("event_time").isNotNull())
                .groupBy(F.to_date("event_time").alias("day"))
                .agg(F.min("event_time").alias("lo"), F.max("event_time").alias("hi")).collect())
        if not days:
            return self.spark.createDataFrame([], ARCHIVE_SCHEMA).select(*ARCHIVE_KEY)
        return (self.read(min(d.lo for d in days), max(d.hi for d in days))
                .filter(F.col("event_date").isin([d.day for d in days])).select(*ARCHIVE_KEY))

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` (19 archive columns). Range partitioning keeps each writer on a few
        adjacent days, splits a large day over several writers and keeps a key in one file."""
        out = with_event_date(rows.select(*ARCHIVE_COLUMNS))
        (out.repartitionByRange("event_date", "event_time", "sequence_number")
         .write.mode("append")
         .partitionBy("event_date")
         .parquet(self.path))


def append_archive(df: DataFrame, path: str) -> None:
    """Append archive rows (19 columns) to the archive at ``path``, partitioned by
    ``event_date``."""
    AuditArchive(df.sparkSession, path).append(df)


def new_load_id(prefix: str = "load") -> str:
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


def stage_batch(df: DataFrame, path: str) -> DataFrame:
    """Replace the staging contents at ``path`` with this load's rows and return them read
    back, so the log is read once and every later step reads the staged copy."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def compact_table(df: DataFrame, path: str, codec: str = "zstd",
                  max_records_per_file: int = 2_000_000) -> DataFrame:
    """Rewrite an archive partitioned by ``event_date`` with ``codec`` into a new location and
    return the rewritten table. Range partitioning on (event_date, event_time) spreads a large
    day over several writers; rows are never changed."""
    out = with_event_date(df.select(*ARCHIVE_COLUMNS))
    (out.repartitionByRange("event_date", "event_time", "sequence_number")
     .sortWithinPartitions("event_date", "event_time", "sequence_number")
     .write.mode("errorifexists")
     .option("compression", codec)
     .option("maxRecordsPerFile", max_records_per_file)
     .partitionBy("event_date")
     .parquet(path))
    schema = StructType(ARCHIVE_SCHEMA.fields + [StructField("event_date", DateType(), True)])
    return df.sparkSession.read.schema(schema).parquet(path).select(*ARCHIVE_COLUMNS,
                                                                     "event_date")


def cluster_table(df: DataFrame, path: str, cols: Sequence[str] = tuple(ARCHIVE_KEY),
                  files: int | None = None) -> DataFrame:
    """Rewrite rows in ``cols`` order into files with disjoint key ranges, so that range reads
    skip files, and return the rows with their 1-based ``position`` in that order.

    Range partitioning sends equal keys to one writer, and a writer makes one file, so file
    ranges cannot overlap. ``files`` is about how many there will be; left out, their number
    follows the session's shuffle partitions.
    Positions are computed from the written files: per-file counts (one row per file) give
    each file's offset, and a row's rank within its own file completes the position, so no
    step ever orders the whole table in one task.
    """
    cols = list(cols)
    (df.select(*ARCHIVE_COLUMNS)
     .repartitionByRange(*([files] if files else []), *cols)
     .sortWithinPartitions(*cols)
     .write.mode("errorifexists")
     .option("maxRecordsPerFile", 0)
     .parquet(path))
    written = (df.sparkSession.read.schema(ARCHIVE_SCHEMA).parquet(path)
               .withColumn("_file", F.col("_metadata.file_path")))
    first_key = F.min(F.struct(*cols))
    files = written.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"), first_key.alias("_k"))
    # One row per written file: ordering this small table in one task is cheap.
    offsets = files.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_k", "_file")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ranked = written.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_file").orderBy(*cols)))
    return (ranked.join(offsets.select("_file", "_offset"), "_file")
            .withColumn("position", (F.col("_offset") + F.col("_rank")).cast("bigint"))
            .select(*ARCHIVE_COLUMNS, "position"))


def segment_files(log: DataFrame) -> DataFrame:
    """One row per log file: its instance, stamp and name."""
    return (log.select("file_name").distinct()
            .withColumn("server_instance_name", segment_instance(F.col("file_name")))
            .withColumn("_stamp", segment_stamp(F.col("file_name"))))


def retain_segments(log: DataFrame, keep: int = 4) -> DataFrame:
    """Records of the ``keep`` newest files per server instance (newness: the stamp in the
    file name, then the name). The kept file list holds at most ``keep`` names per instance;
    adaptive execution broadcasts it to the semi-join once its real size is known."""
    files = segment_files(log)
    w = Window.partitionBy("server_instance_name").orderBy(F.desc("_stamp"), F.desc("file_name"))
    kept = files.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= keep)
    return log.join(kept.select("file_name"), "file_name", "left_semi").select(
        *RAW_COLUMNS)


def save_snapshot(df: DataFrame, root: str, snapshot_id: int) -> None:
    """Save ``df`` as copy ``snapshot_id`` under ``root`` (one partition per copy)."""
    (df.withColumn("snapshot_id", F.lit(int(snapshot_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_id").parquet(root))


def restore_snapshot(spark: SparkSession, root: str, snapshot_id: int, target: str,
                     schema: StructType) -> DataFrame:
    """Replace the table at ``target`` with saved copy ``snapshot_id`` (a partition-pruned
    read of that copy only) and return the restored table."""
    full = StructType(schema.fields + [StructField("snapshot_id", IntegerType(), True)])
    chosen = (spark.read.schema(full).parquet(root)
              .filter(F.col("snapshot_id") == int(snapshot_id)).drop("snapshot_id"))
    chosen.write.mode("overwrite").parquet(target)
    return spark.read.schema(schema).parquet(target)
