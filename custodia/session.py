"""Spark session defaults and the shared working folder jobs write into.

Jobs that write (loads, compaction, versioned commits, streams) put their output under a
fresh folder inside the cluster's shared checkpoint location (``spark.checkpoint.dir``), so
every executor sees the same files and a lost executor can be replaced without losing state.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Settings every job relies on: UTC session time, NTZ timestamps for literals and
# adaptive execution (coalescing, skew-join splitting, runtime broadcast choice).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
}


def build_session(master: str | None = None, app_name: str = "custodia",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults.

    ``master`` is left to the cluster manager when None. ``shuffle_partitions`` should be
    sized so one shuffle partition holds roughly 128-256 MB at the target scale.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime-settable defaults to an existing session."""
    for k, v in SESSION_DEFAULTS.items():
        if k.startswith("spark.sql.streaming.stateStore"):
            continue
        try:
            spark.conf.set(k, v)
        except Exception:
            pass


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Where the setting is unset (a local test session), a private folder is made and set as
    the session's checkpoint directory. On a cluster the setting must name shared storage.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="custodia-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def workspace(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/custodia/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df, job: str):
    """Write ``df`` once to a new folder under the shared checkpoint root and return it read
    back: one job, and the result no longer depends on the plan that produced it."""
    return write_table(df, workspace(df.sparkSession, job))


def write_table(df, path: str):
    """Write ``df`` to the new folder ``path`` and return it read back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """True when at least one path matches the Hadoop glob ``pattern``."""
    fs, p = _fs_path(spark, pattern)
    found = fs.globStatus(p)
    return found is not None and len(found) > 0


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run (staging, old generations)."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return str(data)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
