"""Column encryption with AES-128 in GCM mode.

Stored values are ``12-byte IV || ciphertext || 16-byte tag``, so a value is 28 bytes longer
than its UTF-8 plaintext; NULL stays NULL. GCM output is random, so ciphertext cannot be
joined, grouped or compared; readers decrypt first.

The key never appears as a literal: it travels as the only row of a small DataFrame that is
broadcast and attached to every row, which keeps it out of plan text, logs and generated
column names.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MODE = "GCM"
KEY_BYTES = 16
_KEY_COL = "_cipher_key"


# Session setting naming a file that holds the data key (16 raw bytes or 32 hex digits).
KEY_PATH_SETTING = "spark.custodia.encryption.keyPath"


def new_key() -> bytes:
    """A fresh random 16-byte key."""
    return os.urandom(KEY_BYTES)


def load_key(spark: SparkSession, path: str) -> bytes:
    """Read a 16-byte key from ``path`` on any Hadoop file system: raw bytes, or hex text."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(p)
    try:
        data = bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
    finally:
        stream.close()
    if len(data) == KEY_BYTES:
        return data
    text = data.decode("ascii", errors="strict").strip()
    key = bytes.fromhex(text)
    if len(key) != KEY_BYTES:
        raise ValueError("the key file must hold 16 bytes")
    return key


def session_key(spark: SparkSession) -> bytes | None:
    """The key named by ``KEY_PATH_SETTING``, or None when the setting is absent."""
    path = spark.conf.get(KEY_PATH_SETTING, None)
    return load_key(spark, path) if path else None


def key_table(spark: SparkSession, key: bytes) -> DataFrame:
    """The one-row DataFrame that carries ``key`` into a plan."""
    if len(key) != KEY_BYTES:
        raise ValueError("AES-128 needs a 16-byte key")
    return spark.createDataFrame([(0, bytearray(key))], f"_key_slot int, {_KEY_COL} binary")


def _with_key(df: DataFrame, key: bytes | DataFrame) -> DataFrame:
    keys = key if isinstance(key, DataFrame) else key_table(df.sparkSession, key)
    # One row, broadcast: attaching it costs one small broadcast, not a pair explosion.
    return (df.withColumn("_key_slot", F.lit(0))
            .join(F.broadcast(keys), "_key_slot").drop("_key_slot"))


def encrypt_columns(df: DataFrame, cols: Sequence[str], key: bytes | DataFrame) -> DataFrame:
    """Replace each of ``cols`` by its ciphertext (binary); other columns are unchanged."""
    keyed = _with_key(df, key)
    k = F.col(_KEY_COL)
    out = [F.aes_encrypt(F.col(c).cast("binary"), k, F.lit(MODE)).alias(c) if c in cols
           else F.col(c) for c in df.columns]
    return keyed.select(*out)


def decrypt_columns(df: DataFrame, cols: Sequence[str], key: bytes | DataFrame,
                    strict: bool = True) -> DataFrame:
    """Return ``cols`` to text. With ``strict`` a wrong key fails the job; otherwise the
    values that do not decrypt become NULL."""
    keyed = _with_key(df, key)
    k = F.col(_KEY_COL)
    fn = F.aes_decrypt if strict else F.try_aes_decrypt
    out = [fn(F.col(c), k, F.lit(MODE)).cast("string").alias(c) if c in cols else F.col(c)
           for c in df.columns]
    return keyed.select(*out)


def encryption_progress(df: DataFrame, cols: Sequence[str], key: bytes | DataFrame) -> DataFrame:
    """(column_name, non_null, encrypted, percent_complete) per column, measured from the
    data: a value counts as encrypted when it decrypts with the key. One pass, one row."""
    keyed = _with_key(df, key)
    k = F.col(_KEY_COL)
    aggs = []
    for c in cols:
        aggs.append(F.count(F.col(c)).alias(f"n_{c}"))
        aggs.append(F.count(F.try_aes_decrypt(F.col(c), k, F.lit(MODE))).alias(f"e_{c}"))
    totals = keyed.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("non_null"),
                     F.col(f"e_{c}").alias("encrypted")) for c in cols]
    per_col = totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return per_col.withColumn(
        "percent_complete",
        F.when(F.col("non_null") > 0, F.lit(100.0) * F.col("encrypted") / F.col("non_null")))
