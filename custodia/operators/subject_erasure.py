"""Erasure requests in the audit archive: persons' keys leave the archived texts, while the record
of who did what stays.

Only days with a statement that names a requested person are rewritten. Their new files are written
to a staging folder first and then take the old files' place, so no stored copy keeps a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.operators.archive import PARTITION_SCHEMA, AuditArchive
from custodia.schemas import ARCHIVE_COLUMNS, ARCHIVE_KEY
from custodia.session import remove_own_path

KEY_MARKER = "business_entity_id = "
TEXT_COLUMNS = ("statement", "additional_information")
ERASED = "*"


def _named(cols: Sequence[str]) -> Column:
    """The distinct runs of digits that follow the marker in any of ``cols``."""
    found = [F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(f"{KEY_MARKER}([0-9]+)"), 1)
             for c in cols]
    return F.array_sort(F.array_distinct(F.concat(*found)))


def _without(col: str, erase: Column) -> Column:
    """``col`` with the keys of ``erase`` replaced wherever they follow the marker."""
    def part(text: Column, i: Column) -> Column:
        digits = F.regexp_extract(text, "^[0-9]*", 0)
        rest = F.concat(F.lit(ERASED), F.substr(text, F.length(digits) + 1))
        return F.when((i > 0) & F.array_contains(erase, digits), rest).otherwise(text)
    return F.array_join(F.transform(F.split(col, KEY_MARKER), part), KEY_MARKER)


def erase_keys(rows: DataFrame, keys: DataFrame, cols: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """``rows`` with requested keys in ``cols`` replaced by ``*``, and ``_erased``, which tells
    whether a row named one.

    ``keys`` has one column. A key counts where the marker stands right before it and no further
    digit follows, written without leading zeros. NULL texts stay NULL.

    Which keys to erase is looked up once for each distinct list of named keys, so a person whom
    very many statements name makes no large group.
    """
    requested = keys.select(F.col(keys.columns[0]).cast("string").alias("_key")).distinct()
    named = rows.withColumn("_named", _named(cols))
    lists = named.filter(F.size("_named") > 0).select("_named").distinct()
    erase = (lists.select("_named", F.explode("_named").alias("_key")).join(requested, "_key", "left_semi")
             .groupBy("_named").agg(F.collect_set("_key").alias("_erase")))
    # Rows that name nobody get a value that no list has, so that they spread over all tasks.
    alone = F.array(F.concat(F.lit("-"), F.xxhash64(*ARCHIVE_KEY).cast("string")))
    joined = (named.withColumn("_named", F.when(F.size("_named") > 0, F.col("_named")).otherwise(alone))
              .join(erase, "_named", "left"))
    hit = F.col("_erase").isNotNull()
    return joined.select(*[F.when(hit, _without(c, F.col("_erase"))).otherwise(F.col(c)).alias(c)
                           if c in cols else F.col(c) for c in rows.columns], hit.alias("_erased"))


def erase_subjects(archive: AuditArchive, keys: DataFrame, staging: str) -> int:
    """Remove the requested ``keys`` from the archive's texts; returns the number of days rewritten.

    ``staging`` is a new folder for the days being rewritten, removed at the end. If the job breaks
    off while the days are put in place, the folder still holds them whole. Tables underneath the
    archive are never rewritten, so an archive with ``base_paths`` is refused.
    """
    if archive.base_paths:
        raise ValueError("the archive rests on tables that it can't rewrite; copy them into it first")
    stored = archive.read()
    days = [r.event_date for r in erase_keys(stored, keys).filter("_erased").select("event_date").distinct().collect()]
    if not days:
        return 0
    touched = F.col("event_date").isin([d for d in days if d])
    if None in days:
        touched = touched | F.col("event_date").isNull()
    erase_keys(stored.filter(touched), keys).drop("_erased").write.mode("errorifexists").parquet(staging)
    (archive.spark.read.schema(PARTITION_SCHEMA).parquet(staging).select(*ARCHIVE_COLUMNS, "event_date")
     .repartitionByRange("event_date", *ARCHIVE_KEY)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(archive.path))
    remove_own_path(archive.spark, staging)
    return len(days)
