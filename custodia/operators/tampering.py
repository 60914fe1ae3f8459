"""Archived records that the retained log contradicts.

A record that agrees with some log row of its key in all columns is sound, which one join on the
key and a content fingerprint decides. Only the rest is compared column by column: each column's
value is looked up among the log's values for the same key and column, so a key that very many log
rows share makes no pairs of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.functions.fingerprint import content_fingerprint
from custodia.schemas import ARCHIVE_COLUMNS, ARCHIVE_KEY

COMPARED = [c for c in ARCHIVE_COLUMNS if c not in ARCHIVE_KEY]


def _comparable(rows: DataFrame) -> DataFrame:
    """The compared columns with the same types on both sides, and the fingerprint of all."""
    typed = rows.withColumn("session_id", F.col("session_id").cast("int"))
    return typed.withColumn("_print", content_fingerprint(COMPARED))


def _values(rows: DataFrame, *also: str) -> DataFrame:
    """One row for each compared column, with the fingerprint of its value."""
    cells = F.array(*[F.struct(F.lit(c).alias("_column"), content_fingerprint([c]).alias("_value")) for c in COMPARED])
    return rows.select(*ARCHIVE_KEY, *also, F.inline(cells))


def altered_records(archive: DataFrame, log: DataFrame) -> DataFrame:
    """Archive rows (19 columns, copies kept) whose key is in ``log`` but which no log row of that key
    equals, with ``changed_columns``: those in which the row differs from every log row of its key.

    The list is empty where each column agrees with some log row but none agrees in all. NULL equals
    NULL. Rows without ``event_time`` have no key and are not judged.
    """
    judged = _comparable(log.select(*ARCHIVE_COLUMNS))
    suspects = (_comparable(archive.select(*ARCHIVE_COLUMNS))
                .join(judged.select(*ARCHIVE_KEY, "_print"), [*ARCHIVE_KEY, "_print"], "left_anti")
                .join(judged.select(*ARCHIVE_KEY), ARCHIVE_KEY, "left_semi"))
    known = _values(judged.join(suspects.select(*ARCHIVE_KEY), ARCHIVE_KEY, "left_semi")).distinct()
    differing = (_values(suspects.dropDuplicates([*ARCHIVE_KEY, "_print"]), "_print")
                 .join(known, [*ARCHIVE_KEY, "_column", "_value"], "left_anti")
                 .groupBy(*ARCHIVE_KEY, "_print").agg(F.collect_set("_column").alias("_changed")))
    changed = F.filter(F.array(*map(F.lit, COMPARED)), lambda c: F.array_contains("_changed", c))
    return (suspects.join(differing, [*ARCHIVE_KEY, "_print"], "left")
            .select(*[F.col(c).cast("smallint").alias(c) if c == "session_id" else F.col(c) for c in ARCHIVE_COLUMNS],
                    F.coalesce(changed, F.array().cast("array<string>")).alias("changed_columns")))
