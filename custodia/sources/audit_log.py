"""Reading exported audit logs.

A landing folder holds one exported file per log segment. ``read_audit_log`` reads every
file whose name matches a wildcard as one relation; ``select_segments`` applies the same
kind of wildcard to the ``file_name`` recorded inside the log, for logs already gathered
into one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.functions.patterns import matches_wildcard
from custodia.schemas import RAW_AUDIT_SCHEMA, RAW_COLUMNS


def read_audit_log(spark: SparkSession, landing_dir: str, glob: str = "*",
                   fmt: str = "parquet", schema=RAW_AUDIT_SCHEMA) -> DataFrame:
    """All records of the files in ``landing_dir`` whose names match ``glob``.

    The schema is always imposed. Matching through ``pathGlobFilter`` (rather than a glob in
    the path) means that no matching file yields an empty frame with the full schema instead
    of an error.
    """
    reader = spark.read.format(fmt).schema(schema).option("pathGlobFilter", glob)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.option("recursiveFileLookup", "true").load(landing_dir)


def select_segments(log: DataFrame, pattern: str) -> DataFrame:
    """Records whose ``file_name`` matches the wildcard ``pattern`` (case-sensitive, whole
    name; ``*`` stops at ``/``). Copies are kept and columns are unchanged."""
    return log.filter(matches_wildcard(F.col("file_name"), pattern)).select(*RAW_COLUMNS)
