"""Named Parquet tables in a folder, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custodia.schemas import TABLE_SCHEMAS
from custodia.session import is_folder


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; known tables get their declared schema so that
    column types never depend on what a writer happened to produce."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def stream_location(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """Folder and file-name pattern from which the stored table ``name`` can be streamed: the table's
    own folder, or, for a table that is one file, the folder around it and the file's name."""
    path = table_path(tables_dir, name)
    return (path, "*") if is_folder(spark, path) else (tables_dir, path.rsplit("/", 1)[-1])
