"""Counting and looking at tables: rows per value, now or at a past instant, and a
repeatable preview."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.operators.temporal import VersionedTable, as_of


def value_counts(df: DataFrame, col: str | Column, name: str | None = None) -> DataFrame:
    """Rows per value of ``col`` (NULL is a value of its own), as (value, count)."""
    c = F.col(col) if isinstance(col, str) else col
    out = name or (col if isinstance(col, str) else "value")
    return df.groupBy(c.alias(out)).agg(F.count(F.lit(1)).alias("count"))


def value_counts_as_of(vt: VersionedTable, col: str, ts) -> DataFrame:
    """The same count over the versions valid at ``ts``."""
    return value_counts(as_of(vt, ts), col)


def order_by_count(counts: DataFrame) -> DataFrame:
    """Counts largest first; ties by value so that the order is repeatable."""
    value = [c for c in counts.columns if c != "count"]
    return counts.orderBy(F.desc("count"), *[F.asc(c) for c in value])


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """``n`` rows: any ``n``, or the first ``n`` in ``order_by`` order (a distributed top-k)."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)


def filter_rows(df: DataFrame, condition: Column | str) -> DataFrame:
    """Rows where ``condition`` is true (false and NULL are both left out)."""
    return df.filter(condition)
