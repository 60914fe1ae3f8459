"""Content fingerprints for finding copies of a record without shuffling whole rows.

A fingerprint is two 64-bit xxHash values over the chosen columns, taken in opposite column
orders. Spark's hash functions skip NULL inputs, which would let (NULL, 'x') and ('x', NULL)
hash alike, so every column is preceded by its own NULL flag: the sequence of hashed values
then determines which columns are NULL and what the others hold. Copy detection groups on
the record key plus this 128-bit value, so the shuffle carries two longs instead of
statements of many kilobytes; two different events with the same key would have to agree
on both hashes to be taken for copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _flagged(cols: Sequence[str]) -> list[Column]:
    out: list[Column] = []
    for c in cols:
        out += [F.col(c).isNull(), F.col(c)]
    return out


def content_fingerprint(cols: Sequence[str]) -> Column:
    """Struct of two longs identifying the values of ``cols`` (NULL equals NULL)."""
    forward = _flagged(cols)
    backward = _flagged(list(reversed(cols)))
    return F.struct(F.xxhash64(*forward).alias("h1"), F.xxhash64(*backward).alias("h2"))
