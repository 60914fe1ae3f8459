"""Wildcard patterns over names, compiled to anchored regular expressions for ``rlike``."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def wildcard_regex(pattern: str) -> str:
    """Translate a file wildcard into an anchored Java regular expression.

    ``*`` matches any run of characters other than ``/``, ``?`` exactly one such character;
    every other character stands for itself and case counts.
    """
    parts = []
    for ch in pattern:
        if ch == "*":
            parts.append("[^/]*")
        elif ch == "?":
            parts.append("[^/]")
        elif re.match(r"[A-Za-z0-9_]", ch):
            parts.append(ch)
        else:
            parts.append("\\" + ch if ch.isascii() else ch)
    return "\\A" + "".join(parts) + "\\z"


def literal_prefix(pattern: str) -> str:
    """The part of a wildcard before its first wildcard character (used for pushdown)."""
    m = re.search(r"[*?]", pattern)
    return pattern if m is None else pattern[: m.start()]


def matches_wildcard(col: Column, pattern: str) -> Column:
    """True where ``col`` matches the whole wildcard; NULL never matches."""
    cond = col.rlike(wildcard_regex(pattern))
    prefix = literal_prefix(pattern)
    if prefix:
        cond = col.startswith(prefix) & cond
    return F.coalesce(cond, F.lit(False))
