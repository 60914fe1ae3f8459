"""Text comparison keys.

Grouping and matching compare text exactly by default. Hosts whose collation ignores case
and trailing spaces are emulated by grouping on ``lower(rtrim(text))``, which keeps a hash
aggregate (a collated column would force a sort aggregate).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_key(col: Column, ignore_case: bool = False) -> Column:
    """The value text is grouped and matched on: the text itself, or with trailing spaces
    removed and simple Unicode lower-casing applied. No Unicode normalisation is done."""
    if not ignore_case:
        return col
    return F.lower(F.rtrim(col))
