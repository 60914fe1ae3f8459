"""Log segment names: ``<instance>/object_access_<slot>_<yyyyMMddHHmm>.audit``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STAMP_RE = r"(\d{12})\.[^/]*$"


def segment_stamp(file_name: Column) -> Column:
    """The ``yyyyMMddHHmm`` text of a segment name ('' when absent)."""
    return F.regexp_extract(file_name, _STAMP_RE, 1)


def segment_start(file_name: Column) -> Column:
    """The instant a segment begins, read from its name; NULL when the name has no stamp."""
    s = segment_stamp(file_name)

    def part(start: int, length: int) -> Column:
        return F.substring(s, start, length).cast("int")

    return F.when(s != "", F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2),
                                                   part(9, 2), part(11, 2),
                                                   F.lit(0).cast("decimal(8,6)")))


def segment_instance(file_name: Column) -> Column:
    """The server instance a segment belongs to: the text before the first '/'."""
    return F.substring_index(file_name, "/", 1)
