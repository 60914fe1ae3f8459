"""Column expressions shared by the operators. All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from custodia.functions.timeparse import open_end, parse_commit_time, ts_lit
from custodia.functions.text import text_key
from custodia.functions.fingerprint import content_fingerprint
from custodia.functions.patterns import matches_wildcard, wildcard_regex
from custodia.functions.segments import segment_start, segment_instance

__all__ = [
    "parse_commit_time", "ts_lit", "open_end", "text_key", "content_fingerprint",
    "matches_wildcard", "wildcard_regex", "segment_start", "segment_instance",
]
