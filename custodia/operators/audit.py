"""Audit-log operators: capture scope, system-schema filters, validation, conforming to the
archive schema, copy removal and the anti-join that finds records not yet archived."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.functions.fingerprint import content_fingerprint
from custodia.functions.rules import archive_rules, breaks_any_rule, broken_rules
from custodia.schemas import (ARCHIVE_COLUMNS, ARCHIVE_KEY, ARCHIVE_SCHEMA, EVENT_COLUMNS,
                              RAW_COLUMNS)

# The databases and action group the capture specification audits.
AUDITED_DATABASES = ("crm", "payroll", "ledger")
OBJECT_ACCESS_GROUP = "SCHEMA_OBJECT_ACCESS_GROUP"
SYSTEM_SCHEMA_PATTERNS = ("sys",)


def audit_scope(log: DataFrame, databases: Iterable[str] = AUDITED_DATABASES,
                action_groups: Iterable[str] = (OBJECT_ACCESS_GROUP,)) -> DataFrame:
    """Object-access events of the audited databases; names compare exactly, NULL is out.
    Both predicates are plain ``IN`` lists, which Parquet scans push down."""
    return log.filter(F.col("database_name").isin(list(databases))
                      & F.col("action_group").isin(list(action_groups)))


def exclude_schemas(log: DataFrame, patterns: Sequence[str] = SYSTEM_SCHEMA_PATTERNS,
                    ignore_case: bool = False) -> DataFrame:
    """Drop events whose schema matches a LIKE pattern. NULL schemas are dropped too, as a
    NOT LIKE on NULL is not true. Without wildcards the match is exact (``sysadmin`` stays);
    ``ignore_case`` compares after simple lower-casing."""
    cond = F.col("schema_name").isNotNull()
    for p in patterns:
        if ignore_case:
            cond = cond & ~F.lower(F.col("schema_name")).like(p.lower())
        else:
            cond = cond & ~F.col("schema_name").like(p)
    return log.filter(cond)


def capture_scope(log: DataFrame) -> DataFrame:
    """The records an audit load considers: audited databases, object access, no system schema."""
    return exclude_schemas(audit_scope(log))


def with_rule_breaks(log: DataFrame, name: str = "rules") -> DataFrame:
    """Add the array of broken rule names."""
    return log.withColumn(name, broken_rules())


def rule_violations(log: DataFrame) -> DataFrame:
    """One row per (record location, broken rule); a record breaking two rules gives two."""
    return (log.select("file_name", "audit_file_offset", F.explode(broken_rules()).alias("rule"))
            .distinct())


def split_valid(scoped: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with the ``rules`` they break)."""
    flagged = scoped.withColumn("_bad", breaks_any_rule())
    valid = flagged.filter(~F.col("_bad")).drop("_bad")
    quarantine = flagged.filter(F.col("_bad")).drop("_bad").withColumn("rules", broken_rules())
    return valid, quarantine


def project_audit(log: DataFrame) -> DataFrame:
    """The 19 archive columns cast to their declared types, in archive order."""
    return log.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                        for f in ARCHIVE_SCHEMA.fields])


def conform_audit(log: DataFrame) -> DataFrame:
    """Impose the archive's types, lengths and NOT NULL rules; any violating row raises,
    failing the whole job. Nothing is trimmed or changed."""
    guard = F.lit(None)
    for rule, pred in reversed(archive_rules()):
        guard = F.when(pred, F.raise_error(F.lit(f"audit record breaks rule {rule}"))).otherwise(guard)
    cols = []
    for i, f in enumerate(ARCHIVE_SCHEMA.fields):
        c = F.col(f.name).cast(f.dataType)
        if i == 0:
            # Tie every output row to the rule checks, so no projection can prune them.
            c = F.coalesce(guard.cast(f.dataType), c)
        cols.append(c.alias(f.name))
    return log.select(*cols)


def event_fingerprint(cols: Sequence[str] = tuple(c for c in EVENT_COLUMNS
                                                    if c not in ARCHIVE_KEY)):
    return content_fingerprint(cols)


def distinct_events(log: DataFrame, keep: Sequence[str] | None = None,
                    derived: dict | None = None) -> DataFrame:
    """One row per event: a distinct value of the record content (every column except the
    record's location in the log), with ``event_time`` not NULL. Copies of one record, in the
    same file or a later one, count once.

    Copies are found by (event_time, sequence_number, content fingerprint), so the shuffle
    carries only the key, the fingerprint, the ``keep`` columns a report needs and any
    ``derived`` columns (name -> expression over the raw record), which are computed before
    the shuffle so that long texts need not travel.
    """
    keep = list(keep) if keep is not None else list(EVENT_COLUMNS)
    derived = dict(derived or {})
    extra = [c for c in keep if c not in ARCHIVE_KEY] + list(derived)
    events = (log.filter(F.col("event_time").isNotNull())
              .select(*ARCHIVE_KEY, *[F.col(c) for c in keep if c not in ARCHIVE_KEY],
                      *[e.alias(n) for n, e in derived.items()],
                      event_fingerprint().alias("_fp")))
    # The kept columns are part of the content, so grouping on them as well as on the key and
    # fingerprint forms the same groups; it keeps the step a hash aggregate.
    return events.distinct().select(*ARCHIVE_KEY, *extra)


def new_records(batch: DataFrame, archive: DataFrame,
                keys: Sequence[str] = tuple(ARCHIVE_KEY)) -> DataFrame:
    """Batch rows whose key is not in the archive. Rows are not de-duplicated: several batch
    rows with one new key are all kept, and a row whose key is archived is dropped even if
    other values differ. NULL keys never match. Output columns keep the batch's order."""
    keys = list(keys)
    archived = archive.select(*keys).filter(
        F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
    return batch.join(archived, keys, "left_anti").select(*batch.columns)


def raw_columns(df: DataFrame) -> DataFrame:
    return df.select(*RAW_COLUMNS)


def archive_columns(df: DataFrame) -> DataFrame:
    return df.select(*ARCHIVE_COLUMNS)
