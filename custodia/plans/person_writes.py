"""Jobs that write the versioned person table: updates, repair, merges, purges, erasure and
snapshots. Each works on a store under a fresh folder of the session's shared checkpoint
location, starting from the stored ``person`` and ``person_history`` tables (read, never
rewritten), and returns the table it saved, read back."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.operators import temporal
from custodia.operators.archive import restore_snapshot, save_snapshot
from custodia.operators.changes import apply_edits, classify_changes, merge_changes
from custodia.operators.history_repair import repair_history
from custodia.operators.pseudonyms import pseudonymise, session_secret
from custodia.operators.temporal import VersionedTable
from custodia.operators.versioned_store import VersionedStore
from custodia.plans.common import table
from custodia.plans.person_queries import (AS_OF, COMMIT_TS_SQL, PERSON_DATA_COLUMNS,
                                            PERSON_DATA_LIST, state_at_sql)
from custodia.schemas import PERSON_COLUMNS, PERSON_KEY, PERSON_SCHEMA
from custodia.session import materialize, remove_own_path, workspace, write_table
from custodia.sources.tables import table_path

# Commit time of the example update and repair.
COMMIT_TIME = "2026-03-29 00:00:00"


def person_store(spark: SparkSession, tables_dir: str, job: str, buckets: int | None = None) -> VersionedStore:
    return VersionedStore(spark, workspace(spark, job), PERSON_SCHEMA, PERSON_KEY,
                          base_current=table_path(tables_dir, "person"),
                          base_history=table_path(tables_dir, "person_history"), buckets=buckets)


def enable_person_versioning(plain: DataFrame) -> VersionedTable:
    """Turn a plain person table (no period columns) into a versioned one: rows valid from
    the back-fill start with an open end, linked to a new empty history after the period
    consistency check passes."""
    return temporal.enable_versioning(temporal.add_period(plain), PERSON_KEY, check=True)


def person_versioned_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rename first name 'Maren' (exact) to 'Marin' at ``COMMIT_TIME``."""
    store = person_store(spark, tables_dir, "person-update")
    vt = store.load()
    new = temporal.versioned_update(vt, F.col("first_name") == "Maren",
                                    {"first_name": F.lit("Marin")}, COMMIT_TIME)
    return store.commit(new).current


PERSON_VERSIONED_UPDATE_SQL = f"""
SELECT business_entity_id, person_type, title,
       CASE WHEN first_name = 'Maren' THEN 'Marin' ELSE first_name END AS first_name,
       middle_name, last_name, suffix, email_address, phone, email_promotion, modified_date,
       CASE WHEN first_name = 'Maren' THEN TIMESTAMP '{COMMIT_TIME}' ELSE sys_start END AS sys_start,
       sys_end
FROM person
"""


def person_tamper_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reset current first names that differ from their value at ``AS_OF``."""
    store = person_store(spark, tables_dir, "person-repair")
    vt = store.load()
    new = temporal.repair_from(vt, AS_OF, ["first_name"], COMMIT_TIME)
    return store.commit(new).current


def person_change_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the edit feed in time order; rejected edits go to a quarantine table."""
    store = person_store(spark, tables_dir, "person-merge")
    vt = store.load()
    new, rejects = merge_changes(vt, table(spark, tables_dir, "person_changes"), order="time")
    rejects.write.mode("overwrite").parquet(f"{store.root}/_rejects")
    return store.commit(new).current


def change_apply_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edits the batch merge rejects, with the reason."""
    vt = VersionedTable(table(spark, tables_dir, "person").select(*PERSON_COLUMNS),
                        table(spark, tables_dir, "person_history").select(*PERSON_COLUMNS),
                        tuple(PERSON_KEY))
    _, rejects = merge_changes(vt, table(spark, tables_dir, "person_changes"), order="time")
    return rejects


def person_purge_relink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Switch versioning off, erase all history, switch it on again with the check."""
    store = person_store(spark, tables_dir, "person-purge")
    vt = temporal.disable_versioning(store.load())
    vt = store.commit(vt)
    purged = temporal.purge_history(vt)
    vt = store.commit(purged, rewrite_history=True)
    store.erase_superseded()
    relinked = temporal.enable_versioning(vt.current, PERSON_KEY, history=vt.history, check=True)
    return store.commit(replace(relinked, pending=None)).current


def person_erase_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every current and historical version of persons with an erasure request."""
    store = person_store(spark, tables_dir, "person-erase")
    vt = store.load()
    requested = (table(spark, tables_dir, "person_changes").filter(F.col("op") == "ERASE")
                 .select("business_entity_id").distinct())
    keep_cur = vt.current.join(requested, PERSON_KEY, "left_anti")
    keep_hist = vt.history.join(requested, PERSON_KEY, "left_anti")
    erased = replace(vt, current=keep_cur, history=keep_hist, pending=None)
    out = store.commit(erased, rewrite_history=True)
    store.erase_superseded()
    return out.current


def person_erasure_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proof of erasure: run the erasure of every requested person through the versioned
    store, then report per requested key the current and historical rows that existed before
    and the rows that the stored table still holds afterwards (both must be zero).

    The four row sets are tagged, restricted to requested keys by a semi-join and counted in
    one aggregation, so each person table is shuffled once rather than once per count."""
    store = person_store(spark, tables_dir, "person-erasure-audit")
    before = store.load()
    requested = (table(spark, tables_dir, "person_changes").filter(F.col("op") == "ERASE")
                 .select("business_entity_id").distinct())
    erased = replace(before, current=before.current.join(requested, PERSON_KEY, "left_anti"),
                     history=before.history.join(requested, PERSON_KEY, "left_anti"),
                     pending=None)
    after = store.commit(erased, rewrite_history=True)
    store.erase_superseded()
    names = ["current_before", "history_before", "current_after", "history_after"]
    sources = [before.current, before.history, after.current, after.history]
    tagged = None
    for i, df in enumerate(sources):
        part = df.select("business_entity_id", F.lit(i).alias("_src"))
        tagged = part if tagged is None else tagged.unionByName(part)
    counts = (tagged.join(requested, PERSON_KEY, "left_semi")
              .groupBy("business_entity_id")
              .agg(*[F.count(F.when(F.col("_src") == i, 1)).alias(n)
                     for i, n in enumerate(names)]))
    return (requested.join(counts, PERSON_KEY, "left")
            .select("business_entity_id",
                    *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names]))


PERSON_ERASURE_AUDIT_SQL = """
WITH r AS (SELECT DISTINCT business_entity_id FROM person_changes WHERE op = 'ERASE')
SELECT r.business_entity_id,
       (SELECT count(*) FROM person p WHERE p.business_entity_id = r.business_entity_id)
         AS current_before,
       (SELECT count(*) FROM person_history h WHERE h.business_entity_id = r.business_entity_id)
         AS history_before,
       CAST(0 AS BIGINT) AS current_after, CAST(0 AS BIGINT) AS history_after
FROM r
"""


PERSON_ERASE_SUBJECTS_SQL = """
SELECT * FROM person WHERE business_entity_id NOT IN (
  SELECT business_entity_id FROM person_changes WHERE op = 'ERASE')
"""

SNAPSHOT_INSTANTS = {1: "2026-01-01 00:00:00", 2: "2026-02-01 00:00:00",
                     3: "2026-03-01 00:00:00"}
RESTORED_COPY = 2


def person_restore_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the table's state at three instants as numbered copies, then restore copy 2."""
    vt = VersionedTable(table(spark, tables_dir, "person").select(*PERSON_COLUMNS),
                        table(spark, tables_dir, "person_history").select(*PERSON_COLUMNS),
                        tuple(PERSON_KEY))
    root = workspace(spark, "person-snapshots")
    for copy_id, instant in SNAPSHOT_INSTANTS.items():
        save_snapshot(temporal.state_at(vt, instant).select(*PERSON_DATA_COLUMNS),
                      f"{root}/copies", copy_id)
    schema = PERSON_SCHEMA
    data_schema = type(schema)([f for f in schema.fields if f.name in PERSON_DATA_COLUMNS])
    return restore_snapshot(spark, f"{root}/copies", RESTORED_COPY, f"{root}/restored",
                            data_schema)


PERSON_RESTORE_SNAPSHOT_SQL = f"SELECT {PERSON_DATA_LIST} FROM {state_at_sql(AS_OF)}"

PERSON_TAMPER_REPAIR_SQL = f"""
WITH s AS {state_at_sql(AS_OF)},
j AS (SELECT p.*, s.first_name AS then_name,
             (s.first_name IS NOT NULL AND p.first_name IS NOT NULL
              AND p.first_name <> s.first_name) AS hit
      FROM person p LEFT JOIN s ON p.business_entity_id = s.business_entity_id)
SELECT business_entity_id, person_type, title,
       CASE WHEN hit THEN then_name ELSE first_name END AS first_name,
       middle_name, last_name, suffix, email_address, phone, email_promotion, modified_date,
       CASE WHEN hit THEN TIMESTAMP '{COMMIT_TIME}' ELSE sys_start END AS sys_start, sys_end
FROM j
"""

CHANGES_CTE = f"""
upd AS (SELECT *, {COMMIT_TS_SQL} AS instant
        FROM (SELECT *, trim(commit_time) AS s FROM person_changes) WHERE op = 'UPDATE'),
j AS (SELECT u.*, p.sys_start AS s0 FROM upd u
      LEFT JOIN person p ON u.business_entity_id = p.business_entity_id),
k AS (SELECT *, row_number() OVER (PARTITION BY business_entity_id, instant ORDER BY change_id) AS rn
      FROM j WHERE instant IS NOT NULL AND s0 IS NOT NULL),
applied AS (SELECT * FROM k WHERE instant > s0 AND rn = 1)"""

# The new current table from the last applied edit per key (CTE "applied").
_MERGED_CURRENT_SQL = """
l AS (SELECT * FROM applied
      QUALIFY row_number() OVER (PARTITION BY business_entity_id ORDER BY instant DESC) = 1)
SELECT p.business_entity_id, p.person_type, p.title,
       CASE WHEN l.change_id IS NULL THEN p.first_name ELSE l.first_name END AS first_name,
       p.middle_name,
       CASE WHEN l.change_id IS NULL THEN p.last_name ELSE l.last_name END AS last_name,
       p.suffix,
       CASE WHEN l.change_id IS NULL THEN p.email_address ELSE l.email_address END AS email_address,
       p.phone,
       CASE WHEN l.change_id IS NULL THEN p.email_promotion ELSE l.email_promotion END AS email_promotion,
       CASE WHEN l.change_id IS NULL THEN p.modified_date ELSE l.instant END AS modified_date,
       CASE WHEN l.change_id IS NULL THEN p.sys_start ELSE l.instant END AS sys_start,
       p.sys_end
FROM person p LEFT JOIN l ON p.business_entity_id = l.business_entity_id
"""

PERSON_CHANGE_APPLY_SQL = f"WITH {CHANGES_CTE},\n{_MERGED_CURRENT_SQL}"

_ARRIVAL_CTE = f"""
upd AS (SELECT *, {COMMIT_TS_SQL} AS instant
        FROM (SELECT *, trim(commit_time) AS s FROM person_changes) WHERE op = 'UPDATE'),
j AS (SELECT u.*, p.sys_start AS s0 FROM upd u
      LEFT JOIN person p ON u.business_entity_id = p.business_entity_id),
k AS (SELECT *, max(instant) OVER (PARTITION BY business_entity_id ORDER BY change_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM j WHERE instant IS NOT NULL AND s0 IS NOT NULL),
applied AS (SELECT * FROM k WHERE instant > s0 AND (prior IS NULL OR instant > prior))"""

PERSON_CHANGE_STREAM_APPLY_SQL = f"WITH {_ARRIVAL_CTE},\n{_MERGED_CURRENT_SQL}"

PERSON_PURGE_RELINK_SQL = "SELECT * FROM person"

CHANGE_APPLY_REJECTS_SQL = f"""
WITH {CHANGES_CTE}
SELECT change_id, business_entity_id,
       CASE WHEN instant IS NULL THEN 'bad_time' WHEN s0 IS NULL THEN 'unknown_key'
            ELSE 'stale' END AS reason
FROM j WHERE change_id NOT IN (SELECT change_id FROM applied)
"""


def person_history_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mend the person history, store it, and link it again once it passes the period check."""
    store = person_store(spark, tables_dir, "person-history-repair")
    mended = repair_history(temporal.disable_versioning(store.load()))
    saved = store.commit(mended, rewrite_history=True)
    return temporal.enable_versioning(saved.current, PERSON_KEY, history=saved.history, check=True).history


#: Buckets of a store that many small writes change.
STORE_BUCKETS = 16


def person_store_upkeep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A store after a season of daily commits, put in order: the edit feed is applied and stored with a
    commit for each day, then the many small history files are merged and superseded copies
    removed. Returns every stored version, which the upkeep leaves as they were."""
    store = person_store(spark, tables_dir, "person-upkeep", STORE_BUCKETS)
    vt, folder = store.load(), f"{store.root}/_edits"
    edits = write_table(classify_changes(vt, table(spark, tables_dir, "person_changes")), folder)
    days = [r.day for r in edits.select(F.to_date("instant").alias("day")).where("day IS NOT NULL").distinct().collect()]
    store.commit_series(apply_edits(vt, edits.where("reason IS NULL")), F.to_date, days)
    remove_own_path(spark, folder)
    vt = store.merge_history()
    store.erase_superseded()
    return vt.current.unionByName(vt.history)


PERSON_STORE_UPKEEP_SQL = f"""
WITH {CHANGES_CTE},
v AS (SELECT p.business_entity_id, p.person_type, p.title, p.first_name, p.middle_name, p.last_name, p.suffix,
             p.email_address, p.phone, p.email_promotion, p.modified_date, p.sys_start FROM person p
      UNION ALL
      SELECT p.business_entity_id, p.person_type, p.title, a.first_name, p.middle_name, a.last_name, p.suffix,
             a.email_address, p.phone, a.email_promotion, a.instant, a.instant
      FROM applied a JOIN person p ON a.business_entity_id = p.business_entity_id)
SELECT *, coalesce(lead(sys_start) OVER (PARTITION BY business_entity_id ORDER BY sys_start),
                   TIMESTAMP '9999-12-31 23:59:59.999999') AS sys_end FROM v
UNION ALL SELECT * FROM person_history
"""


_OTHER_COLUMNS = [c for c in PERSON_COLUMNS if c not in ("sys_start", "sys_end")]

PERSON_HISTORY_REPAIR_SQL = f"""
WITH h AS (SELECT DISTINCT * FROM person_history WHERE sys_end > sys_start),
t AS (SELECT business_entity_id, sys_start AS t FROM h UNION SELECT business_entity_id, sys_end FROM h
      UNION SELECT business_entity_id, sys_start FROM person),
i AS (SELECT t.business_entity_id, t, lead(t) OVER (PARTITION BY t.business_entity_id ORDER BY t) AS u FROM t),
w AS (SELECT i.t, i.u, h.*, row_number() OVER (PARTITION BY i.business_entity_id, i.t ORDER BY h.sys_start DESC, h.sys_end DESC,
             {", ".join(f"h.{c} NULLS FIRST" for c in _OTHER_COLUMNS)}) AS n
      FROM i JOIN h ON h.business_entity_id = i.business_entity_id AND h.sys_start <= i.t AND i.t < h.sys_end
      LEFT JOIN (SELECT business_entity_id AS k, min(sys_start) AS live FROM person GROUP BY 1) ON k = i.business_entity_id
      WHERE live IS NULL OR i.t < live),
s AS (SELECT *, coalesce(lag(u) OVER g = t AND lag(sys_start) OVER g = sys_start, false) AS goes_on FROM w WHERE n = 1
      WINDOW g AS (PARTITION BY business_entity_id ORDER BY t)),
p AS (SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY business_entity_id ORDER BY t) AS piece FROM s)
SELECT {", ".join(f"any_value({c}) AS {c}" if c != "business_entity_id" else c for c in _OTHER_COLUMNS)},
       min(t) AS sys_start, max(u) AS sys_end
FROM p GROUP BY business_entity_id, piece
"""

#: Columns that identify a person, with their names in the pseudonymised copy.
PERSON_TOKENS = {"business_entity_id": "person_token"} | {
    c: c for c in ("first_name", "middle_name", "last_name", "email_address", "phone")}


def person_pseudonymised_copy(spark: SparkSession, tables_dir: str, secret: bytes | None = None) -> DataFrame:
    """All versions of all persons, current and past, with tokens in place of identities, for analysts.

    ``secret`` keys the tokens. Without one it is read from the file that the setting
    ``spark.custodia.pseudonym.secretPath`` names; with neither, the job is refused."""
    secret = secret or session_secret(spark)
    if not secret:
        raise ValueError("no secret: pass one or set spark.custodia.pseudonym.secretPath")
    persons = (table(spark, tables_dir, "person").select(*PERSON_COLUMNS)
               .unionByName(table(spark, tables_dir, "person_history").select(*PERSON_COLUMNS)))
    return materialize(pseudonymise(persons, PERSON_TOKENS, secret), "person-pseudonyms")
