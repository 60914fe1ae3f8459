"""Jobs over the system-versioned person table (``person`` + ``person_history``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from custodia.functions.text import text_key
from custodia.functions.timeparse import parse_commit_time, ts_lit
from custodia.operators import temporal
from custodia.operators.profile import order_by_count, preview, value_counts
from custodia.operators.temporal import END, START, VersionedTable
from custodia.plans.common import table
from custodia.schemas import PERSON_COLUMNS, PERSON_KEY

PERSON_DATA_COLUMNS = [c for c in PERSON_COLUMNS if c not in (START, END)]
PERSON_LIST = ", ".join(PERSON_COLUMNS)
PERSON_DATA_LIST = ", ".join(PERSON_DATA_COLUMNS)

# The instants the person jobs are shown with.
AS_OF = "2026-02-01 00:00:00"
PERIOD_END = "2026-03-01 00:00:00"


def person_table(spark: SparkSession, tables_dir: str) -> VersionedTable:
    """The versioned person table as stored in ``tables_dir``."""
    return VersionedTable(table(spark, tables_dir, "person").select(*PERSON_COLUMNS),
                          table(spark, tables_dir, "person_history").select(*PERSON_COLUMNS),
                          tuple(PERSON_KEY), True)


# Versions valid at an instant, exact copies collapsed.
def valid_versions_sql(t: str) -> str:
    return (f"(SELECT DISTINCT * FROM (SELECT {PERSON_LIST} FROM person UNION ALL "
            f"SELECT {PERSON_LIST} FROM person_history) "
            f"WHERE sys_start <= TIMESTAMP '{t}' AND TIMESTAMP '{t}' < sys_end)")


def state_at_sql(t: str) -> str:
    """Per key the valid version with the greatest start; ties go to the greatest row."""
    order = ", ".join(f"{c} DESC NULLS LAST" for c in PERSON_DATA_COLUMNS + [END])
    return (f"(SELECT * FROM {valid_versions_sql(t)} QUALIFY row_number() OVER ("
            f"PARTITION BY business_entity_id ORDER BY sys_start DESC, {order}) = 1)")


def person_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table as it stood at ``AS_OF``."""
    return temporal.as_of(person_table(spark, tables_dir), AS_OF)


PERSON_AS_OF_SQL = f"SELECT * FROM {valid_versions_sql(AS_OF)}"


def person_current_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows without the period columns."""
    return temporal.scan_current(person_table(spark, tables_dir))


PERSON_CURRENT_VIEW_SQL = f"SELECT {PERSON_DATA_LIST} FROM person"


def person_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` current rows with the smallest keys, without the period columns."""
    return preview(temporal.scan_current(person_table(spark, tables_dir)), n,
                   order_by=["business_entity_id"])


PERSON_PREVIEW_SQL = f"SELECT {PERSON_DATA_LIST} FROM person ORDER BY business_entity_id LIMIT 10"


def _name_counts(df: DataFrame, name: str = "first_name") -> DataFrame:
    return order_by_count(value_counts(df, name))


def person_first_name_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows per exact first name, largest first."""
    return _name_counts(person_table(spark, tables_dir).current)


PERSON_FIRST_NAME_COUNTS_SQL = """
SELECT first_name, count(*) AS count FROM person GROUP BY 1 ORDER BY 2 DESC, 1
"""


def person_first_name_counts_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-name counts over the table's state at ``AS_OF``."""
    return _name_counts(temporal.as_of(person_table(spark, tables_dir), AS_OF))


PERSON_FIRST_NAME_COUNTS_AS_OF_SQL = f"""
SELECT first_name, count(*) AS count FROM {valid_versions_sql(AS_OF)} GROUP BY 1 ORDER BY 2 DESC, 1
"""


def person_first_name_counts_folded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-name counts ignoring case and trailing spaces."""
    cur = person_table(spark, tables_dir).current
    keyed = cur.select(text_key(F.col("first_name"), ignore_case=True).alias("name_key"))
    return _name_counts(keyed, "name_key")


PERSON_FIRST_NAME_COUNTS_FOLDED_SQL = """
SELECT lower(rtrim(first_name)) AS name_key, count(*) AS count FROM person GROUP BY 1
ORDER BY 2 DESC, 1
"""


def person_changed_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows whose first name differs from its value at ``AS_OF``."""
    return temporal.changed_since(person_table(spark, tables_dir), AS_OF, ["first_name"])


PERSON_CHANGED_SINCE_SQL = f"""
SELECT p.business_entity_id, s.first_name AS first_name_then, p.first_name AS first_name_now
FROM person p JOIN {state_at_sql(AS_OF)} s ON p.business_entity_id = s.business_entity_id
WHERE p.first_name IS NOT NULL AND s.first_name IS NOT NULL AND p.first_name <> s.first_name
"""


def person_history_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions breaking the period rules."""
    return temporal.check_consistency(person_table(spark, tables_dir))


PERSON_HISTORY_VIOLATIONS_SQL = """
WITH v AS (SELECT business_entity_id, sys_start, sys_end FROM person
           UNION ALL SELECT business_entity_id, sys_start, sys_end FROM person_history),
g AS (SELECT * FROM v WHERE sys_start IS NOT NULL AND sys_end IS NOT NULL AND sys_end >= sys_start),
o AS (SELECT *, max(sys_end) OVER (PARTITION BY business_entity_id ORDER BY sys_start, sys_end
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_end FROM g)
SELECT DISTINCT business_entity_id, sys_start, sys_end, 'null_bound' AS rule FROM v
  WHERE sys_start IS NULL OR sys_end IS NULL
UNION SELECT business_entity_id, sys_start, sys_end, 'inverted' FROM v WHERE sys_end < sys_start
UNION SELECT business_entity_id, sys_start, sys_end, 'overlap' FROM o WHERE prior_end > sys_start
UNION SELECT business_entity_id, sys_start, sys_end, 'duplicate_current' FROM person
  WHERE business_entity_id IN (SELECT business_entity_id FROM person GROUP BY 1 HAVING count(*) > 1)
"""


def change_commit_time_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edit feed's commit-time text parsed to instants."""
    ch = table(spark, tables_dir, "person_changes")
    return ch.select("change_id", "commit_time",
                     parse_commit_time(F.col("commit_time")).alias("commit_ts"))


_MONTHS_SQL = ("list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct',"
               "'nov','dec'], lower(regexp_extract(s, '^(\\d{1,2}) ([A-Za-z]{3}) (\\d{4})$', 2)))")

COMMIT_TS_SQL = f"""
CASE
 WHEN regexp_full_match(s, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,7}})?')
  THEN TRY_CAST(substr(s, 1, 19) || '.' || rpad(substr(coalesce(nullif(regexp_extract(s, '\\.(\\d+)$', 1), ''), '0'), 1, 6), 6, '0') AS TIMESTAMP)
 WHEN regexp_full_match(s, '\\d{{1,2}} [A-Za-z]{{3}} \\d{{4}}')
  THEN TRY_CAST(regexp_extract(s, '(\\d{{4}})$', 1) || '-' || lpad(CAST({_MONTHS_SQL} AS VARCHAR), 2, '0')
                || '-' || lpad(regexp_extract(s, '^(\\d{{1,2}})', 1), 2, '0') || ' 00:00:00' AS TIMESTAMP)
 WHEN regexp_full_match(s, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST(s || ' 00:00:00' AS TIMESTAMP)
END"""

CHANGE_COMMIT_TIME_PARSE_SQL = f"""
SELECT change_id, commit_time, {COMMIT_TS_SQL} AS commit_ts
FROM (SELECT *, trim(commit_time) AS s FROM person_changes)
"""


def person_versions_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions valid at some time within [``AS_OF``, ``PERIOD_END``)."""
    return temporal.versions_between(person_table(spark, tables_dir), AS_OF, PERIOD_END)


PERSON_VERSIONS_BETWEEN_SQL = f"""
SELECT DISTINCT * FROM (SELECT {PERSON_LIST} FROM person UNION ALL SELECT {PERSON_LIST} FROM person_history)
WHERE sys_end >= sys_start AND sys_start < TIMESTAMP '{PERIOD_END}' AND sys_end > TIMESTAMP '{AS_OF}'
"""


def person_diff_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys added, removed or changed between ``AS_OF`` and ``PERIOD_END``."""
    return temporal.diff_between(person_table(spark, tables_dir), AS_OF, PERIOD_END)


_DIFF_COLS = [c for c in PERSON_DATA_COLUMNS if c != "business_entity_id"]
PERSON_DIFF_BETWEEN_SQL = f"""
SELECT coalesce(a.business_entity_id, b.business_entity_id) AS business_entity_id,
       CASE WHEN a.business_entity_id IS NULL THEN 'added'
            WHEN b.business_entity_id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM {state_at_sql(AS_OF)} a FULL OUTER JOIN {state_at_sql(PERIOD_END)} b
  ON a.business_entity_id = b.business_entity_id
WHERE a.business_entity_id IS NULL OR b.business_entity_id IS NULL
   OR {" OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in _DIFF_COLS)}
"""

BULK_MIN_KEYS = 10


def person_bulk_change_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mass overwrites: at least ``BULK_MIN_KEYS`` keys changed from one first name to one
    other at the same instant. A version V and its successor W meet where W starts as V
    ends, so the pairs come from an equi-join on (key, boundary instant)."""
    vt = person_table(spark, tables_dir)
    cols = ["business_entity_id", "first_name", START, END]
    closed = vt.history.select(*cols).filter(F.col(END) >= F.col(START))
    every = closed.unionByName(vt.current.select(*cols).filter(F.col(END) >= F.col(START)))
    # Repeated rows need no removal: only different keys are counted.
    old = closed.select("business_entity_id", F.col(END).alias("change_time"),
                        F.col("first_name").alias("old_value"))
    new = every.select("business_entity_id", F.col(START).alias("change_time"),
                       F.col("first_name").alias("new_value"))
    pairs = (old.join(new, ["business_entity_id", "change_time"])
             .filter(~F.col("old_value").eqNullSafe(F.col("new_value"))))
    return (pairs.groupBy("change_time", "old_value", "new_value")
            .agg(F.countDistinct("business_entity_id").alias("keys"))
            .filter(F.col("keys") >= BULK_MIN_KEYS))


PERSON_BULK_CHANGE_DETECTION_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM (SELECT {PERSON_LIST} FROM person UNION ALL
                                   SELECT {PERSON_LIST} FROM person_history) WHERE sys_end >= sys_start),
h AS (SELECT DISTINCT * FROM person_history WHERE sys_end >= sys_start)
SELECT h.sys_end AS change_time, h.first_name AS old_value, v.first_name AS new_value,
       count(DISTINCT h.business_entity_id) AS keys
FROM h JOIN v ON h.business_entity_id = v.business_entity_id AND v.sys_start = h.sys_end
WHERE h.first_name IS DISTINCT FROM v.first_name
GROUP BY 1, 2, 3 HAVING count(DISTINCT h.business_entity_id) >= {BULK_MIN_KEYS}
"""


def person_change_frequency(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` keys with the most distinct versions."""
    vt = person_table(spark, tables_dir)
    counts = temporal.versions(vt).groupBy("business_entity_id").agg(
        F.count(F.lit(1)).alias("versions"))
    order = [F.desc("versions"), F.asc("business_entity_id")]
    top = counts.orderBy(*order).limit(n)
    current_keys = vt.current.select("business_entity_id").distinct().withColumn(
        "in_current", F.lit(True))
    ranked = top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                        "business_entity_id", "versions")
    return (ranked.join(current_keys, "business_entity_id", "left")
            .select("rank", "business_entity_id", "versions",
                    F.coalesce(F.col("in_current"), F.lit(False)).alias("in_current")))


PERSON_CHANGE_FREQUENCY_SQL = f"""
WITH c AS (SELECT business_entity_id, count(*) AS versions FROM (
             SELECT DISTINCT * FROM (SELECT {PERSON_LIST} FROM person UNION ALL
                                     SELECT {PERSON_LIST} FROM person_history)) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY versions DESC, business_entity_id) AS INTEGER) AS rank,
       business_entity_id, versions,
       business_entity_id IN (SELECT business_entity_id FROM person) AS in_current
FROM c ORDER BY rank LIMIT 100
"""


def person_history_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows stored more than once."""
    hist = person_table(spark, tables_dir).history
    return (hist.groupBy(*PERSON_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1)
            .select("business_entity_id", START, END, "copies"))


PERSON_HISTORY_DUPLICATES_SQL = f"""
SELECT business_entity_id, sys_start, sys_end, count(*) AS copies FROM person_history
GROUP BY {PERSON_LIST} HAVING count(*) > 1
"""

MONTH_STARTS = ["2025-10-01 00:00:00", "2025-11-01 00:00:00", "2025-12-01 00:00:00",
                "2026-01-01 00:00:00", "2026-02-01 00:00:00", "2026-03-01 00:00:00"]


def person_name_counts_month_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-name counts at the start of each month from October 2025 to March 2026.

    One pass: each distinct version is tagged with the instants of the fixed list that fall
    inside its period, the tags are exploded and counted in one aggregate."""
    vt = person_table(spark, tables_dir)
    instants = F.array(*[ts_lit(t) for t in MONTH_STARTS])
    versions = temporal.versions(vt).filter(
        (F.col(START) <= ts_lit(MONTH_STARTS[-1])) & (F.col(END) > ts_lit(MONTH_STARTS[0])))
    tagged = versions.select(
        "first_name", F.explode(F.filter(instants, lambda t: (F.col(START) <= t)
                                         & (t < F.col(END)))).alias("as_of"))
    return (tagged.groupBy("as_of", "first_name").agg(F.count(F.lit(1)).alias("count"))
            .select("as_of", "first_name", "count"))


PERSON_NAME_COUNTS_MONTH_END_SQL = "\nUNION ALL\n".join(
    f"SELECT TIMESTAMP '{t}' AS as_of, first_name, count(*) AS count FROM {valid_versions_sql(t)} GROUP BY 2"
    for t in MONTH_STARTS)


def person_deleted_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys with history but no current row, with their last valid instant."""
    vt = person_table(spark, tables_dir)
    return (vt.history.join(vt.current.select("business_entity_id"), "business_entity_id",
                            "left_anti")
            .groupBy("business_entity_id")
            .agg(F.count(F.lit(1)).alias("versions"), F.max(END).alias("last_valid")))


PERSON_DELETED_KEYS_SQL = """
SELECT business_entity_id, count(*) AS versions, max(sys_end) AS last_valid FROM person_history
WHERE business_entity_id NOT IN (SELECT business_entity_id FROM person) GROUP BY 1
"""
