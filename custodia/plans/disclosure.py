"""Jobs for breach notices: what logins have been shown of persons' data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.operators.changes import apply_edits, classify_changes
from custodia.operators.exposure import disclosed_values
from custodia.operators.temporal import versions
from custodia.plans.common import table
from custodia.plans.person_queries import person_table
from custodia.plans.person_writes import CHANGES_CTE


def person_details_disclosed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The e-mail addresses each login has been shown, as they stood at the moment of each lookup."""
    person = person_table(spark, tables_dir)
    edits = classify_changes(person, table(spark, tables_dir, "person_changes")).filter(F.col("reason").isNull())
    shown = versions(apply_edits(person, edits), collapse=False)
    return disclosed_values(table(spark, tables_dir, "audit_records"), shown, "email_address")


PERSON_DETAILS_DISCLOSED_SQL = f"""
WITH {CHANGES_CTE},
first_edit AS (SELECT business_entity_id, min(instant) AS edited FROM applied GROUP BY 1),
v AS (SELECT business_entity_id, email_address, sys_start, coalesce(edited, sys_end) AS sys_end
      FROM person LEFT JOIN first_edit USING (business_entity_id)
      UNION ALL
      SELECT business_entity_id, email_address, instant,
             lead(instant, 1, TIMESTAMP '9999-12-31 23:59:59.999999') OVER (PARTITION BY business_entity_id ORDER BY instant)
      FROM applied
      UNION ALL
      SELECT business_entity_id, email_address, sys_start, sys_end FROM person_history),
named AS (SELECT server_principal_name, event_time, statement, unnest(list_distinct(
                 regexp_extract_all(statement, 'business_entity_id = ([0-9]+)', 1))) AS digits
          FROM audit_records WHERE succeeded AND action_id = 'SL')
SELECT server_principal_name, business_entity_id, email_address, min(event_time) AS first_shown, max(event_time) AS last_shown
FROM named JOIN v ON digits = business_entity_id::VARCHAR AND sys_start <= event_time AND event_time < sys_end
WHERE email_address IS NOT NULL GROUP BY 1, 2, 3
"""
