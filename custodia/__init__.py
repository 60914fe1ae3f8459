"""custodia: audit-log archiving, system-versioned tables and data-protection checks on Spark.

The library is a set of DataFrame functions grouped by concern:

* ``custodia.sources``   - readers that impose the declared schemas.
* ``custodia.functions`` - column expressions (rules, time parsing, text keys, fingerprints).
* ``custodia.operators`` - reusable table operators (audit loads, versioning, governance rules,
  encryption, profiling).
* ``custodia.streaming`` - Structured Streaming jobs (continuous loads, live counts, alerts).
* ``custodia.plans``     - ready-made jobs of ``(spark, tables_dir)`` returning a DataFrame.
"""

from custodia.session import build_session, workspace

__all__ = ["build_session", "workspace"]
