"""Ready-made jobs. Each takes ``(spark, tables_dir)``, reads the named Parquet tables in
``tables_dir`` and returns a DataFrame; jobs that write put their files in a fresh folder
under the session's shared checkpoint location and return what they wrote, read back.

Where a job's result can be stated in plain SQL, the SQL is kept beside it as a constant
named ``<JOB>_SQL``; it runs on DuckDB over the same tables (one view per table) and the
test suite compares the two.
"""
