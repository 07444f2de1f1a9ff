"""End-to-end jobs, each one DataFrame plan from stored tables to a result table.

Every job function takes the session and paths.  The ``(spark, base_dir)``
functions run a job over the tables stored as ``<base_dir>/<name>.parquet``
and write their outputs under the session's shared folder.
"""
