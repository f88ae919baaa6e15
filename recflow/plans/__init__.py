"""Whole jobs.  Each public function takes ``(spark, tables)``, where
``tables`` is a folder holding the input tables as ``<name>.parquet``, and
returns the job's result as a DataFrame.  Jobs that store tables or keep
stream state do so under a fresh folder below the session's checkpoint
directory.

Where a job's result can be stated in SQL, the module defines that SQL as a
constant beside the job (``*_SQL``); the tests run it on DuckDB over the same
tables and compare.
"""
