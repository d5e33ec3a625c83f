"""Jobs over the event tables.  Each job is a function ``(spark, base) -> DataFrame``.

``base`` is the folder holding the tables as ``<name>.parquet``.  Where a job
has a SQL statement of what it returns, the statement stands beside it as a
constant; it is written for DuckDB over the same tables and serves as a test.
"""
