"""Ready-made queries over a folder of input tables.

Every query is a function ``(spark, folder) -> DataFrame`` reading ``<folder>/<table>.parquet``.
Where a query's result can be stated in SQL, the module keeps that SQL beside the query as
a constant ending in ``_SQL`` (DuckDB dialect, tables as views under their own names); the
test-suite compares both.
"""
