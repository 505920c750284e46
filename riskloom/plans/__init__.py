"""Named jobs. Each public job is a function of ``(spark, table_dir)`` that reads the
tables it needs from ``table_dir`` (one Parquet file per table) and returns a DataFrame.
Where a job's result can be stated in SQL, the module carries that statement as a
``*_SQL`` constant (DuckDB dialect, tables as views under their own names); the tests
compare the job with it.
"""
