"""Named jobs. Each job takes ``(spark, tables)`` -- a SparkSession and the folder holding
the input tables as ``{name}.parquet`` -- and returns one lazy DataFrame.

SQL constants beside a job state the same result in portable SQL over the same tables
(registered as views under their table names); the tests run them in DuckDB and compare.
"""
