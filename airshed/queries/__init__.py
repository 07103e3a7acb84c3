"""Ready-to-run queries: each is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables as ``<name>.parquet``. Queries that write data use a new folder
under ``spark.checkpoint.dir``. The ``*_SQL`` constant next to a query is the equivalent DuckDB SQL,
written independently of the Spark plan; the tests compare their results.
"""
