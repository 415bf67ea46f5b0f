"""Ready-made jobs over a data folder: each takes (spark, folder) and returns a DataFrame.

The folder holds the stored tables as ``<name>.parquet``. Modules here also
carry reference SQL, written for DuckDB over the same tables registered as
views under their names, for the jobs whose result SQL can state.
"""
