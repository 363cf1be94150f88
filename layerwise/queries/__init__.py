"""Predefined queries. Each takes `(spark, data_dir)` and returns a DataFrame.

The data directory contains Parquet tables named `<table>.parquet`, described in `tables`. Queries
treat it as read-only and write any layers to a scratch directory. Where a result can be expressed
in SQL, the `sql` directory contains a DuckDB reference query that the tests compare it against.
"""
