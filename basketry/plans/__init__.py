"""Predefined queries over a folder of Parquet tables. Each is a function of ``(spark, folder)``.

A query sets the thresholds, composes operators and jobs, and returns a flat table with itemsets
formatted as strings such as ``a|b``. Intermediate output is written to a new folder under
``spark.checkpoint.dir``. Each module has a matching ``*_sql.py`` with equivalent DuckDB SQL,
which the tests use as a reference.
"""
