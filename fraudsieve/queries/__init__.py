"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Queries that run a job write its outputs to a new scratch directory. The ``*_sql`` modules provide
equivalent DuckDB SQL, which the tests use as a reference.
"""
