"""Named queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Queries that can be expressed in plain SQL have a ``*_SQL`` constant in the same module, written in the
DuckDB dialect. It is a concise reference implementation that the tests compare the query against.
"""
