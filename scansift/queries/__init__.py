"""Built-in queries over a directory of tables.

Each query takes ``(spark, sf_dir)``, where ``sf_dir`` contains the tables as ``<name>.parquet``,
and returns a flat DataFrame. Unless documented otherwise, each profile row represents one scanner,
and port sets are sorted in byte order and joined with dashes.

Queries that also write artifacts, such as models, accept an ``output`` directory and use fixed
names within it. If it is omitted, artifacts go to new directories under ``spark.checkpoint.dir``.

Where a result can be expressed in plain SQL, the query is followed by a ``_SQL`` constant with a
DuckDB reference implementation. It favors readability over performance, and the tests compare the
query's output against it.
"""
