"""Predefined queries over a directory of tables, each a function of `(spark, data_dir)`.

The tables are declared in `starcast.sources.tables`. Queries that write files use a new directory
under `spark.checkpoint.dir`; to choose the output path, call the underlying job or class directly.

Where a query can be expressed in plain SQL, a constant with the reference SQL follows the function.
The SQL targets DuckDB and favours clarity over scalability. The tests check the query against it.
"""
