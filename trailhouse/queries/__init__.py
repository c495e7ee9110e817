"""Predefined queries over a folder of exported tables, each a function of ``(spark, tables)``.

Queries that write data use a new folder under ``spark.checkpoint.dir``. Where a query can be
expressed in SQL, a ``*_SQL`` constant next to it holds a DuckDB reference implementation.
These share no logic with the Spark code, and the tests compare the two results.
"""
