"""Predefined queries over a folder of typed tables.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that also write
output take an ``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``. Where
the result can be expressed in plain SQL, a ``*_SQL`` constant holds the equivalent DuckDB query,
and the tests compare the two.
"""
