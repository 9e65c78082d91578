"""Named queries over a dataset directory. Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

Queries that write data run the corresponding job in a fresh scratch directory and return its output. The
``*_sql`` modules provide equivalent DuckDB SQL queries as an independent check.
"""
