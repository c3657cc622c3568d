"""Reports over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Each module has a companion ending in ``_sql`` with reference queries in plain DuckDB SQL. These are
not designed to scale; the tests validate the reports against them.
"""
