"""Predefined queries over a dataset. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write output use a new directory under the session's checkpoint directory and return the data read back.
Each module has a companion ``<module>_sql.py`` with equivalent DuckDB SQL, which the tests use as a reference.
"""
