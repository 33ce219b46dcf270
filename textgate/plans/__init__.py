"""Predefined queries. Each takes ``(spark, data_dir)``, runs one job or report on the tables in that directory with
the gateway's default settings, and returns the result. Job output is written to a new scratch directory.

Each module has a ``*_sql`` counterpart with equivalent DuckDB SQL, and the tests check that their results match.
"""
