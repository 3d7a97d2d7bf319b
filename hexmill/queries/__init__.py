"""Standard queries over a directory of raw Parquet tables.

Every query is a function of ``(spark, data_dir)``. Each ``*_sql`` module provides an independent
DuckDB SQL reference implementation of the matching query module, and the tests compare the two.
"""
