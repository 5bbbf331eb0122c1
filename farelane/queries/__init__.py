"""Predefined queries. Each takes a SparkSession and the directory that contains the input tables.

Queries use a fixed run date and write any output under the cluster's shared directory, so each is a
complete, reproducible example of a plan or job. Where present, `<NAME>_SQL` is a DuckDB reference
implementation without the scalability optimizations; the tests compare the two results.
"""
