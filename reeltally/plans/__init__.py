"""Named queries over a data directory: functions of ``(spark, data_dir)`` that return a DataFrame.

The directory contains the typed tables and the raw line tables as ``<name>.parquet``. A query that
wraps a job runs that job end to end, writing its output to scratch directories.

Queries with an exact result have a matching ``*_SQL`` constant: a reference implementation in
DuckDB SQL that is not designed to scale. The tests compare the two.
"""
