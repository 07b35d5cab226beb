"""Example jobs that apply the library to a retail bank's tables.

Each job is a function of ``(spark, data_dir)``, where ``data_dir`` contains the tables as ``<name>.parquet``.
Jobs write only to a new lake in the session's shared working directory and never modify their input. A
``*_SQL`` constant next to a job is the equivalent DuckDB query; the tests compare the two results.
"""
