"""Predefined jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains one ``<table>.parquet`` file or directory per input table. Jobs that can be
expressed in SQL have a DuckDB reference query in the matching ``*_sql`` module, and the tests
validate the job's output against that query.
"""
