"""Predefined queries over a dataset directory containing one ``<table>.parquet`` per input table.

Each query takes ``(spark, data_dir)`` and returns a DataFrame; keyword arguments override the default
parameters. Queries that can be expressed in SQL come with a simple DuckDB reference statement that
defines the expected result. The tests validate each query against its reference.
"""
