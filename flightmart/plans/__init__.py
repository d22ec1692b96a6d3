"""Jobs and reports.

Each is a function that takes DataFrames and paths, paired with a thin ``(spark, data_dir)`` entry
point that runs it on the tables in a data directory. Entry points that write output also take an
``output_dir``, which defaults to a scratch folder.

Each package's ``sql`` module defines equivalent DuckDB queries that the tests use as a reference.
"""
