"""Batch jobs.

A job takes ``(spark, data_dir)``, reads its tables from ``data_dir/<table>.parquet`` and returns a
DataFrame. It never modifies its input. Jobs that write output take a destination, such as
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql`` with equivalent DuckDB reference queries for the tests.
"""
