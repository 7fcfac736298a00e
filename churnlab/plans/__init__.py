"""Predefined jobs over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A few take ``log_path``, a directory of raw JSON Lines files, instead of ``data_dir``.

Jobs that write output also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL
queries, which the tests use as a reference.
"""
