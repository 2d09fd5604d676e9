"""Predefined jobs and reports over a directory of tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` contains the tables
defined in :mod:`reeltone.sources.tables` and is treated as read-only. Queries that write output use
``output_dir`` if given, or a new directory under ``spark.checkpoint.dir``. Rerunning a query with
the same ``output_dir`` overwrites its outputs or resumes the previous run.

Each ``*_sql`` module provides DuckDB reference SQL for testing the exact queries of the matching module.
"""
