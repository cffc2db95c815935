"""Runnable jobs and queries that read tables, apply the analyses and persist their outputs.

A *job* takes its input and output paths as arguments. A *query* is a function of ``(spark, data_dir)``
that runs on a directory of stored tables (see :class:`starphrase.sources.tables.Tables`), writes any files
to a new directory under ``spark.checkpoint.dir``, and returns its result as a DataFrame.
"""
