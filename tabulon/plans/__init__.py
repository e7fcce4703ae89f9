"""Batch jobs, one module per domain.

A job takes ``(spark, data_dir)`` and returns its result as a DataFrame. Jobs that also write files
take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql``
modules compute the same results in DuckDB SQL, as an independent reference for the tests.
"""
