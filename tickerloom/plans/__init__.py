"""Predefined queries and jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a directory of raw tables: either ``NAME.parquet`` exports or a warehouse directory
maintained by the ingest job.
"""
