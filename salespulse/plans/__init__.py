"""Runnable queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the delivered tables as ``<name>.parquet``. Queries that
maintain tables write them under a fresh folder inside the session's
``spark.checkpoint.dir`` and return what they read back.
"""
