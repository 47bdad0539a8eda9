"""Runnable queries and jobs.

Each query is a function ``(spark, data_dir) -> DataFrame`` over the tables
in ``data_dir`` (``<name>.parquet``); jobs in ``centrum.plans.jobs`` take
explicit input and output paths and are what ``spark-submit`` runs.
"""
