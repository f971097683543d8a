"""Batch jobs that write to the stores.

Each module defines its jobs, which take DataFrames and stores, followed by queries with the signature
``(spark, data_dir)``, which run a job on a dataset in fresh stores and return its output.
"""
