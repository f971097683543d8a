"""Structured Streaming jobs.

Each job takes a message stream and the stores, and returns a running query. With a trigger interval in ``every``,
such as ``"1 minute"``, it runs until stopped; otherwise it processes the available messages and terminates. In each
module, the jobs are followed by ``(spark, data_dir)`` queries that run them on a dataset using new, empty stores.
"""
