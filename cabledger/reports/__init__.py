"""Reports and audits over the stores.

Each module defines its reports, which take DataFrames, followed by queries with the signature
``(spark, data_dir)``, which run a report on a dataset.
"""
