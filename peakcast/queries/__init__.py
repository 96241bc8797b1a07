"""Predefined reports and job runs over a directory of tables.

Every query is a function ``(spark, data_dir) -> DataFrame``, where ``data_dir`` contains one ``<table>.parquet`` per
table in ``peakcast.schemas.TABLE_SCHEMAS``. The directory is never modified. Jobs that write output run in a new
workspace under the session's checkpoint directory, on copies of the tables they modify.
"""
