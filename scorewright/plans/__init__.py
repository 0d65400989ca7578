"""Jobs: each reads its tables from a folder and returns (or writes) a result.

Every job takes ``(spark, folder)``; ``folder`` holds the bureau extract, the
scorecard and the request table as Parquet files named after the tables.
"""
