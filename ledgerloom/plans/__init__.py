"""Jobs: each function takes a SparkSession and a data folder and returns a DataFrame.

The data folder holds the landed tables as ``<name>.parquet``. Jobs that
publish files write under the session's shared checkpoint folder.
"""
