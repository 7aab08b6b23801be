"""Jobs over a data folder: each takes ``(spark, data_dir)`` plus keyword options.

A data folder holds one Parquet table per name (``<data_dir>/<name>.parquet``).
Jobs read the tables they need with declared schemas, run the operators with
their default parameters and return a DataFrame; jobs that write tables put
them below the session's shared checkpoint folder unless told otherwise.
"""
