"""Whole jobs over a data folder: each function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the tables as ``<name>.parquet``: ``person_rows`` (landed person records),
``csv_drops`` (delivered CSV file bodies) and ``state_codes`` (the code-to-name dictionary).
"""
