"""Locating the tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.  Reads are
plain ``spark.read.parquet`` so that column pruning and filter push-down reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PERSON_ROWS = "person_rows"
CSV_DROPS = "csv_drops"
REGISTRATIONS = "registrations"
STATE_CODES = "state_codes"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))
