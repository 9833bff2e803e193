"""CSV and Parquet files: lossless reading and writing, publishing, and scratch folders.

CSV options that make a write-then-read round trip lossless:

* ``escape='"'``: a quote inside a value is doubled, as RFC 4180 says; Spark's default
  backslash escape misreads such files.
* leading and trailing white space is neither trimmed on write nor on read.
* NULL is written as an unquoted empty field and ``''`` as ``""``; the reader's NULL marker is
  a lone NUL character, so only the unquoted empty field reads back as NULL.
* timestamps carry microseconds and a zone offset, so the instant survives any session zone.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "\u0000",
}

SAVE_MODES = ("errorifexists", "overwrite", "append", "ignore")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multiline: bool = True,
    infer_types: bool = False,
) -> DataFrame:
    """Read a headed CSV file or folder.

    With ``multiline=True`` quoted values may hold line breaks; Spark then reads each file in
    one task, so prefer many files over one huge one.  ``multiline=False`` reads one physical
    line per record and splits files.  Without a schema every column is a string unless
    ``infer_types=True``, which makes an extra pass over the data.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multiline).lower())
    if schema is not None:
        reader = reader.schema(schema)
    elif infer_types:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def _check_mode(mode: str) -> str:
    mode = mode.lower()
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; expected one of {SAVE_MODES}")
    return mode


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a headed, comma-separated CSV folder that reads back losslessly with :func:`read_csv`.

    The default mode refuses an existing target; ``mode='overwrite'`` replaces it.
    """
    df.write.mode(_check_mode(mode)).options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None) -> str:
    """Write Snappy-compressed Parquet; the default mode refuses an existing target."""
    writer = df.write.mode(_check_mode(mode)).option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def publish(df: DataFrame, base_uri: str, name: str = "enriched", mode: str = "errorifexists") -> dict:
    """Publish one table as ``<name>.snappy.parquet`` and ``<name>.csv`` under ``base_uri``.

    ``base_uri`` may be any Hadoop file-system URI (``file://``, ``hdfs://``, ``s3a://`` ...).
    The rows are computed once: Parquet is written first and the CSV copy is written from that
    Parquet output, which also cuts the lineage.  If the job stops between the two writes, a
    rerun with ``mode='overwrite'`` repairs the publication.
    """
    base = base_uri.rstrip("/")
    parquet_path = write_parquet(df, f"{base}/{name}.snappy.parquet", mode)
    stored = df.sparkSession.read.parquet(parquet_path)
    csv_path = write_csv(stored, f"{base}/{name}.csv", mode)
    return {"parquet": parquet_path, "csv": csv_path}


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).  Only a local
    session without either gets a fresh temporary folder of its own; on a cluster the setting
    is required, since a machine-local folder would not be visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="larkspur-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def work_area(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared folder, for one run of one job."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"

