"""Count the tokens of each document in flat token files that have no index.

A token file is a run of fixed-width token ids in which an end-of-document id closes each
document.  The file is read in blocks.  Each block is searched for separators by itself, and a
prefix scan over the blocks then stitches documents that cross a border: it carries the number
of documents closed so far and the tokens left open.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_SCANNED = "file string, block long, lengths array<bigint>, tail long"


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Token files as blocks ``file, block, data``.

    Files named ``<name>.<number>.bin`` are the parts of one token file, in the order of their
    numbers; a document may run on from one part into the next.  Spark reads a part as one
    value, so parts must stay below 2 GB.
    """
    name = r"^(.*?)(?:\.(\d+))?\.bin$"
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.bin").load(path)
    number = F.coalesce(F.try_to_number(F.nullif(F.regexp_extract("path", name, 2), F.lit("")), F.lit("9" * 18)), F.lit(0))
    return files.select(F.regexp_extract("path", name, 1).alias("file"), number.cast("bigint").alias("block"), F.col("content").alias("data"))


def document_lengths(tokens: np.ndarray, end_of_document: int) -> tuple[np.ndarray, int]:
    """Tokens before each separator since the one before it, and tokens after the last."""
    ends = np.flatnonzero(tokens == end_of_document)
    if not len(ends):
        return ends, len(tokens)
    return np.diff(ends, prepend=-1) - 1, len(tokens) - int(ends[-1]) - 1


def count_tokens(blocks: DataFrame, end_of_document: int, token_type: str = "<u2") -> DataFrame:
    """One row per document: ``file``, ``document`` (its place in the file, from 0) and ``n_tokens``.

    ``blocks`` has ``file``, ``block`` (rising through the file) and ``data``, a whole number of
    tokens.  Separators are not counted; two in a row enclose an empty document.  Tokens after
    the last separator form a last document.  NULL and empty data hold no tokens.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [document_lengths(np.frombuffer(d.as_py() or b"", dtype=token_type), end_of_document) for d in batch.column(2)]
            lengths = pa.array([n for n, _ in found], pa.list_(pa.int64()))
            tails = pa.array([t for _, t in found], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lengths, tails], ["file", "block", "lengths", "tail"])

    scanned = blocks.select(F.col("file").cast("string"), F.col("block").cast("bigint"), "data").mapInArrow(scan, _SCANNED)
    through = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
    since_end = Window.partitionBy("file", "run").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
    in_order = Window.partitionBy("file").orderBy("block")
    stitched = (
        scanned.withColumn("closed", F.sum(F.size("lengths")).over(through) - F.size("lengths"))
        .withColumn("run", F.sum(F.when(F.size("lengths") > 0, 1).otherwise(0)).over(through))
        .withColumn("open", F.sum("tail").over(since_end))
        .withColumn("carried", F.coalesce(F.lag("open").over(in_order), F.lit(0)))
        .withColumn("last", F.lead("block").over(in_order).isNull())
    )
    lengths = F.when(F.col("last") & (F.col("open") > 0), F.array_append("lengths", F.col("open"))).otherwise(F.col("lengths"))
    ended = F.size("lengths") > 0
    return (
        stitched.select("file", "closed", "carried", ended.alias("ended"), F.posexplode(lengths).alias("place", "length"))
        .select(
            "file",
            (F.col("closed") + F.col("place")).alias("document"),
            (F.col("length") + F.when(F.col("ended") & (F.col("place") == 0), F.col("carried")).otherwise(0)).alias("n_tokens"),
        )
    )
