"""CSV files of any size, each read by many tasks.

Spark cuts a file into byte ranges and reads their physical lines.  Whether a line end also ends
a record depends on all quotes before it, which a task that starts in the middle of a file has
not seen.  So every range is first judged twice, as if it began outside and inside quotes; chaining
these small results gives the true state at the start of each range.  A second reading then
joins lines into records.  The few records that lie across ranges are put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.csv_text import ends_in_quotes, parse_fields
from larkspur.operators.joins import broadcast_if_small
from larkspur.sources.drops import PERSON_FIELDS, place_fields
from larkspur.sources.files import work_area

_RANGE = ["file_name", "range_start"]


def quoted_starts(if_outside: np.ndarray, if_inside: np.ndarray, begins: bool) -> np.ndarray:
    """Whether each step begins inside quotes, and last of all how the final one ends.

    ``if_outside`` and ``if_inside`` say whether a step ends inside quotes, given how it begins.
    Steps that end the same way in both cases fix the state; from there on only those that turn
    it around matter.
    """
    after = np.concatenate(([begins], if_outside))
    fixed = np.concatenate(([True], if_outside == if_inside))
    turns = np.cumsum(np.concatenate(([False], if_outside & ~if_inside)))
    last = np.maximum.accumulate(np.where(fixed, np.arange(len(fixed)), 0))
    return after[last] ^ ((turns - turns[last]) % 2 == 1)


def _runs(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The rows of each byte range; within a batch they lie together, in file order."""
    for _, run in rows.groupby(_RANGE, sort=False):
        yield run


def _judge_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per batch of a range: how it ends and how many records begin in it, for both ways to begin."""
    for number, batch in enumerate(batches):
        for run in _runs(batch):
            result = {"file_name": run["file_name"].iloc[0], "range_start": run["range_start"].iloc[0], "batch": number}
            for name, begins in (("outside", False), ("inside", True)):
                states = quoted_starts(run["if_outside"].to_numpy(), run["if_inside"].to_numpy(), begins)
                result[f"if_{name}"] = states[-1]
                result[f"records_{name}"] = int((~states[:-1] & run["filled"].to_numpy()).sum())
            yield pd.DataFrame([result])


def _chain(ranges: pd.DataFrame) -> pd.DataFrame:
    """The true state at the start of each range of a file, and the records that begin before it."""
    ranges = ranges.sort_values(["range_start", "batch"], ignore_index=True)
    quoted = quoted_starts(ranges["if_outside"].to_numpy(), ranges["if_inside"].to_numpy(), False)[:-1]
    records = np.where(quoted, ranges["records_inside"], ranges["records_outside"])
    ranges = ranges.assign(begins_quoted=quoted, records_before=np.cumsum(records) - records)
    return ranges.drop_duplicates("range_start")[[*_RANGE, "begins_quoted", "records_before"]]


def _join_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Records, or the pieces of those that a batch holds only in part."""
    here, quoted, seen = None, False, 0
    for number, batch in enumerate(batches):
        for run in _runs(batch):
            first = run.iloc[0]
            if here != (first["file_name"], first["range_start"]):
                here = (first["file_name"], first["range_start"])
                quoted, seen = bool(first["begins_quoted"]), int(first["records_before"])
            states = quoted_starts(run["if_outside"].to_numpy(), run["if_inside"].to_numpy(), quoted)
            begins = ~states[:-1] & run["filled"].to_numpy()
            wanted = begins | states[:-1]
            at = np.flatnonzero(begins | wanted & (np.arange(len(run)) == 0))
            record = seen + np.cumsum(begins)
            lines = run["line"].to_numpy()
            # Empty lines outside quotes lie between records and belong to none.
            stops = [*at[1:], len(lines)]
            texts = ["\n".join(lines[a:b][wanted[a:b]]) if b - a > 1 else lines[a] for a, b in zip(at, stops)]
            whole = begins[at]
            whole[-1:] &= not states[-1]
            quoted, seen = bool(states[-1]), int(record[-1])
            if not len(at):
                continue
            yield pd.DataFrame(
                {
                    "file_name": here[0],
                    "record_no": record[at] - 1,
                    "whole": whole,
                    "range_start": here[1],
                    "batch": number,
                    "text": texts,
                }
            )


def read_records(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """The raw records of CSV files: ``file_name, record_no, text``; record 0 is the header.

    ``path`` is a file or a folder with subfolders.  Records end at LF or CR LF outside quotes,
    and empty lines there are no records.  A quote that is never closed runs to the end of the
    file, without its last line end.  The rows are the same wherever Spark cuts the files.
    """
    files = spark.read.option("recursiveFileLookup", "true").text(path, lineSep="\n")
    line = F.col("value")
    lines = files.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("range_start"),
        ends_in_quotes(line, False).alias("if_outside"),
        ends_in_quotes(line, True).alias("if_inside"),
        (~line.isin("", "\r")).alias("filled"),
        line.alias("line"),
    )
    ranges = lines.drop("line").mapInPandas(
        _judge_ranges,
        "file_name string, range_start long, batch long, if_outside boolean, records_outside long, if_inside boolean, records_inside long",
    )
    folder = folder or work_area(spark, "csv-records")
    ranges.groupBy("file_name").applyInPandas(
        _chain, "file_name string, range_start long, begins_quoted boolean, records_before long"
    ).write.parquet(f"{folder}/ranges")
    starts = broadcast_if_small(spark.read.parquet(f"{folder}/ranges"))
    lines.join(starts, _RANGE).mapInPandas(
        _join_lines, "file_name string, record_no long, whole boolean, range_start long, batch long, text string"
    ).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    parts = F.array_sort(F.collect_list(F.struct("range_start", "batch", "text")))
    joined = pieces.where("not whole").groupBy("file_name", "record_no").agg(F.array_join(parts["text"], "\n").alias("text"))
    text = F.when(F.col("text").endswith("\r"), F.expr("left(text, length(text) - 1)")).otherwise(F.col("text"))
    return pieces.where("whole").select("file_name", "record_no", "text").unionByName(joined).withColumn("text", text)


def parse_files(spark: SparkSession, path: str, columns=PERSON_FIELDS, folder: str | None = None) -> DataFrame:
    """One row per record after the header of every file, as :func:`larkspur.sources.drops.parse_bodies` gives."""
    fields = read_records(spark, path, folder).select("file_name", "record_no", parse_fields("text").alias("_fields"))
    headers = fields.where("record_no = 0").select("file_name", F.col("_fields").alias("_header"))
    return place_fields(fields.where("record_no > 0").join(broadcast_if_small(headers), "file_name"), ("file_name",), columns, "record_no")
