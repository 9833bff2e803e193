"""Dropping documents by what is judged of their texts, whether or not their ids are unique or known.

A text is named by its 64-bit hash, so neither the documents nor their texts need to be moved.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.operators.joins import broadcast_if_small
from larkspur.sources.files import work_area


def named_by_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of every row, with the text's hash as ``doc_id``."""
    return docs.select(F.xxhash64("text").alias("doc_id"), "text")


def stored_keys(found: DataFrame, label: str) -> DataFrame:
    """``found`` with its ``doc_id`` as ``text_key``, computed once."""
    path = work_area(found.sparkSession, label)
    found.withColumnRenamed("doc_id", "text_key").write.parquet(path)
    return found.sparkSession.read.parquet(path)


def by_text(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """The rows of ``docs`` whose text is (``left_semi``) or is not (``left_anti``) among ``keys``."""
    keys = broadcast_if_small(keys.select("text_key"))
    return docs.join(keys, F.xxhash64(docs["text"]) == keys["text_key"], how)


def drop_texts(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows whose text ``judge`` returns; the columns stay as they are.

    ``judge`` gets and returns rows with a ``doc_id`` that names the text.
    """
    return by_text(docs, stored_keys(judge(named_by_text(docs)).select("doc_id").distinct(), "dropped"), "left_anti")
