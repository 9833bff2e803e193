"""Dictionary entries that differ from an unknown value by one typing error at most."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.operators.joins import broadcast_if_small


def _plain(text: Column) -> Column:
    return F.lower(F.trim(text))


def _variants(text: Column) -> Column:
    """The text itself and all texts that lack one of its characters."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    shorter = F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substr(text, i + 1)))
    return F.array_distinct(F.concat(F.array(text), shorter))


def suggest_codes(values: DataFrame, codes: DataFrame, column: str, code: str, name: str) -> DataFrame:
    """The entries nearest to each distinct value of ``column`` that is no code.

    The distance counts inserted, deleted and replaced characters, to the entry's code or its
    name, whichever is nearer; letter case and surrounding spaces don't count.  Two texts within
    distance 1 always share a variant that lacks one character or none, so only values and entries
    that meet in an index of variants are compared.  Returns ``column``, ``code``, ``name``,
    ``distance`` and ``row_count`` for all entries at a value's smallest distance if that is 0 or 1,
    else one row without an entry.
    """
    entries = codes.select(code, name).distinct()
    unknown = values.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("row_count"))
    unknown = unknown.join(broadcast_if_small(entries.select(F.col(code).alias(column))), column, "left_anti")
    keys = entries.select(code, name, F.explode(F.array_distinct(F.array(_plain(F.col(code)), _plain(F.col(name))))).alias("_key"))
    index = keys.withColumn("_variant", F.explode(_variants(F.col("_key"))))
    plain = unknown.select(column, _plain(F.col(column)).alias("_plain"))
    # A longer text has no entry within reach, and its variants would be many.
    longest = keys.agg(F.max(F.length("_key")) + 1).first()[0] or 0
    near = plain.where(F.length("_plain") <= longest).withColumn("_variant", F.explode(_variants(F.col("_plain"))))
    met = near.join(broadcast_if_small(index), "_variant").select(column, code, name, F.levenshtein("_plain", "_key").alias("distance"))
    found = met.where("distance <= 1").groupBy(column, code, name).agg(F.min("distance").cast("int").alias("distance"))
    least = found.groupBy(column).agg(F.min("distance").alias("distance"))
    best = found.join(least, [column, "distance"])
    return unknown.join(best, column, "left").select(column, code, name, "distance", "row_count")
