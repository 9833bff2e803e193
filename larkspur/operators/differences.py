"""Differences between two large versions of a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.operators.joins import broadcast_if_small

# Keys whose rows share a digest; smaller ranges find changes more closely but give more digests.
RANGE_KEYS = 1_024


def _digests(rows: DataFrame, key: str, side: str) -> DataFrame:
    """One row per range of keys: its rows and the sum of their hashes."""
    row_hash = F.xxhash64(*[F.col(c) for c in rows.columns], *[F.col(c).isNull() for c in rows.columns])
    return rows.groupBy(F.floor(F.col(key) / RANGE_KEYS).alias("key_range")).agg(
        F.struct(F.count("*").alias("n"), F.sum(row_hash.cast("decimal(38,0)")).alias("sum")).alias(side)
    )


def compare_tables(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Every key that was added, removed or changed between two tables with the same columns.

    ``key`` is a whole number and unique in each table.  Ranges of keys are first compared by
    digests, and only rows of ranges that differ are compared themselves.  Returns ``key``,
    ``change`` (``'added'``, ``'removed'`` or ``'changed'``) and ``changed_columns`` (in table
    order; NULL unless changed).  Values compare exactly, and NULL equals NULL only.
    """
    columns = [c for c in old.columns if c != key]
    digests = _digests(old, key, "old").join(_digests(new.select(old.columns), key, "new"), "key_range", "full")
    differing = broadcast_if_small(digests.where(~F.col("old").eqNullSafe(F.col("new"))).select("key_range"))

    def within(rows: DataFrame, side: str) -> DataFrame:
        ranged = rows.withColumn("key_range", F.floor(F.col(key) / RANGE_KEYS))
        return ranged.join(differing, "key_range", "left_semi").select(key, F.struct(*columns).alias(side))

    both = within(old, "old").join(within(new, "new"), key, "full")
    changed = F.filter(
        F.array(*[F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in columns]), lambda c: c.isNotNull()
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size("_changed") > 0, "changed")
    judged = both.withColumn("_changed", changed).withColumn("change", change).where(F.col("change").isNotNull())
    return judged.select(key, "change", F.when(F.col("change") == "changed", F.col("_changed")).alias("changed_columns"))
