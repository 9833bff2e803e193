"""Repeatable previews and samples.

Nothing here depends on partitioning or row order: previews sort by a key, and samples select
rows by a seeded hash of a key, so the same parameters always give the same rows and every
repeat of a keyed record is kept or dropped together.  ``limit`` after ``orderBy`` plans as a
distributed top-k (each task keeps its best ``n`` rows), never a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.functions.hashing import fraction_threshold, hash_prefix_value, sample_hash


def head(df: DataFrame, n: int = 20, order_by=("source_file", "line_no")) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order; all rows when there are fewer."""
    return df.orderBy(*order_by).limit(n)


def sample_fraction(df: DataFrame, fraction: float = 0.1, seed: int = 42, key=("source_file", "line_no")) -> DataFrame:
    """Rows whose seeded key hash falls below ``ceil(fraction * 2^32)``: about ``fraction`` of them."""
    h = sample_hash(seed, *key)
    return df.where(hash_prefix_value(h) < F.lit(fraction_threshold(fraction)))


def sample_n(df: DataFrame, n: int = 50, seed: int = 42, key=("source_file", "line_no")) -> DataFrame:
    """Exactly ``n`` rows (all when fewer): the first by seeded key hash, then by the key."""
    h = sample_hash(seed, *key)
    return df.orderBy(h, *key).limit(n)


def sample_for_totals(df: DataFrame, amount: str, n: int = 1_000, seed: int = 42, key=("source_file", "line_no")) -> DataFrame:
    """A sample of ``n`` rows whose weights estimate totals of ``amount`` for any group of rows.

    ``key`` is unique, and rows without a positive ``amount`` are left out.  A row's priority is its
    amount divided by a number between 0 and 1 that the seed and the key give; the ``n`` highest are
    taken.  With the next highest priority as threshold, ``weight`` is the greater of amount and
    threshold, which makes the sum over a group right on average.  If all rows are taken, the
    weights are the amounts.
    """
    share = (hash_prefix_value(sample_hash(seed, *key)) + 1) / F.lit(2.0**32)
    ranked = df.where(F.col(amount) > 0).withColumn("_priority", F.col(amount) / share)
    top = ranked.orderBy(F.desc("_priority"), *key).limit(n + 1)
    first = Window.orderBy(F.desc("_priority"), *key)
    placed = top.withColumn("_place", F.row_number().over(first))
    threshold = F.max(F.when(F.col("_place") == n + 1, F.col("_priority"))).over(Window.partitionBy())
    weighted = placed.withColumn("weight", F.greatest(F.col(amount).cast("double"), threshold))
    return weighted.where(F.col("_place") <= n).select(*df.columns, "weight")
