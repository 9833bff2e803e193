"""Profiles of any range of months from small stored summaries.

A summary holds, for one month and one column, the number of rows and NULLs and three sketches:
distinct values (HyperLogLog), text lengths (KLL) and frequent values.  Sketches of several months
merge into the sketch of all their rows, so no row is read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative error of distinct counts below 1%, rank error of quantiles below 0.5%, and counts of
# frequent values right within 0.2% of the rows.
DISTINCT_BITS = 14
LENGTH_ITEMS = 1_000
FREQUENT_ITEMS = 1_000
FREQUENT_SHARE = 0.015
SUMMARY = ("row_count", "null_count", "distinct_sketch", "length_sketch", "frequent_sketch")


def summarize(df: DataFrame, columns, month: str) -> DataFrame:
    """One summary per month and column: ``month``, ``column_name`` and the fields of ``SUMMARY``."""
    cells = df.select(month, F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("_value")) for c in columns])))
    return cells.groupBy(month, "column_name").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("_value").isNull()).alias("null_count"),
        F.hll_sketch_agg("_value", DISTINCT_BITS).alias("distinct_sketch"),
        F.kll_sketch_agg_bigint(F.length("_value").cast("bigint"), LENGTH_ITEMS).alias("length_sketch"),
        F.expr(f"approx_top_k_accumulate(_value, {FREQUENT_ITEMS})").alias("frequent_sketch"),
    )


def profile_ranges(summaries: DataFrame, ranges: DataFrame, month: str, label: str) -> DataFrame:
    """Profile each labelled range of months from its summaries alone.

    ``ranges`` holds ``label`` and ``month``, one row for every month of a range.  Returns, for each
    ``label`` and ``column_name``, ``row_count``, ``null_count``, ``approx_distinct``, ``median_length``
    (NULL without values) and ``frequent_values``, those that make up about 1.5% of the values or more.
    """
    merged = summaries.join(F.broadcast(ranges), month).groupBy(label, "column_name").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("null_count").alias("null_count"),
        F.hll_union_agg("distinct_sketch").alias("distinct"),
        F.kll_merge_agg_bigint("length_sketch").alias("lengths"),
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(frequent_sketch, {FREQUENT_ITEMS}), {FREQUENT_ITEMS // 10})").alias("frequent"),
    )
    values = F.col("row_count") - F.col("null_count")
    often = F.filter("frequent", lambda f: f["item"].isNotNull() & (f["count"] >= FREQUENT_SHARE * values))
    return merged.select(
        label,
        "column_name",
        "row_count",
        "null_count",
        F.hll_sketch_estimate("distinct").alias("approx_distinct"),
        F.when(values > 0, F.kll_sketch_get_quantile_bigint("lengths", F.lit(0.5))).cast("int").alias("median_length"),
        F.transform(often, lambda f: f["item"]).alias("frequent_values"),
    )
