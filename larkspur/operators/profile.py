"""Column profiles.

Every profile is one aggregate over the table (or one aggregate after unpivoting to a
``(column_name, value)`` long form) followed by an ``inline`` of one struct per column, so a
profile of N columns costs one scan, not N.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
)

from larkspur.operators.ranking import ordered_position, placed_quantiles, placed_values

# Text that reads as a decimal number: optional sign, digits with an optional fraction, an
# optional exponent, and white space only around it.
DECIMAL_TEXT = r"^[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*\z"


def _inline(totals: DataFrame, structs: list[Column]) -> DataFrame:
    return totals.select(F.inline(F.array(*structs)))


def shape(df: DataFrame) -> DataFrame:
    """``row_count`` (repeats included) and ``column_count``."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"), F.lit(len(df.columns)).cast("int").alias("column_count")
    )


def schema_report(df: DataFrame) -> DataFrame:
    """``position, column_name, data_type`` from the schema alone; no row is read."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string")


def conditional_count(df: DataFrame, condition: Column) -> DataFrame:
    """``total_rows`` and ``matching_rows`` (condition true; NULL does not count) in one pass."""
    return df.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(condition).alias("matching_rows"))


def non_null_counts(df: DataFrame) -> DataFrame:
    """``column_name, non_null`` for every column; empty and blank strings are present."""
    totals = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"_{i}") for i, c in enumerate(df.columns)])
    return _inline(
        totals,
        [F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").alias("non_null")) for i, c in enumerate(df.columns)],
    )


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_counts(df: DataFrame) -> DataFrame:
    """``column_name, missing, missing_share``: NULL, or NaN in floating-point columns only.

    Text such as ``'NaN'``, ``'N/A'`` or ``''`` is a value.  The share is NULL for an empty table.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(_missing(df, c)).alias(f"_{i}") for i, c in enumerate(df.columns)]
    totals = df.agg(*aggs)
    return _inline(
        totals,
        [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_{i}").alias("missing"),
                F.try_divide(F.col(f"_{i}").cast("double"), F.col("_rows")).alias("missing_share"),
            )
            for i, c in enumerate(df.columns)
        ],
    )


def profile_report(df: DataFrame) -> DataFrame:
    """Schema, row and column counts and NULL counts per column, from one aggregate."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_{i}") for i, f in enumerate(fields)]
    totals = df.agg(*aggs)
    return _inline(
        totals,
        [
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col("_rows").alias("row_count"),
                F.lit(len(fields)).alias("column_count"),
                F.col(f"_{i}").alias("null_count"),
            )
            for i, f in enumerate(fields)
        ],
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """``value, value_count, rank``: each non-NULL value, with rank 1 for the most frequent.

    Ties in frequency are ranked by value in code-point order.  Counting is a partial
    aggregation; ranking uses :func:`ordered_position`, so no single task sees every value.
    """
    counts = (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("value_count"))
    )
    ranked = ordered_position(counts, [F.col("value_count").desc(), F.col("value").asc()], output="_pos")
    return ranked.select("value", "value_count", (F.col("_pos") + 1).alias("rank"))


def decimal_text_value(c: Column) -> Column:
    """The DOUBLE that a text denotes when it reads as a decimal number, else NULL."""
    return F.when(c.rlike(DECIMAL_TEXT), F.regexp_extract(c, DECIMAL_TEXT, 1).try_cast("double"))


def describe(df: DataFrame, columns=None) -> DataFrame:
    """``column_name, count, mean, stddev, min, max`` per column, in one aggregate.

    Integral columns are summed exactly as decimals before the one division, and give their
    numeric extremes as text.
    Text columns give means and sample deviations over the values that read as decimal
    numbers, and extremes in code-point order.  Other numeric columns are summarised as
    numbers.  NULLs are ignored; deviation needs two values.
    """
    columns = list(columns) if columns is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, (NumericType, StringType))
    ]
    aggs, structs = [], []
    for i, name in enumerate(columns):
        c = F.col(f"`{name}`")
        dtype = df.schema[name].dataType
        if isinstance(dtype, StringType):
            num = decimal_text_value(c)
            mean = F.avg(num)
        elif isinstance(dtype, IntegralType):
            num = c.cast("double")
            mean = F.sum(c.cast("decimal(38,0)")).cast("double") / F.count(c)
        else:
            num = c.cast("double")
            mean = F.avg(num)
        aggs += [
            F.count(c).alias(f"_n{i}"),
            mean.alias(f"_m{i}"),
            F.stddev_samp(num).alias(f"_s{i}"),
            F.min(c).cast("string").alias(f"_lo{i}"),
            F.max(c).cast("string").alias(f"_hi{i}"),
        ]
        structs.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"_n{i}").alias("count"),
                F.col(f"_m{i}").cast("double").alias("mean"),
                F.col(f"_s{i}").alias("stddev"),
                F.col(f"_lo{i}").alias("min"),
                F.col(f"_hi{i}").alias("max"),
            )
        )
    return _inline(df.agg(*aggs), structs)


def describe_numeric(df: DataFrame, series: dict[str, Column], qs=(0.25, 0.5, 0.75)) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max per series.

    ``series`` maps an output name to a numeric expression over ``df``.  The table is
    unpivoted to ``(column_name, value)`` and reduced to stored counts of distinct values, from
    which moments and quantiles are derived.
    """
    names = list(series)
    long = df.select(
        F.inline(
            F.array(*[F.struct(F.lit(n).alias("column_name"), series[n].cast("double").alias("value")) for n in names])
        )
    ).where(F.col("value").isNotNull())
    placed = placed_values(long, "value", ["column_name"])
    sums = placed.groupBy("column_name").agg(
        F.sum("_n").alias("count"),
        (F.sum(F.col("value") * F.col("_n")) / F.sum("_n")).alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    apart = F.sum(F.col("_n") * F.pow(F.col("value") - F.col("mean"), 2))
    moments = (
        placed.join(F.broadcast(sums), "column_name")
        .groupBy("column_name", "count", "mean", "min", "max")
        .agg(apart.alias("_apart"))
        .withColumn("stddev", F.sqrt(F.try_divide(F.col("_apart"), F.col("count") - 1)))
    )
    quartiles = placed_quantiles(placed, "value", qs, ["column_name"]).drop("value_count")
    q_cols = [f"p{round(q * 100)}" for q in qs]
    listed = df.sparkSession.createDataFrame([(n,) for n in names], "column_name string")
    # Both summaries hold one row per series, a number fixed by the caller.
    return (
        listed.join(F.broadcast(moments), "column_name", "left")
        .join(F.broadcast(quartiles), "column_name", "left")
        .select(
            "column_name",
            F.coalesce(F.col("count"), F.lit(0)).alias("count"),
            "mean",
            "stddev",
            "min",
            *q_cols,
            "max",
        )
    )


def describe_text(df: DataFrame, columns=None) -> DataFrame:
    """``column_name, count, distinct_count, top, freq`` for text columns.

    Ties for the most frequent value go to the smallest in code-point order.  The value counts
    are a partial aggregation over the unpivoted table; picking the top is a second partial
    aggregation keyed by column, so one column's many values never meet in one task.
    """
    columns = list(columns) if columns is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, StringType)
    ]
    long = df.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in columns])
        )
    ).where(F.col("value").isNotNull())
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("column_name").agg(
        F.sum("n").alias("count"),
        F.count(F.lit(1)).alias("distinct_count"),
        F.min_by("value", F.struct((-F.col("n")).alias("neg"), F.col("value"))).alias("top"),
        F.max("n").alias("freq"),
    )
    listed = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return F.broadcast(listed).join(per_column, "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).alias("count"),
        F.coalesce(F.col("distinct_count"), F.lit(0)).alias("distinct_count"),
        "top",
        "freq",
    )


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``column_name, approx_distinct``: HyperLogLog++ estimates for every column in one pass."""
    totals = df.agg(
        *[F.approx_count_distinct(F.col(f"`{c}`"), rsd).alias(f"_{i}") for i, c in enumerate(df.columns)]
    )
    return _inline(
        totals,
        [F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").alias("approx_distinct")) for i, c in enumerate(df.columns)],
    )


def approx_quartiles(df: DataFrame, value: Column, group: str, accuracy: int = 10000) -> DataFrame:
    """``group, value_count, p25, p50, p75`` from a bounded-memory quantile sketch per group.

    The sketch's rank error is about ``1 / accuracy`` of the count, whatever the table size.
    """
    vals = df.select(F.col(group), value.alias("_v")).where(F.col("_v").isNotNull())
    agg = vals.groupBy(group).agg(
        F.count(F.lit(1)).alias("value_count"),
        F.percentile_approx("_v", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return agg.select(
        group,
        "value_count",
        *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(("p25", "p50", "p75"))],
    )


# Candidate types for inference, tried in this order; the first type every value casts to wins.
INFERENCE_ORDER = ("boolean", "bigint", "double", "date", "timestamp")

# What Spark casts is wider than what a text means: 'F' and '1' cast to a boolean, '12D' to a
# number and '07243' to a date (the year 7243).  So values must also be written as their type is.
_SHAPES = {
    "boolean": r"^(?i)\s*(?:true|false)\s*$",
    "double": DECIMAL_TEXT,
    "date": r"^\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\s*$",
    "timestamp": r"^\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[T ][0-9]",
}


def infer_types(df: DataFrame, columns=None) -> DataFrame:
    """Cast text columns to the narrowest type that every non-NULL value reads as.

    One aggregate counts, per column and candidate type, the values that do not cast.  A text
    with a leading zero (``'07243'``) keeps its column as text, so codes such as postcodes do not
    lose digits, and dates must be written as ISO dates.  Columns with no values stay text.
    """
    columns = list(columns) if columns is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, StringType)
    ]
    aggs = []
    for i, name in enumerate(columns):
        c = F.col(f"`{name}`")
        aggs.append(F.count(c).alias(f"_n{i}"))
        for t in INFERENCE_ORDER:
            bad = c.isNotNull() & c.try_cast(t).isNull()
            if t in ("bigint", "double"):
                bad = bad | c.rlike(r"^[+-]?0[0-9]")
            if t in _SHAPES:
                bad = bad | (c.isNotNull() & ~c.rlike(_SHAPES[t]))
            aggs.append(F.count_if(bad).alias(f"_{t}{i}"))
    stats = df.agg(*aggs).first()
    chosen = {}
    for i, name in enumerate(columns):
        if stats[f"_n{i}"] == 0:
            continue
        for t in INFERENCE_ORDER:
            if stats[f"_{t}{i}"] == 0:
                chosen[name] = t
                break
    return df.select(
        *[F.col(f"`{c}`").try_cast(chosen[c]).alias(c) if c in chosen else F.col(f"`{c}`") for c in df.columns]
    )
