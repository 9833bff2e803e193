"""Exact positions in a sorted order without funnelling a group through one task.

A window with no partition key, or partitioned by a hot key, moves a whole group into one
task.  :func:`ordered_position` gets the same numbers with a range-partitioned sort instead:

1. sort globally by ``(within..., order_by...)``; range partitioning spreads even a single
   huge group over many tasks;
2. a running sum inside each sorted partition (a window keyed by the partition number, whose
   size the range partitioner bounds);
3. one summary row per partition -- its first group, its last group and that group's
   weight -- collected to the driver (bounded by the partition count, not the data), where
   the carry-over of groups that span partitions is added up;
4. a broadcast join of those per-partition offsets back onto the rows.

The sorted, numbered rows are written once as a table in the shared folder, which cuts the
lineage: the summary and the final join read the same numbering, and a lost executor cannot
change it.
``order_by`` must make rows unique within a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from larkspur.operators.joins import broadcast_if_small
from larkspur.sources.dictionary import BROADCAST_ROW_LIMIT
from larkspur.sources.files import work_area


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _materialize(df: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Write ``df`` once as a table and read it back: into ``work_dir`` (replacing it) when
    given, else into a fresh folder of the shared folder."""
    if work_dir is None:
        path, mode = work_area(df.sparkSession, "positions"), "errorifexists"
    else:
        path, mode = work_dir, "overwrite"
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def ordered_position(
    df: DataFrame,
    order_by,
    within=(),
    weight: str | None = None,
    output: str = "position",
    work_dir: str | None = None,
) -> DataFrame:
    """Add ``output``: the total weight of the rows before this one in its group's order.

    With no weight every row weighs 1, so the result is the 0-based row number.  With a weight
    column (for example a count of repeats) it is the 0-based index at which the row's run
    starts.  ``within`` names the group columns; positions restart at 0 in every group.
    ``work_dir`` names a folder of the caller's own to hold the numbered rows, replaced on
    every call; by default each call takes a fresh folder under the shared folder.
    """
    spark = df.sparkSession
    within = list(within)
    keys = [F.col(c) for c in within] + [_c(c) for c in order_by]
    w = (F.col(weight) if weight else F.lit(1)).cast("bigint")
    numbered = (
        df.withColumn("_w", w)
        .orderBy(*keys)
        .withColumns({"_part": F.spark_partition_id(), "_rid": F.monotonically_increasing_id()})
    )
    run = Window.partitionBy("_part", *within).orderBy("_rid")
    local = _materialize(numbered.withColumn("_local", F.sum("_w").over(run) - F.col("_w")), work_dir)

    group = F.struct(*[F.col(c) for c in within]) if within else F.lit(None)
    summary = (
        local.groupBy("_part")
        .agg(
            F.min_by(group, "_rid").alias("_first"),
            F.max_by(group, "_rid").alias("_last"),
            F.max_by(F.col("_local") + F.col("_w"), "_rid").alias("_last_total"),
        )
        .orderBy("_part")
        .collect()
    )
    offsets = []
    carry_group, carry = object(), 0
    for row in summary:
        first = tuple(row["_first"]) if within else None
        last = tuple(row["_last"]) if within else None
        offset = carry if first == carry_group else 0
        offsets.append((row["_part"], *(first or ()), offset))
        carry = (offset if last == first else 0) + row["_last_total"]
        carry_group = last

    group_fields = [local.schema[c] for c in within]
    schema = StructType(
        [StructField("_opart", local.schema["_part"].dataType, False)]
        + [StructField(f"_og{i}", f.dataType, True) for i, f in enumerate(group_fields)]
        + [StructField("_offset", LongType(), False)]
    )
    table = spark.createDataFrame(offsets, schema)
    if len(offsets) <= BROADCAST_ROW_LIMIT:
        table = F.broadcast(table)
    cond = F.col("_part") == F.col("_opart")
    for i, c in enumerate(within):
        cond = cond & F.col(c).eqNullSafe(F.col(f"_og{i}"))
    joined = local.join(table, cond, "left")
    result = joined.withColumn(output, F.col("_local") + F.coalesce(F.col("_offset"), F.lit(0)))
    return result.select(*df.columns, output)


def row_numbers(df: DataFrame, order_by, within=(), output: str = "row_number", work_dir: str | None = None) -> DataFrame:
    """Add a 1-based row number in ``order_by`` order within each group of ``within``."""
    pos = ordered_position(df, order_by, within, None, "_pos0", work_dir)
    return pos.withColumn(output, F.col("_pos0") + 1).drop("_pos0")


def placed_values(df: DataFrame, value: str, group=()) -> DataFrame:
    """Each distinct non-NULL value of a group, with its repeats ``_n`` and the position ``_start``
    of its first occurrence in the sorted values.

    Repeats are counted by partial aggregation and the result is stored, so everything derived
    from it reads the input once.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    return ordered_position(counts, [value], within=group, weight="_n", output="_start")


def exact_quantiles(df: DataFrame, value: str, qs, group=(), prefix: str = "p") -> DataFrame:
    """Exact quantiles of the non-NULL values; see :func:`placed_quantiles`."""
    return placed_quantiles(placed_values(df, value, list(group)), value, qs, list(group), prefix)


def placed_quantiles(placed: DataFrame, value: str, qs, group=(), prefix: str = "p") -> DataFrame:
    """Exact quantiles by linear interpolation: the q-quantile is the value at 0-based
    position ``q * (n - 1)`` of the sorted values, interpolated between neighbours.

    ``placed`` comes from :func:`placed_values`, so no group is held in one task.
    Output: ``group`` columns, ``value_count`` and one DOUBLE column ``<prefix><100q>`` per q.
    """
    totals = placed.groupBy(*group).agg(F.sum("_n").alias("_total"))
    # One row per group: broadcast it, so a group's many values are never gathered by key.
    if group:
        joined = placed.join(broadcast_if_small(totals), group)
    else:
        joined = placed.withColumn("_total", totals.select("_total").scalar())
    start, n = F.col("_start"), F.col("_n")
    v = F.col(value).cast("double")
    aggs, covers = [], []
    for i, q in enumerate(qs):
        t = F.lit(float(q)) * (F.col("_total") - 1)
        lo, hi = F.floor(t), F.ceil(t)
        c_lo = (start <= lo) & (lo < start + n)
        c_hi = (start <= hi) & (hi < start + n)
        covers += [c_lo, c_hi]
        aggs += [F.max(F.when(c_lo, v)).alias(f"_lo{i}"), F.max(F.when(c_hi, v)).alias(f"_hi{i}")]
    hit = covers[0]
    for c in covers[1:]:
        hit = hit | c
    picked = joined.where(hit).groupBy(*group).agg(F.max("_total").alias("value_count"), *aggs)
    out = [*[F.col(c) for c in group], F.col("value_count")]
    for i, q in enumerate(qs):
        t = F.lit(float(q)) * (F.col("value_count") - 1)
        frac = t - F.floor(t)
        lo_v, hi_v = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        out.append((lo_v + frac * (hi_v - lo_v)).alias(f"{prefix}{round(q * 100)}"))
    return picked.select(*out)
