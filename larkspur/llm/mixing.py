"""Mix document sources to target weights by apportioning equal blocks of words.

Every source is dealt into shards, and a shard's documents, in a seeded order, form one stream
of words that is cut into equal blocks.  Blocks are apportioned by highest quotients
(Sainte-Laguë): first to the sources, then to each source's shards.  A shard takes its blocks
as one run from a seeded start, round the stream as often as its quota says, so that documents
are taken whole but for the two at the run's ends.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.llm.text import set_aside, spaced_word_count
from larkspur.operators.joins import broadcast_if_small
from larkspur.sources.files import work_area
from larkspur.sources.tables import read_table

SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
MIX_SHARE = 1.5
MOST_REPEATS = 2
# Blocks are the unit of rounding; runs of blocks keep texts together, so small blocks cost nothing.
BLOCK_WORDS = 8
SHARD_WORDS = 250_000
LEAST_SLOTS = 4_096
SEED = 20240501

DECISIONS = ("size", "source_size", "target", "taken", "copies", "spans")


def apportion(weights: np.ndarray, seats: int, most: np.ndarray) -> np.ndarray:
    """Whole seats for each weight by highest quotients ``weight / (2k + 1)``, at most ``most`` each.

    The search is for the divisor at which the rounded quotients give ``seats``.  Seats of equal
    quotients at the divisor go to the first in order.
    """
    weights = np.asarray(weights, dtype=float)
    most = np.asarray(most, dtype=np.int64)
    most = np.where(weights > 0, most, 0)
    seats = min(int(seats), int(most.sum()))
    if seats <= 0:
        return np.zeros(len(weights), dtype=np.int64)

    def dealt(rate: float) -> np.ndarray:
        return np.minimum(np.floor(np.minimum(weights * rate + 0.5, most + 1.0)).astype(np.int64), most)

    low, high = 0.0, 1.0
    while dealt(high).sum() < seats:
        high *= 2
    for _ in range(200):
        middle = (low + high) / 2
        if middle in (low, high):
            break
        low, high = (low, middle) if dealt(middle).sum() >= seats else (middle, high)
    given, tied = dealt(low), dealt(high)
    for i in np.flatnonzero(tied > given):
        given[i] += min(tied[i] - given[i], seats - given.sum())
    return given


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, share: float = MIX_SHARE, most_repeats: float = MOST_REPEATS
) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Weights repeat over the sources in order of their names, NULL last.  Together the targets
    are ``share`` times all sizes.  None exceeds ``most_repeats`` times its source's size;
    what is cut off goes to the others by weight.  The windows sort one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    most = F.col("source_size") * F.lit(float(most_repeats))
    every = Window.partitionBy()
    fullest_first = Window.orderBy("fill", "source")
    before = fullest_first.rowsBetween(Window.unboundedPreceding, -1)
    after = fullest_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rest = F.sum("source_size").over(every) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    return (
        sizes.withColumn("weight", weight)
        .withColumn("most", most)
        .withColumn("fill", F.col("most") / F.col("weight"))
        .withColumn("level", rest / F.sum("weight").over(after))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("fill"), F.struct("fill", "level"))).over(every)["level"])
        .withColumn("target", F.coalesce(F.least("most", F.col("level") * F.col("weight")), F.col("most")))
        .select("source", "source_size", "target")
    )


def _deal_sources(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("source", na_position="last", ignore_index=True)
    weights = (rows["blocks"] * rows["target"] / rows["source_size"].clip(lower=1)).to_numpy()
    rows["quota"] = apportion(weights, round(weights.sum()), rows["most_blocks"])
    return rows[["name", "quota"]]


def _deal_shards(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("shard", ignore_index=True)
    rows["shard_quota"] = apportion(rows["blocks"].to_numpy(), rows["quota"].iloc[0], rows["most_blocks"])
    return rows[["source", "shard", "shard_size", "blocks", "shard_quota"]]


def plan_shards(
    slots: DataFrame, n_slots: int, weights: tuple[float, ...], share: float, most_repeats: int, block_words: int
) -> tuple[DataFrame, DataFrame]:
    """Targets per source, and quotas of blocks per source and shard, from words per source and slot.

    A slot is a fixed part of a source's documents; neighbouring slots make up a shard.
    """
    totals = slots.groupBy("source").agg(F.sum("size").alias("source_size"))
    n_shards = F.greatest(F.least(F.ceil(F.col("source_size") / SHARD_WORDS), F.lit(n_slots)), F.lit(1))
    sources = source_targets(totals, weights, share, most_repeats).withColumn("n_shards", n_shards)
    shards = (
        slots.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
        .groupBy("source", shard_of(F.col("slot"), n_slots).alias("shard"))
        .agg(F.sum("size").alias("shard_size"))
        .withColumn("blocks", F.ceil(F.col("shard_size") / block_words))
        .withColumn("most_blocks", F.col("blocks") * most_repeats)
    )
    blocks = shards.groupBy(F.col("source").alias("name")).agg(
        F.sum("blocks").alias("blocks"), F.sum("most_blocks").alias("most_blocks")
    )
    quotas = (
        sources.join(blocks, F.col("source").eqNullSafe(F.col("name")))
        .groupBy()
        .applyInPandas(_deal_sources, "name string, quota long")
    )
    dealt = (
        shards.join(quotas, F.col("source").eqNullSafe(F.col("name")))
        .drop("name")
        .groupBy("source")
        .applyInPandas(_deal_shards, "source string, shard long, shard_size long, blocks long, shard_quota long")
    )
    return sources, dealt


def shard_of(slot: Column, n_slots: int) -> Column:
    return F.floor(slot * F.col("n_shards") / n_slots)


def _taken_spans(seed: int) -> Column:
    """The document's parts in the run of blocks that its shard takes once more.

    The run starts at a seeded block and may go round the end of the stream.
    """
    blocks, length = F.col("_blocks"), F.col("_shard_size")
    start = F.pmod(F.xxhash64("source", "_shard", F.lit(seed)), blocks)
    stop = start + F.col("_shard_quota") % blocks
    begin, end = F.floor(start * length / blocks), F.floor(stop * length / blocks)

    def part(low: Column, high: Column) -> Column:
        first = F.greatest(low - F.col("_offset"), F.lit(0))
        return F.struct(first.alias("start"), F.least(high - F.col("_offset"), F.col("size")).alias("end"))

    parts = F.array(part(begin, F.least(end, length)), part(F.lit(0).cast("bigint"), end - length))
    return F.filter(parts, lambda p: p["end"] > p["start"])


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    share: float = MIX_SHARE,
    most_repeats: int = MOST_REPEATS,
    block_words: int = BLOCK_WORDS,
    seed: int = SEED,
    folder: str | None = None,
) -> DataFrame:
    """Decide how many words the mix takes of each document.

    ``docs`` needs ``doc_id``, ``source`` and ``text``.  Returns its rows with ``size`` (words),
    ``source_size`` and ``target`` of their source, ``taken`` (words the mix takes, repeats
    counted), ``copies`` (how often the whole text is taken) and ``spans`` (word ranges taken
    once more); columns of ``docs`` with these names are replaced.

    NULL and empty texts have size 0 and are taken 0 times.  Documents without a source form
    one source.  Equal rows stay separate rows, and an empty table gives no rows.  Reruns over
    the same rows agree, however they are partitioned; rows equal in ``doc_id`` and ``size``
    may swap places.
    """
    spark = docs.sparkSession
    folder = folder or work_area(spark, "mixing")
    # With the square root of the documents, neither a source's shards nor a shard's documents get too many.
    n_slots = max(LEAST_SLOTS, isqrt(docs.count()))
    order = F.xxhash64("doc_id", F.lit(seed))
    kept, restored = set_aside(docs, DECISIONS)
    sized = docs.select(
        *kept, "doc_id", "source", spaced_word_count(F.col("text")).alias("size"), order.alias("_order"), F.pmod(order, F.lit(n_slots)).alias("_slot")
    )
    sized.groupBy("source", F.col("_slot").alias("slot")).agg(F.sum("size").alias("size")).write.parquet(f"{folder}/slots")
    sources, dealt = plan_shards(spark.read.parquet(f"{folder}/slots"), n_slots, weights, share, most_repeats, block_words)
    sources.write.parquet(f"{folder}/sources")
    dealt.write.parquet(f"{folder}/shards")
    sources = spark.read.parquet(f"{folder}/sources").withColumnRenamed("source", "_name")
    shards = spark.read.parquet(f"{folder}/shards").select(
        F.col("source").alias("_of"), *[F.col(c).alias(f"_{c}") for c in ("shard", "shard_size", "blocks", "shard_quota")]
    )
    stream = Window.partitionBy("source", "_shard").orderBy("_order", "doc_id", "size")
    return (
        sized.join(broadcast_if_small(sources), F.col("source").eqNullSafe(F.col("_name")))
        .withColumn("_at", shard_of(F.col("_slot"), n_slots))
        .join(broadcast_if_small(shards), F.col("source").eqNullSafe(F.col("_of")) & (F.col("_at") == F.col("_shard")))
        .withColumn("_offset", F.sum("size").over(stream.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .withColumn("copies", F.when(F.col("size") > 0, F.floor(F.col("_shard_quota") / F.col("_blocks"))).otherwise(0))
        .withColumn("spans", F.when(F.col("size") > 0, _taken_spans(seed)).otherwise(F.array()))
        .withColumn(
            "taken",
            F.col("copies") * F.col("size")
            + F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, p: total + p["end"] - p["start"]),
        )
        .select(*restored, *DECISIONS)
    )


def mixed_text(text: Column, copies: Column, spans: Column) -> Column:
    """The text that the mix takes of a document: whole copies, then the spans, each on lines of its own."""
    pieces = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    parts = F.transform(
        spans, lambda p: F.ltrim(F.array_join(F.slice(pieces, (p["start"] + 1).cast("int"), (p["end"] - p["start"]).cast("int")), ""))
    )
    return F.array_join(F.concat(F.array_repeat(text, copies.cast("int")), parts), "\n")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, with the text that it takes of each; those it leaves out are gone."""
    taken = mix(docs).where(F.col("taken") > 0)
    text = mixed_text(F.col("text"), F.col("copies"), F.col("spans"))
    return taken.withColumn("text", text).withColumn("n_chars", F.length("text").cast("bigint"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes of every document."""
    return mix(read_table(spark, data_dir, "documents")).select("doc_id", "source", *DECISIONS)
