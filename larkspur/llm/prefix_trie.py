"""The trie of all conversation prefixes, with its totals, built by halving depths.

Conversations that begin with the same turns share a path from the root; what they share has to be
processed only once.  The trie is cut at half its depth: the turns above the cut name the prefix
that they form, and the turns below it become a forest under that name.  Upper trie and lower
forests are then half as deep and are cut in the same way, all at once, until every turn stands
alone under the name of the prefix before it.  On the way back, the totals of each lower forest
are grafted onto the turns above its cut.  The number of steps is the logarithm of the longest
conversation, and no step holds more than ``BLOCK_TURNS`` turns of a conversation together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.llm.text import spaced_word_count
from larkspur.operators.ranking import row_numbers
from larkspur.sources.files import work_area

BLOCK_TURNS = 1 << 16
# Ids whose text is put together before it is digested.
_IDS_AT_ONCE = 4_096
_NAME = ["name_a", "name_b", "depth"]
_FOREST = ["forest_a", "forest_b"]


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, place, role, text`` and ``n_turns``: places count from 0 in the order of ``turn``.

    NULL turns come first, equal ones go by role and text, and NULL roles and texts become empty.
    """
    plain = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    sizes = plain.groupBy("conv_id").agg(F.count("*").alias("n_turns"))
    order = ["turn", "role", "text"]
    if (sizes.agg(F.max("n_turns")).first()[0] or 0) <= BLOCK_TURNS:
        placed = plain.withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)))
    else:
        placed = row_numbers(plain, order, ["conv_id"], "place")
    return placed.join(sizes, "conv_id").select("conv_id", (F.col("place") - 1).cast("bigint").alias("place"), "role", "text", "n_turns")


def _over_blocks(turns: DataFrame, height: int, folder: str, totals: dict[str, Column]) -> DataFrame:
    """Add aggregates over each conversation's blocks of ``height`` turns."""
    block = F.floor(F.col("place") / height)
    if height <= BLOCK_TURNS:
        return turns.withColumns({n: c.over(Window.partitionBy("conv_id", "stretch", block)) for n, c in totals.items()})
    turns.write.parquet(f"{folder}/{height}")
    turns = turns.sparkSession.read.parquet(f"{folder}/{height}").withColumn("block", block)
    sums = turns.groupBy("conv_id", "block").agg(*[c.alias(n) for n, c in totals.items()])
    return turns.join(sums, ["conv_id", "block"]).drop("block")


def _above_cut(half: int) -> Column:
    return F.floor(F.col("place") / half) % 2 == 0


def name_prefixes(turns: DataFrame, height: int, folder: str) -> DataFrame:
    """Give each turn the name of the prefix before it (``forest_``) and of the one it completes (``name_``).

    ``height`` is a power of two and at least the longest conversation's length.  A name is a pair
    of 64-bit numbers, which put together the hashes of turns and their places.
    """
    named = turns.withColumns({c: F.lit(0).cast("bigint") for c in _FOREST})
    half = height // 2
    while half:
        above = _above_cut(half)
        cut = {f"cut_{s}": F.bit_xor(F.when(above, F.col(f"turn_{s}"))) for s in "ab"}
        named = _over_blocks(named, 2 * half, f"{folder}/cut", cut)
        deeper = {f"forest_{s}": F.when(above, F.col(f"forest_{s}")).otherwise(F.expr(f"forest_{s} ^ cut_{s}")) for s in "ab"}
        named = named.withColumns(deeper).drop(*cut)
        half //= 2
    return named.withColumns({f"name_{s}": F.expr(f"forest_{s} ^ turn_{s}") for s in "ab"})


def graft_totals(turns: DataFrame, height: int, folder: str, columns: tuple[str, ...]) -> DataFrame:
    """Replace ``columns`` by their sums over the turn itself and all later ones of its conversation."""
    half = 1
    while half < height:
        above = _above_cut(half)
        first_below = ~above & (F.col("place") % half == 0)
        below = {f"{c}_below": F.sum(F.when(first_below, F.col(c))) for c in columns}
        turns = _over_blocks(turns, 2 * half, f"{folder}/graft", below)
        turns = turns.withColumns({c: F.when(above, F.col(c) + F.coalesce(f"{c}_below", F.lit(0))).otherwise(F.col(c)) for c in columns})
        turns = turns.drop(*below)
        half *= 2
    return turns


def _list_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's comma-joined ``conv_id`` values, however many there are."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *key, text in batch[[*_NAME, "ids"]].itertuples(index=False):
                if key == node:
                    state.update(b"," + text.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = key, hashlib.sha256(text.encode())
            yield pd.DataFrame(done, columns=[*_NAME, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=[*_NAME, "ends_sha256"])

    some = F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")
    lists = ends.groupBy(*_NAME, F.floor(F.col("conv_id") / _IDS_AT_ONCE).alias("part")).agg(some)
    in_order = lists.repartition(*_NAME).sortWithinPartitions(*_NAME, "part")
    return in_order.mapInPandas(digest, "name_a long, name_b long, depth long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, folder: str | None = None) -> DataFrame:
    """One row per distinct prefix of the conversations in ``turns``.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``, ordered as :func:`numbered_turns`
    says; other columns are ignored, and so are rows without ``conv_id``.  ``conversations`` may
    name further ``conv_id`` values that have no turns.  A node's members are the conversations
    that begin with its prefix; the root at depth 0 has all.  Returns BIGINT columns ``conv_id``
    (smallest member), ``depth``, ``parent_conv_id`` (NULL for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes in the subtree), ``saved_tokens`` (words that
    need no second processing in the subtree) and ``ends_sha256`` (of the members that end
    here).  Without conversations there are no rows.
    """
    spark = turns.sparkSession
    folder = folder or work_area(spark, "prefix-trie")
    turns = turns.where(F.col("conv_id").isNotNull())
    hashes = {f"turn_{s}": F.xxhash64(F.lit(s), "place", "role", "text") for s in "ab"}
    numbered_turns(turns).select(
        "conv_id", "place", "n_turns", F.floor(F.col("place") / BLOCK_TURNS).alias("stretch"),
        spaced_word_count(F.col("text")).alias("words"), *[c.alias(n) for n, c in hashes.items()],
    ).write.parquet(f"{folder}/turns")
    read = lambda name: spark.read.parquet(f"{folder}/{name}")
    placed = read("turns")
    height = 1 << ((placed.agg(F.max("n_turns")).first()[0] or 1) - 1).bit_length()
    name_prefixes(placed, height, folder).withColumn("depth", F.col("place") + 1).drop("turn_a", "turn_b").write.parquet(f"{folder}/named")
    named = read("named")

    ids = turns.select("conv_id").distinct()
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id").where(F.col("conv_id").isNotNull())).distinct()
    top = {c: F.lit(0).cast("bigint") for c in [*_NAME, "words"]}
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").withColumns(top)
    shared = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words")]
    nodes = named.groupBy(*_NAME).agg(*shared, *[F.max(c).alias(c) for c in _FOREST])
    nodes.unionByName(root, allowMissingColumns=True).write.parquet(f"{folder}/nodes")
    nodes = read("nodes")
    children = (
        nodes.where("depth > 0")
        .groupBy(F.col("forest_a").alias("name_a"), F.col("forest_b").alias("name_b"), (F.col("depth") - 1).alias("depth"))
        .agg(F.count("*").alias("n_children"))
    )
    nodes = nodes.join(children, _NAME, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("bigint")))

    # Each node's own share goes to its smallest member, so that the members' sums count it once.
    own = nodes.where("depth > 0").select(
        "conv_id", "depth", (F.col("n_children") == 0).cast("bigint").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")
    )
    totals = ("n_leaves", "saved_tokens")
    shares = named.drop("words").join(own, ["conv_id", "depth"], "left").na.fill(0, list(totals))
    grafted = graft_totals(shares.repartition("conv_id", "stretch"), height, folder, totals)
    grafted.select(*_NAME, *totals).write.parquet(f"{folder}/grafted")
    sums = [F.sum(c).alias(c) for c in totals]
    whole = read("grafted").where("depth = 1").agg(*sums).withColumns({c: top[c] for c in _NAME})
    totalled = read("grafted").groupBy(*_NAME).agg(*sums).unionByName(whole)

    ends = named.where("depth = n_turns").select(*_NAME, "conv_id")
    turnless = ids.join(ends, "conv_id", "left_anti").withColumns({c: top[c] for c in _NAME})
    digests = _list_digests(ends.unionByName(turnless))
    parents = read("nodes").select(
        F.col("name_a").alias("forest_a"), F.col("name_b").alias("forest_b"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id")
    )
    return (
        nodes.join(totalled, _NAME, "left")
        .join(digests, _NAME, "left")
        .join(parents, [*_FOREST, "depth"], "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
            F.coalesce("n_leaves", F.lit(1)).cast("bigint").alias("n_leaves"),
            F.coalesce("saved_tokens", F.lit(0)).cast("bigint").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
