"""Near-duplicate documents by SimHash fingerprints, with pigeonring filtering.

Two fingerprints of 64 bits at most two bits apart, cut into a ring of three segments, agree in
some segment from which on the differences also stay in proportion: none in one segment, at
most one in two, at most two in all three.  Fingerprints are therefore dealt out by each of
their segments, pairs are dropped as soon as a chain exceeds its budget, and only the rest have
all bits compared.  Buckets that hold too many fingerprints are dealt out again by their free
bits in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.components import merge
from larkspur.llm.filtering import by_text, named_by_text, stored_keys
from larkspur.llm.text import spaced_words
from larkspur.operators.components import connected_components
from larkspur.sources.files import work_area
from larkspur.sources.tables import read_table

SHINGLE_WORDS = 3
MOST_BITS = 2
HASH_SEED = 42
# Most fingerprints compared with each other in one bucket.
BUCKET_LIMIT = 10_000
# Buckets with so few free bits hold 4096 different fingerprints at most and stay as they are.
LEAST_FREE_BITS = 12
_CHUNK = 1 << 15


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number; 0 for a text without words."""
    words = spaced_words(text)
    if not words:
        return 0
    line = b" ".join(words)
    stops = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], stops[:-1]))
    width = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), (stops[width - 1 :] - 1).tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], HASH_SEED) for a, b in spans), dtype="<u8", count=len(words) - width + 1)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _CHUNK):
        octets = hashes[at : at + _CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def write_fingerprints(docs: DataFrame, shingle_words: int, path: str) -> DataFrame:
    """Store ``doc_id, fingerprint`` for every row of ``docs`` and return it."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(batches, "doc_id long, fingerprint long").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def ring(agreed: int = 0, parts: int = MOST_BITS + 1) -> list[tuple[int, int]]:
    """Cut the bits outside ``agreed`` into segments; each gives its mask with ``agreed``, and the next one's mask."""
    free = [1 << i for i in range(64) if not agreed >> i & 1]
    cuts = [len(free) * i // parts for i in range(parts + 1)]
    masks = [sum(free[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
    return [(agreed | mask, masks[(i + 1) % parts]) for i, mask in enumerate(masks)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def deal_out(prints: DataFrame, segments: list[tuple[int, int]]) -> DataFrame:
    """One row per fingerprint and segment: ``mask``, ``next_mask``, ``shared`` (the bits under the mask)."""
    entries = [
        F.struct(
            F.lit(_signed(mask)).cast("bigint").alias("mask"),
            F.lit(_signed(following)).cast("bigint").alias("next_mask"),
            F.col("fingerprint").bitwiseAND(F.lit(_signed(mask)).cast("bigint")).alias("shared"),
        )
        for mask, following in segments
    ]
    return prints.select("fingerprint", F.inline(F.array(*entries)))


def bucketed(prints: DataFrame, folder: str, most_bits: int, limit: int) -> DataFrame:
    """The fingerprints in buckets of at most ``limit``; crowded buckets are dealt out by their free bits."""
    parts = most_bits + 1
    waiting, ready, level = deal_out(prints, ring(0, parts)), None, 0
    while True:
        waiting.write.parquet(f"{folder}/{level}")
        waiting = prints.sparkSession.read.parquet(f"{folder}/{level}")
        splittable = waiting.where(F.bit_count("mask") < 64 - LEAST_FREE_BITS)
        crowded = splittable.groupBy("mask", "shared").count().where(F.col("count") > limit).drop("count")
        crowded.write.parquet(f"{folder}/{level}-crowded")
        crowded = prints.sparkSession.read.parquet(f"{folder}/{level}-crowded")
        masks = [r[0] for r in crowded.select("mask").distinct().collect()]
        fine = waiting.join(crowded, ["mask", "shared"], "left_anti") if masks else waiting
        ready = fine if ready is None else ready.unionByName(fine)
        if not masks:
            return ready
        full = waiting.join(crowded, ["mask", "shared"], "left_semi")
        deeper = [deal_out(full.where(F.col("mask") == m).select("fingerprint"), ring(m % (1 << 64), parts)) for m in masks]
        waiting, level = deeper[0], level + 1
        for more in deeper[1:]:
            waiting = waiting.unionByName(more)


def links_in_buckets(rows: pd.DataFrame, most_bits: int) -> pd.DataFrame:
    """Links between fingerprints of the same buckets, one from each to the lowest of its group.

    ``rows`` holds whole buckets, sorted by ``mask`` and ``shared``.
    """
    prints = rows["fingerprint"].to_numpy()
    following = rows["next_mask"].to_numpy()
    start = np.ones(len(rows) + 1, dtype=bool)
    for key in ("mask", "shared"):
        values = rows[key].to_numpy()
        same = values[1:] == values[:-1]
        start[1:-1] = same if key == "mask" else start[1:-1] & same
    start[1:-1] = ~start[1:-1]
    bounds = np.flatnonzero(start)
    last = np.repeat(bounds[1:], np.diff(bounds))
    roots, at, step = np.arange(len(rows)), np.arange(len(rows)), 1
    budget = 2 * most_bits // (most_bits + 1)
    while len(at := at[at + step < last[at]]):
        apart = prints[at] ^ prints[at + step]
        chained = np.bitwise_count((apart & following[at]).view(np.uint64)) <= budget
        near = at[chained][np.bitwise_count(apart[chained].view(np.uint64)) <= most_bits]
        if len(near):
            roots = merge(roots, near, near + step)
        step += 1
    linked = np.flatnonzero(roots != np.arange(len(rows)))
    return pd.DataFrame({"a": prints[linked], "b": prints[roots[linked]]})


def fingerprint_links(prints: DataFrame, folder: str, most_bits: int = MOST_BITS, limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values at most ``most_bits`` apart."""

    def buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            rows = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            final = rows.iloc[-1]
            whole = int(((rows["mask"] != final["mask"]) | (rows["shared"] != final["shared"])).to_numpy().sum())
            if whole:
                yield links_in_buckets(rows.iloc[:whole], most_bits)
            kept = rows.iloc[whole:]
        if kept is not None:
            yield links_in_buckets(kept, most_bits)

    dealt = bucketed(prints, folder, most_bits, limit).repartition("mask", "shared").sortWithinPartitions("mask", "shared")
    return dealt.mapInPandas(buckets, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS, folder: str | None = None
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``most_bits`` bits.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row per row:
    ``doc_id``, ``fingerprint`` (BIGINT) and ``component_id``, the smallest ``doc_id`` of the
    group.  NULL and empty texts, and those of white space, have fingerprint 0 and are grouped
    like any other.  A group without any ``doc_id`` has a NULL ``component_id``.
    """
    spark = docs.sparkSession
    folder = folder or work_area(spark, "simhash")
    prints = write_fingerprints(docs, shingle_words, f"{folder}/fingerprints")
    prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    links = fingerprint_links(classes.select("fingerprint"), f"{folder}/buckets", most_bits)
    groups = connected_components(links, f"{folder}/components")
    grouped = classes.join(groups, classes["fingerprint"] == groups["node"], "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    firsts = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(firsts, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with only one row of each group of near-duplicates, equal rows included.

    The text with the lowest hash stays.  Only rows whose text occurs several times are moved, to
    keep one of them.
    """
    groups = near_duplicates(named_by_text(docs)).groupBy("doc_id")
    judged = groups.agg(F.first("component_id").alias("kept_id"), F.count("*").alias("n"))
    marked = stored_keys(judged.where("doc_id != kept_id or n > 1"), "repeated")
    single = by_text(docs, marked, "left_anti")
    repeated = by_text(docs, marked.where("text_key = kept_id"), "left_semi")
    key = "text_key"
    while key in docs.columns:
        key += "_"
    one = repeated.withColumn(key, F.xxhash64("text")).dropDuplicates([key]).drop(key)
    return single.unionByName(one)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
