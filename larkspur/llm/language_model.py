"""Score documents by a smoothed n-gram model held in compact Elias-Fano tries.

Documents are packed into blocks of word numbers.  A block asks for what it needs, once per
distinct word or n-gram: its questions, with its own training counts, go to shards.  A shard sums
the counts of all blocks, builds its part of the trie and answers from it in the order asked.  No task
ever holds the whole model, and n-grams cross the network once for each block, not for each
occurrence.  The number of shards grows with the corpus.

Each level of the trie numbers its entries, and these numbers are the contexts of the next level.
A level keeps, for all its contexts in turn, the sorted successors.  Adding each context's base
makes them one rising sequence, which Elias-Fano coding stores in a few bits an entry, in a file
mapped into memory; a second such sequence points to where each context's successors begin.
Beside them stand, as 16-bit codes, each successor's probability and each context's weight for
the context that is a word shorter.  A score walks down the levels: the number found in one is
the context whose successors are searched in the next.

The successors of a context stand in one shard, unless it is so frequent that they could fill
it: then they are spread over all shards, and their kinds are summed for each context afterwards.

Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

import tempfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.text import spaced_words
from larkspur.sources.files import work_area
from larkspur.sources.tables import read_table

BLOCK_TOKENS = 1_000_000
SHARD_TOKENS = 2_000_000
ORDER = 3
PRIOR = 0.1
CODES_PER_DECADE = 128
HELD_OUT_SHARE = 10
# Words and n-grams are numbered by shard and place in it; the highest number is the start of a text.
_PLACE_BITS = 32
_START = 2**63 - 1
# No word holds white space, so this stands for the end of a text alone.
_END = b"\n"
_ANSWER = "block long, shard long, numbers binary, totals binary, chances binary, weights binary, contexts array<long>, context_kinds array<long>"
_BLOCK = "block long, ids binary, known binary, held binary, lengths binary, tokens binary, hashes binary, n long"


def _mapped(values: np.ndarray) -> np.ndarray:
    """``values`` in a mapped file that goes with its last use."""
    if not len(values):
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, dtype=values.dtype, mode="r", shape=values.shape)


class EliasFano:
    """A rising sequence of numbers below ``universe``: low bits as they are, high bits in unary."""

    def __init__(self, values: np.ndarray, universe: int):
        self.low_bits = min(32, max(0, int(universe // max(len(values), 1)).bit_length() - 1))
        bits = np.zeros(len(values) + int(universe >> self.low_bits) + 2, dtype=bool)
        bits[(values >> self.low_bits) + np.arange(len(values))] = True
        self.low = _mapped((values & ((1 << self.low_bits) - 1)).astype(np.uint32 if self.low_bits > 16 else np.uint16))
        self.high = _mapped(np.packbits(bits))

    def values(self) -> np.ndarray:
        """The whole sequence."""
        high = np.flatnonzero(np.unpackbits(self.high)) - np.arange(len(self.low))
        return (high << self.low_bits) | self.low

    def find(self, values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The place of each value between its ``start`` and ``stop`` in the sequence, -1 where it is missing."""
        gaps = np.flatnonzero(np.unpackbits(self.high) == 0)
        high, low = values >> self.low_bits, values & ((1 << self.low_bits) - 1)
        # Only the low bits tell entries between two gaps apart.
        start = np.maximum(start, np.where(high > 0, gaps[high - 1] - high + 1, 0))
        stop = np.minimum(stop, gaps[high] - high)
        found, open_ = np.full(len(values), -1), np.flatnonzero(start < stop)
        start, stop, low = start[open_], stop[open_], low[open_]
        while len(open_):
            middle = (start + stop) // 2
            there = self.low[middle]
            same, less = there == low, there < low
            found[open_[same]] = middle[same]
            start, stop = np.where(less, middle + 1, start), np.where(less, stop, middle)
            left = np.flatnonzero(~same & (start < stop))
            open_, start, stop, low = open_[left], start[left], stop[left], low[left]
        return found


def encode_chances(chances: np.ndarray) -> np.ndarray:
    """Probabilities as 16-bit codes in equal steps of their logarithm; 0 stands for none."""
    with np.errstate(divide="ignore"):
        steps = np.rint(-np.log10(chances) * CODES_PER_DECADE) + 1
    return np.where(chances > 0, np.minimum(steps, 2**16 - 1), 0).astype(np.uint16)


_DECODED = np.append(0, 10 ** (-np.arange(2**16 - 1) / CODES_PER_DECADE))


def decode_chances(codes: np.ndarray) -> np.ndarray:
    return _DECODED[codes]


def shorter_weights(totals: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Codes of what contexts leave to shorter ones, by occurrences and different successors; unknown ones leave all."""
    return encode_chances(np.where(totals > 0, kinds / np.maximum(totals + kinds, 1), 1.0))


class Level:
    """A trie level: the successors of each context with their probabilities, and the contexts' weights for shorter ones.

    ``entries`` are ``context * n_successors + successor`` in rising order, ``counts`` how often
    each occurs and ``totals`` how often each context does.
    """

    def __init__(self, entries: np.ndarray, counts: np.ndarray, totals: np.ndarray, n_successors: int):
        self.n_successors = n_successors
        begin = np.searchsorted(entries, np.arange(len(totals) + 1) * n_successors)
        self.kinds = np.diff(begin)
        self.entries = EliasFano(entries, max(1, len(totals) * n_successors))
        self.pointers = EliasFano(begin, len(entries) + 1)
        self.chances = _mapped(encode_chances(counts / np.repeat(totals, self.kinds)))
        self.weights = _mapped(shorter_weights(totals, self.kinds))

    def look_up(self, contexts: np.ndarray, successors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the successors' probabilities after their contexts, and of the contexts' weights."""
        begin = self.pointers.values()
        found = self.entries.find(contexts * self.n_successors + successors, begin[contexts], begin[contexts + 1])
        return np.where(found >= 0, np.append(self.chances, np.uint16(0))[found], np.uint16(0)), self.weights[contexts]


def squeeze(values: np.ndarray, rising: bool = False) -> bytes:
    """An array of integers, compressed byte by byte of equal weight; rising ones by their steps."""
    steps = np.diff(values, prepend=values.dtype.type(0)) if rising else values
    planes = np.ascontiguousarray(steps).view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def expand(data: bytes, kind: str, rising: bool = False) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(size, -1)
    values = np.ascontiguousarray(planes.T).view(kind).reshape(-1)
    return np.cumsum(values, dtype=kind) if rising else values


def is_held_out(doc_id: int | None) -> bool:
    return zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % HELD_OUT_SHARE == 0


def pack_blocks(docs: DataFrame, path: str) -> DataFrame:
    """Store the documents as blocks of word numbers; word hashes of a block are in rising order."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[bytes, int] = {}
        ids, lengths, tokens, made = [], [], [], 0

        def block() -> pa.RecordBatch:
            hashes = np.array([xxhash.xxh64_intdigest(w) for w in numbers], dtype=np.uint64)
            order = np.argsort(hashes)
            place = np.empty(len(order), dtype=np.int32)
            place[order] = np.arange(len(order), dtype=np.int32)
            columns = [
                np.array([i or 0 for i in ids], dtype=np.int64),
                np.array([i is not None for i in ids], dtype=bool),
                np.array([is_held_out(i) for i in ids], dtype=bool),
                np.array(lengths, dtype=np.int32),
                place[np.array(tokens, dtype=np.int32)],
                hashes[order],
            ]
            number = (TaskContext.get().partitionId() << 32) + made
            values = [[number], *([squeeze(c, rising=c is columns[-1])] for c in columns), [len(tokens)]]
            return pa.RecordBatch.from_arrays([pa.array(v) for v in values], [f.split()[0] for f in _BLOCK.split(", ")])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = [*spaced_words(text.as_py()), _END]
                ids.append(doc_id)
                lengths.append(len(words))
                tokens.extend([numbers.setdefault(w, len(numbers)) for w in words])
                if len(tokens) >= BLOCK_TOKENS:
                    yield block()
                    numbers, ids, lengths, tokens, made = {}, [], [], [], made + 1
        if ids:
            yield block()

    docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pack, _BLOCK).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _read(row, *names: str) -> list[np.ndarray]:
    kinds = {"ids": "i8", "known": "?", "held": "?", "lengths": "i4", "tokens": "i4", "hashes": "u8"}
    return [expand(row[n], kinds[n], rising=n == "hashes") for n in names]


def _slices(shards: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each shard in a rising array, and where it stands there."""
    present, begin = np.unique(shards, return_index=True)
    return ((s, slice(a, b)) for s, a, b in zip(present.tolist(), begin, [*begin[1:], len(shards)], strict=True))


def count_words(blocks: DataFrame, n_shards: int, path: str) -> DataFrame:
    """Answer each block's words with ``numbers`` (unique in the corpus) and training ``counts``.

    Every shard adds a row with the NULL block that has its sums ``n_tokens`` and ``n_words``.
    """

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                held, lengths, tokens, hashes = _read(row, "held", "lengths", "tokens", "hashes")
                counts = np.bincount(tokens[~np.repeat(held, lengths)], minlength=len(hashes)).astype(np.uint32)
                shards = ((hashes >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)).astype(np.int64)
                parts = [(s, row["block"], squeeze(hashes[p], True), squeeze(counts[p])) for s, p in _slices(shards)]
                yield pd.DataFrame(parts, columns=["shard", "block", "hashes", "counts"])

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        asked = [expand(h, "u8", True) for h in rows["hashes"]]
        words, place = np.unique(np.concatenate(asked), return_inverse=True)
        totals = np.bincount(place, np.concatenate([expand(c, "u4") for c in rows["counts"]])).astype(np.int64)
        shard = int(rows["shard"].iloc[0])
        numbers, cuts = place + (shard << _PLACE_BITS), np.cumsum([len(a) for a in asked])[:-1]
        told = zip(rows["block"], np.split(numbers, cuts), np.split(totals[place], cuts), strict=True)
        out = [(b, shard, squeeze(n, True), squeeze(c), 0, 0) for b, n, c in told]
        out.append((None, shard, b"", b"", int(totals.sum()), int((totals > 0).sum())))
        frame = pd.DataFrame(out, columns=["block", "shard", "numbers", "counts", "n_tokens", "n_words"])
        return frame.astype({"block": "Int64"})

    asked = blocks.select("block", "held", "lengths", "tokens", "hashes")
    asked = asked.mapInPandas(ask, "shard long, block long, hashes binary, counts binary")
    schema = "block long, shard long, numbers binary, counts binary, n_tokens long, n_words long"
    asked.groupBy("shard").applyInPandas(answer, schema).write.parquet(path)
    return blocks.sparkSession.read.parquet(path)


def _joined(rows: pd.DataFrame, column: str) -> np.ndarray:
    kind = "u2" if column in ("chances", "weights") else "i8"
    return np.concatenate([np.zeros(0, dtype=kind), *(expand(data, kind, column == "numbers") for data in rows[column].dropna())])


def _first_of_run(values: np.ndarray) -> np.ndarray:
    return np.diff(values, prepend=-1) != 0


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values.astype(np.uint64) ^ (values.astype(np.uint64) >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


@dataclass(frozen=True)
class Grams:
    """A block's distinct n-grams in the order of their shards, and the one that ends at each token (-1 for none).

    ``totals`` tells how often their contexts occur in training, if frequent.  Those of frequent
    contexts go to shards from ``n_shards`` on, which hold nothing else.
    """

    contexts: np.ndarray
    successors: np.ndarray
    shards: np.ndarray
    totals: np.ndarray
    place: np.ndarray


def block_grams(row: dict, answers: pd.DataFrame, order: int, n_shards: int, split_at: int) -> list[Grams]:
    """The block's n-grams of 2 to ``order`` words, from the answers about all shorter ones."""
    lengths, tokens = _read(row, "lengths", "tokens")
    first = np.cumsum(lengths) - lengths
    answers = answers.sort_values("shard")
    about = answers[answers["level"] == 1]
    words, counts = _joined(about, "numbers"), _joined(about, "totals")
    # A text starts as often as it ends.
    numbers, counts = np.append(words, _START), np.append(counts, counts[tokens[lengths[0] - 1]])
    place, start, found = tokens.astype(np.int64), len(words), []
    for level in range(2, order + 1):
        before = np.roll(place, 1)
        before[first] = start
        there = np.flatnonzero(before >= 0)
        distinct, at = np.unique(before[there] * len(words) + tokens[there], return_inverse=True)
        context, successor = np.divmod(distinct, len(words))
        shards = _mixed(numbers[context])
        spread = _mixed(shards ^ _mixed(words[successor]))
        frequent = counts[context] > split_at
        shards = (np.where(frequent, spread, shards) % np.uint64(n_shards)).astype(np.int64) + frequent * n_shards
        ordered = np.argsort(shards.astype(np.uint16) if 2 * n_shards <= 2**16 else shards, kind="stable")
        back = np.empty_like(ordered)
        back[ordered] = np.arange(len(ordered))
        place = np.full(len(tokens), -1)
        place[there] = back[at]
        context, successor = context[ordered], successor[ordered]
        found.append(Grams(numbers[context], words[successor], shards[ordered], counts[context], place))
        if level < order:
            about, start = answers[answers["level"] == level], -1
            numbers, counts = _joined(about, "numbers"), _joined(about, "totals")
    return found


def answer_grams(rows: pd.DataFrame, n_shards: int, split_at: int, numbered: bool) -> pd.DataFrame:
    """Sum the n-gram counts of all blocks, build the level and answer every asked n-gram from it.

    Shards of frequent contexts add a row with the NULL block that has the kinds of successors they hold.
    """
    asked = [expand(c, "i8", True) for c in rows["contexts"]]
    contexts, at = np.unique(np.concatenate(asked), return_inverse=True)
    successors, relative = np.unique(np.concatenate([expand(s, "i8") for s in rows["successors"]]), return_inverse=True)
    distinct, place = np.unique(at * len(successors) + relative, return_inverse=True)
    counts = np.bincount(place, np.concatenate([expand(c, "u4") for c in rows["counts"]]), len(distinct)).astype(np.int64)
    shard, cuts = int(rows["shard"].iloc[0]), np.cumsum([len(a) for a in asked])[:-1]
    split, context = shard >= n_shards, distinct // len(successors)
    if split:
        totals = np.zeros(len(contexts), dtype=np.int64)
        totals[at] = np.concatenate([expand(t, "i8") for t in rows["totals"]])
    else:
        totals = np.bincount(context, counts, len(contexts)).astype(np.int64)
    level = Level(distinct[counts > 0], counts[counts > 0], totals, len(successors))
    chances, weights = level.look_up(context, distinct % len(successors))
    if split:
        weights = np.zeros_like(weights)
    # The next level needs to know how often its contexts occur only where that splits them.
    answers = (place, np.where(counts > split_at, counts, 0)[place], chances[place], weights[place])
    told = zip(rows["block"], rows["frequent"], asked, *(np.split(a, cuts) for a in answers), strict=True)
    out = []
    for block, frequent, a, numbers, n, c, w in told:
        next_level = (squeeze(numbers + (shard << _PLACE_BITS), True), squeeze(n)) if numbered else (None, None)
        out.append((block, shard, *next_level, squeeze(c), squeeze(w[_first_of_run(a)]), frequent, None))
    if split:
        out.append((None, shard, None, None, None, None, contexts, level.kinds))
    return pd.DataFrame(out, columns=[f.split()[0] for f in _ANSWER.split(", ")]).astype({"block": "Int64"})


def count_grams(blocks: DataFrame, answers: DataFrame, level: int, order: int, n_shards: int, split_at: int, path: str) -> DataFrame:
    """Answer each block's n-grams of ``level`` words with their probabilities and their contexts' weights.

    Weights come once for each run of n-grams with the same context.  Below the last level the
    n-grams' numbers come too, as contexts of the next, and how often the frequent ones occur.
    """

    def ask(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = rows.iloc[0]
        grams = block_grams(row, answers, level, n_shards, split_at)[-1]
        held, lengths = _read(row, "held", "lengths")
        counted = grams.place[~np.repeat(held, lengths) & (grams.place >= 0)]
        counts = np.bincount(counted, minlength=len(grams.shards)).astype(np.uint32)
        # One of the shards that a frequent context is spread over passes the block's wish for its kinds on.
        ordinary = np.searchsorted(grams.shards, n_shards)
        frequent, first = np.unique(grams.contexts[ordinary:], return_index=True)
        by_place = np.argsort(first)
        frequent, first = frequent[by_place], first[by_place] + ordinary
        parts = []
        for shard, p in _slices(grams.shards):
            wished = frequent[slice(*np.searchsorted(first, [p.start, p.stop]))]
            sent = squeeze(grams.contexts[p], True), squeeze(grams.successors[p]), squeeze(counts[p])
            # A shard with a part of a context's successors cannot sum how often the context occurs.
            parts.append((shard, row["block"], *sent, squeeze(grams.totals[p]) if shard >= n_shards else None, wished))
        return pd.DataFrame(parts, columns=["shard", "block", "contexts", "successors", "counts", "totals", "frequent"])

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        return answer_grams(rows, n_shards, split_at, level < order)

    asked = blocks.select("block", "held", "lengths", "tokens").groupBy("block")
    asked = asked.cogroup(answers.select("block", "shard", "level", "numbers", "totals").groupBy("block"))
    asked = asked.applyInPandas(
        ask, "shard long, block long, contexts binary, successors binary, counts binary, totals binary, frequent array<long>"
    )
    asked.groupBy("shard").applyInPandas(answer, _ANSWER).write.parquet(path)
    told = blocks.sparkSession.read.parquet(path)
    kinds = told.where("block is null").select(F.explode(F.arrays_zip("contexts", "context_kinds")).alias("c"))
    kinds = kinds.groupBy(F.col("c.contexts").alias("context")).agg(F.sum("c.context_kinds").alias("n"))
    wished = told.where("block is not null").select("block", F.explode("contexts").alias("context"))
    wished = wished.join(kinds, "context").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("context", "n"))).alias("c"))
    wished = wished.select("block", F.col("c.context").alias("contexts"), F.col("c.n").alias("context_kinds"))
    told = told.where("block is not null").drop("contexts", "context_kinds")
    return told.unionByName(wished, allowMissingColumns=True).withColumn("level", F.lit(level))


def score_documents(docs: DataFrame, folder: str | None = None, order: int = 2, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Score every text under a model learnt from the documents that are not held out.

    ``docs`` needs ``doc_id`` and ``text``.  Returns one row per row: ``doc_id``, ``held_out``,
    ``n_tokens`` (words and one end), ``n_known`` (tokens that occur in training),
    ``train_tokens``, ``base_score`` (by smoothed word frequencies alone) and ``score``, both
    log10 probabilities of the whole text.  NULL and empty texts are a lone end.  Rows without
    a ``doc_id`` are held out.

    ``score`` takes up to ``order - 1`` preceding words into account.  Smoothing is by Witten and
    Bell: a context with ``t`` different successors in ``n`` occurrences leaves ``t / (n + t)`` to
    the context that is a word shorter, and the shortest to the words' own frequencies.  Both
    parts are rounded to ``1 / CODES_PER_DECADE`` of a decade, as the trie holds them.
    """
    spark = docs.sparkSession
    folder = folder or work_area(spark, "language-model")
    blocks = pack_blocks(docs, f"{folder}/blocks")
    tokens = blocks.agg(F.sum("n")).first()[0] or 0
    n_shards, split_at = max(1, -(-tokens // shard_tokens)), shard_tokens // 4
    words = count_words(blocks, n_shards, f"{folder}/words")
    sums = words.where("block is null").agg(F.sum("n_tokens"), F.sum("n_words")).first()
    train_tokens, vocabulary = (int(x or 0) for x in sums)
    words = words.where("block is not null")
    answers = words.select("block", "shard", "numbers", F.col("counts").alias("totals"), F.lit(1).alias("level"))
    for level in range(2, order + 1):
        told = count_grams(blocks, answers, level, order, n_shards, split_at, f"{folder}/{level}")
        answers = answers.unionByName(told, allowMissingColumns=True)

    def score(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = rows.iloc[0]
        ids, known_id, held, lengths, tokens = _read(row, "ids", "known", "held", "lengths", "tokens")
        answers = answers.sort_values("shard")
        counts = _joined(answers[answers["level"] == 1], "totals")[tokens]
        alone = (counts + PRIOR) / (train_tokens + PRIOR * (vocabulary + 1))
        chance = alone.copy()
        for level, grams in enumerate(block_grams(row, answers, order, n_shards, split_at), 2):
            about = answers[answers["level"] == level]
            summed, about = about[about["chances"].isna()], about[about["chances"].notna()]
            run = np.cumsum(_first_of_run(grams.contexts) | _first_of_run(grams.shards)) - 1
            found, weights = _joined(about, "chances"), _joined(about, "weights")[run]
            if len(summed):
                contexts, n_kinds = summed["contexts"].iloc[0], summed["context_kinds"].iloc[0]
                split = grams.shards >= n_shards
                weights[split] = shorter_weights(grams.totals[split], n_kinds[np.searchsorted(contexts, grams.contexts[split])])
            found, weights = decode_chances(found), decode_chances(weights)
            there = np.flatnonzero(grams.place >= 0)
            at = grams.place[there]
            chance[there] = (1 - weights[at]) * found[at] + weights[at] * chance[there]
        first = np.cumsum(lengths) - lengths
        return pd.DataFrame(
            {
                "doc_id": pd.Series(ids, dtype="Int64").where(known_id),
                "held_out": held,
                "n_tokens": lengths.astype(np.int64),
                "n_known": np.add.reduceat((counts > 0).astype(np.int64), first),
                "train_tokens": train_tokens,
                "base_score": np.add.reduceat(np.log10(alone), first),
                "score": np.add.reduceat(np.log10(chance), first),
            }
        )

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    blocks = blocks.drop("hashes", "n")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(score, schema)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is under a model of the corpus."""
    return score_documents(read_table(spark, data_dir, "documents"), order=ORDER)
