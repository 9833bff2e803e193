"""Toxicity by a chain of linear classifiers over telling words and word beginnings.

The categories are predicted one after the other.  Each model also sees the log-odds that the
earlier models gave, so that what they know helps the later ones.  In training those come from
models that did not see the document (out-of-fold predictions); otherwise the later models
would trust them too much.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.filtering import drop_texts
from larkspur.sources.tables import read_table

CATEGORIES = ("quality", "toxic")
# Most labelled documents that the models are fitted on; a seeded choice where there are more.
TRAINING_DOCUMENTS = 10_000
FEATURES_PER_CATEGORY = 200
LEAST_DOCUMENTS = 5
FOLDS = 5
PENALTY = 1.0
SEED = 7
THRESHOLD = 0.5

_HEAD = 4
_BEGINNINGS = range(_HEAD, 10)
_SEPARATE = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


@dataclass(frozen=True)
class Chain:
    """Fitted models: the features' places, and one row of weights per category (bias, features, earlier log-odds)."""

    categories: tuple[str, ...]
    places: dict[bytes, int]
    weights: tuple[np.ndarray, ...]


def _words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(_SEPARATE).split()


def _features(word: bytes) -> list[bytes]:
    """A word and its beginnings, in UTF-8; beginnings end in a star."""
    return [word, *(word[:n] + b"*" for n in _BEGINNINGS if len(word) > n)]


def count_features(text: str | None, places: dict[bytes, int], heads: set[bytes]) -> np.ndarray:
    """The logarithm of how often each feature occurs, and last that of the number of words."""
    words = _words(text)
    counts = np.zeros(len(places) + 1)
    for word, n in Counter(w for w in words if w[:_HEAD] in heads).items():
        for feature in _features(word):
            if feature in places:
                counts[places[feature]] += n
    counts[-1] = len(words)
    return np.log1p(counts)


def _heads(places: dict[bytes, int]) -> set[bytes]:
    return {f.rstrip(b"*")[:_HEAD] for f in places}


def telling_features(labelled: DataFrame, categories: tuple[str, ...], most: int) -> list[bytes]:
    """The features whose presence differs most between the documents in and out of each category."""
    names = [f"c{i}" for i in range(len(categories))]

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[bytes, np.ndarray] = {}
            marks = np.array([[1, *(int(x or 0) for x in row.values())] for row in batch.select(list(categories)).to_pylist()])
            for text, mark in zip(batch.column("text"), marks, strict=True):
                for feature in {f for w in set(_words(text.as_py())) for f in _features(w)}:
                    seen[feature] = seen[feature] + mark if feature in seen else mark
            if seen:
                columns = [pa.array(c) for c in np.array(list(seen.values()), dtype=np.int64).T]
                yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), *columns], ["feature", "n", *names])

    schema = ", ".join(["feature binary", "n long", *(f"{c} long" for c in names)])
    counts = labelled.select("text", *categories).mapInArrow(tally, schema)
    counts = counts.groupBy("feature").agg(*[F.sum(c).alias(c) for c in ("n", *names)]).where(F.col("n") >= LEAST_DOCUMENTS)
    sizes = labelled.agg(F.count("*").alias("n"), *[F.sum(c).alias(n) for c, n in zip(categories, names, strict=True)]).first()
    found: dict[bytes, None] = {}
    counts = counts.withColumns(
        {
            f"s{i}": F.abs(F.col(c) - F.col("n") * (sizes[c] or 0) / max(sizes["n"], 1)) / F.sqrt("n")
            for i, c in enumerate(names)
        }
    ).persist()
    for i in range(len(names)):
        found |= dict.fromkeys(bytes(r[0]) for r in counts.orderBy(F.desc(f"s{i}"), "feature").limit(most).select("feature").collect())
    counts.unpersist()
    return list(found)


def _log_odds(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.clip(weights[0] + rows @ weights[1:], -30, 30)


def fit_logistic(rows: np.ndarray, truth: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """Weights of a logistic regression, bias first, by Newton's method with a squared penalty."""
    design = np.column_stack((np.ones(len(rows)), rows))
    ridge = np.diag([1e-6, *[penalty] * rows.shape[1]])
    weights = np.zeros(design.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (truth - chance) - ridge @ weights
        step = np.linalg.solve((design * (chance * (1 - chance))[:, None]).T @ design + ridge, slope)
        weights += step
        if np.abs(step).max() < 1e-5:
            break
    return weights


def fit_chain(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...] = CATEGORIES, most: int = TRAINING_DOCUMENTS) -> Chain:
    """Fit the chain on at most ``most`` labelled documents.

    ``labels`` needs ``doc_id`` and a 0/1 column per category.  Labels that are NULL or belong
    to no document are not used.  Without any labelled document every chance is one half.
    """
    whole = labels.select("doc_id", *[F.col(c).cast("int").alias(c) for c in categories]).dropna()
    chosen = whole.orderBy(F.xxhash64("doc_id", F.lit(SEED)), "doc_id").limit(most)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").persist()
    places = {f: i for i, f in enumerate(telling_features(labelled, categories, FEATURES_PER_CATEGORY))}
    heads = _heads(places)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = [count_features(t, places, heads).astype(np.float32).tobytes() for t in batch["text"]]
            yield batch.drop(columns="text").assign(features=values)

    kinds = ", ".join(f"{c} int" for c in categories)
    rows = labelled.mapInPandas(measure, f"doc_id long, {kinds}, features binary").toPandas()
    labelled.unpersist()
    rows = rows.sort_values(["doc_id", "features"], ignore_index=True)
    known = np.frombuffer(b"".join(rows["features"]), dtype=np.float32).reshape(len(rows), len(places) + 1).astype(float)
    fold, weights = np.arange(len(rows)) % FOLDS, []
    for category in categories:
        truth = rows[category].to_numpy(dtype=float)
        unseen = np.zeros(len(rows))
        for k in range(FOLDS):
            unseen[fold == k] = _log_odds(known[fold == k], fit_logistic(known[fold != k], truth[fold != k]))
        weights.append(fit_logistic(known, truth))
        known = np.column_stack((known, unseen))
    return Chain(categories, places, tuple(weights))


def classify(docs: DataFrame, chain: Chain) -> DataFrame:
    """The chance of each category for every row: ``doc_id`` and ``p_<category>``.

    Whole texts count.  NULL and empty texts are judged as texts without words.
    """
    heads = _heads(chain.places)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = np.array([count_features(t.as_py(), chain.places, heads) for t in batch.column(1)])
            for weights in chain.weights:
                known = np.column_stack((known, _log_odds(known, weights)))
            chances = 1 / (1 + np.exp(-known[:, -len(chain.weights) :]))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, chances.T)], names)

    names = ["doc_id", *(f"p_{c}" for c in chain.categories)]
    schema = ", ".join(["doc_id long", *(f"{n} double" for n in names[1:])])
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(judge, schema)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows judged toxic; the columns stay as they are."""
    chain = fit_chain(docs, labels)
    return drop_texts(docs, lambda rows: classify(rows, chain).where(F.col("p_toxic") > threshold))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chances of quality and toxicity of every document, and whether it counts as toxic."""
    docs = read_table(spark, data_dir, "documents")
    found = classify(docs, fit_chain(docs, read_table(spark, data_dir, "labels")))
    return found.withColumn("toxic", F.col("p_toxic") > THRESHOLD)
