"""Hard negatives for training embeddings: rows of other labels that score close below a positive.

Anchors are linked to a tree of shortest edges.  By the Cauchy-Schwarz inequality a row's scores
at two linked anchors differ by at most the length of their edge times the row's own length.  So
the score at a parent bounds the score at its child, and only rows whose bounds reach into the
range that is looked for are scored there.

The rows stay where they are: every task walks the tree for its own rows and returns the best few
of each anchor.  Anchors are taken in sets of about ``ANCHORS_AT_ONCE``, one after the other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.sources.files import work_area

POSITIVES = 5
NEGATIVES = 5
# A negative scores at least this many hundredths of the positive's score.
LEAST_PERCENT = 80
ANCHORS_AT_ONCE = 2_048
_ROWS = 512
# Scoring one pair by itself costs about as much as this many pairs of a matrix product.
_DENSE = 16
_ROUNDING = 1 + 1e-9


class AnchorTree(NamedTuple):
    """Anchors, each with its parent, the edge to it, and the anchors of every depth."""

    ids: np.ndarray
    labels: pd.Index
    label_of: np.ndarray
    vectors: np.ndarray
    parents: np.ndarray
    edges: np.ndarray
    levels: list[np.ndarray]


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Parents, edge lengths and depth levels of a minimum spanning tree rooted at the first point."""
    parents, depth = np.zeros((2, len(points)), dtype=np.int64)
    edges, open_ = np.full(len(points), np.inf), np.ones(len(points), dtype=bool)
    edges[0], at = 0, 0
    for _ in range(len(points) - 1):
        open_[at] = False
        lengths = np.linalg.norm(points - points[at], axis=1)
        closer = open_ & (lengths < edges)
        edges[closer], parents[closer] = lengths[closer], at
        at = int(np.argmin(np.where(open_, edges, np.inf)))
        depth[at] = depth[parents[at]] + 1
    return parents, edges, [np.flatnonzero(depth == d) for d in range(depth.max() + 1)]


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; those of another length are cut or filled with zeros."""
    result = np.zeros((len(vectors), width))
    for row, vector in zip(result, vectors, strict=True):
        row[: len(vector)] = vector[:width]
    return result


def plant(anchors: pd.DataFrame) -> AnchorTree:
    """The tree of anchors with ``vec_id``, ``label`` and ``embedding``."""
    vectors = _matrix(anchors["embedding"], max(map(len, anchors["embedding"])))
    labels = pd.Index(anchors["label"].unique())
    return AnchorTree(anchors["vec_id"].to_numpy(), labels, labels.get_indexer(anchors["label"]), vectors, *spanning_tree(vectors))


def scores_in_range(
    tree: AnchorTree, rows: np.ndarray, eligible: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, anchor and score of all eligible pairs whose score lies between the anchor's ``low`` and ``high``."""
    lengths = np.linalg.norm(rows, axis=1) * _ROUNDING
    least, most = np.empty((2, *eligible.shape))
    found = []
    for level in tree.levels:
        parents = tree.parents[level]
        reach = np.outer(lengths, tree.edges[level] * _ROUNDING)
        below, above = least[:, parents] - reach, most[:, parents] + reach
        if level[0] == 0:
            below[:], above[:] = -np.inf, np.inf
        row, column = np.nonzero((above >= low[level]) & (below <= high[level]) & eligible[:, level] | (level == 0))
        if len(row) * _DENSE > below.size:
            score = (rows @ tree.vectors[level].T)[row, column]
        else:
            score = np.einsum("ij,ij->i", rows[row], tree.vectors[level[column]])
        below[row, column] = above[row, column] = score
        least[:, level], most[:, level] = below, above
        anchor = level[column]
        inside = (score >= low[anchor]) & (score <= high[anchor]) & eligible[row, anchor]
        found.append((row[inside], anchor[inside], score[inside]))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def best_of(found: pd.DataFrame, most: int) -> pd.DataFrame:
    """The ``most`` highest scores of each ``seat``, ties by smaller ``vec_id``."""
    found = found.sort_values(["seat", "score", "vec_id"], ascending=[True, False, True], ignore_index=True)
    return found[found.groupby("seat").cumcount() < most]


def _search(rows: DataFrame, tree: AnchorTree, same_label: bool, low: np.ndarray, high: np.ndarray, most: int) -> DataFrame:
    """The best ``most`` rows of each range that every task finds: ``seat, vec_id, score``.

    ``low`` and ``high`` hold one row of ranges per anchor; a range's seat is its number.
    """
    ranges = low.shape[1]
    shared = rows.sparkSession.sparkContext.broadcast((tree, low, high))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree, low, high = shared.value
        floor = low.copy()
        best = pd.DataFrame({"seat": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                some = batch.iloc[at : at + _ROWS]
                ids = some["vec_id"].to_numpy()
                alike = tree.labels.get_indexer(some["label"])[:, None] == tree.label_of
                eligible = (alike if same_label else ~alike) & (ids[:, None] != tree.ids)
                vectors = _matrix(some["embedding"], tree.vectors.shape[1])
                row, anchor, score = scores_in_range(tree, vectors, eligible, floor.min(axis=1), high.max(axis=1))
                news = [best]
                for n in range(ranges):
                    fits = (score >= floor[anchor, n]) & (score <= high[anchor, n])
                    news.append(pd.DataFrame({"seat": anchor[fits] * ranges + n, "vec_id": ids[row[fits]], "score": score[fits]}))
                best = best_of(pd.concat(news), most)
                full = best[best.groupby("seat").cumcount() == most - 1]
                floor.reshape(-1)[full["seat"]] = full["score"]
        yield best

    return rows.mapInPandas(search, "seat long, vec_id long, score double")


def _ranked(found: DataFrame, most: int) -> pd.DataFrame:
    """The best of all tasks for each seat; ``most`` rows a seat come to the driver."""
    order = Window.partitionBy("seat").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).toPandas()


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id, a label and a vector whose components are all finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    named = vectors.select("vec_id", "label", "embedding")
    return named.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Callable[[Column], Column],
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    folder: str | None = None,
) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    ``vectors`` needs ``vec_id`` (unique), ``label`` and ``embedding`` with whole numbers, so that
    inner products are exact up to 2**53; other columns are ignored.  ``is_anchor`` picks anchors
    by ``vec_id``.  An anchor's positives are the ``positives`` best-scoring other rows of its
    label.  For each of them come the ``negatives`` best rows of other labels that score between
    80% and 100% of the positive.  Ties go to the smaller ``vec_id``.  Rows that :func:`usable`
    leaves out take no part; of vectors of different length the shorter one counts as filled
    with zeros.  Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; an anchor without positives, or a positive without negatives, has no row.
    """
    spark = vectors.sparkSession
    folder = folder or work_area(spark, "hard-negatives")
    rows = usable(vectors)
    anchors = rows.where(is_anchor(F.col("vec_id")))
    sets = -(-anchors.count() // ANCHORS_AT_ONCE)
    anchors.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(max(sets, 1)))).write.partitionBy("part").parquet(f"{folder}/anchors")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(f"{folder}/found")
    for part in range(sets):
        chosen = spark.read.parquet(f"{folder}/anchors").where(F.col("part") == part).orderBy("vec_id").toPandas()
        if chosen.empty:
            continue
        tree = plant(chosen)
        open_range = np.full((len(chosen), 1), np.inf)
        near = _ranked(_search(rows, tree, True, -open_range, open_range, positives), positives)
        score = np.full((len(chosen), positives), np.nan)
        partner = np.zeros((len(chosen), positives), dtype=np.int64)
        place = (near["seat"].to_numpy(), near["rank"].to_numpy() - 1)
        score[place], partner[place] = near["score"], near["vec_id"]
        # A range without a positive, or below a negative score, holds nothing.
        holds = score >= 0
        low, high = np.where(holds, score * LEAST_PERCENT / 100, np.inf), np.where(holds, score, -np.inf)
        far = _ranked(_search(rows, tree, False, low, high, negatives), negatives)
        anchor, number = np.divmod(far["seat"].to_numpy(), positives)
        result = pd.DataFrame(
            {
                "anchor_id": tree.ids[anchor],
                "positive_id": partner[anchor, number],
                "rank": far["rank"],
                "negative_id": far["vec_id"],
                "positive_score": score[anchor, number].astype(np.int64),
                "negative_score": far["score"].astype(np.int64),
            }
        )
        if len(result):
            spark.createDataFrame(result, schema).write.mode("append").parquet(f"{folder}/found")
    return spark.read.schema(schema).parquet(f"{folder}/found")
