"""Near-duplicate embeddings by an exact metric range join.

Unit vectors with a cosine of at least ``c`` are at most ``r = sqrt(2 - 2c)`` apart.  Pivots
split each label's vectors into cells of the nearest pivot.  By the triangle inequality a
vector can have a partner in another cell only if it lies within ``r`` of the plane between the
two pivots; it is copied to those cells.  Every cell then holds all partners of its own vectors
and is joined by itself, large cells in slices.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.components import merge
from larkspur.operators.components import connected_components
from larkspur.operators.joins import broadcast_if_small
from larkspur.sources.files import work_area
from larkspur.sources.tables import read_table

LEAST_COSINE = 0.98
CELL_VECTORS = 2_000
# Bounds what is sent to every task: pivots per label; more vectors make cells larger, which slices take up.
MOST_PIVOTS = 1_024
SLICE_VECTORS = 4_000
_ROWS = 512
_ROUNDING = 1e-9


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """Usable vectors, each once per label: ``label, embedding, class_id, copies``.

    ``class_id`` is the smallest ``vec_id``.  Left out are rows without label or vector, zero
    vectors and those with a component that is NULL, NaN or infinite.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    return (
        vectors.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies"))
    )


def unit_rows(vectors: pd.Series) -> np.ndarray:
    matrix = np.stack(vectors.to_numpy()).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def choose_pivots(classes: DataFrame) -> dict[tuple, np.ndarray]:
    """Pivots for each label and vector length: a seeded choice, one for ``CELL_VECTORS`` vectors."""
    kinds = classes.groupBy("label", F.size("embedding").alias("length")).agg(F.count("*").alias("n"))
    wanted = F.least(F.ceil(F.col("n") / CELL_VECTORS), F.lit(MOST_PIVOTS))
    drawn = classes.withColumn("length", F.size("embedding")).join(F.broadcast(kinds), ["label", "length"])
    # Three times the share wanted, by hash, holds enough in practice; the first of each label always stays.
    share = F.pmod(F.xxhash64("class_id"), F.lit(1_000_000)) / 1_000_000
    few = drawn.where(share <= 3 * wanted / F.col("n") + 20 / F.col("n")).select(
        "label", "length", F.struct(F.xxhash64("class_id").alias("order"), "embedding").alias("entry"), wanted.alias("wanted")
    )
    chosen = few.groupBy("label", "length", "wanted").agg(F.array_sort(F.collect_list("entry")).alias("entries"))
    rows = chosen.select("label", "length", F.slice("entries", 1, F.col("wanted").cast("int"))["embedding"].alias("pivots")).collect()
    return {(r["label"], r["length"]): unit_rows(pd.Series(r["pivots"])) for r in rows}


def deal_to_cells(classes: DataFrame, pivots: dict[tuple, np.ndarray], radius: float) -> DataFrame:
    """Each vector once in its own cell (``own``) and as a copy in every cell within ``radius``."""
    everywhere = classes.sparkSession.sparkContext.broadcast(pivots)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (label, length), rows in batch.groupby(["label", batch["embedding"].map(len)]):
                centres = everywhere.value.get((label, length))
                units = unit_rows(rows["embedding"])
                if centres is None:
                    centres = np.eye(1, length)
                squares = np.maximum(2 - 2 * units @ centres.T, 0)
                nearest = squares.argmin(axis=1)
                between = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))[nearest]
                gap = squares - squares[np.arange(len(rows)), nearest][:, None]
                reach = gap <= 2 * between * (radius + _ROUNDING) + _ROUNDING
                row, cell = np.nonzero(reach)
                yield pd.DataFrame(
                    {
                        "label": rows["label"].to_numpy()[row],
                        "length": length,
                        "cell": cell,
                        "own": cell == nearest[row],
                        "class_id": rows["class_id"].to_numpy()[row],
                        "copies": rows["copies"].to_numpy()[row],
                        "embedding": rows["embedding"].to_numpy()[row],
                    }
                )

    kind = classes.schema["label"].dataType.simpleString()
    element = classes.schema["embedding"].dataType.simpleString()
    return classes.mapInPandas(
        deal, f"label {kind}, length int, cell int, own boolean, class_id long, copies long, embedding {element}"
    )


def join_cell(least_cosine: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Compare the vectors of two slices of a cell; a pair of slices of which both are one is compared within."""

    def joined(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("class_id", ignore_index=True)
        units, copies, own = unit_rows(rows["embedding"]), rows["copies"].to_numpy(), rows["own"].to_numpy()
        side, within = rows["slice"].to_numpy(), rows["low"].iloc[0] == rows["high"].iloc[0]
        counts, roots = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
        for at in range(0, len(rows), _ROWS):
            near = units[at : at + _ROWS] @ units.T >= least_cosine
            if not within:
                near &= side[at : at + _ROWS, None] != side
            left, right = np.nonzero(near)
            left += at
            other = left != right
            left, right = left[other], right[other]
            counts += np.bincount(left, copies[right], len(rows)).astype(np.int64)
            roots = merge(roots, left, right)
        ids = rows["class_id"].to_numpy()
        linked = np.flatnonzero(roots != np.arange(len(rows)))
        counted = np.flatnonzero(own & (counts > 0))
        return pd.DataFrame(
            {
                "a": np.concatenate((ids[counted], ids[linked])),
                "b": np.concatenate((ids[counted], ids[roots[linked]])),
                "n": np.concatenate((counts[counted], np.zeros(len(linked), dtype=np.int64))),
            }
        )

    return joined


def class_links(classes: DataFrame, least_cosine: float, folder: str) -> DataFrame:
    """Links ``a, b`` that connect near vectors, and with ``a = b`` the copies ``n`` that ``a`` is linked to."""
    spark = classes.sparkSession
    cells = deal_to_cells(classes, choose_pivots(classes), (2 - 2 * least_cosine) ** 0.5)
    cells.write.parquet(f"{folder}/cells")
    cells = spark.read.parquet(f"{folder}/cells")
    key = ["label", "length", "cell"]
    slices = cells.groupBy(*key).agg(F.ceil(F.count("*") / SLICE_VECTORS).alias("slices"))
    part = F.pmod(F.xxhash64("class_id"), F.col("slices"))
    others = F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1)
    pairs = F.transform(others, lambda o: F.struct(F.least("slice", o).alias("low"), F.greatest("slice", o).alias("high")))
    dealt = cells.join(broadcast_if_small(slices), key).withColumn("slice", part).select("*", F.inline(pairs))
    return dealt.groupBy(*key, "low", "high").applyInPandas(join_cell(least_cosine), "a long, b long, n long")


def near_duplicates(vectors: DataFrame, least_cosine: float = LEAST_COSINE, folder: str | None = None) -> DataFrame:
    """Links between vectors of the same label with a cosine of at least ``least_cosine``.

    ``vectors`` needs ``vec_id`` (unique), ``embedding`` and ``label``; other columns are
    ignored.  Returns one row per row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest ``vec_id`` reachable, itself included) and ``kept`` (whether
    it is that one).  Rows that :func:`distinct_vectors` leaves out link with nothing.  Vectors
    of different length never link.
    """
    spark = vectors.sparkSession
    folder = folder or work_area(spark, "embeddings")
    vectors = vectors.select("vec_id", "embedding", "label")
    distinct_vectors(vectors).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    class_links(classes, least_cosine, folder).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    counts = links.where("a = b").groupBy(F.col("a").alias("class_id")).agg(F.sum("n").alias("n"))
    groups = connected_components(links.where("a != b").select("a", "b"), f"{folder}/components")
    judged = (
        classes.join(counts, "class_id", "left")
        .join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select(
            F.col("label").alias("of_label"),
            F.col("embedding").alias("of_embedding"),
            (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
            F.coalesce("component", "class_id").alias("component_id"),
        )
    )
    same = (F.col("label") == F.col("of_label")) & (F.col("embedding") == F.col("of_embedding"))
    component = F.coalesce("component_id", "vec_id")
    return vectors.join(judged, same, "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return near_duplicates(read_table(spark, data_dir, "embeddings"))
