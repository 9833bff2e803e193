"""Benchmark decontamination: find benchmark passages in training documents by phrase search.

The documents' words are kept as a positional inverted index: one posting ``(term, doc_id,
position)`` for each word that some benchmark item uses, and one end posting that carries each
document's length.  A phrase is searched from its rarest terms.  Each posting, shifted by the
term's place in the item, names where the item would have to start; where the shifted lists of
a window's rarest terms meet, the stored words of the document decide.

All steps are DataFrame expressions.  The shuffles carry term counts, meeting points and the
few documents that have any, not the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.filtering import drop_texts
from larkspur.llm.text import ascii_lower, cased_words, words
from larkspur.operators.joins import broadcast_if_small
from larkspur.sources.files import work_area
from larkspur.sources.tables import read_table

WINDOW_WORDS = 13
RAREST_TERMS = 2
# How many words out of place the terms of a proximity match may be.
SLOP = 2
# A document is contaminated when at least one word in so many lies in a benchmark window.
HIT_SHARE = 20
# Most meeting points that travel to every executor with their item's words, about 1 kB each.
BROADCAST_MEETINGS = 50_000
END = ""


def benchmark_phrases(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row per distinct wording: ``item_key``, ``item_ids``, ``item_words`` and ``width``.

    ``width`` is the length of the item's windows: ``window_words``, or the whole item when it
    is shorter.  Items without words are left out.  Items that say the same share one row.
    """
    return (
        items.select("item_id", words(F.col("text")).alias("item_words"))
        .where(F.size("item_words") > 0)
        .groupBy("item_words")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("item_key", F.sha2(F.array_join("item_words", " "), 256))
        .withColumn("width", F.least(F.size("item_words"), F.lit(window_words)))
    )


def write_terms(phrases: DataFrame, path: str) -> DataFrame:
    """Number the terms of the phrases and the end mark, and store them as ``term, term_id``."""
    end = phrases.sparkSession.range(1).select(F.lit(END).alias("term"))
    terms = phrases.select(F.explode("item_words").alias("term")).distinct().unionByName(end)
    terms.withColumn("term_id", F.monotonically_increasing_id()).write.parquet(path)
    return phrases.sparkSession.read.parquet(path)


def write_postings(docs: DataFrame, terms: DataFrame, path: str) -> DataFrame:
    """Store the positional index of ``docs`` for ``terms`` and return it.

    Columns: ``term_id``, ``doc_id``, ``position``.  The end posting of a document has the end
    mark as its term and the document's number of words as its position.
    """
    placed = docs.select("doc_id", F.posexplode(F.array_append(cased_words(F.col("text")), END)).alias("position", "word"))
    postings = placed.withColumn("term", ascii_lower(F.col("word"))).join(broadcast_if_small(terms), "term")
    postings.select("term_id", "doc_id", "position").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def search_windows(phrases: DataFrame, terms: DataFrame, postings: DataFrame, rarest: int = RAREST_TERMS) -> DataFrame:
    """Add ``windows`` to the phrases: each window's start and the places of its rarest terms."""
    counts = terms.join(postings.groupBy("term_id").count(), "term_id", "left")
    placed = phrases.select("item_key", F.posexplode("item_words").alias("place", "term"))
    ranked = (
        placed.join(counts, "term")
        .groupBy("item_key")
        .agg(F.array_sort(F.collect_list(F.struct("place", F.coalesce("count", F.lit(0)).alias("count")))).alias("ranked"))
    )

    def window(start: Column) -> Column:
        by_count = F.transform(
            F.slice("ranked", start + 1, F.col("width")), lambda t: F.struct(t["count"].alias("count"), t["place"].alias("place"))
        )
        return F.struct(start.alias("start"), F.slice(F.array_sort(by_count), 1, rarest)["place"].alias("places"))

    starts = F.sequence(F.lit(0), F.size("item_words") - F.col("width"))
    return phrases.join(ranked, "item_key").withColumn("windows", F.transform(starts, window)).drop("ranked")


def shifted_postings(phrases: DataFrame, terms: DataFrame, postings: DataFrame) -> DataFrame:
    """Postings of the phrases' rarest terms with the document position at which the item would start."""
    places = phrases.select("item_key", "item_words", F.explode(F.array_distinct(F.flatten("windows.places"))).alias("place"))
    wanted = places.select("item_key", "place", F.get("item_words", F.col("place")).alias("term"))
    wanted = wanted.join(terms, "term").drop("term")
    return postings.join(broadcast_if_small(wanted), "term_id").select(
        "doc_id", "item_key", "place", (F.col("position") - F.col("place")).alias("item_start")
    )


def exact_meetings(phrases: DataFrame, shifted: DataFrame) -> DataFrame:
    """Where all rarest terms of some window agree on the item's start: ``doc_id, item_key, item_start``."""
    met = shifted.groupBy("doc_id", "item_key", "item_start").agg(F.collect_set("place").alias("found"))
    windows = phrases.select("item_key", "windows")
    complete = F.exists("windows", lambda w: F.size(F.array_except(w["places"], F.col("found"))) == 0)
    return met.join(broadcast_if_small(windows), "item_key").where(complete).select("doc_id", "item_key", "item_start")


def proximity_matches(phrases: DataFrame, shifted: DataFrame, slop: int) -> DataFrame:
    """Documents that hold a window's rarest terms, each at most ``slop`` words out of place.

    Returns distinct ``doc_id, item_key``.  With ``slop=0`` the terms must be exactly in place.
    Starts are grouped by ranges of ``2 * slop + 1`` that overlap by half, so any start and
    all starts within ``slop`` of it share a group.
    """
    span = 2 * slop + 1
    cell = F.floor(F.col("item_start") / span)
    near = shifted.withColumn("cell", F.explode(F.array(cell - 1, cell, cell + 1) if slop else F.array(cell)))
    found = near.groupBy("doc_id", "item_key", "cell").agg(F.collect_set(F.struct("place", "item_start")).alias("found"))

    def complete(window: Column) -> Column:
        return F.exists(
            "found",
            lambda first: (first["place"] == window["places"][0])
            & F.forall(
                window["places"],
                lambda place: F.exists(
                    "found",
                    lambda other: (other["place"] == place) & (F.abs(other["item_start"] - first["item_start"]) <= slop),
                ),
            ),
        )

    windows = phrases.select("item_key", "windows")
    return found.join(broadcast_if_small(windows), "item_key").where(F.exists("windows", complete)).select("doc_id", "item_key").distinct()


def meetings_by_document(meetings: DataFrame, phrases: DataFrame) -> DataFrame:
    """The ``phrases`` that each document, ``met_id``, may hold, and its ``meetings``: a phrase's place in that list and a possible start.

    They are marked for broadcast by the number of meetings: few documents can have very many of them.
    """

    def of_phrase(phrase: Column, place: Column) -> Column:
        return F.transform(phrase["item_starts"], lambda s: F.struct(place.alias("phrase"), s.alias("item_start")))

    starts = meetings.groupBy("doc_id", "item_key").agg(F.collect_list("item_start").alias("item_starts"))
    found = (
        starts.join(broadcast_if_small(phrases), "item_key")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("item_starts", "item_ids", "item_words", "width", "windows")).alias("phrases"))
        .select(
            F.col("doc_id").alias("met_id"),
            F.transform("phrases", lambda p: p.dropFields("item_starts")).alias("phrases"),
            F.flatten(F.transform("phrases", of_phrase)).alias("meetings"),
        )
    )
    return F.broadcast(found) if meetings.count() <= BROADCAST_MEETINGS else found


def _spans(doc_words: Column, phrase: Column, item_start: Column) -> Column:
    """The document spans ``[start, end)`` of the item's windows that stand there word for word."""
    width = phrase["width"]

    def holds(window: Column) -> Column:
        at = item_start + window["start"]
        there = F.slice(doc_words, F.greatest(at, F.lit(0)) + 1, width)
        return (at >= 0) & (there == F.slice(phrase["item_words"], window["start"] + 1, width))

    starts = F.transform(F.filter(phrase["windows"], holds), lambda w: item_start + w["start"])
    return F.transform(starts, lambda s: F.struct(s.alias("start"), (s + width).alias("end")))


def _covered(spans: Column) -> Column:
    """How many positions the sorted spans cover together."""
    empty = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("covered"))

    def add(total: Column, span: Column) -> Column:
        new = F.greatest(span["end"] - F.greatest(span["start"], total["end"]), F.lit(0))
        return F.struct(F.greatest(total["end"], span["end"]).alias("end"), (total["covered"] + new).alias("covered"))

    return F.aggregate(spans, empty, add, lambda total: total["covered"])


def contamination(
    docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, slop: int | None = None, folder: str | None = None
) -> DataFrame:
    """Which benchmark windows each document repeats.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other
    columns are ignored.  Returns one row per row of ``docs``: ``doc_id``, ``n_words``,
    ``n_hit`` (words inside any matching window), ``item_ids`` (items with matching windows,
    ascending as text) and ``spans`` (the matching windows as word positions).  With ``slop``
    there is also ``near_item_ids``: items of which some window's rarest terms are there, each at
    most ``slop`` words out of place (see :func:`proximity_matches`).

    NULL and empty texts have no words and match nothing.  Rows that share a ``doc_id``, or
    have none, are judged one by one.  A matching item without an id marks words but is not
    listed.  An empty ``items`` matches nothing; an empty ``docs`` gives no rows.
    """
    spark = docs.sparkSession
    folder = folder or work_area(spark, "decontamination")
    benchmark_phrases(items, window_words).write.parquet(f"{folder}/phrases")
    phrases = spark.read.parquet(f"{folder}/phrases")
    terms = write_terms(phrases, f"{folder}/terms")
    postings = write_postings(docs, terms, f"{folder}/postings")
    search_windows(phrases, terms, postings).write.parquet(f"{folder}/windows")
    phrases = spark.read.parquet(f"{folder}/windows")
    shifted_postings(phrases, terms, postings).write.parquet(f"{folder}/shifted")
    shifted = spark.read.parquet(f"{folder}/shifted")
    exact_meetings(phrases, shifted).write.parquet(f"{folder}/meetings")
    meetings = spark.read.parquet(f"{folder}/meetings")

    candidates = meetings_by_document(meetings, phrases)
    met_ids = broadcast_if_small(meetings.select(F.col("doc_id").alias("met_id")).distinct())
    same_id = F.col("doc_id").eqNullSafe(F.col("met_id"))

    def judged(doc_words: Column) -> Column:
        def spans(meeting: Column) -> Column:
            return _spans(doc_words, F.col("phrases")[meeting["phrase"]], meeting["item_start"])

        matches = F.filter(
            F.transform("meetings", lambda m: F.struct(m["phrase"].alias("phrase"), spans(m).alias("spans"))),
            lambda m: F.size(m["spans"]) > 0,
        )
        return F.struct(F.size(doc_words).cast("bigint").alias("n_words"), matches.alias("matches"))

    matching_ids = F.transform(F.array_distinct("matches.phrase"), lambda p: F.col("ids")[p])
    # The one-element array binds the words once for all meeting points of the document.
    # Only the texts of documents with meeting points are looked at again, or moved at all.
    met = (
        docs.select("doc_id", "text")
        .join(met_ids, same_id, "left_semi")
        .join(candidates, same_id)
        .select("doc_id", F.col("phrases.item_ids").alias("ids"), F.inline(F.transform(F.array(words(F.col("text"))), judged)))
        .select(
            "doc_id",
            "n_words",
            F.array_sort(F.array_distinct(F.flatten(matching_ids).cast("array<string>"))).alias("item_ids"),
            F.array_sort(F.array_distinct(F.flatten("matches.spans"))).alias("spans"),
        )
        .select("doc_id", "n_words", _covered(F.col("spans")).alias("n_hit"), "item_ids", "spans")
    )
    clean = (
        postings.join(F.broadcast(terms.where(F.col("term") == END)), "term_id")
        .join(met_ids, same_id, "left_anti")
        .select(
            "doc_id",
            F.col("position").cast("bigint").alias("n_words"),
            F.lit(0).cast("bigint").alias("n_hit"),
            F.array().cast("array<string>").alias("item_ids"),
            F.array().cast("array<struct<start:int,end:int>>").alias("spans"),
        )
    )
    found = met.unionByName(clean)
    if slop is None:
        return found
    near = proximity_matches(phrases, shifted, slop).join(broadcast_if_small(phrases.select("item_key", "item_ids")), "item_key")
    ids = F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")).cast("array<string>")))
    near = near.groupBy(F.col("doc_id").alias("met_id")).agg(ids.alias("near_item_ids"))
    nothing = F.array().cast("array<string>")
    joined = found.join(broadcast_if_small(near), same_id, "left").drop("met_id")
    return joined.withColumn("near_item_ids", F.coalesce("near_item_ids", nothing))


def is_contaminated() -> Column:
    return (F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("n_words"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's share of words that repeat benchmark windows, the verdict, and items that are nearly there."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), slop=SLOP)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        "item_ids",
        "spans",
        "near_item_ids",
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the contaminated rows; the columns stay as they are."""
    return drop_texts(docs, lambda rows: contamination(rows, items).where(is_contaminated()))
