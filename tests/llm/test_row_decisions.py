"""Filters and mixes judge every row by itself and leave all other columns as they are."""

import random

from larkspur.llm import decontamination, mixing, simhash, toxicity, url_filter

# Columns named like those that the operators use themselves.
CLASHING = "_row long, _order string, _at string, _name string, _shard int, _of string, address string, token string, rule_verdict int"
SCHEMA = f"doc_id long, text string, source string, url string, {CLASHING}"


def _documents(spark, rows):
    return spark.createDataFrame([(*r, "s", f"http://x{i}.org/", i, "o", "a", "n", 3, "f", "ad", "t", 4) for i, r in enumerate(rows)], SCHEMA)


def _texts(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)


def test_one_of_several_equal_rows_stays(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (1, "a b c d e f"), (None, "quite another text"), (7, None), (8, "")]
    docs = _documents(spark, rows)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text or "") for r in kept.collect()) == ["", "a b c d e f", "quite another text"]
    assert simhash.keep_one_per_group(docs.limit(0)).count() == 0


def test_benchmark_passages_go_with_and_without_an_id(spark):
    item = "which of these five made up words is the longest one of all"
    rows = [(1, item), (1, "clean text"), (None, f"see: {item}"), (None, "more clean text"), (3, None)]
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert _texts(decontamination.drop_contaminated(_documents(spark, rows), items)) == sorted([rows[1], rows[3], rows[4]], key=repr)


def test_toxic_rows_go_with_and_without_an_id(spark):
    rng = random.Random(3)
    words = "bread lamp river stone cloud paper green window".split()
    # An invented insult marks the toxic rows.
    texts = [" ".join(rng.choices(words, k=30)) + " grobnik" * (i % 3 == 0) for i in range(240)]
    rows = [(i if i < 200 else None, t) for i, t in enumerate(texts)]
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(150)], "doc_id long, quality int, toxic int")
    kept = toxicity.drop_toxic(_documents(spark, rows), labels)
    assert _texts(kept) == sorted((r for i, r in enumerate(rows) if i % 3), key=repr)


def test_clashing_columns_come_back_unchanged(spark):
    docs = _documents(spark, [(i, "one two three four") for i in range(9)])
    for found in (mixing.mix(docs), url_filter.judge_urls(docs)):
        assert sorted(map(repr, found.select(docs.columns).collect())) == sorted(map(repr, docs.collect()))
