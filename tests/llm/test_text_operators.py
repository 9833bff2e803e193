"""Text operators against plain Python over small made-up rows, odd ones included."""

import random
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from larkspur.llm import decontamination, language_model, licenses, mixing, simhash, toxicity

WORDS = [a + b for a in "ba be bi do du".split() for b in "ka ke lo mi".split()]
DOCS = "doc_id long, text string, source string, item_id string, size string"


def made_up_texts(n, seed=3):
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(5, 80))) for _ in range(n)]
    texts += [texts[0], texts[0] + " extra", texts[1].upper(), None, "", " \t\n", "É ÉCOLE école", "one", "word " * 3000]
    return texts


def documents(spark, texts):
    """Documents with a null id, a repeated row and columns named like the operators' own."""
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, texts[0], "s1", None, None), rows[2], rows[2]], DOCS)


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_contamination_agrees_with_a_search_of_every_window(spark):
    texts = made_up_texts(60)
    words = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t)) for t in texts]
    items = [(1, " ".join(words[3][:20])), (2, " ".join(words[4][2:9])), (3, "one"), (10, "ONE!"), (5, None), (6, "..."), (None, "école")]
    items += [(7, "word " * 15), (8, "word " * 15)]
    windows = {}
    for item, text in items:
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        width = min(13, len(found))
        for at in range(len(found) - width + 1 if found else 0):
            windows.setdefault(tuple(found[at : at + width]), set()).add(item)
    rows = decontamination.contamination(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(rows) == len(texts) + 3
    for row in rows:
        own = words[row.doc_id or 0]
        hit, named = set(), set()
        for width in {len(w) for w in windows}:
            for at in range(len(own) - width + 1):
                if tuple(own[at : at + width]) in windows:
                    hit.update(range(at, at + width))
                    named |= windows[tuple(own[at : at + width])]
        expected = sorted(str(i) for i in named if i is not None)
        assert (row.n_words, row.n_hit, row.item_ids) == (len(own), len(hit), expected)


def test_contamination_of_empty_tables(spark):
    docs, items = documents(spark, ["a b", None, "c"]), spark.createDataFrame([], "item_id long, text string")
    assert {r.n_hit for r in decontamination.contamination(docs, items).collect()} == {0}
    assert decontamination.contamination(docs.limit(0), items).count() == 0


@pytest.mark.parametrize(("most", "sent"), [(100, True), (99, False)])
def test_a_document_with_many_meeting_points_is_not_broadcast(spark, monkeypatch, most, sent):
    monkeypatch.setattr(decontamination, "BROADCAST_MEETINGS", most)
    phrases = decontamination.benchmark_phrases(spark.createDataFrame([(9, "word")], "item_id long, text string"))
    phrases = phrases.withColumn("windows", F.array(F.struct(F.lit(0).alias("start"), F.array(F.lit(0)).alias("places"))))
    meetings = spark.range(100).select(F.lit(1).alias("doc_id"), F.col("id").alias("item_start")).crossJoin(phrases.select("item_key"))
    found = decontamination.meetings_by_document(meetings, phrases)
    assert found._jdf.queryExecution().analyzed().toString().startswith("ResolvedHint") == sent
    assert [len(r.meetings) for r in found.collect()] == [100]


@pytest.mark.parametrize(("slop", "expected"), [(0, {1}), (1, {1, 2}), (5, {1, 2, 3})])
def test_proximity_matches_allow_displaced_terms(spark, tmp_path, slop, expected):
    docs = [(1, "x alpha beta gamma"), (2, "alpha y beta gamma"), (3, "alpha y y y y gamma beta"), (4, "gamma " + "y " * 30 + "alpha beta")]
    phrases = decontamination.benchmark_phrases(spark.createDataFrame([(9, "alpha beta gamma")], "item_id long, text string"))
    terms = decontamination.write_terms(phrases, f"{tmp_path}/terms")
    postings = decontamination.write_postings(spark.createDataFrame(docs, "doc_id long, text string"), terms, f"{tmp_path}/postings")
    phrases = decontamination.search_windows(phrases, terms, postings, rarest=3)
    shifted = decontamination.shifted_postings(phrases, terms, postings)
    assert {r.doc_id for r in decontamination.proximity_matches(phrases, shifted, slop).collect()} == expected


def test_contamination_is_the_same_without_broadcasts(spark, monkeypatch):
    texts = made_up_texts(50)
    items = [(1, " ".join(texts[3].split()[:15])), (2, "ba"), (3, texts[0]), (4, texts[4].replace(" ", " word ", 1))]
    items = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, texts)
    found = sorted(map(repr, decontamination.contamination(docs, items, slop=1).collect()))
    monkeypatch.setattr(decontamination, "BROADCAST_MEETINGS", 0)
    monkeypatch.setattr(decontamination, "broadcast_if_small", lambda df: df)
    assert sorted(map(repr, decontamination.contamination(docs, items, slop=1).collect())) == found
    near = {r.doc_id: r.near_item_ids for r in decontamination.contamination(docs, items, slop=1).collect()}
    assert "4" in near[4] and "1" in near[3] and near[len(texts) - 5] == []


@pytest.mark.parametrize("slots", [1, 7])
def test_mix_keeps_its_targets_with_any_number_of_slots(spark, monkeypatch, slots):
    monkeypatch.setattr(mixing, "LEAST_SLOTS", slots)
    monkeypatch.setattr(mixing, "SHARD_WORDS", 50)
    rows = mixing.mix(documents(spark, made_up_texts(90))).collect()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2 * mixing.BLOCK_WORDS
        assert all(r.taken <= 2 * r.size for r in own)


def test_near_duplicates_agree_with_all_pairs(spark):
    texts = made_up_texts(120)
    prints = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    component = list(range(len(texts)))
    for _ in component:
        for i, a in enumerate(prints):
            component[i] = min(component[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    for row in simhash.near_duplicates(documents(spark, texts)).collect():
        assert row.fingerprint % (1 << 64) == prints[row.doc_id or 0]
        assert row.component_id == component[row.doc_id or 0]


def test_crowded_buckets_are_split_without_losing_links(spark, tmp_path):
    rng = np.random.default_rng(1)
    prints = set()
    for base in rng.integers(0, 1 << 62, size=12):
        for _ in range(60):
            prints.add(int(base) ^ sum({1 << int(k) for k in rng.integers(0, 62, size=rng.integers(0, 5))}))
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = []
    for limit in (20, 10_000):
        links = simhash.fingerprint_links(df, f"{tmp_path}/{limit}", limit=limit)
        found.append(sorted(map(tuple, simhash.connected_components(links, f"{tmp_path}/{limit}-groups").collect())))
    assert found[0] == found[1] != []


def test_seats_go_to_the_highest_quotients():
    rng = np.random.default_rng(5)
    for _ in range(50):
        weights, seats = rng.integers(0, 40, size=7).astype(float), int(rng.integers(0, 60))
        most = rng.integers(0, 20, size=7)
        expected = np.zeros(7, dtype=int)
        for _ in range(seats):
            quotients = np.where((expected < most) & (weights > 0), weights / (2 * expected + 1), -1)
            if quotients.max() > 0:
                expected[quotients.argmax()] += 1
        assert mixing.apportion(weights, seats, most).tolist() == expected.tolist()


def test_mix_meets_targets_and_takes_the_words_it_says(spark):
    docs = documents(spark, made_up_texts(300))
    rows = mixing.mix(docs).collect()
    assert len(rows) == docs.count() and all(0 <= r.taken <= 2 * r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2 * mixing.BLOCK_WORDS
    assert sum(r.taken for r in rows) == pytest.approx(1.5 * sum(r.size for r in rows), rel=0.01)
    assert sorted(map(repr, mixing.mix(docs.repartition(5)).collect())) == sorted(map(repr, rows))
    assert all(len(r.text.split()) == r.taken > 0 for r in mixing.mixed_documents(docs).collect())
    assert mixing.mix(docs.limit(0)).count() == 0


def test_counts_and_base_scores_agree_with_plain_sums(spark):
    texts = made_up_texts(80)
    rows = language_model.score_documents(documents(spark, texts)).collect()
    tokens = [(r.doc_id, [*lowered(texts[r.doc_id or 0]).encode().split(), b"\n"]) for r in rows]
    trained = [t for i, t in tokens if i is not None and zlib.crc32(str(i).encode()) % 10]
    counts = Counter(w for t in trained for w in t)
    n_train, size = sum(counts.values()), len(counts)
    for row, (_, text) in zip(rows, tokens, strict=True):
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(text), sum(counts[w] > 0 for w in text), n_train)
        assert row.base_score == pytest.approx(sum(log10((counts[w] + 0.1) / (n_train + 0.1 * (size + 1))) for w in text))


def rounded(chance):
    """A probability as the trie stores it."""
    return 10 ** (round(log10(chance) * language_model.CODES_PER_DECADE) / language_model.CODES_PER_DECADE) if chance else 0


def plain_scores(texts, trained, order, rounded=rounded):
    """Witten-Bell smoothed log10 probabilities, by dictionaries."""
    counts, grams, kinds = Counter(w for t in trained for w in t), Counter(), Counter()
    for text in trained:
        padded = [None, *text]
        grams.update(tuple(padded[i - n + 1 : i + 1]) for n in range(2, order + 1) for i in range(n - 1, len(padded)))
    total = Counter()
    for gram, n in grams.items():
        total[gram[:-1]] += n
        kinds[gram[:-1]] += 1
    for text in texts:
        padded, score = [None, *text], 0
        for i in range(1, len(padded)):
            p = (counts[padded[i]] + 0.1) / (sum(counts.values()) + 0.1 * (len(counts) + 1))
            for n in range(2, min(order, i + 1) + 1):
                gram = tuple(padded[i - n + 1 : i + 1])
                if before := total[gram[:-1]]:
                    shorter = rounded(kinds[gram[:-1]] / (before + kinds[gram[:-1]]))
                    p = (1 - shorter) * rounded(grams[gram] / before) + shorter * p
            score += log10(p)
        yield score


@pytest.mark.parametrize(("order", "shard_tokens"), [(2, 20), (3, 400), (3, 10_000_000)])
def test_scores_do_not_depend_on_the_number_of_shards(spark, order, shard_tokens):
    texts = made_up_texts(80)
    rows = language_model.score_documents(documents(spark, texts), order=order, shard_tokens=shard_tokens).collect()
    tokens = [[*lowered(texts[r.doc_id or 0]).encode().split(), b"\n"] for r in rows]
    trained = [t for r, t in zip(rows, tokens, strict=True) if not r.held_out]
    assert [r.score for r in rows] == pytest.approx(list(plain_scores(tokens, trained, order)))
    for row, text, exact in zip(rows, tokens, plain_scores(tokens, trained, order, float), strict=True):
        assert abs(row.score - exact) <= len(text) / language_model.CODES_PER_DECADE


def test_elias_fano_finds_what_it_holds():
    values = np.unique(np.random.default_rng(2).integers(0, 10_000, size=900))
    sequence, wanted = language_model.EliasFano(values, 10_000), np.arange(10_000)
    found = sequence.find(wanted, np.zeros(10_000, dtype=int), np.full(10_000, len(values)))
    assert (np.flatnonzero(found >= 0) == values).all() and (found[values] == np.arange(len(values))).all()
    assert (sequence.values() == values).all()
    beyond = sequence.find(values, np.arange(len(values)) + 1, np.full(len(values), len(values)))
    assert (beyond == -1).all()


def test_a_trie_level_answers_probabilities_and_an_empty_one_leaves_all_to_shorter_contexts():
    # Context 0 is followed by 1 (three times) and 4 (once), context 2 by 0; context 1 is unknown.
    contexts, successors = np.array([0, 0, 0, 1, 2]), np.array([1, 4, 2, 1, 0])
    level = language_model.Level(np.array([1, 4, 10]), np.array([3, 1, 2]), np.array([4, 0, 2]), 5)
    chances, weights = map(language_model.decode_chances, level.look_up(contexts, successors))
    assert chances == pytest.approx([3 / 4, 1 / 4, 0, 0, 1], rel=1.2 / language_model.CODES_PER_DECADE)
    assert weights == pytest.approx([2 / 6, 2 / 6, 2 / 6, 1, 1 / 3], rel=1.2 / language_model.CODES_PER_DECADE)
    nothing = np.zeros(0, dtype=int)
    chances, weights = map(language_model.decode_chances, language_model.Level(nothing, nothing, np.zeros(3, dtype=int), 5).look_up(contexts, successors))
    assert not chances.any() and (weights == 1).all()


def test_licenses_are_found_with_coverage_and_span(spark):
    mit = licenses.TEMPLATES["MIT"].replace("restriction,", "any restriction").replace("free of charge,", "")
    texts = ["foo bar " + mit + " end", "x\nReleased under the MIT License.\ny", "a license to be under", None, ""]
    found = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, texts)).where("doc_id is not null").collect()}
    assert set(found) == {0, 1}
    assert found[0].license == "MIT" and 0.9 < found[0].coverage < 1 and found[0].start == 2
    assert (found[1].license, found[1].coverage, found[1].start, found[1].end) == ("MIT notice", 1.0, 1, 6)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Licensed under CC BY 4.0.", "CC-BY-4.0 notice"),
        ("Licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0 notice"),
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0 notice"),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "CC-BY-4.0 notice"),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", "CC-BY-SA-3.0 notice"),
        ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0 notice"),
        ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0 notice"),
        ("This work is licensed under the GNU Lesser General Public License v2.1", "LGPL-2.1 notice"),
        ("This work is licensed under the GNU General Public License.", "GPL notice"),
        ("Licensed under the Mozilla Public License, Version 2.0.", "MPL-2.0 notice"),
        ("Licensed under the Apache License 2.0", "Apache-2.0 notice"),
        ("Released under the BSD License.", "BSD notice"),
        ("Released under the Sample License.", None),
        ("The MIT License (MIT)", "MIT notice"),
        ("SPDX-License-Identifier: MIT", "MIT identifier"),
        ("SPDX-License-Identifier: MIT-0", "MIT-0 identifier"),
        ("GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007", "GPL-3.0 title"),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy", None),
    ],
)
def test_notices_are_told_from_their_siblings(text, expected):
    found = licenses.find_licenses(f"some words {text} More words", licenses.index_templates(licenses.TEMPLATES), 0.8)
    assert [f[0] for f in found] == ([expected] if expected else [])


def test_passages_are_those_of_aligning_every_template_everywhere(monkeypatch):
    rng = random.Random(7)
    index = licenses.index_templates(licenses.TEMPLATES)
    texts = []
    for license_, text in licenses.LICENSE_TEXTS.items():
        for loss in (0.0, 0.08, 0.5):
            words = [w for w in text.split() if rng.random() >= loss]
            texts.append((license_ if loss < 0.5 else None, " ".join(rng.choices(WORDS, k=9) + words + rng.choices(WORDS, k=9))))
    found = [licenses.find_licenses(text, index, 0.8) for _, text in texts]
    assert [[f[0] for f in passages] for passages in found] == [[license_] if license_ else [] for license_, _ in texts]
    everywhere = lambda numbers, _: {n: set(range(-3, len(numbers))) for n in range(len(index.templates))}
    monkeypatch.setattr(licenses, "candidate_starts", everywhere)
    for (_, text), passages in list(zip(texts, found, strict=True))[::4]:
        assert licenses.find_licenses(text, index, 0.8) == passages


def test_long_texts_are_winnowed():
    index = licenses.index_templates({"MIT": licenses.TEMPLATES["MIT"]})
    runs = sum(map(len, index.places[licenses.SHINGLE].values()))
    assert runs < 0.75 * len(index.templates[0].words)


def test_short_notices_are_found_with_a_word_lost():
    made_up = licenses.TEMPLATES | {"Sample": "Take whatever seems useful"}
    index = licenses.index_templates(made_up, 0.75)
    for text, expected in (("Released under MIT License", "MIT notice"), ("Take whatever looks useful", "Sample")):
        assert [f[0] for f in licenses.find_licenses(text, index, 0.75)] == [expected]


def test_toxicity_is_learnt_from_labels(spark):
    rng = random.Random(4)
    made_up_insults = ["grobnik", "zorfbag"]  # invented for the test
    texts = [" ".join(rng.choices(WORDS, k=40)) + (" " + rng.choice(made_up_insults)) * (i % 4 == 0) for i in range(400)]
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(200)] + [(300, None, 1), (None, 1, 0)], "doc_id long, quality int, toxic int")
    judged = {r.doc_id: r.p_toxic > 0.5 for r in toxicity.classify(docs, toxicity.fit_chain(docs, labels)).collect() if r.doc_id is not None}
    held_out = range(200, 400)
    assert sum(judged[i] == (i % 4 == 0) for i in held_out) >= 0.97 * len(held_out)
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == docs.count()


