"""Main text of pages: held-out accuracy, consistent choices, odd pages."""

import itertools

import numpy as np
import pytest

from larkspur.llm import boosting, main_text
from larkspur.llm.page_layouts import labelled_page

# A made-up page with most kinds of parts around and inside its article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<header class="site-header"><a href="/">Site</a></header><nav><ul><li><a href="/a">One</a><li><a href="/b">Two</a></ul></nav>
<div class="cookie-notice"><p>We use cookies. Do you accept them?</p><button>Yes</button></div>
<div id="content"><h1>On  bread &amp; butter</h1><p>Bread is baked. It is <b>warm</b>,<br>and soft.<script>var a="<p>no</p>";</script> Good.
<p>Yes.<div class="ad">Buy our knives now.</div><p>Butter is spread on it, as everyone who has had breakfast knows.</p></div>
<aside class="sidebar"><ul><li><a href="/c">Most read: jam</a></li></ul></aside>
<form class="search"><label>Find</label><input name="q"></form>
<section class="comments"><h3>Comments</h3><div><b>Ann</b> today<p>I like bread too. Thank you.</p></div></section>
<footer>&copy; Site</footer>"""
ARTICLE = """On bread & butter

Bread is baked. It is warm, and soft. Good.

Yes.

Butter is spread on it, as everyone who has had breakfast knows."""


@pytest.fixture(scope="module")
def extractor():
    return main_text.fit_extractor()


def test_article_without_its_surroundings(spark, extractor):
    pages = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (None, "u", PAGE), (1, "u", PAGE), (4, "u", "<p>"), (5, "u", "</div>" * 9)]
    df = spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, text int")
    rows = main_text.extract_text(df, extractor).collect()
    assert sorted((r.page_id or 0, r.text) for r in rows) == [(0, ARTICLE), (1, ARTICLE), (1, ARTICLE), (2, ""), (3, ""), (4, ""), (5, "")]
    assert all(r.n_chars == len(r.text) for r in rows)
    assert main_text.extract_text(df.limit(0), extractor).count() == 0


def test_very_long_and_deep_pages(extractor):
    inside = "<p>One more sentence, which is long enough to be read.</p>" * 20_000
    page = main_text.Page("<body>" + "<div>" * 3_000 + f"<article>{inside}")
    kept = main_text.decide(page, extractor.trees.log_odds(main_text.node_features(page, extractor.weights)))
    assert page.blocks(kept).count("One more sentence") == 20_000


def test_unseen_layouts(extractor):
    wrong = runs = 0
    for seed in range(10**6, 10**6 + 300):
        page = main_text.Page(labelled_page(seed))
        kept = main_text.decide(page, extractor.trees.log_odds(main_text.node_features(page, extractor.weights)))
        text = np.array([t is not None for t in page.text])
        wrong += int(((kept != main_text.holds_main(page)) & text).sum())
        runs += int(text.sum())
    assert wrong < 0.01 * runs


def test_choice_is_the_most_likely_without_contradictions():
    rng = np.random.default_rng(5)
    for _ in range(30):
        page = main_text.Page("<div><p>a<p>b</div><div><div><p>c</div>d</div>")
        odds = rng.normal(size=len(page.parent)) * 2
        score = {True: -np.logaddexp(0, -odds), False: -np.logaddexp(0, odds)}

        def fits(kept):
            holds = [page.text[i] is not None and kept[i] for i in range(len(kept))]
            for i in range(len(kept) - 1, 0, -1):
                holds[page.parent[i]] |= holds[i]
            return holds == list(kept)

        choices = [c for c in itertools.product((False, True), repeat=len(odds)) if fits(c)]
        best = max(choices, key=lambda c: sum(score[k][i] for i, k in enumerate(c)))
        assert main_text.decide(page, odds).tolist() == list(best)


def test_boosted_trees_learn_a_rule_of_two_features():
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(3_000, 3))
    truth = (rows[:, 0] > 0) ^ (rows[:, 2] > 0.5)
    trees = boosting.fit(rows[:2_000], truth[:2_000].astype(float))
    assert ((trees.log_odds(rows[2_000:]) > 0) == truth[2_000:]).mean() > 0.95
