"""Made-up web pages whose parts are known, to teach a classifier what main text looks like.

Every page is put together from common parts in changing order, nesting and naming.  Parts are
marked with a ``data-part`` attribute, which is read as the label only.
"""

from __future__ import annotations

import random

# Tags and attribute names that web pages commonly give to each part.
PARTS = {
    "menu": ("nav div ul", "nav menu navbar navigation topnav breadcrumb toc pagination tabs links skip"),
    "header": ("header div", "header masthead topbar logo site branding toolbar"),
    "footer": ("footer div", "footer copyright colophon legal bottom imprint"),
    "sidebar": ("aside div section", "sidebar widget related trending recommended rail secondary popular more teaser"),
    "notice": ("div section aside", "cookie consent notice alert gdpr popup modal newsletter subscribe banner paywall"),
    "advert": ("div aside section", "ad ads advert advertisement sponsor sponsored promo adsense"),
    "form": ("form div", "form login search signup contact register"),
    "comments": ("section div ol", "comments comment replies reply discussion respond thread reviews"),
    "main": ("article main div section", "article content post entry story main body text page"),
}
_BEFORE = ("menu", "header", "notice", "advert", "form", "sidebar")
_AFTER = ("sidebar", "comments", "advert", "footer", "menu", "notice", "form")
_HEADINGS = ("h2", "h3", "h4")
_SYLLABLES = "ka lo mi ten ra su del or in est va po".split()


def _words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


def _prose(rng: random.Random) -> str:
    sentences = rng.choice((1, 1, 2, 4, 8))
    return " ".join(_words(rng, rng.choice((1, 2, 6, 12, 20))).capitalize() + rng.choice("...!?") for _ in range(sentences))


def _links(rng: random.Random) -> str:
    items = [f'<a href="/x">{_words(rng, rng.randint(1, 6))}</a>' for _ in range(rng.randint(2, 9))]
    return rng.choice(("<ul>{}</ul>", "<p>{}</p>")).format(rng.choice(("", " ")).join(f"<li>{i}</li>" for i in items))


def _filling(rng: random.Random, part: str) -> str:
    paragraphs = lambda most: "".join(f"<p>{_prose(rng)}</p>" for _ in range(rng.randint(1, most)))
    if part == "main":
        blocks = [f"<h1>{_words(rng, rng.randint(2, 14))}</h1>"] if rng.random() < 0.7 else []
        for _ in range(rng.choice((1, 2, 4, 8, 16))):
            kind = rng.random()
            if kind < 0.06:
                blocks.append("<{0}>{1}</{0}>".format(rng.choice(_HEADINGS), _words(rng, 3)))
            elif kind < 0.1:
                blocks.append(f"<ul><li>{_prose(rng)}</li><li>{_words(rng, 4)}</li></ul>")
            elif kind < 0.13:
                blocks.append(f"<blockquote>{_prose(rng)}</blockquote>")
            elif kind < 0.16:
                blocks.append(_part(rng, rng.choice(("advert", "sidebar", "notice", "form"))))
            else:
                link = f' <a href="/y">{_words(rng, 2)}</a>' if rng.random() < 0.2 else ""
                blocks.append(f"<p>{_prose(rng)}{link}</p>")
        return "".join(blocks)
    if part == "form":
        return f'<label>{_words(rng, 2)}</label><input name="q"><button>{_words(rng, 1)}</button>' + (paragraphs(1) if rng.random() < 0.3 else "")
    if part == "comments":
        one = lambda: f"<div><b>{_words(rng, 2)}</b> {_words(rng, 2)}</div>{paragraphs(2)}"
        return "<{0}>{1}</{0}>".format(rng.choice(_HEADINGS), _words(rng, 2)) + "".join(f"<div>{one()}</div>" for _ in range(rng.randint(1, 6)))
    if part == "menu":
        return _links(rng)
    return rng.choice((_links, _prose, lambda r: _words(r, r.randint(1, 12)), lambda _: paragraphs(2), lambda r: _links(r) + _prose(r)))(rng)


def _part(rng: random.Random, part: str) -> str:
    tags, names = (choice.split() for choice in PARTS[part])
    tag = rng.choice(tags)
    # Parts in plain containers mostly carry a telling name; others may do without.
    plain = tag in ("div", "section", "ul", "ol")
    name = ""
    if rng.random() < ((0.7 if part == "main" else 0.97) if plain else 0.3):
        name = f' {rng.choice(("class", "class", "id"))}="{rng.choice(("", "", "site-", "page_"))}{rng.choice(names)}{rng.choice(("", "", "-box", " wide"))}"'
    return f'<{tag}{name} data-part="{part}">{_filling(rng, part)}</{tag}>'


def labelled_page(seed: int) -> str:
    """One page; about one in thirty has no main text."""
    rng = random.Random(seed)
    parts = rng.sample(_BEFORE, rng.randint(0, 3))
    parts += ["main"] if rng.random() < 0.97 else []
    parts += rng.sample(_AFTER, rng.randint(0, 4))
    inside = "".join(_part(rng, p) for p in parts)
    for _ in range(rng.choice((0, 0, 1, 2))):
        inside = f'<div class="{rng.choice(("wrapper", "container", "row", "page", "layout"))}">{inside}</div>'
    return f"<html><head><title>{_words(rng, 4)}</title></head><body>{inside}</body></html>"
