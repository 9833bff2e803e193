"""Judge page addresses by rules, running regular expressions only where a rule can match.

Each rule is a pattern with literal tokens that any matching address must hold.  Rules are
indexed by the token that is rarest among the addresses; an address fetches candidates with its
own tokens, and only those patterns run.  The index is as large as the given rules, whatever the
number of pages, so every task holds it: one scan counts the rules' tokens, another judges.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.text import ascii_lower, set_aside
from larkspur.operators.joins import broadcast_if_small
from larkspur.sources.tables import read_table

TOKEN_BREAK = r"[^0-9A-Za-z]+"
# The cache of ``re`` itself ends at 512 patterns.
_compiled = cache(re.compile)

# Verdicts by host and path prefix; the longest fitting rule wins.
ADDRESS_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
# Words of host names that mark adult, gambling, advertising, piracy and spam sites.
BLOCKED_HOST_WORDS = (
    "ads", "adult", "bet", "bets", "betting", "casino", "casinos", "cheap-loans", "crypto-bonus", "escort", "escorts",
    "essay-writing", "free-movies", "free-spins", "gambling", "jackpot", "keygen", "nudes", "online-pharmacy", "payday-loans",
    "pills", "poker", "porn", "replica-watches", "roulette", "sex", "slot-machines", "spam", "viagra", "warez", "xxx",
)


class Rule(NamedTuple):
    """``text`` names the rule, ``tokens`` are those that every address fitting ``pattern`` holds."""

    text: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    of_host: bool


def host(url: Column) -> Column:
    return ascii_lower(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(text: str) -> tuple[str, ...]:
    return tuple(t for t in re.split(TOKEN_BREAK, text) if t)


def address_rules(rules: Iterable[tuple[str, str]]) -> list[Rule]:
    """Rules ``host/path-prefix`` with their verdicts; a rule also holds for all subdomains.

    The part behind the last slash may end inside a token of the address, so it gives none.
    """
    return [Rule(r, verdict, rf"(?:[^/]*\.)?{re.escape(r)}", _tokens(r[: r.rfind("/") + 1]), False) for r, verdict in rules]


def host_word_rules(blocked: Iterable[str]) -> list[Rule]:
    """Rules that block hosts holding one of the words, between dots, hyphens or the host's ends."""
    return [Rule(w, "block", rf"(?:[^/]*[^0-9a-z/])?{re.escape(w)}(?:[^0-9a-z]|\Z)", _tokens(w), True) for w in blocked]


def index_rules(rules: list[Rule], addresses: DataFrame) -> dict[str, list[Rule]]:
    """The rules by the one of their tokens that fewest ``address`` values hold; those without any by the empty token."""
    wanted = addresses.sparkSession.createDataFrame(sorted({(t,) for r in rules for t in r.tokens}), "token string")
    held = addresses.select(F.explode(F.array_distinct(F.split("address", TOKEN_BREAK))).alias("token"))
    counts = dict(held.join(broadcast_if_small(wanted), "token", "left_semi").groupBy("token").count().collect())
    index = defaultdict(list)
    for rule in rules:
        index[min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default="")].append(rule)
    return dict(index)


def fitting_rules(address: str, index: dict[str, list[Rule]]) -> list[Rule]:
    """The rules that fit an address, the longest first; equally long ones in text order, ``allow`` before ``block``."""
    candidates = [rule for token in {"", *re.split(TOKEN_BREAK, address)} for rule in index.get(token, ())]
    return sorted((r for r in candidates if _compiled(r.pattern).match(address)), key=lambda r: (-len(r.text), r))


def judge_urls(
    pages: DataFrame,
    rules: tuple[tuple[str, str], ...] = ADDRESS_RULES,
    blocked_words: tuple[str, ...] = BLOCKED_HOST_WORDS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``blocked_word`` and ``verdict`` to each row of ``pages``.

    The longest fitting address rule decides.  Where none fits, ``rule`` is NULL and an address
    is blocked when its host holds a blocked word, else allowed.  NULL and malformed urls have
    an empty host and path and are allowed.  Repeated rows stay; columns of ``pages`` with the
    added names are replaced.
    """
    added = ("host", "path", "rule", "blocked_word", "verdict")
    kept, restored = set_aside(pages, added)
    address = F.concat(host(F.col("url")), path(F.col("url")))
    index = index_rules([*address_rules(rules), *host_word_rules(blocked_words)], pages.select(address.alias("address")))

    @F.pandas_udf("rule string, blocked_word string, verdict string")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for addresses in batches:
            found = []
            for fitting in (fitting_rules(a, index) for a in addresses):
                rule = next((r for r in fitting if not r.of_host), None)
                word = next((r for r in fitting if r.of_host), None)
                deciding = rule or word
                found.append((rule and rule.text, word and word.text, deciding.verdict if deciding else "allow"))
            yield pd.DataFrame(found, columns=["rule", "blocked_word", "verdict"])

    judged = pages.select(*kept, host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), judge(address).alias("judged"))
    return judged.select(*restored, "host", "path", "judged.rule", "judged.blocked_word", "judged.verdict")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its address."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "blocked_word")
