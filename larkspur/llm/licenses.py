"""Find license texts and notices in documents, with how much of them is there and where.

A notice is told from its siblings by the license's name, variant and version alone, so these
words have to be there exactly; their occurrences are the places where a notice can be.  Other
templates are indexed by runs of words short enough that every passage with the least coverage
keeps one intact; of long templates, winnowing takes only some of the runs.  A banded alignment
around each such place then measures what really matches.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.license_texts import LICENSE_TEXTS
from larkspur.sources.tables import read_table

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_GNU = {"GPL": "GNU General", "LGPL": "GNU Lesser General", "AGPL": "GNU Affero General"}
# Versions of the GNU licenses with the dates that their titles give.
_GNU_TITLES = {
    ("GPL", "1"): "February 1989",
    ("GPL", "2"): "June 1991",
    ("GPL", "3"): "29 June 2007",
    ("LGPL", "2"): "June 1991",
    ("LGPL", "2.1"): "February 1999",
    ("LGPL", "3"): "29 June 2007",
    ("AGPL", "3"): "19 November 2007",
}
# Short identifiers by which source files name their license.
_IDENTIFIERS = (
    "0BSD AGPL-3.0-only AGPL-3.0-or-later Apache-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CC0-1.0 CC-BY-4.0 CC-BY-SA-4.0 "
    "EPL-2.0 GPL-2.0-only GPL-2.0-or-later GPL-3.0-only GPL-3.0-or-later ISC LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0-only "
    "LGPL-3.0-or-later MIT MIT-0 MPL-2.0 Unlicense Zlib"
).split()
_VERSIONED = {
    "Apache": ("Apache License", ("1.0", "1.1", "2.0")),
    "MPL": ("Mozilla Public License", ("1.0", "1.1", "2.0")),
    "EPL": ("Eclipse Public License", ("1.0", "2.0")),
}


def _versions(name: str, version: str) -> list[str]:
    """The ways to write a license's name with its version."""
    return [f"{name}, version {version}", f"{name} v{version}", f"{name} {version}"]


def _notices() -> dict[str, tuple[str, ...]]:
    """One-line notices of licenses that differ in name, variant or version only."""
    found = {f"{n} notice": (f"Released under the {{{n} License}}.",) for n in ("MIT", "MIT-0", "ISC", "BSD")}
    for clauses in "234":
        found[f"BSD-{clauses}-Clause notice"] = (f"Released under the {{BSD {clauses}-Clause License}}.",)
    for short, (name, versions) in _VERSIONED.items():
        for version in versions:
            found[f"{short}-{version} notice"] = tuple(f"Licensed under the {{{n}}}." for n in _versions(name, version))
    for short, name in _GNU.items():
        found[f"{short} notice"] = (f"This work is licensed under the {{{name} Public License}}.",)
        for version in {"GPL": "123", "LGPL": ("2.1", "3"), "AGPL": "3"}[short]:
            wordings = _versions(f"{name} Public License", version)
            label = version if "." in version else f"{version}.0"
            found[f"{short}-{label} notice"] = tuple(f"This work is licensed under the {{{n}}}." for n in wordings)
    for code, name in _CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            full = name if version == "4.0" else name.replace("NoDerivatives", "NoDerivs")
            found[f"CC-{code}-{version} notice"] = (
                f"Licensed under {{CC {code} {version}}}.",
                f"This work is licensed under a {{Creative Commons {full} {version}}} International License.",
            )
    found["MIT notice"] += ("{The MIT License} (MIT)",)
    for (short, version), date in _GNU_TITLES.items():
        name = "GNU Library General" if (short, version) == ("LGPL", "2") else _GNU[short]
        found[f"{short}-{version if '.' in version else version + '.0'} title"] = (f"{{{name} Public License Version {version}}}, {date}",)
    for identifier in _IDENTIFIERS:
        found[f"{identifier} identifier"] = (f"{{SPDX-License-Identifier: {identifier}}}",)
    return found


# Whole texts, titles, headers and notices of widely used public licenses, in one or more wordings.
# Braces hold the words that tell a license from its siblings.
TEMPLATES: dict[str, str | tuple[str, ...]] = _notices() | LICENSE_TEXTS | {
    "Apache-2.0 header": (
        'Licensed under the {Apache License, Version 2.0} (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ),
} | {
    f"{short} header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        f"{{{name} Public License}} as published by the Free Software Foundation"
    )
    for short, name in _GNU.items()
}
SHINGLE = 3
WINNOW = 2
LEAST_COVERAGE = 0.8
BAND = 6

FOUND = "doc_id long, license string, coverage double, matched long, start long, end long"
_SEPARATE = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
_FACTORS = np.array([1, 1 << 20, 1 << 40], dtype=np.int64)


def license_words(text: str | None) -> list[bytes]:
    """Lower-case words as UTF-8; ASCII characters other than letters and digits separate them."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_SEPARATE).split()


@dataclass(frozen=True)
class Template:
    """One wording as word numbers, and the range of the words that have to match exactly."""

    license: str
    words: list[int]
    name: slice | None


@dataclass(frozen=True)
class TemplateIndex:
    """Templates, and where each indexed run of words stands in them, by its length and number."""

    numbers: dict[bytes, int]
    templates: list[Template]
    places: dict[int, dict[int, list[tuple[int, int]]]]


def _runs(numbers: np.ndarray, length: int) -> np.ndarray:
    """One number for each ``length`` neighbouring words that all occur in templates, 0 elsewhere."""
    if len(numbers) < length:
        return np.zeros(0, dtype=np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(numbers, length)
    return np.where((windows > 0).all(axis=1), windows @ _FACTORS[:length], 0)


def _winnowed(runs: list[int]) -> set[int]:
    """The places of the runs with the lowest hash among ``WINNOW`` neighbours."""
    ranks = [xxhash.xxh64_intdigest(str(r).encode()) for r in runs]
    windows = (range(at, min(at + WINNOW, len(ranks))) for at in range(max(1, len(ranks) - WINNOW + 1)))
    return {min(window, key=lambda i: (ranks[i], -i)) for window in windows}


def index_templates(templates: Mapping[str, str | tuple[str, ...]], least_coverage: float = LEAST_COVERAGE) -> TemplateIndex:
    """Index the templates so that every passage with ``least_coverage`` holds an indexed run."""
    numbers: dict[bytes, int] = {}
    found, places = [], defaultdict(lambda: defaultdict(list))
    for license_, wordings in templates.items():
        for wording in (wordings,) if isinstance(wordings, str) else wordings:
            before, name, after = (license_words(part) for part in (*re.split("[{}]", wording), "", "")[:3])
            words = [numbers.setdefault(w, len(numbers) + 1) for w in before + name + after]
            if not words:
                continue
            # Lost words and as many added ones as the band allows cut a passage into pieces; the longest has this many words.
            lost = int(len(words) * (1 - least_coverage) + 1e-9)
            intact = len(name) or -(-(len(words) - lost) // (lost + 1 + BAND))
            length = max(1, min(SHINGLE, intact))
            runs = _runs(np.array(words, dtype=np.int64), length).tolist()
            if name:
                chosen = {len(before)}
            else:
                chosen = _winnowed(runs) if intact >= SHINGLE + WINNOW - 1 else set(range(len(runs)))
            for at in sorted(chosen):
                places[length][runs[at]].append((len(found), at))
            found.append(Template(license_, words, slice(len(before), len(before) + len(name)) if name else None))
    if b"license" in numbers:
        numbers.setdefault(b"licence", numbers[b"license"])
    return TemplateIndex(numbers, found, {length: dict(runs) for length, runs in places.items()})


def align(template: list[int], words: list[int], start: int, band: int = BAND) -> tuple[int, int, int]:
    """The best local alignment that stays within ``band`` of the diagonal from ``start``.

    Returns the number of matched words and the document positions ``[first, end)``.  A match
    scores 2; a skipped or replaced word costs 1.
    """
    nothing = (0, 0, -1, -1)
    above = [nothing] * (2 * band + 3)
    best = nothing
    for i, wanted in enumerate(template):
        row = [nothing] * (2 * band + 3)
        for o in range(1, 2 * band + 2):
            at = start + i + o - 1 - band
            if not 0 <= at < len(words):
                continue
            score, matched, first, end = above[o]
            if words[at] == wanted:
                cell = (score + 2, matched + 1, at if first < 0 else first, at + 1)
            else:
                score, matched, first, end = max(above[o], above[o + 1], row[o - 1])
                cell = (score - 1, matched, first, end) if score > 1 else nothing
            row[o] = cell
            if cell[0] > best[0]:
                best = cell
        above = row
    return best[1], best[2], best[3]


def candidate_starts(numbers: list[int], index: TemplateIndex) -> dict[int, set[int]]:
    """For each template that shares an indexed run with a text: where it would begin there."""
    starts = defaultdict(set)
    for length, places in index.places.items():
        runs = _runs(np.array(numbers, dtype=np.int64), length)
        for at in np.flatnonzero(runs).tolist():
            for number, place in places.get(int(runs[at]), ()):
                starts[number].add(at - place)
    return starts


def find_licenses(text: str | None, index: TemplateIndex, least_coverage: float) -> list[tuple[str, float, int, int, int]]:
    """License, coverage, matched words and word range of each passage; of overlapping ones the longest match."""
    get = index.numbers.get
    numbers = [get(w, 0) for w in license_words(text)]
    found = []
    for number, begun in candidate_starts(numbers, index).items():
        template, last = index.templates[number], None
        words, name = template.words, template.name
        # Each word lost moves the rest of a passage by one.
        band = max(BAND, int(len(words) * (1 - least_coverage)))
        for start in sorted(begun):
            if name:
                named = slice(start + name.start, start + name.stop)
                if numbers[named] != words[name]:
                    continue
            elif last is not None and start - last <= band // 2:
                continue
            last = start
            matched, first, end = align(words, numbers, start, band)
            if matched >= least_coverage * len(words) and (not name or first <= named.start and named.stop <= end):
                found.append((template.license, matched / len(words), matched, first, end))
    kept: list[tuple[str, float, int, int, int]] = []
    taken_to = -1
    for passage in sorted(found, key=lambda p: (p[3], -p[2], p[0])):
        if passage[3] >= taken_to:
            kept.append(passage)
            taken_to = passage[4]
        elif passage[2] > kept[-1][2]:
            kept[-1] = passage
            taken_to = passage[4]
    return kept


def scan_licenses(
    docs: DataFrame, templates: Mapping[str, str | tuple[str, ...]] = TEMPLATES, least_coverage: float = LEAST_COVERAGE
) -> DataFrame:
    """One row per license passage in ``docs`` (``doc_id``, ``text``), with the columns of ``FOUND``.

    ``coverage`` is the share of the template's words that match in order, ``start`` and ``end``
    the range of the document's words.  NULL and empty texts hold none; repeated rows repeat
    their passages.
    """
    index = index_templates(templates, least_coverage)
    names = [field.split()[0] for field in FOUND.split(", ")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc_id, *passage)
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
                for passage in find_licenses(text.as_py(), index, least_coverage)
            ]
            if rows:
                kinds = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.int64())
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(scan, FOUND)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license texts and notices in all documents."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
