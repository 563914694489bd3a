"""License notices in documents, found by patience alignment with templates.

Words that occur once in both a stretch of text and a template are anchors; the
longest run of anchors in the same order is kept, and the gaps between them are
aligned in the same way. The share of the template's words that have a partner
is its coverage, so notices with changed or missing words are found too. Phrases
that tell a license from its relatives must occur as they are. Where notices
share words, as an opening does with its full text, the fullest one counts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlens.llm.templates import canonical
from supportlens.llm.words import distinct, sliced

#: Opening words of common notices and their one-line forms.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "GPL": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "CC-BY": "This work is licensed under a Creative Commons Attribution",
    "MIT, short": "Released under the MIT License",
    "GPL-3.0, short": "This work is licensed under the GNU General Public License, version 3",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "All rights reserved": "All rights reserved",
    "BSD, short": "Released under the BSD License",
    "ISC, short": "Released under the ISC License",
    "Apache, short": "Released under the Apache License",
    "GPL-2.0, short": "This work is licensed under the GNU General Public License, version 2",
    "LGPL": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    "AGPL": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
    "EPL": "This program and the accompanying materials are made available under the terms of the Eclipse Public License",
}

#: Phrases without which a notice is that of another license.
TELLING = {
    "Apache-2.0": ("Apache License", "2.0"),
    "GPL": ("GNU General Public License",),
    "MPL-2.0": ("Mozilla Public License", "2.0"),
    "CC-BY": ("Creative Commons Attribution",),
    "MIT, short": ("MIT",),
    "GPL-3.0, short": ("GNU General Public License", "3"),
    "BSD, short": ("BSD",),
    "ISC, short": ("ISC",),
    "Apache, short": ("Apache",),
    "GPL-2.0, short": ("GNU General Public License", "2"),
    "LGPL": ("Lesser General Public License",),
    "AGPL": ("Affero General Public License",),
    "EPL": ("Eclipse Public License",),
    "MIT, full text": ("above copyright notice and this permission notice",),
    "ISC, full text": ("above copyright notice and this permission notice",),
    "BSD-3-Clause, full text": ("endorse or promote products",),
    "GPL-3.0, full text": ("refers to version 3 of the GNU General Public License",),
}

_SPELLINGS = (
    {"NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"},
    {"NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivs"},
    {"NC": "Non-Commercial", "SA": "Share Alike", "ND": "No Derivative Works"},
)
for _kind in ("", "-SA", "-ND", "-NC", "-NC-SA", "-NC-ND"):
    NOTICES[f"CC-BY{_kind}-4.0"] = f"Licensed under CC BY{_kind} 4.0"
    TELLING[f"CC-BY{_kind}-4.0"] = (f"CC BY{_kind} 4.0",)
    for _n, _words in enumerate(_SPELLINGS if _kind else ()):
        _title = "-".join(["Creative Commons Attribution", *(_words[x] for x in _kind[1:].split("-"))])
        _name = f"CC-BY{_kind}" + (f", spelling {_n + 1}" if _n else "")
        if (_notice := f"This work is licensed under a {_title}") not in NOTICES.values():
            NOTICES[_name], TELLING[_name] = _notice, (_title,)


def full_texts() -> dict[str, str]:
    """The texts of common licenses."""
    texts = files("supportlens.llm").joinpath("license_texts").iterdir()
    return {f"{x.name.removesuffix('.txt')}, full text": x.read_text(encoding="utf-8") for x in texts}


def align(a: list, b: list) -> list[tuple[int, int]]:
    """Pairs of equal words of ``a`` and ``b`` in the order of both."""
    begin = 0
    while begin < min(len(a), len(b)) and a[begin] == b[begin]:
        begin += 1
    end = 0
    while end < min(len(a), len(b)) - begin and a[-1 - end] == b[-1 - end]:
        end += 1
    pairs = [(i, i) for i in range(begin)]
    inner_a, inner_b = a[begin : len(a) - end], b[begin : len(b) - end]
    once_a, once_b = Counter(inner_a), Counter(inner_b)
    places = {w: j for j, w in enumerate(inner_b)}
    anchors = [(i, places[w]) for i, w in enumerate(inner_a) if once_a[w] == once_b[w] == 1]
    last_i, last_j = 0, 0
    kept = _longest_rising(anchors)
    for i, j in [*kept, (len(inner_a), len(inner_b))] if kept else []:
        pairs += [(begin + last_i + x, begin + last_j + y) for x, y in align(inner_a[last_i:i], inner_b[last_j:j])]
        if i < len(inner_a):
            pairs.append((begin + i, begin + j))
        last_i, last_j = i + 1, j + 1
    return pairs + [(len(a) - k, len(b) - k) for k in range(end, 0, -1)]


def _longest_rising(anchors: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose second places rise, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    below = [-1] * len(anchors)
    for k, (_, j) in enumerate(anchors):
        pile = bisect_left(tops, j)
        below[k] = piles[pile - 1] if pile else -1
        tops[pile : pile + 1], piles[pile : pile + 1] = [j], [k]
    out, k = [], piles[-1] if piles else -1
    while k >= 0:
        out.append(anchors[k])
        k = below[k]
    return out[::-1]


def _occurrences(text: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Whether the phrase stands at each place of the text."""
    found = np.zeros(len(text), bool)
    if len(phrase) <= len(text):
        last = len(text) - len(phrase) + 1
        found[:last] = np.all([text[k : k + last] == word for k, word in enumerate(phrase)], axis=0)
    return found


def _sums(values: np.ndarray, width: int) -> np.ndarray:
    """The sum of the ``width`` values from each place on."""
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[np.minimum(np.arange(len(values)) + width, len(values))] - sums[:-1]


def notices(text: np.ndarray, template: np.ndarray, coverage: float, telling: list[np.ndarray]) -> Iterator[list[int]]:
    """The matched words of each place that covers the template and holds the telling phrases.

    Only stretches that hold the phrases and enough of the template's words are aligned.
    """
    need, width = coverage * len(template), len(template) + len(template) // 4 + 2
    phrases = [(len(x), _occurrences(text, x)) for x in telling]
    counts = _sums(np.isin(text, template), width)
    for size, found in phrases:
        counts[_sums(found, max(0, width - size + 1)) == 0] = 0
    at = 0
    for first in np.flatnonzero(counts >= need).tolist():
        while first >= at and counts[first] >= need:
            # The fullest stretch from here on holds the notice, not the words before it.
            begin = first + int(np.argmax(counts[first : first + width]))
            pairs = align(template.tolist(), text[begin : begin + width].tolist())
            places = [begin + j for _, j in pairs]
            if len(pairs) >= need and all(found[places[0] : places[-1] + 2 - size].any() for size, found in phrases):
                yield places
                at = places[-1] + 1
            else:
                # Each word to either side adds one match at most; nearby stretches hold the same phrases.
                near = max(1, int(np.ceil(need - len(pairs))), len(template) // 8 if len(pairs) >= need else 0)
                counts[max(first, begin - near + 1) : begin + near] = 0


class _Known:
    """Templates and telling phrases as word hashes, and how often each word is in each template."""

    def __init__(self, templates: dict[str, str], telling: dict[str, tuple[str, ...]]):
        hashed = lambda text: canonical(pa.array([text], pa.string())).raw
        words = {name: hashed(text) for name, text in templates.items() if text}
        self.words = {name: x for name, x in words.items() if len(x)}
        self.telling = {name: [hashed(x) for x in telling.get(name, ())] for name in self.words}
        self.vocabulary = distinct(np.concatenate([np.zeros(1, np.uint64), *self.words.values()]))
        size = len(self.vocabulary)
        self.uses = {n: np.bincount(np.searchsorted(self.vocabulary, x), minlength=size) for n, x in self.words.items()}

    def likely(self, words: np.ndarray, bounds: np.ndarray, coverage: float) -> Iterator[tuple[str, int]]:
        """Templates and the rows that have enough of their words, in whatever order."""
        size = len(self.vocabulary)
        place = np.minimum(np.searchsorted(self.vocabulary, words), size - 1)
        known = self.vocabulary[place] == words
        rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        codes, counts = np.unique(rows[known] * size + place[known], return_counts=True)
        row, word = np.divmod(codes, size)
        for name, uses in self.uses.items():
            shared = np.bincount(row, weights=np.minimum(counts, uses[word]), minlength=len(bounds) - 1)
            for i in np.flatnonzero(shared >= coverage * len(self.words[name])):
                yield name, int(i)


def find_licenses(
    docs: DataFrame,
    templates: dict[str, str] | None = None,
    key: str = "doc_id",
    text: str = "text",
    coverage: float = 0.8,
    telling: dict[str, tuple[str, ...]] | None = None,
) -> DataFrame:
    """One row per notice in a document: ``key``, ``license``, ``first_word`` and ``coverage``.

    ``telling`` has the phrases that a template's notices must hold as they are.
    Without ``templates``, common licenses are looked for by their full texts, usual
    notices and short forms. Of notices that share words, the one with most matched
    words is reported. Case and punctuation don't count. Null and empty texts and
    templates have no notice; repeated notices and repeated rows are reported each by
    itself. Other columns are ignored.
    """
    wanted = NOTICES | full_texts() if templates is None else templates
    phrases = telling or (TELLING if templates is None else {})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Known(wanted, phrases)
        for batch in sliced(batches, "text"):
            words = canonical(batch.column("text"))
            places: dict[int, list[tuple[int, float, str, list[int]]]] = defaultdict(list)
            for name, row in known.likely(words.raw, words.bounds, coverage):
                own, template = words.raw[words.bounds[row] : words.bounds[row + 1]], known.words[name]
                for at in notices(own, template, coverage, known.telling[name]):
                    places[row].append((len(at), len(at) / len(template), name, at))
            found = []
            for row, candidates in places.items():
                taken: set[int] = set()
                for _, share, name, at in sorted(candidates, reverse=True):
                    if taken.isdisjoint(at):
                        taken.update(at)
                        found.append((row, name, at[0], share))
            if found:
                rows, names, firsts, shares = zip(*found, strict=True)
                yield pa.record_batch(
                    {
                        "key": batch.column("key").take(pa.array(rows)),
                        "license": pa.array(names),
                        "first_word": pa.array(firsts, pa.int64()),
                        "coverage": pa.array(shares, pa.float64()),
                    }
                )

    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    found = rows.mapInArrow(search, "key bigint, license string, first_word bigint, coverage double")
    return found.withColumnRenamed("key", key)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the documents."""
    return find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
