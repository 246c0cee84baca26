"""Licence notices in texts, found by comparing passages with templates.

Every line and paragraph of a text, and every run of as many words as a template has, is normalised and
compared with the templates by the Dice coefficient over word bigrams. Most texts share too few bigrams
with any template to reach the wanted coefficient anywhere, and are not looked at further.

Notices of different licences may differ in a single word. A passage therefore matches a template only if it
also has the same words of those that tell licences apart, and the version that the template names.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm.text_batches import read_documents, row_runs

LEAST_DICE = 0.8
_RUN_BYTES = 1 << 22
_WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")
_COPYRIGHT = re.compile(r"copyright (?:\(c\)|©|[0-9]{4})[^\n]*")
_CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_ANY_WORD = re.compile(r"[^\W_]")
# Words that tell licences of one family apart, and words that turn a notice into its opposite.
_TELLING = frozenset("lesser affero sharealike noncommercial noderivatives sa nc nd".split())
_DENYING = frozenset("not never isn cannot".split())
_VERSION = re.compile(r"-([0-9]+\.[0-9]+)$")

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""
_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
version."""
_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_NAMES = """ 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""
_CC0_NOTICE = """To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring
rights to this software to the public domain worldwide. This software is distributed without any warranty."""
_MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

_ZLIB_GRANT = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors
be held liable for any damages arising from the use of this software. Permission is granted to anyone to use this
software for any purpose, including commercial applications, and to alter it and redistribute it freely."""
_CC_NOTICE = "This work is licensed under a Creative Commons {} 4.0 International License."

# Licence and a wording that announces it.
TEMPLATES = (
    ("MIT", _MIT_GRANT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", _ISC_GRANT),
    ("Apache-2.0", _APACHE_NOTICE),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", _GNU_NOTICE.format("General Public License", "3")),
    ("GPL-2.0", _GNU_NOTICE.format("General Public License", "2")),
    ("LGPL-3.0", _GNU_NOTICE.format("Lesser General Public License", "3")),
    ("LGPL-2.1", _GNU_NOTICE.format("Lesser General Public License", "2.1")),
    ("AGPL-3.0", _GNU_NOTICE.format("Affero General Public License", "3")),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License v3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License v2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License v3."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License v2.1."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License v3."),
    ("BSD-2-Clause", _BSD_TERMS),
    ("BSD-3-Clause", _BSD_TERMS + _BSD_NAMES),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("Unlicense", _UNLICENSE),
    ("Unlicense", "Released under the Unlicense."),
    ("CC0-1.0", _CC0_NOTICE),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("MPL-2.0", _MPL_NOTICE),
    ("CC-BY-4.0", _CC_NOTICE.format("Attribution")),
    ("CC-BY-SA-4.0", _CC_NOTICE.format("Attribution-ShareAlike")),
    ("CC-BY-NC-4.0", _CC_NOTICE.format("Attribution-NonCommercial")),
    ("CC-BY-ND-4.0", _CC_NOTICE.format("Attribution-NoDerivatives")),
    ("CC-BY-NC-SA-4.0", _CC_NOTICE.format("Attribution-NonCommercial-ShareAlike")),
    ("CC-BY-NC-ND-4.0", _CC_NOTICE.format("Attribution-NonCommercial-NoDerivatives")),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("Zlib", _ZLIB_GRANT),
    ("Zlib", "Released under the zlib License."),
    ("EPL-2.0", "Licensed under the Eclipse Public License, version 2.0."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Artistic-2.0", "Licensed under the Artistic License 2.0."),
    # Names without a version, where none is given.
    ("GPL", "This work is licensed under the GNU General Public License."),
    ("LGPL", "This work is licensed under the GNU Lesser General Public License."),
    ("AGPL", "This work is licensed under the GNU Affero General Public License."),
    ("BSD", "Licensed under the BSD License."),
)


def _plain(text: str) -> str:
    """``text`` in lower case and without copyright lines; all words stay where they are."""
    lowered = text.lower()
    if len(lowered) != len(text):
        lowered = text.translate(_CAPITALS)
    return _COPYRIGHT.sub(lambda found: " " * len(found.group()), lowered)


def bigrams(passage: str) -> frozenset[tuple[str, str]]:
    """Pairs of neighbouring words, without case, punctuation and copyright lines."""
    words = _WORD.findall(_plain(passage))
    return frozenset(zip(words, words[1:], strict=False))


def dice(left: frozenset, right: frozenset) -> float:
    return 2 * len(left & right) / (len(left) + len(right)) if left or right else 0.0


def _release(word: str) -> str:
    """A version in one spelling: ``3`` for ``v3`` and ``3.0``."""
    return word.removeprefix("v").removesuffix(".0")


class Template:
    """A licence's name and one wording of its notice."""

    def __init__(self, name: str, text: str):
        words = _WORD.findall(_plain(text))
        version = _VERSION.search(name)
        self.name, self.pairs, self.n_words = name, bigrams(text), len(words)
        self.telling, self.denies = _TELLING.intersection(words), not _DENYING.isdisjoint(words)
        self.version = next((_release(word) for word in words if version and _release(word) == _release(version[1])), None)

    def means(self, words: list[str], before: list[str]) -> bool:
        """Whether a passage of these words, with others ``before`` it, can be about this licence."""
        return (
            _TELLING.intersection(words) == self.telling
            and (self.denies or _DENYING.isdisjoint(words + before))
            and (self.version is None or self.version in map(_release, words))
        )


class Templates:
    """Licence templates, and the closeness that a notice must have to one of them."""

    def __init__(self, templates: Iterable[tuple[str, str]], least: float):
        self.templates = [Template(name, text) for name, text in templates]
        self.all_pairs = frozenset().union(*(one.pairs for one in self.templates))
        self.least = least
        # A passage that reaches the coefficient holds at least this share of the template's bigrams.
        self.share = least / (2 - least)

    def possible(self, pairs: frozenset) -> list[Template]:
        """The templates that some passage of a text with these bigrams may match."""
        known = self.all_pairs & pairs
        return [one for one in self.templates if one.pairs and len(one.pairs & known) >= len(one.pairs) * self.share - 1e-9] if known else []


def _passages(text: str) -> Iterator[tuple[int, int]]:
    """Lines, and paragraphs of several lines; a line without words, such as an empty comment line, ends a paragraph."""
    start, begin, lines = 0, 0, 0
    for line in [*text.split("\n"), ""]:
        if _ANY_WORD.search(line):
            begin = begin if lines else start
            lines += 1
            yield start, start + len(line)
        else:
            if lines > 1:
                yield begin, start - 1
            lines = 0
        start += len(line) + 1


def _close_windows(pairs: list[tuple[str, str]], template: frozenset, width: int, least: float) -> Iterator[tuple[int, int, int]]:
    """``(first, shared, size)`` of the runs of ``width`` neighbouring bigrams that are close enough to a template."""
    inside = Counter(pairs[:width])
    shared = sum(pair in template for pair in inside)
    for first in range(max(len(pairs) - width, 0) + 1):
        if first:
            old, new = pairs[first - 1], pairs[first + width - 1]
            inside[new] += 1
            shared += inside[new] == 1 and new in template
            inside[old] -= 1
            if not inside[old]:
                del inside[old]
                shared -= old in template
        if 2 * shared >= least * (len(inside) + len(template)):
            yield first, shared, len(inside)


def find_licenses(text: str, templates: Templates) -> list[tuple[str, int, int, float]]:
    """``(licence, start, end, dice)`` of the passages that match a template, in the order of the text.

    Of passages that overlap, the one with the most words in common with its template, less those that
    differ, is reported; on a tie the whole paragraph or line.
    """
    plain = _plain(text)
    words = _WORD.findall(plain)
    possible = templates.possible(frozenset(zip(words, words[1:], strict=False)))
    if not possible:
        return []
    places = [found.span() for found in _WORD.finditer(plain)]
    pairs = list(zip(words, words[1:], strict=False))
    begins = [start for start, _ in places]
    rated = []

    def rate(whole: bool, template: Template, start: int, end: int, shared: int, size: int) -> None:
        first, stop = bisect_left(begins, start), bisect_left(begins, end)
        if template.means(words[first:stop], words[max(first - 2, 0) : first]):
            sizes = size + len(template.pairs)
            rated.append((sizes - 3 * shared, not whole, start, template.name, end, 2 * shared / sizes))

    for start, end in _passages(text):
        own = bigrams(text[start:end])
        for template in possible:
            if own and dice(own, template.pairs) >= templates.least:
                rate(True, template, start, end, len(own & template.pairs), len(own))
    for template in possible:
        for first, shared, size in _close_windows(pairs, template.pairs, template.n_words - 1, templates.least):
            last = min(first + template.n_words, len(places)) - 1
            rate(False, template, places[first][0], places[last][1], shared, size)
    starts: list[int] = []
    found: list[tuple[str, int, int, float]] = []
    for _, _, start, name, end, score in sorted(rated):
        at = bisect_left(starts, start)
        if (at == 0 or found[at - 1][2] <= start) and (at == len(starts) or end <= starts[at]):
            starts.insert(at, start)
            found.insert(at, (name, start, end, score))
    return found


def scan(docs: DataFrame, templates: Iterable[tuple[str, str]] = TEMPLATES, least_dice: float = LEAST_DICE) -> DataFrame:
    """``(doc_id, licenses)`` for every row of ``docs (doc_id, text)``.

    ``licenses`` lists ``(name, start, end, dice)`` in the order of the text, in code points. Null and
    empty texts have none. Repeated rows get equal results, an empty table gives no rows, and other
    columns are ignored.
    """
    known = Templates(templates, least_dice)
    match = pa.struct([("name", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("dice", pa.float64())])

    def batches(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in row_runs(rows, "text", _RUN_BYTES):
            found = [
                [dict(zip(("name", "start", "end", "dice"), one, strict=True)) for one in find_licenses(text or "", known)]
                for text in run.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays(
                [run.column("doc_id"), pa.array(found, pa.list_(match))], names=["doc_id", "licenses"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        batches, "doc_id long, licenses array<struct<name:string,start:int,end:int,dice:double>>"
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names, and how close the closest notice is to its template."""
    return scan(read_documents(spark, tables_dir)).select(
        "doc_id",
        F.size("licenses").cast("long").alias("n_notices"),
        F.array_join(F.array_sort(F.array_distinct("licenses.name")), ",").alias("licenses"),
        F.coalesce(F.array_max("licenses.dice"), F.lit(0.0)).alias("best_dice"),
    )
