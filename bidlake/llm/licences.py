"""Licence notices in whole texts, found with a suffix automaton of licence templates.

The word sequences of all templates go into one generalised suffix
automaton.  A text is streamed through it word by word; the automaton keeps
the longest run of words ending here that stands in some template (the
matching statistics).  Within runs of at least ``MIN_RUN`` words, each template
has its own matches, as a notice may stand inside a longer one.  Matches of one
template that follow each other in both the text and the template are chained
over small gaps.  A template whose chain covers enough
of its words gives its label.

Notices of related licences differ in a word or two, which a gap must not
hide.  So a chain covers every word of the template that names the licence or
its version (``NAMING``), and skips no word of the text that makes it another
one (``SETS_APART``: Lesser, NoDerivatives).  A name shorter than ``MIN_RUN``
words (GPLv3, BSD-3-Clause) counts where it stands whole; the automaton's links
tell at each word which names end there.  Short phrases that name a licence
outright are the base: each place where one stands counts.

A text's score is the largest share of a template that a chain covers, and
1 where a base phrase stands.  A null or empty text has no words, no labels
and a score of 0.  Repeated rows are scanned each; other columns pass
through, and those named like a result are replaced.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlake.llm.texts import read_table, strings, text_column, with_columns_in_batches

#: Phrases that name a licence outright.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Notices by which works are commonly put under a licence.
TEMPLATES = {
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions",
        "Released under the MIT License",
    ],
    "apache-2": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
        "on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "mpl-2": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at",
    ],
    "mpl-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1"],
}

#: The GNU licences: the name, and its versions.
GNU = {
    "gpl": ("GNU General Public License", ["1", "2", "3"]),
    "lgpl": ("GNU Lesser General Public License", ["2.1", "3"]),
    "lgpl-library": ("GNU Library General Public License", ["2"]),
    "agpl": ("GNU Affero General Public License", ["3"]),
}
for _kind, (_name, _versions) in GNU.items():
    for _version in _versions:
        TEMPLATES[f"{_kind.removesuffix('-library')}-{_version}"] = [
            f"This work is licensed under the {_name}, version {_version}",
            f"{_name}, version {_version}",
            f"{_name} v{_version}",
            f"version {_version} of the {_name}",
            f"you can redistribute it and/or modify it under the terms of the {_name} as published by the Free Software "
            f"Foundation, either version {_version} of the License, or (at your option) any later version",
            f"you can redistribute it and/or modify it under the terms of the {_name} as published by the Free Software "
            f"Foundation, version {_version} of the License",
        ]

#: The Creative Commons licences: the ways to write the name.  A label stands for every version.
CREATIVE_COMMONS = {
    "cc-by": ["Attribution"],
    "cc-by-sa": ["Attribution-ShareAlike", "Attribution-Share Alike"],
    "cc-by-nc": ["Attribution-NonCommercial", "Attribution-Non-Commercial"],
    "cc-by-nd": ["Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works"],
    "cc-by-nc-sa": ["Attribution-NonCommercial-ShareAlike", "Attribution-Noncommercial-Share Alike", "Attribution-Non-Commercial-Share Alike"],
    "cc-by-nc-nd": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs",
                    "Attribution-Noncommercial-No Derivative Works"],
}
CREATIVE_COMMONS_VERSIONS = ["1.0 Generic", "2.0 Generic", "2.5 Generic", "3.0 Unported", "4.0 International"]
for _label, _names in CREATIVE_COMMONS.items():
    TEMPLATES[_label] = [
        *(f"Creative Commons {_name} License" for _name in _names),
        *(f"Creative Commons {_name} {_version}" for _name in _names for _version in CREATIVE_COMMONS_VERSIONS),
        *(f"This work is licensed under a Creative Commons {_name} {_version} License" for _name in _names for _version in CREATIVE_COMMONS_VERSIONS),
        *(f"{_label} {_version.split()[0]}" for _version in CREATIVE_COMMONS_VERSIONS),
        *(f"Licensed under {_label} {_version.split()[0]}" for _version in CREATIVE_COMMONS_VERSIONS),
    ]

#: Names by which people and package files refer to a licence.  Identifiers that also mean other things (MIT, EPL 2-0) count behind their tag only.
NAMES = {
    "mit": ["MIT License", "SPDX-License-Identifier: MIT"],
    "apache-2": ["Apache-2.0", "Apache License 2.0", "Apache License, Version 2.0"],
    "bsd-2": ["BSD-2-Clause", "2-Clause BSD", "Simplified BSD License"],
    "bsd-3": ["BSD-3-Clause", "3-Clause BSD", "New BSD License"],
    "isc": ["ISC License", "SPDX-License-Identifier: ISC"],
    "mpl-1.1": ["MPL-1.1", "Mozilla Public License 1.1", "Mozilla Public License, version 1.1"],
    "mpl-2": ["MPL-2.0", "Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0"],
    "epl-1": ["Eclipse Public License 1.0", "Eclipse Public License - v 1.0", "SPDX-License-Identifier: EPL-1.0"],
    "epl-2": ["Eclipse Public License 2.0", "Eclipse Public License - v 2.0", "SPDX-License-Identifier: EPL-2.0"],
    "cc0": ["CC0 1.0", "Creative Commons Zero"],
    "unlicense": ["SPDX-License-Identifier: Unlicense", "This is free and unencumbered software released into the public domain"],
}
for _label, _names in NAMES.items():
    TEMPLATES[_label] = [*TEMPLATES.get(_label, []), *_names]
for _kind in ("gpl", "lgpl", "agpl"):
    for _version in GNU[_kind][1]:
        _number = _version if "." in _version else f"{_version}.0"
        TEMPLATES[f"{_kind}-{_version}"] += [f"{_kind}v{_version}", f"{_kind} v{_version}", f"{_kind}-{_number}"]

#: For a word of a template: words that make another licence of the one it names.
SETS_APART = {
    b"gnu": frozenset(b"lesser library affero".split()),
    b"commons": frozenset(b"sharealike share alike noncommercial non commercial noderivatives noderivs no derivative derivatives derivs".split()),
    b"cc": frozenset(b"sa nc nd".split()),
}
#: Words that a chain must cover where a template has them.
NAMING = frozenset(b"mit isc apache mozilla eclipse epl unlicense gnu cc attribution 1 2 3 4 v1 v2 v3".split()).union(*SETS_APART.values())

# Words that a match has at least, words of text or template that a chain may skip, and the share it must cover.
MIN_RUN = 4
MAX_GAP = 6
MIN_COVERED = 0.7

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def words_of(text: str) -> list[bytes]:
    """The words of a text, with A-Z in lower case: runs of digits, letters and every non-ASCII character."""
    return _WORD.findall(text.encode().lower())  # lower() of bytes changes A-Z only


class Match(NamedTuple):
    """Words ``start`` to ``end`` of the text stand at ``at`` to ``at + end - start`` of a template."""

    start: int
    end: int
    at: int


class SuffixAutomaton:
    """Every run of words in the templates, as a path from state 0.

    ``longest`` is the length of the longest run that leads to a state,
    ``link`` the state of the longest shorter run that occurs in more places.
    """

    def __init__(self, templates: list[list[bytes]]):
        self.templates = templates
        self.step: list[dict[bytes, int]] = [{}]
        self.link, self.longest = [-1], [0]
        ends: list[set[tuple[int, int]]] = [set()]  # (template, position after the run)
        for number, template in enumerate(templates):
            last = 0
            for position, word in enumerate(template, 1):
                last = self._append(last, word, ends)
                ends[last].add((number, position))
        for state in sorted(range(1, len(self.link)), key=self.longest.__getitem__, reverse=True):
            if self.link[state] > 0:
                ends[self.link[state]] |= ends[state]
        self.ends = [sorted(places) for places in ends]
        # Templates shorter than MIN_RUN words that end in every run of a state, or in its longer runs.
        self.names: list[list[tuple[int, int]]] = [[] for _ in self.link]
        for number, template in enumerate(templates):
            if 0 < len(template) < MIN_RUN:
                state = 0
                for word in template:
                    state = self.step[state][word]
                self.names[state].append((number, len(template)))
        for state in sorted(range(1, len(self.link)), key=self.longest.__getitem__):
            self.names[state] += self.names[self.link[state]]

    def _state(self, step: dict[bytes, int], link: int, longest: int, ends: list) -> int:
        self.step.append(step)
        self.link.append(link)
        self.longest.append(longest)
        ends.append(set())
        return len(self.link) - 1

    def _split(self, state: int, word: bytes, ends: list) -> int:
        """The state of the runs to ``state`` with ``word`` appended, cut off from longer runs."""
        target = self.step[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        copy = self._state(dict(self.step[target]), self.link[target], self.longest[state] + 1, ends)
        self.link[target] = copy
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = copy
            state = self.link[state]
        return copy

    def _append(self, last: int, word: bytes, ends: list) -> int:
        if word in self.step[last]:
            return self._split(last, word, ends)
        new = self._state({}, 0, self.longest[last] + 1, ends)
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, ends)
        return new

    def matches(self, words: list[bytes]) -> dict[int, list[Match]]:
        """The maximal runs of at least ``MIN_RUN`` words that stand in each template, in order of the text.

        A template of fewer words has a match wherever it stands whole.
        """
        found: dict[int, list[Match]] = {}
        state = length = 0
        step, link, longest, names = self.step, self.link, self.longest, self.names
        for position, word in enumerate([*words, b""]):
            onward = step[state].get(word)
            if onward is None:
                if length >= MIN_RUN:  # the run cannot grow: it ends before this word
                    for template, end in self.ends[state]:
                        found.setdefault(template, []).append(Match(position - length, position, end - length))
                while onward is None and state > 0:
                    state = link[state]
                    length = longest[state]
                    onward = step[state].get(word)
                if onward is None:
                    continue
            state, length = onward, length + 1
            if names[state]:
                for template, size in names[state]:
                    if size <= length:
                        found.setdefault(template, []).append(Match(position + 1 - size, position + 1, 0))
        return found


class Template:
    """The words of a notice, and what tells it from the notices of other licences."""

    def __init__(self, words: list[bytes]):
        self.words = words
        self.apart = frozenset().union(*(SETS_APART.get(word, ()) for word in words))
        self.named = [0, *accumulate(word in NAMING for word in words)]  # naming words before each position

    def may_skip(self, start: int, end: int, skipped: list[bytes]) -> bool:
        """Whether a chain may leave out ``start`` to ``end`` of the template and, there, the words ``skipped`` of the text."""
        return self.named[max(start, end)] == self.named[start] and self.apart.isdisjoint(skipped)


def covered(matches: list[Match], words: list[bytes], template: Template) -> tuple[int, int, int]:
    """Template words covered by the best chain of ``matches``, and where it begins and ends in the text."""
    chains: list[tuple[int, Match, int]] = []  # words covered, last match, first word
    best = (0, 0, 0)
    for match in matches:
        # A template's missing beginning or end is held against as many words of the text.
        begins = template.may_skip(0, match.at, words[max(0, match.start - match.at):match.start])
        size, first = match.end - match.start if begins else 0, match.start
        for gained, before, begin in reversed(chains):
            if match.start - before.end > MAX_GAP:
                break
            after = before.at + before.end - before.start
            overlap = max(0, before.end - match.start, after - match.at)
            new = match.end - match.start - overlap
            if (match.at > before.at and match.at - after <= MAX_GAP and new > 0 and gained + new > size
                    and template.may_skip(after, match.at + overlap, words[before.end:match.start + overlap])):
                size, first = gained + new, begin
        if size:
            chains.append((size, match, first))
            after = match.at + match.end - match.start
            if template.may_skip(after, len(template.words), words[match.end:match.end + len(template.words) - after]):
                best = max(best, (size, first, match.end))
    return best


class Notices(NamedTuple):
    """What a text says of licences: ``spans`` are (label, first word, word after the last, share covered)."""

    n_words: int
    base: list[tuple[int, str]]
    spans: list[tuple[str, int, int, float]]


class Scanner:
    """The base phrases and the automaton of the templates, built once in each task."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, list[str]]):
        self.phrases = {tuple(words_of(phrase)): label for phrase, label in phrases.items()}
        self.by_word: dict[bytes, list[tuple[bytes, ...]]] = {}
        for phrase in self.phrases:
            self.by_word.setdefault(phrase[0], []).append(phrase)
        self.labels = [label for label, texts in templates.items() for _ in texts]
        self.templates = [Template(words_of(text)) for texts in templates.values() for text in texts]
        self.automaton = SuffixAutomaton([template.words for template in self.templates])
        self.places: dict[tuple[bytes, ...], list[tuple[int, int]]] = {}  # (template, position) of every MIN_RUN words
        for number, template in enumerate(self.templates):
            for at in range(len(template.words) - MIN_RUN + 1):
                self.places.setdefault(tuple(template.words[at:at + MIN_RUN]), []).append((number, at))

    def matches(self, words: list[bytes]) -> dict[int, list[Match]]:
        """The longest runs that the text has in common with each template, in order of their ends."""
        common = self.automaton.matches(words)
        names = {number: own for number, own in common.items() if len(self.templates[number].words) < MIN_RUN}
        spans = sorted({(match.start, match.end) for number, own in common.items() if number not in names for match in own})
        runs: dict[tuple[int, int], list[list[int]]] = {}  # by template and distance of its words from those of the text
        done = 0
        for start, end in spans:
            for position in range(max(start, done), end - MIN_RUN + 1):
                for number, at in self.places.get(tuple(words[position:position + MIN_RUN]), ()):
                    own = runs.setdefault((number, at - position), [])
                    if own and own[-1][1] == position + MIN_RUN - 1:
                        own[-1][1] += 1
                    else:
                        own.append([position, position + MIN_RUN])
            done = max(done, end - MIN_RUN + 1)
        found = names
        for (number, distance), own in runs.items():
            found.setdefault(number, []).extend(Match(start, end, start + distance) for start, end in own)
        return {number: sorted(own, key=lambda match: (match.end, match.start)) for number, own in found.items()}

    def scan(self, text: str) -> Notices:
        words = words_of(text)
        base = []
        for first, phrases in self.by_word.items():
            at = -1
            for _ in range(words.count(first)):
                at = words.index(first, at + 1)
                base += [(at, self.phrases[phrase]) for phrase in phrases if tuple(words[at:at + len(phrase)]) == phrase]
        spans = []
        for number, matches in self.matches(words).items():
            template = self.templates[number]
            size, first, end = covered(matches, words, template)
            share = size / len(template.words)
            if share >= MIN_COVERED:
                spans.append((self.labels[number], first, end, min(1.0, share)))
        return Notices(len(words), sorted(base), sorted(spans))


RESULT = [
    T.StructField("n_words", T.LongType()),
    T.StructField("phrases", T.ArrayType(T.StructType([T.StructField("word", T.LongType()), T.StructField("label", T.StringType())]))),
    T.StructField("notices", T.ArrayType(T.StructType([
        T.StructField("label", T.StringType()), T.StructField("first_word", T.LongType()),
        T.StructField("end_word", T.LongType()), T.StructField("covered", T.DoubleType())]))),
]


def licence_notices(docs: DataFrame, text: str = "text", phrases: dict[str, str] | None = None,
                    templates: dict[str, list[str]] | None = None) -> DataFrame:
    """``docs`` with ``n_words``, the ``phrases`` that name a licence, and the covered template spans, ``notices``."""
    phrases, templates = phrases or PHRASES, templates or TEMPLATES

    def setup() -> Callable[[pa.Array], list[pa.Array]]:
        scanner = Scanner(phrases, templates)
        phrase = pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))
        notice = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("covered", pa.float64())]))

        def run(column: pa.Array) -> list[pa.Array]:
            found = [scanner.scan(value) for value in strings(column)]
            return [
                pa.array([f.n_words for f in found], pa.int64()),
                pa.array([[{"word": at, "label": label} for at, label in f.base] for f in found], phrase),
                pa.array([[dict(zip(("label", "first_word", "end_word", "covered"), span, strict=True)) for span in f.spans]
                          for f in found], notice),
            ]

        return run

    return with_columns_in_batches(text_column(docs, text), [text], RESULT, setup)


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licence labels, with the places of the base phrases and a score."""
    found = licence_notices(read_table(spark, folder, "documents", "doc_id", "text"))
    base, more = F.col("phrases.label"), F.col("notices.label")
    labels = lambda column: F.array_join(F.array_sort(F.array_distinct(column)), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        labels(base).alias("base_labels"), labels(F.concat(base, more)).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.covered"), F.lit(0.0))).alias("score"),
    )
