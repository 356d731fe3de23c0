"""Licence scans: matching statistics and base phrases by brute force, and texts with known notices."""

from __future__ import annotations

import random

from bidlake.llm import licences


def test_matches_are_the_maximal_common_runs():
    rng = random.Random(3)
    for _ in range(300):
        templates = [[bytes([c]) for c in rng.choices(b"abc", k=rng.randint(4, 14))] for _ in range(3)]
        words = [bytes([c]) for c in rng.choices(b"abcx", k=rng.randint(0, 40))]
        expected = {}
        for number, template in enumerate(templates):
            for start in range(len(words)):
                for end in range(start + licences.MIN_RUN, len(words) + 1):
                    run = words[start:end]
                    for at in range(len(template) - len(run) + 1):
                        if template[at:at + len(run)] == run:
                            expected.setdefault((start, end), set()).add((number, at))
        # A run counts where no template has a longer one that ends at the same or a later word around it.
        maximal = {span for span in expected if not any(o != span and o[0] <= span[0] and span[1] <= o[1] for o in expected)}
        found = {}
        for number, matches in licences.SuffixAutomaton(templates).matches(words).items():
            for match in matches:
                found.setdefault((match.start, match.end), set()).add((number, match.at))
        assert found == {span: expected[span] for span in maximal}


def test_short_templates_match_where_they_stand_whole():
    rng = random.Random(4)
    for _ in range(300):
        templates = [[bytes([c]) for c in rng.choices(b"abc", k=rng.randint(1, 7))] for _ in range(5)]
        words = [bytes([c]) for c in rng.choices(b"abcx", k=rng.randint(0, 40))]
        found = licences.SuffixAutomaton(templates).matches(words)
        for number, template in enumerate(templates):
            if len(template) < licences.MIN_RUN:
                places = [at for at in range(len(words) - len(template) + 1) if words[at:at + len(template)] == template]
                assert [tuple(match) for match in found.get(number, [])] == [(at, at + len(template), 0) for at in places]


def test_common_names():
    scanner = licences.Scanner(licences.PHRASES, licences.TEMPLATES)
    names = {
        "The MIT License (MIT)": "mit", "SPDX-License-Identifier: MIT": "mit", "BSD 3-Clause License": "bsd-3", "BSD-2-Clause": "bsd-2",
        "GPLv3": "gpl-3", "LGPLv2.1": "lgpl-2.1", "LGPL v3": "lgpl-3", "AGPL-3.0": "agpl-3", "SPDX-License-Identifier: GPL-2.0-only": "gpl-2",
        "SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl-2.1", "Mozilla Public License 2.0": "mpl-2", "Mozilla Public License Version 1.1": "mpl-1.1",
        "CC0 1.0 Universal": "cc0", "Eclipse Public License 2.0": "epl-2", "Eclipse Public License - v 1.0": "epl-1",
        "SPDX-License-Identifier: EPL-2.0": "epl-2", "SPDX-License-Identifier: CC-BY-NC-4.0": "cc-by-nc", "SPDX-License-Identifier: ISC": "isc",
        "Apache License 2.0": "apache-2", "license = Apache-2.0": "apache-2", "SPDX-License-Identifier: Unlicense": "unlicense",
    }
    assert {name: {span[0] for span in scanner.scan(f"It has: {name}.").spans} for name in names} == {name: {label} for name, label in names.items()}
    for other in ("He studied at MIT in 2.0 years", "EPL: 2-0 at home", "a public license 2.0", "Apache helicopters", "SPDX-License-Identifier: X"):
        assert not scanner.scan(other).spans


def test_notices_in_texts():
    scanner = licences.Scanner(licences.PHRASES, licences.TEMPLATES)
    labels = lambda text: ({label for _, label in scanner.scan(text).base}, {span[0] for span in scanner.scan(text).spans})
    assert labels("Released under the MIT License.") == ({"mit"}, {"mit"})
    assert labels("This work is licensed under the GNU General Public License, version 3.") == (set(), {"gpl-3"})
    assert labels("Licensed under CC BY-NC 4.0.") == ({"cc-by-nc"}, {"cc-by-nc"})
    notice = licences.TEMPLATES["mit"][0].split()
    changed = " ".join([*notice[:20], "really", *notice[21:]])
    assert labels(f"x {changed.upper()} y") == (set(), {"mit"})
    for clean in ("", "you may use this copy of the file at will", "the license of the car and the public version of it"):
        assert labels(clean) == (set(), set())


def test_related_licences_are_told_apart():
    scanner = licences.Scanner(licences.PHRASES, licences.TEMPLATES)
    work = "This work is licensed under "
    program = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public "
               "License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    notices = {
        "the GNU General Public License, version 2": "gpl-2",
        "the GNU General Public License, version 3": "gpl-3",
        "the GNU Lesser General Public License, version 3": "lgpl-3",
        "the GNU Lesser General Public License, version 2.1": "lgpl-2.1",
        "the GNU Affero General Public License, version 3": "agpl-3",
        "version 2 of the GNU General Public License": "gpl-2",
        "a Creative Commons Attribution 4.0 International License": "cc-by",
        "a Creative Commons Attribution 3.0 Unported License": "cc-by",
        "a Creative Commons Attribution 3.0 United States License": "cc-by",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License": "cc-by-nd",
        "a Creative Commons Attribution-ShareAlike 3.0 Unported License": "cc-by-sa",
        "a Creative Commons Attribution-NonCommercial 2.5 Generic License": "cc-by-nc",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": "cc-by-nc-sa",
        "a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License": "cc-by-nc-nd",
        "a Creative Commons Attribution-NonCommercial-ShareAlike License": "cc-by-nc-sa",
        "CC BY-SA 4.0": "cc-by-sa",
        "CC BY-NC-ND 4.0": "cc-by-nc-nd",
    }
    expected = {work + notice + ".": label for notice, label in notices.items()}
    expected |= {notice: label for notice, label in notices.items()}
    expected |= {program.format(kind, version): label for kind, version, label in (
        ("", 2, "gpl-2"), ("", 3, "gpl-3"), ("Lesser ", 3, "lgpl-3"), ("Lesser ", "2.1", "lgpl-2.1"), ("Affero ", 3, "agpl-3"))}
    expected["Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License. "
             "You may obtain a copy of the License at"] = "apache-2"
    found = {text: {span[0] for span in scanner.scan(text).spans} for text in expected}
    assert found == {text: {label} for text, label in expected.items()}
    both = work + "the GNU General Public License, version 2. " + work + "the GNU Lesser General Public License, version 3."
    assert {span[0] for span in scanner.scan(both).spans} == {"gpl-2", "lgpl-3"}


def test_tables(spark):
    long_text = "under the mit license " * 20_000
    rows = [(1, None), (2, ""), (3, "CC BY NC cc-by-nc"), (3, "CC BY NC cc-by-nc"), (4, long_text), (5, "Under THE mit licenseé")]
    docs = spark.createDataFrame([(*r, "kept", 5) for r in rows], "doc_id long, text string, note string, N_Words int")
    found = licences.licence_notices(docs)
    assert found.columns == ["doc_id", "text", "note", "n_words", "phrases", "notices"]
    made = found.orderBy("doc_id").collect()
    assert [(r.n_words, len(r.phrases)) for r in made] == [(0, 0), (0, 0), (6, 2), (6, 2), (80_000, 20_000), (4, 0)]
    assert licences.licence_notices(docs.limit(0)).count() == 0
