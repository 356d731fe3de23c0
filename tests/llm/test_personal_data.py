"""Personal data: the base patterns against a plain reading of them, and what the trained field adds."""

from __future__ import annotations

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from bidlake.llm import personal_data as pii


def plain_base(text: str) -> list[tuple[str, int, int]]:
    """The base kinds by unguarded patterns, each match checked afterwards."""
    octets = lambda t: all(int(p) <= 255 for p in t.split("."))
    digits = lambda t: re.sub("[^0-9]", "", t)
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if octets(m[0])]
    found += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
              if 13 <= len(digits(m[0])) <= 19 and pii.passes_luhn(digits(m[0]))]
    found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m[0])) <= 15]
    return found


# Made-up personal data, none of it real.
TEXTS = ["a@b.c_d@e.fg x@y", "a@@b.c a@b.c@d.e", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4 1.2.3", "4111 1111 1111 1111 4111111111111112",
         "+1 (555) 010-9999 +12 +123456789012345678", "é 😀 me.1@mail.example.com", "", "9" * 5000, "a" * 200_000 + "@", "1." * 3000, "+1" + " " * 9000,
         "0 0 0 0 0 0 0 0 0 0 0 0 0", "x@a.b-.c..d"]


@settings(max_examples=1500, deadline=None)
@given(st.one_of(st.sampled_from(TEXTS), st.text("ab@.+-_ 012()5é", max_size=60), st.text("0123456789 -", min_size=12, max_size=40)))
def test_base_spans_are_those_of_the_plain_patterns(text):
    if len(text) < 10_000:
        assert [tuple(s) for s in pii.base_spans(text)] == plain_base(text)
    else:
        assert pii.base_spans(text) == []


def test_the_field_adds_spans_and_leaves_other_numbers_alone():
    field = pii.trained_field()
    found = lambda text: [(kind, text[a:b]) for kind, a, b, _ in pii.find_spans(text, field)]
    assert found('my token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff" ok') == [("secret", "24be64439e3e49cf46b2d7c90f3602a3d0b907ff")]
    assert found("please call (555) 010-4477 today") == [("phone", "(555) 010-4477")]
    assert found("write to ann.7@mail.example.com or 10.0.0.9 now") == [("email", "ann.7@mail.example.com"), ("ip", "10.0.0.9")]
    for clean in ("on 2026-11-02 we paid $19.99 for version 3.0", "Licensed under CC BY-NC 4.0.", "page 12 of 345, 10:30", "no digits at all"):
        assert found(clean) == []


PIECES = ["4111", "1111", "7", "255", "256", ".", "-", " ", "+", "(", "@", "ab", "AB", "x9y8z7w6v5u4", "\u00b2", "\u0663", "_"]


def test_shapes_are_those_of_a_plain_reading():
    rng = random.Random(5)
    for _ in range(300):
        tokens = rng.choices(PIECES, k=rng.randint(1, 16))
        passage = pii.Passage(tokens)
        found = {(start, end): shape for end in range(1, len(tokens) + 1) for start, shape in passage.ending(end)}
        for start in range(len(tokens)):
            for end in range(start + 1, min(len(tokens), start + pii.MAX_TOKENS) + 1):
                own = tokens[start:end]
                text = "".join(own)
                digits = re.sub("[^0-9]", "", text)
                may_be = (own[0].isalnum() or own[0] in "+(") and own[-1].isalnum() and ("@" in own or digits)
                assert bool(may_be) == ((start, end) in found)
                if may_be:
                    shape = found[start, end]
                    is_number = own[0].isdigit() and all(t.isdigit() or t in " -." for t in own)
                    assert shape.digits == min(len(digits), 20)
                    assert shape.luhn == (is_number and 13 <= len(digits) <= 19 and pii.passes_luhn(digits))
                    dotted = [t.isdecimal() and int(t) < 256 for t in own[::2]]
                    assert shape.octets == (len(own) == 7 and own[1::2] == [".", ".", "."] and all(dotted))


def test_the_best_segmentation_is_the_best_of_all():
    rng = np.random.default_rng(6)
    for _ in range(60):
        tokens = list(rng.choice(PIECES, rng.integers(1, 7)))
        passage, labels = pii.Passage(tokens), len(pii.KINDS) + 1
        spans = {(start, end): (*shape.features(), *passage.before(start), *passage.after(end))
                 for end in range(1, len(tokens) + 1) for start, shape in passage.ending(end)}
        weights = {f: rng.normal(size=len(pii.KINDS)) for f in sorted({f for own in spans.values() for f in own})}
        field = pii.Field(weights, rng.normal(size=(labels, labels)))

        def every(position: int, previous: int):
            """The score and the entities of every way to go on."""
            if position == len(tokens):
                yield 0.0, []
                return
            for score, rest in every(position + 1, 0):
                yield score + field.follows[previous, 0], rest
            for (start, end), own in spans.items():
                if start == position:
                    for kind in range(len(pii.KINDS)):
                        gain = sum(weights[f][kind] for f in own) + field.follows[previous, kind + 1]
                        for score, rest in every(end, kind + 1):
                            yield score + gain, [(start, end, kind), *rest]

        score, entities = max(every(0, 0), key=lambda way: way[0])
        assert field.best(tokens) == entities


def test_digits_of_other_scripts_and_texts_full_of_numbers():
    field = pii.trained_field()
    assert pii.find_spans("at 1.2.3.\u00b2 or", field) == []
    spans = pii.find_spans("10.0.0.9 " * 5000, field)
    assert [span for span in spans if span[3]] == [("ip", 9 * i, 9 * i + 8, True) for i in range(5000)]
    taken = sorted((start, end) for _, start, end, _ in spans)
    assert all(before[1] <= after[0] for before, after in zip(taken, taken[1:]))


def test_tables(spark):
    rows = [(1, None, "old"), (2, "", "x"), (3, "a@b.cd, +1 (555) 010-9999", "x"), (3, "a@b.cd, +1 (555) 010-9999", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Spans string")
    made = pii.personal_data(docs).orderBy("doc_id").collect()
    assert [len(r.spans) for r in made] == [0, 0, 2, 2]
    assert made[2].spans[0].asDict() == {"kind": "email", "start": 0, "end": 6, "base": True}
    hidden = pii.masked(docs).orderBy("doc_id")
    assert hidden.columns == docs.columns
    assert [r.text for r in hidden.collect()] == [None, "", "[EMAIL], [PHONE]", "[EMAIL], [PHONE]"]
    assert pii.personal_data(docs.limit(0)).count() == 0
