"""Personal data and secrets in whole texts: which spans, and of which kind.

Two finders work together.  Fixed patterns give the base spans: e-mail and
IP addresses, card numbers that pass the Luhn check, and international phone
numbers.  A semi-Markov conditional random field adds what the patterns
cannot state, such as local phone numbers, cards with other separators and
secrets.  It scores whole candidate spans (their shape, digits, checksum,
neighbours and the word before them) and chooses boundaries and kinds
jointly, with spans of at most ``MAX_TOKENS`` tokens.  It runs only on the
surroundings of digits and ``@``, since no kind does without both, and it
never removes or changes a base span.

The field is trained here, on labelled passages that ``training_passages``
makes up from a fixed seed, so it is the same for every table.

A null or empty text has no spans.  Positions are code points, ends are
exclusive.  Repeated rows are searched each; other columns pass through, and
one named like the result is replaced.
"""

from __future__ import annotations

import dataclasses
import random
import re
import string
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlake.llm.texts import read_table, strings, text_column, with_columns_in_batches

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret")
MAX_TOKENS = 13
# Characters on either side of a digit or @ that the field looks at.
REACH = 40
# Shapes and neighbours whose weights a task remembers.
KNOWN_PARTS = 100_000

SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()), T.StructField("base", T.BooleanType())]))

_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
# A match can only begin where a run of digits does; the lookbehind keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){12,}+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"[^\W_]+|\s+|.", re.DOTALL)
_TRIGGER = re.compile(r"[0-9@]+")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """True if the last digit is the Luhn check digit of the others."""
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Addresses, leftmost first; found from each @, whatever stands around."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            end = domain.end()
            yield Span("email", start, end)
        at = text.find("@", max(at + 1, end))


def base_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by kind and then by position."""
    found = list(emails(text))
    if _DIGIT.search(text):
        found += [Span("ip", *m.span()) for m in _IP.finditer(text)
                  if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split("."))]
        found += [Span("card", *m.span()) for m in _CARD.finditer(text)
                  if 13 <= len(digits := digits_of(m[0])) <= 19 and passes_luhn(digits)]
        found += [Span("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return found


# Candidate spans and their features.

def _shape(token: str) -> str:
    """The kind of a token: 9 digits, a or A letters, x letters and digits mixed, else the token itself."""
    if token.isdigit():
        return "9"
    if token.isalpha():
        return "A" if token.isupper() else "a"
    return "x" if token.isalnum() else " " if token.isspace() else token


class Shape(NamedTuple):
    """What the features of a span are made of, apart from its neighbours; few shapes cover most spans."""

    shapes: str  # of each token
    digits: int  # 20 stands for more
    luhn: bool  # a number of card length that passes the check
    octets: bool  # four numbers up to 255 between dots
    mixed: int  # how long a single token of letters and digits is, from 12 characters on

    def features(self) -> list[str]:
        made = ["bias", f"shape={self.shapes}", f"digits={self.digits}", f"tokens={len(self.shapes)}"]
        if "@" in self.shapes:
            made.append("at+dot" if "." in self.shapes.rpartition("@")[2] else "at")
        if _is_number(self.shapes):
            made += [f"number,luhn={self.luhn}", f"octets={self.octets}"]
        if self.mixed:
            made.append(f"long mixed token,{self.mixed}")
        return made


def _is_number(shapes: str) -> bool:
    return shapes[0] == "9" and not shapes.strip("9 -.")


class Passage:
    """Tokens with running counts, from which the shape of each span follows without reading it again."""

    def __init__(self, tokens: list[str]):
        self.tokens, self.shapes = tokens, "".join(map(_shape, tokens))
        # Before each token: digits, and their sums with every even or every odd one doubled as the Luhn check does.
        self.digits, self.sums = [0], ([0], [0])
        count, even, odd = 0, 0, 0
        for token, shape in zip(tokens, self.shapes, strict=True):
            if shape in "9x":
                for digit in map(int, digits_of(token)):
                    doubled = 2 * digit - 9 * (digit > 4)
                    even, odd = (even + digit, odd + doubled) if count % 2 else (even + doubled, odd + digit)
                    count += 1
            self.digits.append(count)
            self.sums[0].append(even)
            self.sums[1].append(odd)

    def ending(self, end: int) -> Iterator[tuple[int, Shape]]:
        """The start and shape of every span that ends before token ``end`` and may be an entity."""
        if self.shapes[end - 1] not in "9aAx":
            return
        for start in range(max(0, end - MAX_TOKENS), end):
            first = self.shapes[start]
            if first not in "9aAx+(":
                continue
            shapes, digits = self.shapes[start:end], self.digits[end] - self.digits[start]
            if not digits and "@" not in shapes:
                continue
            sums = self.sums[self.digits[end] % 2]
            luhn = 13 <= digits <= 19 and (sums[end] - sums[start]) % 10 == 0 and _is_number(shapes)
            octets = shapes == "9.9.9.9" and all(t.isdecimal() and len(t) < 4 and int(t) < 256 for t in self.tokens[start:end:2])
            mixed = min(len(self.tokens[start]) // 8, 5) if shapes == "x" and len(self.tokens[start]) >= 12 else 0
            yield start, Shape(shapes, min(digits, 20), luhn, octets, mixed)

    def _beside(self, name: str, at: int, step: int) -> list[str]:
        inside = 0 <= at < len(self.tokens)
        made = [f"{name}={self.shapes[at] if inside else ' '}"]
        if inside and self.shapes[at] not in "9aAx " and 0 <= at + step < len(self.tokens):
            made.append(f"{name} joined={self.shapes[at + step]}")
        return made

    def before(self, start: int) -> tuple[str, ...]:
        """The features of what stands before a span: the last word near it and the tokens next to it."""
        word = next((t.lower() for t in reversed(self.tokens[max(0, start - 6):start]) if t.isalpha()), "")
        return (f"before={word}", *self._beside("left", start - 1, -1))

    def after(self, end: int) -> tuple[str, ...]:
        """The features of the tokens that follow a span."""
        return tuple(self._beside("right", end, 1))


# The field: training and the best segmentation.

@dataclasses.dataclass
class Field:
    """Weights of each feature for each kind, and of each pair of neighbouring labels (0 is no entity)."""

    weights: dict[str, np.ndarray]
    follows: np.ndarray
    summed: dict[tuple, np.ndarray] = dataclasses.field(default_factory=dict)  # of shapes and neighbours met before

    def weight(self, part: tuple) -> np.ndarray:
        """The weights of a ``Shape``, or of the features of a span's neighbours, added up."""
        if (known := self.summed.get(part)) is None:
            if len(self.summed) >= KNOWN_PARTS:
                self.summed.clear()
            features = part.features() if isinstance(part, Shape) else part
            known = self.summed[part] = sum((self.weights[f] for f in features if f in self.weights), np.zeros(len(KINDS)))
        return known

    def best(self, tokens: list[str]) -> list[tuple[int, int, int]]:
        """``(start, end, kind)`` of the entities in the most probable segmentation."""
        passage, size, kinds = Passage(tokens), len(tokens) + 1, np.arange(len(KINDS))
        into = np.empty((size, len(KINDS) + 1))  # the best score before a segment of each label that begins here
        came = np.zeros(into.shape, np.int8)  # and the label before it
        opened = np.empty((size, len(KINDS)))  # ``into`` with the weights of what stands before an entity
        begins = np.zeros(into.shape, np.int32)  # where the best segment of each label that ends here begins
        score = np.full(len(KINDS) + 1, -np.inf)
        for end in range(size):
            score[0], begins[end, 0] = (into[end - 1, 0], end - 1) if end else (0, 0)
            if spans := list(passage.ending(end)) if end else []:
                starts = np.array([start for start, _ in spans])
                gain = np.array([self.weight(shape) for _, shape in spans]) + opened[starts]
                chosen = gain.argmax(axis=0)
                score[1:] = gain[chosen, kinds] + self.weight(passage.after(end))
                begins[end, 1:] = starts[chosen]
                steps = score[:, None] + self.follows
                into[end], came[end] = steps.max(axis=0), steps.argmax(axis=0)
            else:
                score[1:] = -np.inf
                into[end] = score[0] + self.follows[0]
            if end < len(tokens) and passage.shapes[end] in "9aAx+(":
                opened[end] = into[end, 1:] + self.weight(passage.before(end))
        found, end, label = [], len(tokens), int(score.argmax())
        while end:
            start = int(begins[end, label])
            if label:
                found.append((start, end, label - 1))
            end, label = start, int(came[start, label])
        return found[::-1]


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = np.maximum(values.max(axis=axis, keepdims=True), -1e30)
    return np.log(np.exp(values - top).sum(axis=axis) + 1e-300) + top.squeeze(axis)


def fit(passages: list[tuple[list[str], list[tuple[int, int, int]]]], steps: int = 60, ridge: float = 0.02) -> Field:
    """The field that makes the labelled segmentations of ``passages`` most probable.

    All passages go through the forward and the backward recursion together,
    one end position at a time.
    """
    count, length, labels = len(passages), max(len(tokens) for tokens, _ in passages), len(KINDS) + 1
    ids: dict[str, int] = {}
    spans, features = [], []
    for n, (tokens, _) in enumerate(passages):
        passage = Passage(tokens)
        for end in range(1, len(tokens) + 1):
            for start, shape in passage.ending(end):
                spans.append((n, end, end - start))
                features.append([ids.setdefault(f, len(ids)) for f in (*shape.features(), *passage.before(start), *passage.after(end))])
    at = tuple(np.array(spans).T)
    row = np.repeat(np.arange(len(spans)), list(map(len, features)))
    column = np.concatenate(features)
    sizes = np.array([len(tokens) for tokens, _ in passages])
    truth = np.zeros((count, length + 1, MAX_TOKENS + 1, labels))
    pairs = np.zeros((labels, labels))
    for n, (tokens, entities) in enumerate(passages):
        previous, position = 0, 0
        for start, end, kind in [*entities, (len(tokens), len(tokens), -1)]:
            for outside in range(position, start):
                truth[n, outside + 1, 1, 0] = 1
                pairs[previous, 0] += 1
                previous = 0
            if kind >= 0:
                truth[n, end, end - start, kind + 1] = 1
                pairs[previous, kind + 1] += 1
                previous = kind + 1
            position = end
    weights, follows = np.zeros((len(ids), len(KINDS))), np.zeros((labels, labels))
    seen = [np.zeros_like(weights), np.zeros_like(follows)]
    for _ in range(steps):
        segment = np.full((count, length + 1, MAX_TOKENS + 1, labels), -np.inf)
        segment[:, 1:, 1, 0] = 0
        segment[(*at, slice(1, None))] = np.stack(
            [np.bincount(row, weights[column, kind], len(spans)) for kind in range(len(KINDS))], axis=1)
        forward = np.full((count, length + 1, labels), -np.inf)
        forward[:, 0, 0] = 0
        into = np.full_like(forward, -np.inf)
        into[:, 0] = _log_sum(forward[:, 0, :, None] + follows, 1)
        for end in range(1, length + 1):
            sizes_here = np.arange(1, min(MAX_TOKENS, end) + 1)
            forward[:, end] = _log_sum(segment[:, end, sizes_here] + into[:, end - sizes_here], 1)
            into[:, end] = _log_sum(forward[:, end, :, None] + follows, 1)
        total = _log_sum(forward[np.arange(count), sizes], 1)
        # backward: the score of all that follows a segment of each label that ends here.
        backward = np.full_like(forward, -np.inf)
        backward[np.arange(count), sizes] = 0
        ahead = np.full_like(forward, -np.inf)
        for start in range(length - 1, -1, -1):
            sizes_here = np.arange(1, min(MAX_TOKENS, length - start) + 1)
            ahead[:, start] = _log_sum(segment[:, start + sizes_here, sizes_here] + backward[:, start + sizes_here], 1)
            going_on = _log_sum(ahead[:, start, None, :] + follows, 2)
            backward[:, start] = np.where((sizes > start)[:, None], going_on, backward[:, start])
        n, end, size = at
        chance = np.exp(segment[at] + into[n, end - size] + backward[n, end] - total[n, None])[:, 1:]
        excess = truth[at][:, 1:] - chance
        slope = np.stack([np.bincount(column, excess[row, kind], len(ids)) for kind in range(len(KINDS))], axis=1)
        expected = np.exp(forward[:, :-1, :, None] + follows + ahead[:, :-1, None, :] - total[:, None, None, None])
        for values, gradient, squares in ((weights, slope - ridge * weights, seen[0]),
                                          (follows, pairs - expected.sum(axis=(0, 1)) - ridge * follows, seen[1])):
            squares += gradient**2
            values += 0.5 * gradient / np.sqrt(squares + 1e-9)
    return Field({f: weights[i] for f, i in ids.items()}, follows)


def training_passages(count: int = 500, seed: int = 7) -> list[tuple[list[str], list[tuple[int, int, int]]]]:
    """Made-up passages with entities of every kind and with numbers that are none, as tokens and entities."""
    rng = random.Random(seed)
    number = lambda low, high=None: "".join(rng.choices(string.digits, k=rng.randint(low, high or low)))
    word = lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))

    def card() -> str:
        digits = str(rng.randint(3, 6)) + number(14)
        digits += next(c for c in string.digits if passes_luhn(digits + c))
        separator = rng.choice(["", " ", "-", "."])
        return separator.join(digits[i:i + 4] for i in range(0, 16, 4))

    def phone() -> str:
        return rng.choice([f"+{number(1, 2)} ({number(3)}) {number(3)}-{number(4)}", f"({number(3)}) {number(3)}-{number(4)}",
                           f"+{number(2)} {number(3)} {number(7)}", f"{number(3)}-{number(3)}-{number(4)}"])

    def secret() -> str:
        return rng.choice(["".join(rng.choices("0123456789abcdef", k=rng.choice([16, 18, 32, 40]))),
                           "AKIA" + "".join(rng.choices(string.ascii_uppercase + string.digits, k=16)),
                           "".join(rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40)))])

    make = {
        "email": lambda: f"{word()}{rng.choice(['', '.', '_'])}{rng.choice([word(), number(1, 3)])}@{word()}{rng.choice(['', '7'])}.{rng.choice(['example.com', 'org', 'co'])}",
        "ip": lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)), "card": card, "phone": phone, "secret": secret,
    }
    hints = {"email": ["mail", "contact"], "ip": ["from", "host"], "card": ["card", "visa"], "phone": ["call", "tel", "phone"],
             "secret": ['token = "', "password=", "key: ", "secret="]}
    others = [
        lambda: f"{rng.randint(1990, 2030)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}", lambda: f"${number(1, 4)}.{number(2)}",
        lambda: f"version {number(1)}.{number(1)}", lambda: f"{number(1)}.{number(1)}.{number(1, 2)}", lambda: number(1, 9),
        lambda: f"{number(2)}:{number(2)}", lambda: f"{number(1, 3)},{number(3)},{number(3)}", lambda: f"page {number(1, 3)}",
        lambda: f"{word()}{number(1, 3)}", lambda: number(20, 26), lambda: f"({number(4)})", lambda: f"{number(1, 2)}%",
        lambda: f"https://{word()}.example.com/{number(1, 6)}", lambda: f"@{word()}", lambda: f"{number(1)}-{number(1, 2)}",
    ]
    passages = []
    for i in range(count):
        pieces: list[tuple[str, int]] = [(" ".join(word() for _ in range(rng.randint(0, 4))) + " ", -1)]
        for _ in range(rng.randint(1, 2)):
            kind = KINDS[i % len(KINDS)]
            if rng.random() < 0.6:
                if kind == "secret" or rng.random() < 0.3:
                    hint = rng.choice(hints[kind])
                    pieces.append((hint if hint[-1] in '"= ' else f"{hint} ", -1))
                pieces.append((make[kind](), KINDS.index(kind)))
            else:
                pieces.append((rng.choice(others)(), -1))
            pieces.append((rng.choice([" ", ", ", ". ", '" ']) + word() + " ", -1))
        tokens, entities = [], []
        for text, kind in pieces:
            own = _TOKEN.findall(text)
            if kind >= 0:
                entities.append((len(tokens), len(tokens) + len(own), kind))
            tokens += own
        passages.append((tokens, entities))
    return passages


@lru_cache(maxsize=1)
def trained_field() -> Field:
    return fit(training_passages())


def surroundings(text: str) -> Iterator[tuple[int, int]]:
    """Where the field looks: around digits and @, cut at spaces where there are any near."""
    start = end = -1
    for trigger in _TRIGGER.finditer(text):
        low, high = trigger.start() - REACH, trigger.end() + REACH
        if end >= 0 and low > end:
            yield start, min(end, len(text))
            end = -1
        if end < 0:
            start = max(text.rfind(" ", max(0, low - 5 * REACH), max(0, low)) + 1, low - 5 * REACH, 0)
        end = high
    if end >= 0:
        yield start, min(end, len(text))


def find_spans(text: str, field: Field) -> list[tuple[str, int, int, bool]]:
    """``(kind, start, end, base)``: the base spans and what the field adds beside them, by kind and position."""
    base = base_spans(text)
    found = [(*span, True) for span in base]
    starts_taken, ends_taken = [], []  # of the base spans, overlapping ones as one
    for _, start, end in sorted(base, key=lambda span: span.start):
        if ends_taken and start <= ends_taken[-1]:
            ends_taken[-1] = max(end, ends_taken[-1])
        else:
            starts_taken.append(start)
            ends_taken.append(end)
    for low, high in surroundings(text):
        tokens = _TOKEN.findall(text[low:high])
        starts = np.cumsum([low, *map(len, tokens)])
        for first, last, kind in field.best(tokens):
            start, end = int(starts[first]), int(starts[last])
            before = bisect_left(starts_taken, end)
            if not before or ends_taken[before - 1] <= start:
                found.append((KINDS[kind], start, end, False))
    return sorted(found, key=lambda span: (KINDS.index(span[0]), span[1]))


def personal_data(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """``docs`` with the array of spans of each text: kind, start, end, and whether a fixed pattern found it."""
    shared = docs.sparkSession.sparkContext.broadcast(trained_field())

    def setup() -> Callable[[pa.Array], list[pa.Array]]:
        field = shared.value
        names = ("kind", "start", "end", "base")
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())]))
        return lambda column: [pa.array(
            [[dict(zip(names, span, strict=True)) for span in find_spans(value, field)] for value in strings(column)], kind)]

    return with_columns_in_batches(text_column(docs, text), [text], [T.StructField(spans, SPANS)], setup)


def mask(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    """``text`` with each span replaced by its kind in square brackets; spans that overlap are replaced as one."""
    made, end = [], 0
    for kind, start, stop, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= end:
            made += [text[end:start], f"[{kind.upper()}]"]
        end = max(end, stop)
    return "".join([*made, text[end:]])


def masked(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in ``text`` masked; a null text stays null."""
    shared = docs.sparkSession.sparkContext.broadcast(trained_field())
    order = docs.columns

    def setup() -> Callable[[pa.Array], list[pa.Array]]:
        field = shared.value
        return lambda column: [pa.array(
            [None if value is None else mask(value, find_spans(value, field)) for value in column.to_pylist()], pa.string())]

    made = with_columns_in_batches(text_column(docs, text), [text], [T.StructField(text, T.StringType())], setup)
    return made.select(*order)


def _joined(spans: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: counts by kind, a digest of the base spans, and all spans."""
    found = personal_data(read_table(spark, folder, "documents", "doc_id", "text"))
    base = F.filter("spans", lambda s: s["base"])

    def count(kind: str) -> F.Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
