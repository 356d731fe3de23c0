"""Text rules of the log producer, expressed as Spark columns.

The logs are written by a JVM service, so numbers and blank values follow
Java's parsing rules.  Spark's casts are close but more lenient: they accept
``" 12"`` or ``"+12"`` as ints regardless of spaces, ``1.5`` as an int in some
modes, and ``inf``/``nan`` as doubles.  These helpers add the guards that make
the result match Java exactly.  Patterns end with ``\\z``, because ``$`` also
matches before a line break at the end.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character that is not Java white space (Character.isWhitespace); Spark
# regular expressions are Java ones, so the class is available directly.
_NOT_JAVA_SPACE = r"\P{javaWhitespace}"

# Java's Integer.parseInt grammar over ASCII digits.
_JAVA_INT = r"^[+-]?[0-9]+\z"

# Spellings of infinity and NaN that Spark accepts but Java rejects are found
# by matching case-insensitively and then excluding Java's exact spellings.
_SPECIAL_ANY_CASE = r"(?i)^[+-]?(inf|infinity|nan)\z"
_SPECIAL_JAVA = r"^[+-]?(Infinity|NaN)\z"

# Every decimal digit that Java reads as one in an int (those of one UTF-16 unit, ASCII aside), and their values.
UNICODE_DIGITS = "".join(c for c in map(chr, range(0x80, 0x10000)) if unicodedata.category(c) == "Nd")
UNICODE_DIGIT_VALUES = "".join(str(unicodedata.digit(c)) for c in UNICODE_DIGITS)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_blank(c: Column | str) -> Column:
    """True when the text holds a character that is not Java white space.

    Space, tab, U+3000 and the other ``Character.isWhitespace`` characters
    count as blank; a null value gives null.  A value starting with a
    printable ASCII character is decided without the regular expression.
    """
    value = _col(c)
    first = F.ascii(value)
    return ((first > 32) & (first < 127)) | value.rlike(_NOT_JAVA_SPACE)


def java_trim(c: Column | str) -> Column:
    """``String.trim()``: drop characters up to U+0020 at both ends."""
    return F.regexp_replace(_col(c), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def java_double(c: Column | str, default: float | None = 0.0) -> Column:
    """Read text as ``Double.parseDouble`` does; unparsable text gives ``default``.

    Surrounding characters up to U+0020 are ignored; ``NaN`` and
    ``Infinity`` are accepted in Java's spelling only, so ``inf`` gives the
    default.  Exponents, a trailing ``d``/``f`` and hex floats parse as in Java.
    """
    # Spark's cast parses with Java's own parser (which also trims), and
    # additionally accepts other spellings of infinity and NaN; only an
    # infinite or NaN result needs its spelling checked, so the regular
    # expressions run for those rare rows only.
    raw = _col(c).try_cast("double")
    special = F.isnan(raw) | (F.abs(raw) == F.lit(float("inf")))
    text = java_trim(c)
    spark_only = text.rlike(_SPECIAL_ANY_CASE) & ~text.rlike(_SPECIAL_JAVA)
    value = F.when(special & spark_only, F.lit(None)).otherwise(raw)
    return value if default is None else F.coalesce(value, F.lit(float(default)))


def java_int(c: Column | str, default: int | None = 0) -> Column:
    """Read text as ``Integer.parseInt`` does; unparsable or overflowing text gives ``default``.

    No white space is allowed; a leading ``+`` or ``-`` is.  Decimal digits of
    every script count as digits (up to U+FFFF), as Java reads them.
    """
    raw = _col(c)
    # Nearly all fields are plain; only others are searched for digits of other scripts.
    text = F.when(raw.rlike(_JAVA_INT), raw).otherwise(F.translate(raw, UNICODE_DIGITS, UNICODE_DIGIT_VALUES))
    value = F.when(text.rlike(_JAVA_INT), text.try_cast("int"))
    return value if default is None else F.coalesce(value, F.lit(int(default)))


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units, as Java's ``String.length()`` counts it."""
    return (F.octet_length(F.encode(_col(c), "UTF-16LE")) / 2).cast("int")


def java_split(c: Column | str, separator_regex: str) -> Column:
    """``String.split(regex)``: split at every match and drop trailing empty parts.

    An empty input gives one empty part, and an input made only of
    separators gives no part, as in Java.
    """
    text = _col(c)
    stripped = F.regexp_replace(text, rf"(?:{separator_regex})+\z", "")
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, separator_regex, -1))
    )


def log_day(c: Column | str) -> Column:
    """The date that a request time starts with, written YYYY-MM-DD or YYYY/MM/DD; null if there is none."""
    text = F.substring(_col(c), 1, 10)
    written = text.rlike(r"^[0-9]{4}([-/])[0-9]{2}\1[0-9]{2}\z")
    return F.when(written, F.translate(text, "/", "-").try_cast("date"))
