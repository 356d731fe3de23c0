"""Column expressions shared by the operators.

All helpers return Spark ``Column`` objects built from built-in functions, so
they stay inside whole-stage generated code; none of them is a Python UDF.
"""

from bidlake.functions.text import (
    java_double,
    java_int,
    java_split,
    java_trim,
    log_day,
    not_blank,
    utf16_length,
)
from bidlake.functions.geohash import with_geohash

__all__ = [
    "with_geohash",
    "java_double",
    "java_int",
    "java_split",
    "java_trim",
    "log_day",
    "not_blank",
    "utf16_length",
]
