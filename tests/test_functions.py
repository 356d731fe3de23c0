"""Java-compatible parsing, blankness, UTF-16 length, splitting and geohash cells."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from bidlake.functions import java_double, java_int, java_split, not_blank, utf16_length, with_geohash

INTS = [("+12", 12), ("-3", -3), ("", 0), ("abc", 0), ("1.5", 0), ("2147483648", 0),
        (" 12", 0), ("12 ", 0), ("2147483647", 2147483647), ("１２", 12), (None, 0),
        ("12\n", 0), ("12\r", 0), ("١٢", 12), ("-๓٤", -34), ("+", 0), ("𝟏", 0), ("1e3", 0), ("²", 0)]
DOUBLES = [("1e3", 1000.0), ("1d", 1.0), ("abc", 0.0), ("inf", 0.0), ("nan", 0.0),
           ("Infinity", float("inf")), ("-Infinity", float("-inf")), (" 1.5\t", 1.5),
           ("", 0.0), ("n/a", 0.0), ("73.0", 73.0), (None, 0.0), (".5", 0.5), ("5.", 5.0),
           ("0x1p3", 8.0), ("0x1.8P1f", 3.0), ("1E3D", 1000.0), ("１２", 0.0), ("12\n", 12.0), ("Inf", 0.0), ("INFINITY", 0.0),
           ("+Infinity", float("inf")), ("1 2", 0.0), ("inf\n", 0.0), ("0x10", 0.0)]


@pytest.mark.parametrize("text,expected", INTS)
def test_java_int(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(java_int("s")).first()[0]
    assert got == expected


@pytest.mark.parametrize("text,expected", DOUBLES)
def test_java_double(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(java_double("s")).first()[0]
    assert got == expected


def test_java_double_nan(spark):
    got = spark.createDataFrame([("NaN",)], "s string").select(java_double("s")).first()[0]
    assert got != got


def test_not_blank(spark):
    # Space, tab, ideographic space and line separator are Java white space;
    # a no-break space is not.
    values = [("", False), (" ", False), ("\t", False), ("　", False), ("   ", False),
              ("a", True), (" x ", True), (" ", True)]
    df = spark.createDataFrame(values, "s string, expected boolean")
    for got, expected in df.select(not_blank("s"), "expected").collect():
        assert got == expected


def test_utf16_length(spark):
    df = spark.createDataFrame([("abc",), ("ab😀",), ("😀😀😀😀",), ("中文",)], "s string")
    assert [r[0] for r in df.select(utf16_length("s")).collect()] == [3, 4, 8, 2]


def test_java_split(spark):
    cases = [("x;y", ["x", "y"]), ("z;", ["z"]), ("", [""]), (";;", []), (";a;;b;;", ["", "a", "", "b"]),
             ("x;\n", ["x", "\n"])]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    assert [r[0] for r in df.select(java_split("s", ";")).collect()] == [e for _, e in cases]


def _bisect_geohash(lon: float, lat: float, precision: int = 8) -> str:
    alphabet = "0123456789bcdefghjkmnpqrstuvwxyz"
    lo = [-180.0, -90.0]
    hi = [180.0, 90.0]
    bits = []
    for i in range(5 * precision):
        k = 0 if i % 2 == 0 else 1
        value = lon if k == 0 else lat
        mid = (lo[k] + hi[k]) / 2
        if value >= mid:
            bits.append(1)
            lo[k] = mid
        else:
            bits.append(0)
            hi[k] = mid
    return "".join(alphabet[int("".join(map(str, bits[j:j + 5])), 2)] for j in range(0, len(bits), 5))


def test_geohash_golden_points(spark):
    points = [(121.507412, 31.240955, "wtw3sznz"), (73.0, 3.0, "t8ecj4hu"),
              (135.0, 54.0, "z1850n2h"), (10.40744, 57.64911, "u4pruydq"), (108.5, 30.25, "wmmhhfz7")]
    df = spark.createDataFrame(points, "lon double, lat double, expected string")
    got = with_geohash(df, F.col("lon"), F.col("lat")).select("geohash", "expected").collect()
    assert all(g == e for g, e in got)


def test_geohash_matches_bisection(spark):
    rng = random.Random(7)
    points = [(rng.uniform(-180, 179.999), rng.uniform(-90, 89.999)) for _ in range(2000)]
    df = spark.createDataFrame(points, "lon double, lat double")
    got = with_geohash(df, F.col("lon"), F.col("lat")).collect()
    assert all(r.geohash == _bisect_geohash(r.lon, r.lat) for r in got)
