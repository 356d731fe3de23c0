"""Geohash cells without a UDF.

A cell of ``precision`` characters has ``5 * precision`` bits, half of them
(rounded up) from longitude.  Each coordinate is scaled to an integer grid
cell, the bits are interleaved longitude first, most significant bit first,
and every 5 bits become one base-32 character.  A point exactly on a cell edge
falls in the upper cell, and the top edge is clamped into the last cell.

The work is staged over three projections (grid indexes, interleaved code,
text) so that each intermediate value is computed once per row; a single
nested expression would repeat the coordinate parsing for every bit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The geohash base-32 alphabet (digits and lower-case letters without a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _grid(value: Column, low: float, span: float, bits: int) -> Column:
    cells = float(1 << bits)
    index = F.floor((value - F.lit(low)) / F.lit(span) * F.lit(cells)).cast("long")
    return F.least(index, F.lit((1 << bits) - 1))


def _interleave(x: Column, y: Column, lon_bits: int, lat_bits: int) -> Column:
    total = lon_bits + lat_bits
    code = None
    for p in range(total):
        source, bit = (x, lon_bits - 1 - p // 2) if p % 2 == 0 else (y, lat_bits - 1 - p // 2)
        term = F.shiftleft(F.shiftright(source, bit).bitwiseAND(F.lit(1)), total - 1 - p)
        code = term if code is None else code.bitwiseOR(term)
    return code


def _text(code: Column, precision: int) -> Column:
    total = 5 * precision
    return F.concat(*[
        F.lit(GEOHASH_ALPHABET).substr(
            F.shiftright(code, total - 5 * (k + 1)).bitwiseAND(F.lit(31)).cast("int") + 1, F.lit(1))
        for k in range(precision)
    ])


def with_geohash(df: DataFrame, lon: Column, lat: Column, out: str = "geohash",
                 precision: int = 8, where: Column | None = None) -> DataFrame:
    """Add column ``out``: the geohash of double columns ``lon``/``lat``.

    ``where`` (optional) limits the cell to rows where it is true; others get
    null.  Coordinates outside the valid range give meaningless cells.
    """
    total = 5 * precision
    lon_bits, lat_bits = (total + 1) // 2, total // 2
    staged = (df.withColumn("_gh_x", _grid(lon, -180.0, 360.0, lon_bits))
                .withColumn("_gh_y", _grid(lat, -90.0, 180.0, lat_bits)))
    staged = staged.withColumn("_gh_code", _interleave(F.col("_gh_x"), F.col("_gh_y"), lon_bits, lat_bits))
    text = _text(F.col("_gh_code"), precision)
    return staged.withColumn(out, text if where is None else F.when(where, text)).drop(
        "_gh_x", "_gh_y", "_gh_code")
