"""Join helpers: broadcast only behind a proven size bound, and split hot keys.

A dimension (app dictionary, stop words, geohash cache) is broadcast when a
count shows it is small in rows and in bytes.  Beyond that bound it must be shuffle-joined, and a
fact key holding a large share of the rows (one app with a tenth of all
traffic, a placeholder device id) would then land in a single task.
``lookup_join`` finds such hot keys with a partial aggregate, joins their
rows map-side against the few matching dimension rows, and shuffles only the
remaining keys.  Null keys, which can never match, skip the shuffle too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlake.session import materialize, path_join, run_dir

# Default row bound under which a dimension is broadcast to every task.
# Dimensions here are narrow (an id and a name, a cell and a few names), so
# a million rows stay well inside a broadcast's memory budget.
DEFAULT_BROADCAST_ROWS = 1_000_000
# A fact key with more rows than this is joined map-side.
HOT_KEY_ROWS = 1_000_000
# A broadcast dimension must also stay under this many bytes, measured as the
# JSON text of its rows (close to, and for numbers above, their in-memory
# size): a million rows of long area-name lists would otherwise slip through.
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
# This many of the hottest keys are joined map-side; any others are shuffled.
MAX_HOT_KEYS = 100_000


def row_bytes(df: DataFrame) -> Column:
    """Estimated size of a row of ``df``: the length of its JSON text in bytes."""
    return F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])))


def fits_broadcast(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                   max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``dim`` has at most ``max_rows`` rows and ``max_bytes`` estimated bytes.

    One aggregate counts the rows and sums their sizes; each task sends one row.
    """
    rows, size = dim.agg(F.count(F.lit(1)), F.coalesce(F.sum(row_bytes(dim)), F.lit(0))).first()
    return rows <= max_rows and size <= max_bytes


def sized_broadcast(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                    max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``dim`` for broadcast if it is within both bounds, else leave it as is."""
    return F.broadcast(dim) if fits_broadcast(dim, max_rows, max_bytes) else dim


def hot_keys(fact: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """The hottest keys of ``fact`` with more than ``min_rows`` rows, written to the shared folder.

    There are ``MAX_HOT_KEYS`` at most.  The count is a partial aggregate, so finding a hot key does not itself
    gather its rows.  The result is a small table read back from storage.
    """
    counts = (fact.where(F.col(key).isNotNull()).groupBy(key).count()
              .where(F.col("count") > min_rows)
              .orderBy(F.desc("count"), key).limit(MAX_HOT_KEYS).select(key))
    return materialize(counts, path_join(run_dir(fact.sparkSession, "hot_keys"), "keys"))


def _null_side(fact: DataFrame, dim: DataFrame, key: str, how: str) -> DataFrame | None:
    """The join result for fact rows with a null key, which match nothing."""
    nulls = fact.where(F.col(key).isNull())
    if how == "left":
        extra = [F.lit(None).cast(f.dataType).alias(f.name) for f in dim.schema.fields if f.name != key]
        return nulls.select("*", *extra)
    if how == "left_anti":
        return nulls
    return None  # inner and left_semi drop them


def lookup_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "left", *,
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Join ``fact`` to ``dim`` on the column ``key`` present in both (``USING`` semantics).

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``; ``dim``
    should hold one row per key.  A ``dim`` within the row and byte bounds
    is broadcast; otherwise see ``split_join``.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    if fits_broadcast(dim, max_broadcast_rows, max_broadcast_bytes):
        return fact.join(F.broadcast(dim), key, how)
    return split_join(fact, dim, key, how, hot_key_rows=hot_key_rows)


def split_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "left", *,
               hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """``lookup_join`` for a large ``dim``.

    Hot fact keys are joined map-side against their (at most ``MAX_HOT_KEYS``)
    dimension rows and the rest is shuffle-joined.
    """
    hot = hot_keys(fact, key, hot_key_rows)
    keyed = fact.where(F.col(key).isNotNull())
    if hot.isEmpty():
        joined = keyed.join(dim, key, how)
    else:
        marks = F.broadcast(hot)
        hot_rows = keyed.join(marks, key, "left_semi")
        cold_rows = keyed.join(marks, key, "left_anti")
        hot_dim = dim.join(marks, key, "left_semi")
        joined = hot_rows.join(F.broadcast(hot_dim), key, how).unionByName(
            cold_rows.join(dim, key, how))
    nulls = _null_side(fact, dim, key, how)
    return joined if nulls is None else joined.unionByName(nulls.select(*joined.columns))
