"""Device identifiers of a log row.

A row carries up to 15 device ids.  Each non-blank value becomes
``prefix + ': ' + value`` (``IM: 8600...``); values are neither trimmed nor
case-folded, and the same value in two columns gives two ids.  The order is
the priority order of ``schema.ID_COLUMNS``: the first id is the row's
primary user id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlake.functions import not_blank
from bidlake.schema import ID_COLUMNS


def user_ids() -> Column:
    """All non-blank ids of a row, in priority order (``array<string>``, maybe empty)."""
    candidates = [
        F.when(not_blank(column), F.concat(F.lit(f"{prefix}: "), F.col(column)))
        for column, prefix in ID_COLUMNS
    ]
    return F.array_compact(F.array(*candidates))


def primary_user_id(ids: Column | None = None) -> Column:
    """The first id of a row, or null when it has none."""
    return F.get(ids if ids is not None else user_ids(), 0)


def id_type(user_id: Column) -> Column:
    """The prefix of an id: ``'MCM'`` for ``'MCM: ...'``."""
    return F.substring_index(user_id, ": ", 1)


def with_user_ids(log: DataFrame, name: str = "user_ids") -> DataFrame:
    """Add the id list as column ``name``.

    The list is emitted by a one-element generator, so later filters and
    joins see a plain column: the optimizer then does not re-derive
    constraints over the 15-column id expression at each step, which
    otherwise grows without bound while planning.
    """
    return log.select("*", F.inline(F.array(F.struct(user_ids().alias(name)))))


def identified(log: DataFrame, name: str = "user_ids") -> DataFrame:
    """Rows with at least one id, with their id list in column ``name``."""
    return with_user_ids(log, name).where(F.size(name) > 0)


def device_id_counts(log: DataFrame) -> DataFrame:
    """Every id seen, with its kind and the number of rows carrying it."""
    ids = log.select(F.explode(user_ids()).alias("user_id"))
    return ids.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows")).select(
        "user_id", id_type(F.col("user_id")).alias("id_type"), "rows")


def primary_id_counts(log: DataFrame) -> DataFrame:
    """Rows per primary id; rows without ids count under null."""
    return log.groupBy(primary_user_id().alias("user_id")).agg(F.count(F.lit(1)).alias("rows"))


def id_links(log: DataFrame, *keep: str) -> DataFrame:
    """Links ``(src, dst)`` from each row's first id to each of its ids, repeats kept, with the columns ``keep``.

    A row of k ids gives k links (a star, first id included as a self link),
    not a clique of k * (k - 1) / 2.  Connected components take these
    directly and drop repeats once, after normalising direction.
    """
    # The links come out of a generator: their columns are plain attributes,
    # which keeps the optimizer from re-deriving constraints over the
    # 15-column id expression at every later filter.
    rows = log.select(*keep, user_ids().alias("ids"))
    links = F.transform("ids", lambda x: F.struct(F.col("ids")[0].alias("src"), x.alias("dst")))
    return rows.select(*keep, F.inline(links))


def identity_edges(log: DataFrame) -> DataFrame:
    """Distinct links ``(src, dst)`` from each row's first id to each of its ids."""
    return id_links(log).distinct()


def identity_vertices(log: DataFrame) -> DataFrame:
    """Every distinct id of a row with ids."""
    return log.select(F.explode(user_ids()).alias("id")).distinct()
