"""Positions, the service-area box, geohash cells and the business-area cache.

Coordinates are stored as text and read as Java reads a double (unparsable
text is 0.0).  Rows inside the service box are bucketed into 8-character
geohash cells; the cache maps a cell to its business-area names, where an
empty list means "looked up, nothing found".
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlake.functions import java_double, with_geohash
from bidlake.operators.joins import lookup_join
from bidlake.session import materialize, path_join, run_dir

CELL_PRECISION = 8


@dataclass(frozen=True)
class Box:
    """An inclusive longitude/latitude box."""

    min_lon: float = 73.0
    max_lon: float = 135.0
    min_lat: float = 3.0
    max_lat: float = 54.0

    def contains(self, lon: Column, lat: Column) -> Column:
        # NaN lies outside: it fails one of the two bounds in Spark's ordering.
        return lon.between(self.min_lon, self.max_lon) & lat.between(self.min_lat, self.max_lat)


SERVICE_BOX = Box()


def with_position(log: DataFrame, lon: str = "long", lat: str = "lat") -> DataFrame:
    """Add ``lon_d`` and ``lat_d``: the coordinates read as Java doubles, 0.0 if unparsable."""
    return log.withColumn("lon_d", java_double(lon)).withColumn("lat_d", java_double(lat))


def in_box(box: Box = SERVICE_BOX) -> Column:
    return box.contains(F.col("lon_d"), F.col("lat_d"))


def with_cell(log: DataFrame, box: Box = SERVICE_BOX, precision: int = CELL_PRECISION) -> DataFrame:
    """Add ``in_box`` and ``geohash`` (null outside the box) to a log."""
    positioned = with_position(log).withColumn("in_box", in_box(box))
    return with_geohash(positioned, F.col("lon_d"), F.col("lat_d"), "geohash", precision,
                        where=F.col("in_box"))


def box_counts(log: DataFrame, keys: list[str], box: Box = SERVICE_BOX) -> DataFrame:
    """Rows inside and outside the box per group of ``keys``."""
    inside = in_box(box)
    return with_position(log).groupBy(*keys).agg(
        F.count_if(inside).alias("in_box"), F.count_if(~inside).alias("out_box"))


def cell_counts(log: DataFrame, box: Box = SERVICE_BOX, precision: int = CELL_PRECISION) -> DataFrame:
    """Rows per geohash cell, over rows inside the box."""
    cells = with_cell(log, box, precision).where("in_box")
    return cells.groupBy("geohash").agg(F.count(F.lit(1)).alias("rows"))


def hit_cells(cache: DataFrame) -> DataFrame:
    """Cache cells that name at least one business area."""
    return cache.where(F.size("areas") > 0).select("geohash", "areas")


def attach_areas(cells: DataFrame, cache: DataFrame) -> DataFrame:
    """Left-join each row's cell to the cache; ``areas`` is null where there is no hit.

    The cache is a dimension (it grows with the area covered, not with log
    volume), so it is broadcast when its size is within bounds.
    """
    return lookup_join(cells, hit_cells(cache), "geohash", "left")


def needed_cells(cells: DataFrame, cache: DataFrame) -> DataFrame:
    """Distinct in-box cells of the log that the cache lacks or holds as ``[]``.

    A cell whose areas are unknown (null) is neither, and is left alone.
    """
    log_cells = cells.where("in_box").select("geohash").distinct()
    settled = cache.where(F.col("areas").isNull() | (F.size("areas") > 0)).select("geohash")
    return log_cells.join(settled, "geohash", "left_anti")


def unanswered_cells(cells: DataFrame, cache: DataFrame) -> DataFrame:
    """``(geohash, location, rows)``: cells of the log without areas in ``cache``, with a position to ask for.

    ``location`` is the smallest text 'long,lat' of the rows in the cell.
    """
    position = F.min(F.concat("long", F.lit(","), "lat")).alias("location")
    seen = cells.where("in_box").groupBy("geohash").agg(position, F.count(F.lit(1)).alias("rows"))
    return lookup_join(seen, hit_cells(cache).select("geohash"), "geohash", "left_anti")


def response_cells(responses: DataFrame, precision: int = CELL_PRECISION) -> DataFrame:
    """Add ``geohash``: the cell of each response's 'long,lat' location."""
    parts = F.split(F.col("location"), ",", -1)
    located = (responses.withColumn("_lon", java_double(F.get(parts, 0)))
               .withColumn("_lat", java_double(F.get(parts, 1))))
    return with_geohash(located, F.col("_lon"), F.col("_lat"), "geohash", precision).drop(
        "_lon", "_lat")


def resolve_cells(needed: DataFrame, answers: DataFrame) -> DataFrame:
    """For every needed cell with an answer, the latest answer's areas.

    ``answers`` holds ``(geohash, areas, fetched_at, response_id)`` rows; per
    cell the latest ``fetched_at`` wins, ties going to the larger id.  The
    choice is a ``max_by`` aggregate, so it combines partially on each task
    and does not depend on the order in which answers arrive.
    """
    candidates = lookup_join(answers, needed, "geohash", "left_semi")
    order = F.struct("fetched_at", "response_id")
    return candidates.groupBy("geohash").agg(
        F.max_by("areas", order).alias("areas"),
        F.max(order).alias("winner"),
    ).select("geohash", "areas", F.col("winner.fetched_at").alias("updated_at"))


def rebuild_cache(answers: DataFrame, box: Box = SERVICE_BOX, precision: int = CELL_PRECISION) -> DataFrame:
    """A business-area cache made of stored answers alone: ``(geohash, areas, updated_at)``.

    ``answers`` holds ``(response_id, location, fetched_at, usable, areas)``.
    A usable answer counts if its location is two numbers around one comma
    within the box.  A cell takes the areas and time of its latest answer with
    areas, or, without any, ``[]`` and the time of its latest answer; of equal
    times the larger id wins.
    """
    parts = F.split("location", ",", -1)
    number = lambda i: java_double(F.get(parts, F.lit(i)), default=None)
    placed = answers.where("usable").withColumns({"_lon": number(0), "_lat": number(1)})
    placed = placed.where((F.size(parts) == 2) & box.contains(F.col("_lon"), F.col("_lat")))
    celled = with_geohash(placed, F.col("_lon"), F.col("_lat"), "geohash", precision)
    order = F.struct(F.size("areas") > 0, "fetched_at", "response_id")
    best = celled.groupBy("geohash").agg(F.max_by(F.struct("areas", "fetched_at"), order).alias("best"))
    return best.select("geohash", "best.areas", F.col("best.fetched_at").alias("updated_at"))


def merge_cache(cache: DataFrame, resolved: DataFrame) -> DataFrame:
    """The cache with ``resolved`` cells replaced or added; ``refreshed`` marks them."""
    old = cache.select("geohash", F.col("areas").alias("old_areas"),
                       F.col("updated_at").alias("old_updated_at"))
    new = resolved.select("geohash", F.col("areas").alias("new_areas"),
                          F.col("updated_at").alias("new_updated_at"), F.lit(True).alias("hit"))
    merged = old.join(new, "geohash", "full_outer")
    refreshed = F.coalesce(F.col("hit"), F.lit(False))
    return merged.select(
        "geohash",
        F.when(refreshed, F.col("new_areas")).otherwise(F.col("old_areas")).alias("areas"),
        F.when(refreshed, F.col("new_updated_at")).otherwise(F.col("old_updated_at")).alias("updated_at"),
        refreshed.alias("refreshed"),
    )


def refresh_cache(log: DataFrame, cache: DataFrame, answers: DataFrame,
                  box: Box = SERVICE_BOX) -> DataFrame:
    """Fill the log's missing or empty cache cells from stored geocoder answers.

    ``answers`` holds ``(response_id, location, fetched_at, valid, areas)``:
    every stored answer with its business-area names.  Needed cells are the
    in-box cells of the log that the cache lacks or holds as ``[]``; an
    answer is a candidate for the cell its location falls in when its body
    is valid JSON.  The result is the whole new cache with ``refreshed``
    marking the resolved cells; a needed cell without a candidate stays as
    it was (an absent cell stays absent).
    """
    # The needed cells come from the whole log: written once, they are sized
    # and joined without a second pass over it.
    needed = materialize(needed_cells(with_cell(log, box), cache),
                         path_join(run_dir(log.sparkSession, "geo_cache_refresh"), "needed_cells"))
    located = response_cells(answers.where("valid"))
    resolved = resolve_cells(needed, located.select("geohash", "areas", "fetched_at", "response_id"))
    return merge_cache(cache.select("geohash", "areas", "updated_at"), resolved)
