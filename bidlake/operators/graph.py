"""Connected components of an undirected graph given as DataFrames.

The algorithm alternates the large-star and small-star steps of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014).  Each step
is a ``min`` aggregate and a join, never a neighbour list, so a hub vertex
with millions of edges is a skewed join key (joined map-side), not a giant in-memory group.  The number of rounds grows with log(n), not
with the graph's diameter, so a long path converges quickly.

Edges are kept normalised as ``(u, v)`` with ``u > v``: ``v`` is a smaller
neighbour of ``u``.  The iteration stops when every vertex has at most one
smaller neighbour and that neighbour has none: each component is then a
star around its smallest vertex, which is its label.  Ids can be any
ordered type; strings compare in binary (code point) order.

The input's normalised links are written once; the rounds and the vertex
set both start from that table, so the input is scanned once.  Every two
rounds the edges are written as a Parquet table in the session's shared
checkpoint folder and read back (every half of a round, where they are many),
which cuts the lineage (a lost executor costs at most two rounds) with one job per table; the previous round table
is then removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlake.operators.joins import HOT_KEY_ROWS, fits_broadcast, split_join
from bidlake.session import materialize, path_join, remove_own_folder, run_dir

# Large-star/small-star rounds computed between two written tables.  A star
# forest is a fixed point of both steps, so finishing mid-batch is harmless.
ROUNDS_PER_TABLE = 2
# A broadcast passes through the driver, and a search makes several a round (a
# job that goes day by day, a search a day), so only small tables are broadcast.
MAX_BROADCAST_EDGES = 20_000
MAX_BROADCAST_BYTES = 2 * 1024 * 1024


def normalise_links(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct ``(u, v)`` pairs with ``u >= v``, self-loops kept.

    An edge with one null end becomes a self-loop of the other end (both
    ``greatest`` and ``least`` skip nulls), so the table records every
    non-null endpoint: it yields both the vertex set and, without the loops,
    the edges to iterate on, from one pass over the input.
    """
    a, b = F.col(src), F.col(dst)
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    return links.where(F.col("u").isNotNull()).distinct()


def _without_loops(links: DataFrame) -> DataFrame:
    return links.where(F.col("u") != F.col("v"))


def normalise_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct ``(u, v)`` pairs with ``u > v``; self-loops and nulls dropped."""
    return _without_loops(normalise_links(edges, src, dst))


def _smallest_neighbour(e: DataFrame) -> DataFrame:
    return e.groupBy("u").agg(F.min("v").alias("m"))


def _attach_min(edges: DataFrame, mins: DataFrame, key: str, hot_degree: int | None, how: str) -> DataFrame:
    """Left-join ``mins`` (``u``, ``m``) onto ``edges`` where ``edges[key]`` is the vertex.

    ``how`` is the join's hint: ``broadcast`` for few minimums, else ``merge``.
    With ``hot_degree``, vertices that more edges than that ask for are joined map-side.
    """
    m = mins.withColumnRenamed("u", key).hint(how)
    if hot_degree is None:
        return edges.join(m, key, "left")
    return split_join(edges, m, key, "left", hot_key_rows=hot_degree)


def large_star(e: DataFrame, hot_degree: int | None = None, how: str = "merge") -> DataFrame:
    """Link every larger neighbour of a vertex to the smallest vertex of its neighbourhood.

    One output edge per input edge; the small-star step removes repeats.
    """
    linked = _attach_min(e, _smallest_neighbour(e), "v", hot_degree, how)
    return linked.select("u", F.coalesce("m", "v").alias("v"))


def small_star(e: DataFrame, hot_degree: int | None = None, how: str = "merge") -> DataFrame:
    """Link a vertex and its smaller neighbours to the smallest of them.

    Repeated input edges are allowed; the output has none.
    """
    mins = _smallest_neighbour(e)
    parents = _attach_min(e, mins, "u", hot_degree, how).where(F.col("v") != F.col("m")).select(
        F.col("v").alias("u"), F.col("m").alias("v"))
    return parents.unionByName(mins.select("u", F.col("m").alias("v"))).distinct()


def is_star_forest(e: DataFrame) -> bool:
    """True when each vertex has at most one smaller neighbour, itself a root.

    One aggregate per vertex (partial, so a hub costs one row per task)
    counts its edges as the larger end and notes whether it is ever the
    smaller end; a vertex with two parents, or with a parent while being
    one, is a violation.  The job stops at the first violation.
    """
    as_child = e.select(F.col("u").alias("node"), F.lit(1).alias("child"), F.lit(0).alias("parent"))
    as_parent = e.select(F.col("v").alias("node"), F.lit(0).alias("child"), F.lit(1).alias("parent"))
    ends = as_child.unionByName(as_parent)
    per_vertex = ends.groupBy("node").agg(F.sum("child").alias("parents"),
                                          F.max("parent").alias("is_parent"))
    bad = per_vertex.where((F.col("parents") > 1) | ((F.col("parents") >= 1) & (F.col("is_parent") == 1)))
    return bad.limit(1).count() == 0


def component_edges(edges: DataFrame, src: str = "src", dst: str = "dst", *,
                    max_broadcast_rows: int = MAX_BROADCAST_EDGES,
                    hot_degree: int = HOT_KEY_ROWS) -> tuple[DataFrame, int]:
    """Star-forest edges ``(u, v)``: every non-root vertex ``u`` with its label ``v``.

    Returns the edges and the number of rounds taken.  Rounds are written to
    the shared checkpoint folder, cutting their lineage.
    """
    folder = run_dir(edges.sparkSession, "components")
    first = path_join(folder, "round-0")
    e = materialize(normalise_edges(edges, src, dst), first)
    return _star_forest(e, folder, first, max_broadcast_rows=max_broadcast_rows, hot_degree=hot_degree)


def _star_forest(e: DataFrame, folder: str, previous: str | None, *,
                 max_broadcast_rows: int, hot_degree: int) -> tuple[DataFrame, int]:
    """Run rounds from the normalised edges ``e`` (read from a written table) to a star forest.

    A round never adds edges.  So few edges prove that the minimums of two
    rounds can be broadcast, and ``hot_degree`` edges or less that no vertex
    becomes hot in them.  Otherwise every half of a round is written, and its
    own hot vertices are split off: a round can turn a vertex into a hub that
    was none before.

    Tables go to ``folder``; each is removed once the next is written, and so
    is ``previous`` (a table this run wrote), if given.
    """
    spark, rounds = e.sparkSession, 0
    while True:
        written = [previous] if previous is not None else []
        few = fits_broadcast(e, max_broadcast_rows, MAX_BROADCAST_BYTES)
        if few or e.count() <= hot_degree:
            step, how = e, "broadcast" if few else "merge"
            for _ in range(ROUNDS_PER_TABLE):
                step = small_star(large_star(step, how=how), how=how)
            rounds += ROUNDS_PER_TABLE
        else:
            rounds += 1
            written.append(path_join(folder, f"large-{rounds}"))
            step = small_star(materialize(large_star(e, hot_degree), written[-1]), hot_degree)
        previous = path_join(folder, f"round-{rounds}")
        e = materialize(step, previous)
        for path in written:
            remove_own_folder(spark, path)
        if is_star_forest(e):
            return e, rounds


def connected_components(edges: DataFrame, vertices: DataFrame | None = None, *,
                         src: str = "src", dst: str = "dst", id_col: str = "id") -> DataFrame:
    """``(id, component)`` for every vertex: the smallest id of its component.

    The vertex set is every endpoint of ``edges`` plus the ``id_col`` values
    of ``vertices`` (isolated vertices are their own component).  Edge
    direction, repeats and self-loops do not matter.  ``edges`` is read
    once: its normalised links are written, and both the rounds and the
    vertex set start from that table.
    """
    spark = edges.sparkSession
    folder = run_dir(spark, "components")
    links = materialize(normalise_links(edges, src, dst), path_join(folder, "links"))
    star, _ = _star_forest(_without_loops(links), folder, None,
                           max_broadcast_rows=MAX_BROADCAST_EDGES, hot_degree=HOT_KEY_ROWS)
    endpoints = links.select(F.col("u").alias("id")).unionByName(links.select(F.col("v").alias("id")))
    if vertices is not None:
        endpoints = endpoints.unionByName(
            vertices.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull()))
    ids = endpoints.distinct()
    labelled = ids.join(star.hint("merge"), ids["id"] == star["u"], "left")
    return labelled.select(F.col("id"), F.coalesce("v", "id").alias("component"))


def extend_components(labels: DataFrame | None, links: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(id, previous, component)`` of every vertex once ``links`` are added to the components in ``labels``.

    ``labels`` holds ``(id, component)`` as an earlier run left them; no link
    of that run is read again.  Only the vertices at the ends of new links,
    and the labels these have had, take part in the search for components: a
    label stands for all the vertices that carry it.  The others follow their
    label.  ``previous`` is the earlier label, null for a new vertex.
    """
    if labels is None:
        found = connected_components(links, src=src, dst=dst)
        return found.select("id", F.lit(None).cast(found.schema["id"].dataType).alias("previous"), "component")
    folder = run_dir(links.sparkSession, "components")
    links = links.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    ends = links.select(F.explode(F.array("src", "dst")).alias("id")).where(F.col("id").isNotNull()).distinct()
    old = labels.select("id", F.col("component").alias("previous"))
    ends = materialize(ends.join(old.hint("merge"), "id", "left"), path_join(folder, "ends"))
    known = ends.where(F.col("previous").isNotNull()).select(F.col("id").alias("src"), F.col("previous").alias("dst"))
    found = materialize(connected_components(links.unionByName(known)), path_join(folder, "found"))
    # A label is the smallest vertex of its component, so it changes only if it is no label any more.
    merged = found.where(F.col("id") != F.col("component")).select(F.col("id").alias("previous"), F.col("component").alias("merged"))
    kept = split_join(old, merged.hint("merge"), "previous", "left")
    new = ends.where(F.col("previous").isNull()).join(found.hint("merge"), "id")
    return kept.select("id", "previous", F.coalesce("merged", "previous").alias("component")).unionByName(new.select("id", "previous", "component"))


def component_sizes(components: DataFrame) -> DataFrame:
    """``(size, components)``: how many components have each number of vertices."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("components"))


def component_members(components: DataFrame, vertices: DataFrame, id_col: str = "id") -> DataFrame:
    """``(component, members)``: the vertex rows of each component, sorted by id.

    Only vertices with a row in ``vertices`` are listed; a component whose
    label has no vertex row still appears if another member has one.  The
    member list of a component is one value, so a component's rows must fit
    in one task: this is the shape of the result, not an implementation
    choice (use ``components`` joined to ``vertices`` for the long form).
    """
    attributed = vertices.join(components, vertices[id_col] == components["id"], "inner").drop(
        components["id"])
    payload = [c for c in vertices.columns]
    member = F.struct(*[F.col(c) for c in payload])
    return attributed.groupBy("component").agg(F.array_sort(F.collect_list(member)).alias("members"))
