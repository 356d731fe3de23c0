"""Connected components of a general graph given as vertex and edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidlake.operators import graph
from bidlake.plans import duck
from bidlake.sources.tables import read_table


def _components(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    vertices = read_table(spark, base_dir, "graph_vertices")
    edges = read_table(spark, base_dir, "graph_edges")
    return graph.connected_components(edges, vertices), vertices


def graph_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vertex id (vertex rows and edge endpoints) with its component's smallest id."""
    return _components(spark, base_dir)[0]


def graph_component_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many components have each number of vertices."""
    return graph.component_sizes(_components(spark, base_dir)[0])


def graph_component_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """The (id, name, age) rows of every component, sorted by id."""
    components, vertices = _components(spark, base_dir)
    return graph.component_members(components, vertices.select("id", "name", "age"))


GRAPH_COMPONENTS_SQL = duck.components_sql(
    "SELECT src, dst FROM graph_edges", "SELECT id FROM graph_vertices")

GRAPH_COMPONENT_SIZES_SQL = f"""
SELECT size, CAST(count(*) AS BIGINT) AS components FROM (
  SELECT component, CAST(count(*) AS BIGINT) AS size FROM ({GRAPH_COMPONENTS_SQL}) GROUP BY component)
GROUP BY size"""

GRAPH_COMPONENT_MEMBERS_SQL = f"""
SELECT c.component, list({{'id': v.id, 'name': v.name, 'age': v.age}} ORDER BY v.id) AS members
FROM graph_vertices v JOIN ({GRAPH_COMPONENTS_SQL}) c ON c.id = v.id GROUP BY c.component"""
