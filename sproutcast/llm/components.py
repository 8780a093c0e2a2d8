"""Distributed connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sproutcast.llm.staging import materialize
from sproutcast.relational.lookups import LookupTable, join_lookups


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two integer columns. In each iteration, a node picks its smallest neighbour as its parent and links
    to its grandparent (pointer jumping), while its other edges are rewired to their endpoints' parents. The edge count
    never grows, and long paths halve in length until every component is a star. No step collects a node's adjacency
    list, and the edges of a very large star are spread across all tasks to avoid skew.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("lower")
    ).where("node > lower")
    edges = materialize(edges.distinct(), "edges")
    while True:
        parents = LookupTable.stored(
            materialize(
                edges.groupBy("node").agg(F.min("lower").alias("parent")), "parents"
            )
        )
        node_lookup = parents.lookup({"node": F.col("node")}, {"parent": "parent"})
        lower_lookup = parents.lookup({"node": F.col("lower")}, {"above": "parent"})
        rewired_edges = (
            join_lookups(edges, [node_lookup, lower_lookup], ["node", "lower"])
            .selectExpr(
                "if(lower = parent, node, parent) AS one",
                "coalesce(above, lower) AS other",
                "lower != parent OR above IS NOT NULL AS moved",
            )
            .where("one != other")
            .groupBy(
                F.greatest("one", "other").alias("node"),
                F.least("one", "other").alias("lower"),
            )
        )
        edges = materialize(rewired_edges.agg(F.max("moved").alias("moved")), "edges")
        if edges.where("moved").isEmpty():
            return edges.selectExpr("node", "lower AS root")
        edges = edges.drop("moved")
