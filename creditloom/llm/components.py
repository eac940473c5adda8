"""Join-based connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from creditloom.sources.scratch import stored


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its smallest reachable node, ``root``, given edges (``one``, ``other``).

    Root nodes are omitted. In each iteration a node picks its smallest neighbour as its parent and
    shortcuts to its grandparent, while its other edges are reattached to the parents (based on Liu
    and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019). Path
    lengths halve with each iteration, and the edge count never grows. Adjacency lists are never
    collected: minima are partially aggregated before the shuffle, and adaptive query execution
    splits skewed joins on high-degree nodes.
    """
    endpoints = greatest("one", "other").alias("node"), least("one", "other").alias(
        "below"
    )
    node = col("node")
    neighbour = col("below")
    root = col("root")
    edges = input_edges.filter("one != other").select(*endpoints)
    while True:
        parents = stored(
            edges.groupBy("node").agg(F.min("below").alias("root")), "parents"
        )
        neighbour_parents = parents.select(node.alias("below"), root.alias("next"))
        updated_edges = (
            edges.join(parents, "node")
            .join(neighbour_parents, "below", "left")
            .select(
                when(neighbour == root, node).otherwise(root).alias("one"),
                coalesce("next", neighbour).alias("other"),
                ((neighbour != root) | col("next").isNotNull()).alias("changed"),
            )
        )
        updated_edges = stored(updated_edges, "links")
        if not updated_edges.agg(bool_or("changed")).first()[0]:
            return parents
        edges = updated_edges.filter("one != other").select(*endpoints)
