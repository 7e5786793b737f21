"""Find connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows logarithmically with component size, so long chains are handled efficiently. Joins on high-degree
nodes, such as the label of a very large component, are salted across several tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators import skew
from tickloom.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, label)`` for every connected node except each component's smallest, which is the label.

    ``edge_list`` has two columns: the endpoints of an undirected edge, in either order.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("label")
    )
    edges = materialize(edges.where(F.col("node") != F.col("label")).distinct())
    while not _is_star_forest(edges):
        # The large-star step never increases a node's label count, so one degree count serves both steps.
        degrees = (
            edges.select(F.explode(F.array("node", "label")).alias("node"))
            .groupBy("node")
            .count()
        )
        hot_keys = skew.find_hot_keys(degrees, ["node"])
        edges = materialize(_small_star(_large_star(edges, hot_keys), hot_keys))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has only one label and no label has an outgoing edge."""
    outgoing = edges.select(
        "node", F.lit(1).alias("labels"), F.lit(0).alias("is_label")
    )
    by_node = outgoing.union(edges.select("label", F.lit(0), F.lit(1))).groupBy("node")
    role_counts = by_node.agg((F.sum("labels") + F.max("is_label")).alias("roles"))
    return role_counts.where(F.col("roles") > 1).isEmpty()


def _min_label_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("label").alias("smallest"))


def _large_star(edges: DataFrame, hot_keys: DataFrame | None) -> DataFrame:
    """Replace each edge's label with that label's own minimum label, if it has one."""
    parent_labels = _min_label_per_node(edges).withColumnRenamed("node", "label")
    joined = skew.salted_join(
        edges, parent_labels, ["label"], "left", hot_keys, salt=F.hash("node")
    )
    return joined.select("node", F.coalesce("smallest", "label").alias("label"))


def _small_star(edges: DataFrame, hot_keys: DataFrame | None) -> DataFrame:
    """Connect every node, and all its other labels, to its minimum label."""
    min_labels = _min_label_per_node(edges)
    joined = skew.salted_join(
        edges, min_labels, ["node"], "inner", hot_keys, salt=F.hash("label")
    )
    other_labels = joined.where(F.col("label") != F.col("smallest"))
    return (
        min_labels.union(other_labels.select("label", "smallest"))
        .toDF("node", "label")
        .distinct()
    )
