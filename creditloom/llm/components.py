"""Connected components of an edge table, using the large-star/small-star algorithm.

Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.corpus import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce ``doc_id, parent`` edges, where ``parent < doc_id``, to one star per component.

    The result has one row per node other than the root (the component's minimum id), with
    ``parent`` set to that root. The number of iterations is logarithmic in the component size.
    Each step computes a minimum with partial aggregation and joins it back, so no task collects
    a node's adjacency list. Every step is materialized to shared storage.
    """
    edges = materialize(edges.select("doc_id", "parent").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_parents = edges.groupBy(F.col("doc_id").alias("parent")).agg(
        F.min("parent").alias("lowest")
    )
    joined = edges.join(min_parents, "parent", "left")
    return joined.select("doc_id", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_parents = edges.groupBy("doc_id").agg(F.min("parent").alias("lowest"))
    child = F.when(F.col("parent") == F.col("lowest"), F.col("doc_id")).otherwise(
        F.col("parent")
    )
    joined = edges.join(min_parents, "doc_id")
    return joined.select(
        child.alias("doc_id"), F.col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.select("doc_id", F.lit(True).alias("is_child")).union(
        edges.select("parent", F.lit(False))
    )
    is_non_leaf_child = (F.bool_or("is_child") & (F.count("*") > 1)).alias("tangled")
    return (
        endpoints.groupBy("doc_id").agg(is_non_leaf_child).filter("tangled").isEmpty()
    )
