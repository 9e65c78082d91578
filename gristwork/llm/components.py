"""Connected components by alternating star contractions (Kiveris et al. 2014), in a logarithmic number of rounds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gristwork.llm.frames import settled
from gristwork.operators.lookup import salted_join


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    min_parent = F.min("parent").over(Window.partitionBy("node"))
    child = F.when(F.col("parent") == min_parent, F.col("node")).otherwise(
        F.col("parent")
    )
    return edges.select(child.alias("node"), min_parent.alias("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's children to its minimum parent. Salt the join because large star centres are hot keys."""
    min_parents = edges.groupBy(F.col("node").alias("parent")).agg(
        F.min("parent").alias("above")
    )
    joined = salted_join(edges, min_parents, ["parent"], ["node"], "left")
    return joined.select("node", F.coalesce("above", "parent").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.stack(F.lit(2), "node", F.lit(True), "parent", F.lit(False)).alias(
            "end", "is_child"
        )
    )
    is_non_leaf_child = F.bool_or("is_child") & (F.count("*") > 1)
    return (
        not endpoints.groupBy("end")
        .agg(is_non_leaf_child.alias("tangled"))
        .filter("tangled")
        .count()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component_id)`` for all linked nodes except each component's minimum, which serves as its id.

    ``edges`` must contain ``(node, parent)`` rows with ``parent < node``.
    """
    while True:
        edges = settled(edges.distinct())
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "component_id")
        edges = _large_star(_small_star(edges))
