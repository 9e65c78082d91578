"""Infer links within dense near-duplicate clusters (the ``crowd`` column) without pairwise comparison.

Two sets link when the size of their symmetric difference is at most a fixed fraction of their combined size. This
distance satisfies the triangle inequality, so sets whose distance from a common *centre* is at most that fraction of
their own size form a *clique*: every pair links. When only components are needed, a *star* covers twice the radius:
all sets that link to the same *hub* are connected, whether or not they link to each other.

This holds for any centre or hub. A poor choice leaves more comparisons to the tiles but does not change the result.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gristwork.llm.arrays import find_sorted, from_binary, to_binary
from gristwork.llm.components import connected_components
from gristwork.llm.frames import settled, uniform_draw
from gristwork.llm.jaccard_tiles import SortedLists, meets_jaccard_threshold
from gristwork.operators.lookup import Lookup

# Approximate number of sets sampled per cluster. The centre consists of the shingles found in a majority of them.
_CENTRE_SAMPLE_SIZE = 31

_DISTANCE_SCHEMA = (
    "crowd long, node long, copies long, size long, centre_size long, differences long"
)


def _compute_centre(voters: pa.Table) -> pa.Table:
    shingles = SortedLists(*from_binary(voters["shingles"], np.uint64)).majority()
    return pa.table(
        {
            "crowd": voters["crowd"][:1],
            "centre": to_binary(shingles, np.array([len(shingles)])),
        }
    )


def _compute_cluster_centres(members: DataFrame, crowd_rows: int) -> DataFrame | None:
    """Return ``(crowd, centre)`` for clusters with more than ``crowd_rows`` nodes, or None if there are none."""
    large_clusters = Lookup(
        members.groupBy("crowd").count().filter(F.col("count") > crowd_rows), "crowd"
    )
    if large_clusters.is_empty:
        return None
    sample = large_clusters.join(members, ["node"], "inner").filter(
        uniform_draw("node") * F.col("count") < _CENTRE_SAMPLE_SIZE
    )
    return sample.groupBy("crowd").applyInArrow(
        _compute_centre, "crowd long, centre binary"
    )


def _compute_batch_distances(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets, centres = (
            SortedLists(*from_binary(batch[name], np.uint64))
            for name in ("shingles", "centre")
        )
        overlaps = np.array(
            [
                find_sorted(centres[row], sets[row])[1].sum()
                for row in range(len(batch))
            ],
            np.int64,
        )
        passthrough = {name: batch[name] for name in ("crowd", "node", "copies")}
        sizes = {"size": sets.lengths, "centre_size": centres.lengths}
        yield pa.record_batch(
            {
                **passthrough,
                **sizes,
                "differences": sets.lengths + centres.lengths - 2 * overlaps,
            }
        )


def _distances_to_centres(members: DataFrame, centres: DataFrame) -> DataFrame:
    """Compute the symmetric difference size between each member's shingle set and its cluster centre."""
    return (
        Lookup(centres, "crowd")
        .join(members, ["node"], "inner")
        .mapInArrow(_compute_batch_distances, _DISTANCE_SCHEMA)
    )


def _with_min_node_parent(members: DataFrame) -> DataFrame:
    """Add each cluster's minimum node as ``parent`` and its document count as ``n_docs``."""
    members = settled(members.select("crowd", "node", "copies"))
    cluster_stats = members.groupBy("crowd").agg(
        F.min("node").alias("parent"), F.sum("copies").alias("n_docs")
    )
    return Lookup(cluster_stats, "crowd").join(members, ["node"], "inner")


def _empty_links(members: DataFrame) -> DataFrame:
    return members.selectExpr("node", "node AS parent", "copies AS n_links").filter(
        F.lit(False)
    )


def clique_links(members: DataFrame, threshold: Fraction, crowd_rows: int) -> DataFrame:
    """Return ``(node, parent, n_links)`` for each node in a clique.

    ``parent`` is the clique's minimum node, and ``n_links`` is the number of documents in its other nodes.
    ``members`` has columns ``(node, copies, shingles, circles)``. A cluster is a group of more than ``crowd_rows``
    nodes with the same first blocking key in ``circles``. Each cluster has at most one clique.
    """
    members = members.select(
        "node", "copies", "shingles", F.col("circles")[0].alias("crowd")
    )
    if (centres := _compute_cluster_centres(members, crowd_rows)) is None:
        return _empty_links(members)
    clique_members = _distances_to_centres(members, centres).filter(
        meets_jaccard_threshold(F.col("differences"), F.col("size"), threshold)
    )
    return _with_min_node_parent(clique_members).selectExpr(
        "node", "parent", "n_docs - copies AS n_links"
    )


def star_links(members: DataFrame, threshold: Fraction, crowd_rows: int) -> DataFrame:
    """Return ``(node, parent, n_links)`` for each node in a star, from the same input as ``clique_links``.

    ``parent`` is the minimum node reachable through stars, and ``n_links`` is null. Every block with more than
    ``crowd_rows`` nodes is treated as a cluster, and its hub is the node nearest to its centre.
    """
    memberships = members.select(
        "node", "copies", "shingles", F.explode("circles").alias("crowd")
    )
    if (centres := _compute_cluster_centres(memberships, crowd_rows)) is None:
        return _empty_links(members)
    nearest_node = F.min_by(
        "node", F.struct(F.col("differences") / F.col("size"), "node")
    )
    hubs = settled(
        _distances_to_centres(memberships, centres)
        .groupBy("crowd")
        .agg(nearest_node.alias("node"))
    )
    hubs = (
        Lookup(hubs, "node")
        .join(members, ["node"], "inner")
        .selectExpr("crowd", "shingles AS centre")
    )
    matches_hub = meets_jaccard_threshold(
        F.col("differences"), F.col("size") + F.col("centre_size"), threshold
    )
    stars = _with_min_node_parent(
        _distances_to_centres(memberships, hubs).filter(matches_hub)
    )
    components = connected_components(
        stars.filter("parent < node").select("node", "parent")
    ).toDF("node", "parent")
    roots = components.selectExpr("parent AS node", "parent").distinct()
    return components.union(roots).withColumn("n_links", F.lit(None).cast("long"))
