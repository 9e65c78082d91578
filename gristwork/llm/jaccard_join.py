"""Exact Jaccard self-join on word shingles, using size-banded tiles and bitmap signatures.

1. Collapse documents with identical shingle sets into one *node*, identified by their minimum id.
2. Assign nodes that share a prefix shingle (see ``shingles``) to a *block* keyed by their minimum node (the ``circle``
   column). Near-duplicates share most of their prefixes, so a node joins a few blocks rather than one per shingle.
3. In dense clusters, group nodes that are guaranteed to link pairwise into a *clique* (see ``jaccard_crowds``). When
   link counts are not needed, treat all nodes that are guaranteed to be connected as one clique.
4. Split each block into bands by set size, and large bands into partitions. A *tile* is a pair of partitions that do
   not both belong to the band's main clique.
5. In each tile, prune pairs with bitmap overlap bounds, intersect the remaining pairs, and merge the links into stars.
"""

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gristwork.llm.components import connected_components
from gristwork.llm.frames import IdSet, group_by_round_robin, deduplicate_by_id, settled
from gristwork.llm.jaccard_crowds import clique_links, star_links
from gristwork.llm.jaccard_tiles import TILE_LINK_SCHEMA, link_tile
from gristwork.llm.shingles import shingle_sets_with_prefixes
from gristwork.operators.lookup import Lookup, salted_join

_PART_SHINGLES = 500_000
_TILE = ("circle", "band", "low_part", "high_part")


def _assign_blocking_keys(nodes: DataFrame) -> DataFrame:
    """Return ``(node, circles)`` such that every candidate pair shares a blocking key in ``circles``."""
    postings = nodes.select("node", "can_lead", F.explode("front").alias("shingle"))
    has_pairs = (F.count("*") > 1) & F.bool_or("can_lead")
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.min("node").alias("circle"), has_pairs.alias("useful"))
        .filter("useful")
    )
    members = salted_join(
        postings, shared_shingles.drop("useful"), ["shingle"], ["node"], "inner"
    )
    return (
        members.select("node", "circle")
        .distinct()
        .groupBy("node")
        .agg(F.sort_array(F.collect_list("circle")).alias("circles"))
    )


def _assign_size_bands(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Emit two rows per node and block: one in the node's own size band and a replica in the band below.

    Bands are slightly wider than the maximum size ratio of a link, so each pair is compared in its smaller set's band.
    """
    size_band = F.floor(F.log("n_shingles") / math.log(1 / threshold + 0.01))
    block_members = members.select("*", F.explode("circles").alias("circle"))
    band_members = block_members.select(
        "*", F.explode(F.array(size_band, size_band - 1)).alias("band")
    )
    return band_members.withColumns(
        {
            "leads": F.col("can_lead") & (F.col("band") == size_band),
            "earlier_circles": F.filter(
                "circles", lambda blocking_key: blocking_key < F.col("circle")
            ),
        }
    ).drop("circles", "can_lead")


def _plan_band_partitions(seats: DataFrame, part_rows: int) -> DataFrame:
    """Plan partitions per band with candidate pairs: ``n_inner`` for its ``main`` clique, ``n_outer`` for the rest."""

    def count_partitions(n_sets: Column, n_shingles: Column) -> Column:
        return F.ceil(F.greatest(n_sets / part_rows, n_shingles / _PART_SHINGLES))

    aggs = (
        F.sum("n_sets").alias("n_sets"),
        F.sum("n_shingles").alias("n_shingles"),
        F.bool_or("leads").alias("leads"),
    )
    cliques = (
        seats.withColumn("n_sets", F.lit(1))
        .groupBy("circle", "band", "clique")
        .agg(*aggs)
    )
    largest_clique = F.max(
        F.when(F.col("clique").isNotNull(), F.struct("n_sets", "n_shingles", "clique"))
    )
    bands = cliques.groupBy("circle", "band").agg(
        *aggs, largest_clique.alias("largest")
    )
    inner_sets, inner_shingles = (
        F.zeroifnull(f"largest.{name}") for name in ("n_sets", "n_shingles")
    )
    return bands.filter(
        F.col("leads") & (F.col("n_sets") > F.greatest(inner_sets, F.lit(1)))
    ).select(
        "circle",
        "band",
        F.col("largest.clique").alias("main"),
        count_partitions(inner_sets, inner_shingles).alias("n_inner"),
        count_partitions(
            F.col("n_sets") - inner_sets, F.col("n_shingles") - inner_shingles
        ).alias("n_outer"),
    )


def _tiles(seats: DataFrame, part_rows: int) -> DataFrame:
    """Replicate each row to every tile containing its partition, adding the tile's round-robin index as ``turn``.

    Inner (main clique) partitions are paired only with outer partitions.
    """
    seats = Lookup(_plan_band_partitions(seats, part_rows), "circle", "band").join(
        seats, ["node"], "inner"
    )
    n_inner = F.col("n_inner")
    n_outer = F.col("n_outer")
    node_hash = F.xxhash64("node", "circle")
    is_inner = F.col("clique") == F.col("main")
    partition_id = F.when(is_inner, n_outer + F.pmod(node_hash, n_inner)).otherwise(
        F.pmod(node_hash, n_outer)
    )
    n_replicas = F.when(is_inner, n_outer).otherwise(n_outer + n_inner)
    replicated = seats.select(
        "*",
        partition_id.alias("part"),
        F.explode(F.sequence(F.lit(0), n_replicas - 1)).alias("other"),
    )
    low = F.least("part", "other")
    high = F.greatest("part", "other")
    tile_index = low * (n_outer + n_inner) - F.shiftright(low * (low + 1), 1) + high
    tile_columns = {
        "low_part": low,
        "high_part": high,
        "turn": F.hash("circle", "band") + tile_index,
    }
    tiles = replicated.withColumns(
        {**tile_columns, "clique": F.coalesce("clique", "node")}
    )
    return tiles.drop("main", "n_inner", "n_outer", "other")


def _similarity_join(
    docs: DataFrame, threshold: float, width: int, part_rows: int, infer_links: Callable
) -> DataFrame:
    """Run the self-join, skipping tile comparisons between nodes that ``infer_links`` assigns the same parent."""
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("threshold must lie in (0, 1] and width must be positive")
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    docs = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))
    sets = settled(shingle_sets_with_prefixes(docs, width, min_jaccard))

    is_candidate = F.col("fingerprint").isNotNull()
    set_groups = (
        sets.filter(is_candidate)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    )
    sets = Lookup(set_groups.filter("copies > 1"), "fingerprint").join(sets, ["doc_id"])
    sets = sets.withColumns(
        {"node": F.coalesce("node", "doc_id"), "copies": F.coalesce("copies", F.lit(1))}
    )
    nodes = sets.filter(is_candidate & (F.col("node") == F.col("doc_id")))

    members = nodes.select("node", "copies", "n_shingles", "can_lead", "shingles")
    members = Lookup(_assign_blocking_keys(nodes), "node").join(
        members, ["node"], "inner"
    )
    inferred_links = Lookup(infer_links(members, min_jaccard, part_rows), "node")
    members = (
        inferred_links.join(members, ["node"])
        .withColumnRenamed("parent", "clique")
        .drop("n_links")
    )
    tiles = group_by_round_robin(
        _tiles(_assign_size_bands(members, min_jaccard), part_rows), "turn", *_TILE
    )
    links = settled(
        tiles.applyInArrow(lambda tile: link_tile(tile, min_jaccard), TILE_LINK_SCHEMA)
    ).unionByName(inferred_links.table)

    components = connected_components(
        links.filter("parent < node").select("node", "parent")
    )
    node_stats = (
        links.drop("parent")
        .unionByName(components, allowMissingColumns=True)
        .groupBy("node")
    )
    node_stats = node_stats.agg(
        F.sum("n_links").alias("n_links"), F.min("component_id").alias("component_id")
    )
    return (
        Lookup(node_stats, "node")
        .join(sets, ["doc_id"])
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "node").alias("component_id"),
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )


def jaccard_join(
    docs: DataFrame, threshold: float = 0.75, width: int = 5, part_rows: int = 256
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for each ``(doc_id, text)`` document.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A document's shingles are its distinct n-grams of
    ``width`` words; a shorter document forms a single shingle. Two documents link when their Jaccard similarity is at
    least ``threshold``. ``n_links`` counts a document's links, including duplicates, and ``component_id`` is the
    minimum id in its connected component. No link is missed; shingles are compared by their 64-bit hashes.

    Null text or text without words has an empty set and no links. Texts are never truncated. Rows with a null id are
    dropped, rows sharing an id are deduplicated, and other columns are ignored. A task compares two partitions of
    about ``part_rows`` sets at a time.
    """
    return _similarity_join(docs, threshold, width, part_rows, clique_links)


def jaccard_components(
    docs: DataFrame, threshold: float = 0.75, width: int = 5, part_rows: int = 256
) -> DataFrame:
    """Return the same rows as ``jaccard_join``, without ``n_links``.

    Documents already known to be connected need not be compared, so the cost for a cluster of edits of one text is
    linear rather than quadratic in its size, even if the edits are too different to link to each other.
    """
    return _similarity_join(docs, threshold, width, part_rows, star_links).drop(
        "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the row of ``docs`` with the minimum id in each ``jaccard_join`` component, preserving all columns."""
    docs = deduplicate_by_id(docs)
    components = jaccard_components(docs, threshold, width)
    return IdSet(components.filter("doc_id != component_id").select("doc_id")).drop(
        docs
    )
