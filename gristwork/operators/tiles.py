"""All-pairs similarity between the left and right documents of each group, computed in tiles of bounded size.

The input schema is ``(*group keys, is_left, doc, terms, weights)``; ``doc`` is the ID and sort key within a side.
Nearly every pair shares common terms, so a join on terms would shuffle many rows per pair. Instead, each side of a
group is split into blocks, only vectors are shuffled, and each pair of blocks (a tile) is multiplied inside a task.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gristwork.limits import TILE_ROWS, TILE_TERMS
from gristwork.operators.batches import (
    list_lengths,
    list_values,
    list_parent_indices,
    list_offsets,
    to_numpy,
)
from gristwork.operators.lookup import Lookup
from gristwork.operators.ordering import top_k_per_group

# Similarities are compared at nine decimal places, so that summation order doesn't affect tie-breaking.
_SCORE_SCALE = 1e9

# A term uses dense multiplication when more than this fraction of a tile's pairs share it.
_DENSE_SHARE = 1 / 256
_DENSE_COLUMNS = 1024
_SPARSE_PRODUCTS = 1 << 22

PAIR_SCHEMA = "left_doc bigint, right_doc bigint, sim double"


def score(sim: Column) -> Column:
    """Quantize a similarity for use as a sort key."""
    return F.rint(sim * _SCORE_SCALE)


def pair_order() -> list[Column]:
    """Return the sort order for pairs: descending similarity, then left and right document."""
    return [score(F.col("sim")).desc(), F.col("left_doc"), F.col("right_doc")]


def quantize_similarities(sims: np.ndarray | float) -> np.ndarray:
    return np.rint(sims * _SCORE_SCALE)


@dataclass
class Tile:
    """Two blocks of documents sorted by ``doc``, and their similarity matrix."""

    left: pa.Table
    right: pa.Table
    sims: np.ndarray

    def pairs(self, rows: np.ndarray, columns: np.ndarray) -> list[np.ndarray]:
        """Return the given matrix cells as the columns of ``PAIR_SCHEMA``."""
        return [
            to_numpy(self.left["doc"])[rows],
            to_numpy(self.right["doc"])[columns],
            self.sims[rows, columns],
        ]


@dataclass
class _Postings:
    """Inverted index for one block: documents and weights sorted by term, with the number of entries per term."""

    docs: np.ndarray
    weights: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, terms: np.ndarray, n_terms: int) -> "_Postings":
        order = np.argsort(terms, kind="stable")
        docs = list_parent_indices(list_lengths(block["terms"]))
        return cls(
            docs[order],
            list_values(block["weights"])[order],
            np.bincount(terms, minlength=n_terms),
        )

    def entries(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the entry indices for the given terms and, for each entry, the index of its term in ``terms``."""
        counts = self.counts[terms]
        term_idx = list_parent_indices(counts)
        return (
            np.arange(len(term_idx))
            + (list_offsets(self.counts)[terms] - list_offsets(counts))[term_idx],
            term_idx,
        )

    def dense(self, terms: np.ndarray, n_docs: int) -> np.ndarray:
        entries, term_idx = self.entries(terms)
        matrix = np.zeros((n_docs, len(terms)))
        matrix[self.docs[entries], term_idx] = self.weights[entries]
        return matrix


def sparse_product(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Compute the cosine similarity matrix for two blocks of unit vectors.

    Common terms use a dense matrix product; rare terms are accumulated entry by entry.
    """
    left_terms = list_values(left["terms"])
    vocabulary, codes = np.unique(
        np.concatenate([left_terms, list_values(right["terms"])]), return_inverse=True
    )
    a = _Postings.of(left, codes[: len(left_terms)], len(vocabulary))
    b = _Postings.of(right, codes[len(left_terms) :], len(vocabulary))
    sims = np.zeros((len(left), len(right)))
    pair_counts = a.counts * b.counts
    is_common = pair_counts > sims.size * _DENSE_SHARE

    common = np.flatnonzero(is_common)
    for start in range(0, len(common), _DENSE_COLUMNS):
        chunk = common[start : start + _DENSE_COLUMNS]
        sims += a.dense(chunk, len(left)) @ b.dense(chunk, len(right)).T

    rare = np.flatnonzero((pair_counts > 0) & ~is_common)
    for chunk in np.split(
        rare,
        np.flatnonzero(np.diff(np.cumsum(pair_counts[rare]) // _SPARSE_PRODUCTS)) + 1,
    ):
        a_entries, term_idx = a.entries(chunk)
        b_entries, match_idx = b.entries(chunk[term_idx])
        flat_idx = a.docs[a_entries][match_idx] * len(right) + b.docs[b_entries]
        np.add.at(
            sims.reshape(-1),
            flat_idx,
            a.weights[a_entries][match_idx] * b.weights[b_entries],
        )
    return np.minimum(sims, 1, out=sims)


def find_oversized_groups(
    docs: DataFrame, keys: Sequence[str], tile_rows: int | None = None
) -> Lookup:
    """Return the groups that exceed one tile, with the block counts ``left_blocks`` and ``right_blocks``."""
    spark = docs.sparkSession

    def count_blocks(side_filter: Column) -> Column:
        by_rows = F.count_if(side_filter) / (tile_rows or TILE_ROWS.of(spark))
        by_terms = F.sum(F.when(side_filter, F.size("terms"))) / TILE_TERMS.of(spark)
        return F.ceil(F.greatest(by_rows, by_terms, F.lit(1)))

    block_counts = docs.groupBy(*keys).agg(
        count_blocks(F.col("is_left")).alias("left_blocks"),
        count_blocks(~F.col("is_left")).alias("right_blocks"),
    )
    return Lookup(
        block_counts.where(F.col("left_blocks") + F.col("right_blocks") > 2), *keys
    )


def map_groups(
    docs: DataFrame, keys: Sequence[str], tile_fn: Callable[[Tile], list], schema: str
) -> DataFrame:
    """Score each group as one tile and return the columns from ``tile_fn``. Every group must fit in one tile."""
    output_schema = StructType(
        [*docs.select(*keys).schema, *StructType.fromDDL(schema)]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def score_group(group: pa.Table) -> pa.Table:
        is_left = to_numpy(group["is_left"])
        n_left = int(is_left.sum())
        if n_left in (0, len(group)):
            return arrow_schema.empty_table()
        ordered = group.take(np.lexsort((to_numpy(group["doc"]), ~is_left)))
        left, right = ordered[:n_left], ordered[n_left:]
        columns = tile_fn(Tile(left, right, sparse_product(left, right)))
        return pa.table(
            [*(pa.repeat(group[key][0], len(columns[0])) for key in keys), *columns],
            schema=arrow_schema,
        )

    return docs.groupBy(*keys).applyInArrow(score_group, output_schema)


def map_tiles(
    docs: DataFrame,
    keys: Sequence[str],
    tile_fn: Callable[[Tile], list],
    schema: str,
    tile_rows: int | None = None,
) -> DataFrame:
    """Like ``map_groups``, but for groups of any size. Each left-right document pair is scored in exactly one tile."""
    joined = (
        find_oversized_groups(docs, keys, tile_rows)
        .join(docs, ["doc"])
        .fillna(1, ["left_blocks", "right_blocks"])
    )

    def by_side(left_value: Column, right_value: Column) -> Column:
        return F.when(F.col("is_left"), left_value).otherwise(right_value)

    left_blocks = F.col("left_blocks")
    right_blocks = F.col("right_blocks")
    other_block = F.col("other_block")
    block = F.pmod(F.xxhash64("doc"), by_side(left_blocks, right_blocks))
    exploded = joined.withColumn(
        "other_block",
        F.explode(F.sequence(F.lit(0), by_side(right_blocks, left_blocks) - 1)),
    )
    tiled = exploded.select(
        *docs.columns,
        by_side(
            block * right_blocks + other_block, other_block * right_blocks + block
        ).alias("tile"),
    )
    return map_groups(tiled, [*keys, "tile"], tile_fn, schema).drop("tile")


def get_pair_tile_rows(spark: SparkSession) -> int:
    """Return the tile row limit for ``score_overlapping_pairs``, reduced because each cell can become an output row."""
    return max(1, TILE_ROWS.of(spark) // 4)


def score_overlapping_pairs(
    docs: DataFrame, keys: Sequence[str], small_groups: bool = False
) -> DataFrame:
    """Return each group's left-right document pairs that share a term, with their similarity.

    Set ``small_groups`` only if every group fits in one tile. Input partitioned by ``keys`` then needs no shuffle.
    """

    def get_nonzero_pairs(tile: Tile) -> list:
        return tile.pairs(*np.nonzero(tile.sims))

    if small_groups:
        return map_groups(docs, keys, get_nonzero_pairs, PAIR_SCHEMA)
    return map_tiles(
        docs,
        keys,
        get_nonzero_pairs,
        PAIR_SCHEMA,
        get_pair_tile_rows(docs.sparkSession),
    )


def best_pairs(
    docs: DataFrame, keys: Sequence[str], k: int, small_groups: bool = False
) -> DataFrame:
    """Return each group's top ``k`` pairs by descending similarity (including zero), then left and right document.

    Set ``small_groups`` only if every group fits in one tile. The rank within the tile is then the final rank.
    """

    def get_top_pairs(tile: Tile) -> list:
        neg_scores = -quantize_similarities(tile.sims).ravel()
        n_top = min(max(k, 0), len(neg_scores))
        candidates = np.flatnonzero(
            neg_scores <= np.partition(neg_scores, n_top - 1)[n_top - 1]
        )
        top_idx = candidates[np.argsort(neg_scores[candidates], kind="stable")[:n_top]]
        return tile.pairs(*np.unravel_index(top_idx, tile.sims.shape))

    def rank_top_pairs(tile: Tile) -> list:
        columns = get_top_pairs(tile)
        return [*columns, np.arange(1, len(columns[0]) + 1, dtype=np.int32)]

    if small_groups:
        return map_groups(docs, keys, rank_top_pairs, f"{PAIR_SCHEMA}, pair_rank int")
    return top_k_per_group(
        map_tiles(docs, keys, get_top_pairs, PAIR_SCHEMA),
        "pair_rank",
        k,
        pair_order(),
        keys,
    )
