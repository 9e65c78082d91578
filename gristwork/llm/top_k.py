"""Exact top-k inner product search using the no-random-access (NRA) algorithm (Fagin, Lotem and Naor 2001).

Candidates are hash-partitioned into shards, each with one sorted list per dimension. A batch of queries scans the
lists from both ends, since weights may be positive or negative. Unread values lie between the two frontiers, giving a
lower and upper bound on every score. A query stops once at most k candidates can still reach its k-th lower bound.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gristwork.llm.arrays import concat_ranges
from gristwork.llm.frames import deduplicate_by_id, settled
from gristwork.operators.batches import (
    ArrowColumn,
    list_lengths,
    list_values,
    list_parent_indices,
    to_numpy,
)
from gristwork.operators.ordering import top_k_per_group
from gristwork.workspace import repartition_by_keys

_QUERY_BATCH_SIZE = 128
_HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(embedding: Column | str, scale: int = 256) -> Column:
    """Compute ``floor(scale * x)`` per component in double precision, or null if it is not a finite 64-bit integer."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(embedding, quantize_component)


class SortedColumns:
    """An index of a shard's vectors, with one sorted list of ``(value, row)`` per dimension."""

    def __init__(self, vectors: np.ndarray):
        self.rows = np.argsort(vectors, axis=0)
        self.values = np.take_along_axis(vectors, self.rows, axis=0)

    def _sweep(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Scan from both ends, yielding the seen values, the unseen mask and the low and high frontiers per step."""
        seen_values = np.zeros_like(self.values)
        unseen_mask = np.ones_like(self.values)
        low = 0
        high = len(self.rows)
        dimensions = np.arange(self.rows.shape[1])
        while low < high:
            step = max(1, (high - low) * 3 // 8)
            for span in (slice(low, low + step), slice(high - step, high)):
                seen_values[self.rows[span], dimensions] = self.values[span]
                unseen_mask[self.rows[span], dimensions] = 0
            low, high = low + step, high - step
            yield seen_values, unseen_mask, self.values[low - 1], self.values[high]

    def winners(
        self, queries: np.ndarray, excluded: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """After each scan step, yield ``(query indices, row indices)`` for queries whose top ``k`` rows became final.

        ``excluded`` is a mask of the query-row pairs to skip. Ties are broken by the lowest row index.
        """
        n_rows = len(self.rows)
        pending = np.arange(len(queries))
        rows = np.arange(n_rows)
        for seen_values, unseen_mask, low, high in self._sweep():
            # Scale by the row count and subtract the row index so that no two scores tie.
            weights = queries[pending] * n_rows
            is_excluded = excluded[pending][:, rows]
            partial_scores = weights @ seen_values[rows].T - rows
            lower = (
                partial_scores
                + np.minimum(weights * low, weights * high) @ unseen_mask[rows].T
            )
            upper = (
                partial_scores
                + np.maximum(weights * low, weights * high) @ unseen_mask[rows].T
            )
            lower[is_excluded] = -math.inf
            kth = max(len(rows) - k, 0)
            is_candidate = (
                upper >= np.partition(lower, kth, axis=1)[:, [kth]]
            ) & ~is_excluded
            is_resolved = is_candidate.sum(axis=1) <= k
            query_idx, row_idx = np.nonzero(is_candidate[is_resolved])
            yield pending[is_resolved][query_idx], rows[row_idx]
            pending = pending[~is_resolved]
            rows = rows[is_candidate[~is_resolved].any(axis=0)]
            if not len(pending):
                return


def _to_padded_matrix(column: ArrowColumn, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(column), n_dims), np.int64)
    lengths = list_lengths(column)
    matrix[list_parent_indices(lengths), concat_ranges(0, lengths)] = list_values(
        column
    )
    return matrix


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    if not len(queries) or not len(shard):
        return _HIT_SCHEMA.empty_table()
    shard = shard.sort_by("id")
    n_dims = max(
        1, *(int(list_lengths(table["vector"]).max()) for table in (queries, shard))
    )
    weights = _to_padded_matrix(queries["vector"], n_dims)
    vectors = _to_padded_matrix(shard["vector"], n_dims)
    # float64 multiplication is fastest and is exact below 2^53. Otherwise, fall back to Python integers.
    score_bound = (
        n_dims * int(np.abs(weights).max()) * int(np.abs(vectors).max()) + 1
    ) * len(shard)
    exact_dtype = np.float64 if score_bound < 2**53 else object
    sorted_columns = SortedColumns(vectors.astype(exact_dtype))
    query_ids = to_numpy(queries["id"])
    vec_ids = to_numpy(shard["id"])
    hits = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        excluded = (query_ids[batch, None] == vec_ids) & exclude_self
        for query_idx, row_idx in sorted_columns.winners(
            weights[batch].astype(exact_dtype), excluded, k
        ):
            scores = (weights[batch][query_idx] * vectors[row_idx]).sum(axis=1)
            hits.append(
                pa.table(
                    [query_ids[batch][query_idx], vec_ids[row_idx], scores],
                    schema=_HIT_SCHEMA,
                )
            )
    return pa.concat_tables(hits).combine_chunks()


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        F.col("vec_id").cast("long").alias("id"), F.col("vector").cast("array<long>")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return settled(
        deduplicate_by_id(typed_vectors, "id").filter(squared_norm < 2.0**63)
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    shard_rows: int = 8192,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for up to ``k`` candidates per query, by descending inner product.

    Both inputs have ``(vec_id, vector)`` with integer components; see ``quantize``. Ties are broken by the smallest id.
    ``exclude_self`` skips the candidate with the query's id. Each task processes about ``shard_rows`` rows per input.

    Vectors are dropped if they are null, contain a null, or have a norm large enough to overflow a 64-bit score.
    Vectors with fewer dimensions are zero-padded. Rows with a null id are dropped, rows are deduplicated by id, and
    other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, candidates = _filter_valid_vectors(queries), _filter_valid_vectors(
        candidates
    )
    n_groups, n_shards = (
        max(1, math.ceil(df.count() / shard_rows)) for df in (queries, candidates)
    )

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        replica_id = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        tiled = df.select(
            "*",
            F.pmod(F.hash("id"), F.lit(n_buckets)).alias(bucket_col),
            replica_id.alias(replica_col),
        )
        return repartition_by_keys(tiled, "group", "shard").groupBy("group", "shard")

    tiles = group_by_tile(queries, "group", n_groups, "shard", n_shards).cogroup(
        group_by_tile(candidates, "shard", n_shards, "group", n_groups)
    )
    hits = tiles.applyInArrow(
        lambda group, shard: _search_shard(group, shard, k, exclude_self),
        "query_id long, vec_id long, score long",
    )
    top_hits = top_k_per_group(
        hits, "rank", k, [F.desc("score"), F.asc("vec_id")], ["query_id"]
    )
    return top_hits.select("query_id", "rank", "vec_id", "score")
