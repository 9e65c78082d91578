"""Compare shingle sets within a size-bounded tile: length filter, then bitmap filter, then exact verification."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from gristwork.llm.arrays import (
    find_sorted,
    from_binary,
    list_sums,
    concat_ranges,
    run_length_encode,
)
from gristwork.operators.batches import (
    list_lengths,
    list_values,
    list_parent_indices,
    list_offsets,
    to_numpy,
)

TILE_LINK_SCHEMA = "node long, parent long, n_links long"

# Minimum number of sets at which it is worth delta-encoding against the majority set before intersecting.
_DENSE_CLUSTER_THRESHOLD = 16


class SortedLists:
    """Sorted lists of distinct numbers, stored in one flat array."""

    def __init__(self, values: np.ndarray, lengths: np.ndarray):
        self.values = values
        self.lengths = lengths
        self.firsts = list_offsets(lengths)

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.firsts[row] : self.firsts[row] + self.lengths[row]]

    def overlaps(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the intersection size between list ``row`` and each list in ``other_rows``."""
        lengths = self.lengths[other_rows]
        return list_sums(
            find_sorted(
                self[row], self.values[concat_ranges(self.firsts[other_rows], lengths)]
            )[1],
            lengths,
        )

    def differences(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the symmetric difference size between list ``row`` and each list in ``other_rows``."""
        return (
            self.lengths[row]
            + self.lengths[other_rows]
            - 2 * self.overlaps(row, other_rows)
        )

    def majority(self) -> np.ndarray:
        """Return the sorted values that occur in more than half of the lists."""
        values, counts = run_length_encode(np.sort(self.values))
        return values[2 * counts > len(self.lengths)]


def meets_jaccard_threshold(
    distances: np.ndarray, total_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether pairs of sets meet the Jaccard threshold, given their symmetric difference and combined sizes."""
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    return (
        distances * max_diff_ratio.denominator <= total_sizes * max_diff_ratio.numerator
    )


def bitmap_signatures(sets: SortedLists) -> np.ndarray:
    """Build an XOR bitmap signature for each set, where every shingle flips one hashed bit (Sandes et al. 2020).

    Shared shingles cancel out, so the Hamming distance of two signatures is a lower bound on the size of the sets'
    symmetric difference.
    """
    n_sets = len(sets.lengths)
    n_bits = max(64, 1 << int(sets.lengths.max()).bit_length())
    bit_indices = list_parent_indices(sets.lengths) * n_bits + (
        sets.values & (n_bits - 1)
    ).astype(np.int64)
    return (
        np.packbits(np.bincount(bit_indices, minlength=n_sets * n_bits) & 1)
        .view(np.uint64)
        .reshape(n_sets, -1)
    )


def _diff_from_majority(sets: SortedLists) -> SortedLists:
    """XOR each set with the majority set. This preserves pairwise distances and shrinks near-duplicates."""
    majority = sets.majority()
    deltas = [
        np.setxor1d(sets[row], majority, assume_unique=True)
        for row in range(len(sets.lengths))
    ]
    return SortedLists(
        np.concatenate(deltas), np.array([len(delta) for delta in deltas])
    )


def link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each linked node's minimum reachable node and linked document count within the tile.

    Pairs are counted and merged locally, so a tile of near-duplicates returns one row per set rather than per pair.
    Pairs within the same ``clique`` are skipped because they are counted elsewhere.
    """
    tile = tile.sort_by([("n_shingles", "ascending"), ("node", "ascending")])
    nodes, doc_counts, partition_ids, clique_ids = (
        to_numpy(tile[name]) for name in ("node", "copies", "part", "clique")
    )
    sets = SortedLists(*from_binary(tile["shingles"], np.uint64))
    earlier_blocks = SortedLists(
        list_values(tile["earlier_circles"]), list_lengths(tile["earlier_circles"])
    )
    sizes = sets.lengths
    signatures = bitmap_signatures(sets)
    if len(tile) >= _DENSE_CLUSTER_THRESHOLD:
        sets = _diff_from_majority(sets)
    is_cross_partition = tile["low_part"][0] != tile["high_part"][0]
    candidate_ends = sizes.searchsorted(
        sizes * threshold.denominator // threshold.numerator, "right"
    )

    def filter_by_threshold(
        row: int, candidates: np.ndarray, distances: np.ndarray
    ) -> np.ndarray:
        return candidates[
            meets_jaccard_threshold(
                distances, sizes[row] + sizes[candidates], threshold
            )
        ]

    parents = nodes.copy()
    n_links = np.zeros(len(tile), np.int64)
    for row in np.flatnonzero(to_numpy(tile["leads"])):
        candidates = np.arange(row + 1, candidate_ends[row])
        candidates = candidates[clique_ids[candidates] != clique_ids[row]]
        if is_cross_partition:
            candidates = candidates[partition_ids[candidates] != partition_ids[row]]
        hamming_distances = np.bitwise_count(
            signatures[row] ^ signatures[candidates]
        ).sum(axis=1, dtype=np.int64)
        candidates = filter_by_threshold(row, candidates, hamming_distances)
        if not len(candidates):
            continue
        # Count a pair that shares several blocks only in the first one.
        candidates = candidates[earlier_blocks.overlaps(row, candidates) == 0]
        matches = filter_by_threshold(
            row, candidates, sets.differences(row, candidates)
        )
        n_links[row] += doc_counts[matches].sum()
        n_links[matches] += doc_counts[row]
        roots = np.append(parents[matches], parents[row])
        if roots.min() != roots.max():
            parents[find_sorted(np.sort(roots), parents)[1]] = roots.min()
    return pa.table({"node": nodes, "parent": parents, "n_links": n_links}).filter(
        n_links > 0
    )
