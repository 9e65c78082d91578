"""Blocking keys for an approximate cosine join: term pairs sampled so that similar documents tend to collide.

Each draw assigns every term a hash-based exponential variate divided by its squared weight, and a document's two
lowest-scoring terms form a key (Gollapudi and Panigrahy 2006). Documents that share half their weight collide in about
one draw in nine. Unrelated documents often share a single term but rarely a pair, so pairs are more selective.
"""

import numpy as np

from gristwork.operators.batches import list_parent_indices, list_offsets

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HEAVY_SHARE = 0.8


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return (values ^ (values >> 32)) * _HASH_MULTIPLIER


def _sample_term_pair_keys(
    terms: np.ndarray, weights: np.ndarray, lengths: np.ndarray, n_draws: int
) -> np.ndarray:
    """Return one term-pair key per document and draw. Every document must have at least two terms."""
    hashes = _mix_hash(terms.astype(np.uint64))
    uniform = (
        _mix_hash(hashes[:, None] ^ _mix_hash(np.arange(n_draws, dtype=np.uint64)))
        >> 41
    ).astype(np.float32)
    scores = -np.log((uniform + 0.5) / 2**23) / (weights**2).astype(np.float32)[:, None]
    # Positive floats sort like their bit patterns, so packing the term index into the low bits turns min into argmin.
    packed = (
        scores.view(np.int32).astype(np.int64) << 32 | np.arange(len(terms))[:, None]
    )
    first_idx = np.minimum.reduceat(packed, list_offsets(lengths)) & 0xFFFFFFFF
    np.put_along_axis(packed, first_idx, np.iinfo(np.int64).max, axis=0)
    second_idx = np.minimum.reduceat(packed, list_offsets(lengths)) & 0xFFFFFFFF
    return (hashes[first_idx] + hashes[second_idx]).view(np.int64)


def sample_blocking_keys(
    terms: np.ndarray,
    weights: np.ndarray,
    suffix_norms: np.ndarray,
    lengths: np.ndarray,
    min_sim: float,
    n_draws: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's sorted, distinct keys as one flat array, and the key count per document.

    Sampling excludes a document's most frequent terms, whose suffix norms are below ``min_sim``. A term weighted
    heavily enough to account for most of a match is also emitted as a single-term key.
    """
    doc_idx = list_parent_indices(lengths)
    is_eligible = suffix_norms >= min_sim
    n_eligible = np.bincount(doc_idx[is_eligible], minlength=len(lengths))
    is_eligible &= n_eligible[doc_idx] > 1
    pair_keys = _sample_term_pair_keys(
        terms[is_eligible], weights[is_eligible], n_eligible[n_eligible > 1], n_draws
    )
    is_heavy = weights >= _HEAVY_SHARE * min_sim
    key_docs = np.append(
        doc_idx[is_heavy], np.repeat(np.flatnonzero(n_eligible > 1), n_draws)
    )
    keys = np.append(terms[is_heavy], pair_keys)
    order = np.lexsort((keys, key_docs))
    key_docs, keys = key_docs[order], keys[order]
    is_first = (np.diff(key_docs, prepend=-1) != 0) | (keys != np.roll(keys, 1))
    return keys[is_first], np.bincount(key_docs[is_first], minlength=len(lengths))
