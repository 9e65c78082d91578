"""Brute-force reference implementations of the training-data operators."""

import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Mapping
from fractions import Fraction
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from gristwork.llm.queries import default_tokenizer_file


def normalize_text(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def least_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def jaccard_join(
    texts: Mapping[int, str | None], threshold: str = "0.75", width: int = 5
) -> list[tuple]:
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    min_similarity = Fraction(threshold)
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2))
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n and n >= min_similarity * (len(sets[a]) + len(sets[b]) - n)
    ]
    components = least_reachable(sets, edges)
    degrees = defaultdict(int)
    for a, b in edges:
        degrees[a] += 1
        degrees[b] += 1
    return [
        (doc_id, len(sets[doc_id]), components[doc_id], degrees[doc_id])
        for doc_id in sets
    ]


def count_word_pieces(
    word: bytes, initial_pieces: set[bytes], continuation_pieces: set[bytes]
) -> int:
    """Count a word's pieces by greedy longest match. Return 0 if the word cannot be fully tokenized."""
    count, pieces, min_length = 0, initial_pieces, 0
    while word:
        end = next(
            (
                end
                for end in range(min(len(word), 200), min_length - 1, -1)
                if word[:end] in pieces
            ),
            None,
        )
        if end is None:
            return 0
        count, word, pieces, min_length = count + 1, word[end:], continuation_pieces, 1
    return count


def token_pieces(texts: Mapping[int, str | None], capacity: int = 1024) -> list[tuple]:
    """Tokenize and split each text, returning ``(doc_id, piece, start, length, ids_crc32)`` for each piece."""
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    pieces = []
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            pieces.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    return pieces


def sequence_token_counts(placements: Iterable[tuple[int, int, int]]) -> list[int]:
    """Count tokens per sequence from ``(sequence_id, offset, length)`` tuples, asserting no gaps or overlaps."""
    token_counts = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    return list(token_counts.values())


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit = min((space for space in free_space if space >= length), default=None)
        if best_fit is None:
            free_space.append(capacity - length)
        else:
            free_space[free_space.index(best_fit)] -= length
    return len(free_space)


def top_k(
    queries: Mapping[int, list],
    candidates: Mapping[int, list],
    k: int,
    exclude_self: bool = True,
) -> list[tuple]:
    hits = []
    for query_id, query in queries.items():
        costs = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates.items()
            if not (exclude_self and vec_id == query_id)
        )
        hits += [
            (query_id, rank, vec_id, -cost)
            for rank, (cost, vec_id) in enumerate(costs[:k], 1)
        ]
    return hits
