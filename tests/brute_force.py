"""Brute-force reference implementations used to verify the Spark jobs."""

import math
from collections import Counter
from collections.abc import Iterable

import numpy as np
import regex

_TOKEN = regex.compile(
    r"https?://[^ \t\r\n]+|[@#][\p{L}\p{N}_]+|\p{N}+(?:[.,:/]\p{N}+)+|[\p{L}\p{N}_]+(?:['-][\p{L}\p{N}_]+)*|[^ \t\r\n]"
)


def words(text: str) -> list[str]:
    return [
        token for token in _TOKEN.findall(text) if regex.search(r"[\p{L}\p{N}]", token)
    ]


def tfidf(texts: Iterable[str]) -> list[dict[str, float]]:
    counts = [
        Counter(regex.findall(r"[\p{L}\p{N}_]{2,}", text.lower())) for text in texts
    ]
    doc_freq = Counter(term for doc in counts for term in doc)
    raw = [
        {
            term: n * (math.log((1 + len(counts)) / (1 + doc_freq[term])) + 1)
            for term, n in doc.items()
        }
        for doc in counts
    ]
    return [
        {term: weight / math.hypot(*doc.values()) for term, weight in doc.items()}
        for doc in raw
    ]


def dot(a: dict, b: dict) -> float:
    return float(sum(a[term] * b[term] for term in a.keys() & b.keys()))


def greedy_match(pairs: Iterable[tuple]) -> list[tuple]:
    """Greedily select one-to-one matches from ``(left, right, sim)`` pairs by descending similarity."""
    matched_left = set()
    matched_right = set()
    matches = []
    for left, right, sim in sorted(
        pairs, key=lambda pair: (-round(pair[2], 9), pair[0], pair[1])
    ):
        if left not in matched_left and right not in matched_right:
            matched_left.add(left)
            matched_right.add(right)
            matches.append((left, right, sim))
    return matches


def _valid_files(lines: Iterable[tuple]) -> Iterable[tuple[int, int, list[str]]]:
    lines_by_file = {}
    for file_id, _, text in sorted(lines):
        lines_by_file.setdefault(file_id, []).append(text)
    for file_id, (header, *texts) in lines_by_file.items():
        if regex.fullmatch(" *[0-9]+ *", header) and len(texts) > 2 * int(header):
            yield file_id, int(header), texts


def match_files(lines: Iterable[tuple]) -> list[tuple]:
    matches = []
    for file_id, n, texts in _valid_files(lines):
        vectors = tfidf(texts)
        pairs = (
            (i + 1, j + 1, dot(vectors[i], vectors[n + 1 + j]))
            for i in range(n)
            for j in range(n)
        )
        matches += [(file_id, *pair) for pair in greedy_match(pairs)]
    return matches


def total_score(lines: Iterable[tuple], pairs: Iterable[tuple]) -> float:
    """Sum the exact similarities of ``(file_id, left_no, right_no, ...)`` pairs."""
    files = {file_id: (n, tfidf(texts)) for file_id, n, texts in _valid_files(lines)}
    pair_inputs = (
        (*files[file_id], left_no, right_no) for file_id, left_no, right_no, *_ in pairs
    )
    return sum(
        dot(vectors[left_no - 1], vectors[n + right_no])
        for n, vectors, left_no, right_no in pair_inputs
    )


def match_pool(lines: Iterable[tuple], min_sim: float) -> list[tuple]:
    left, right = {}, {}
    for file_id, n, texts in _valid_files(lines):
        left |= {(file_id, i + 1): texts[i] for i in range(n)}
        right |= {(file_id, i + 1): texts[n + 1 + i] for i in range(n)}
    vectors = tfidf([*left.values(), *right.values()])
    pairs = (
        (a, b, dot(x, y))
        for a, x in zip(left, vectors)
        for b, y in zip(right, vectors[len(left) :])
    )
    matches = {
        a: (*b, sim)
        for a, b, sim in greedy_match(
            pair for pair in pairs if round(pair[2], 9) >= min_sim
        )
    }
    return [(*a, *matches.get(a, (None, None, None))) for a in left]


def similar_pairs(texts: list[str], min_sim: float) -> list[tuple]:
    vectors = tfidf(texts)
    pairs = (
        (i, j, dot(vectors[i], vectors[j])) for j in range(len(texts)) for i in range(j)
    )
    return [pair for pair in pairs if round(pair[2], 9) >= min_sim]


def distances(vectors: np.ndarray, centroids) -> np.ndarray:
    return np.linalg.norm(vectors[:, None] - np.array(centroids), axis=2)


def lloyd_step(vectors: np.ndarray, centroids) -> np.ndarray:
    labels = distances(vectors, centroids).argmin(1)
    return np.array(
        [
            vectors[labels == i].mean(0) if i in labels else centroid
            for i, centroid in enumerate(centroids)
        ]
    )


def svm_objective(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, intercept: float
) -> float:
    return (
        weights @ weights / 2 + np.maximum(0, 1 - y * (x @ weights + intercept)).sum()
    )


def svm(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with C = 1, using Newton's method on the dual with a decreasing log barrier."""
    signed_x = x * y[:, None]
    gram = signed_x @ signed_x.T
    alpha = 0.5 * np.where(y > 0, (y < 0).mean(), (y > 0).mean())
    for barrier in np.geomspace(1, 1e-7, 40):
        gradient = gram @ alpha - 1 - barrier / alpha + barrier / (1 - alpha)
        hessian = gram + np.diag(barrier / alpha**2 + barrier / (1 - alpha) ** 2)
        solution = np.linalg.solve(
            np.block([[hessian, y[:, None]], [y, 0]]), np.append(-gradient, 0)
        )
        step, intercept = solution[:-1], solution[-1]
        max_step_sizes = np.where(step > 0, 1 - alpha, alpha) / np.maximum(
            np.abs(step), 1e-300
        )
        alpha = alpha + min(1, 0.95 * max_step_sizes.min()) * step
    weights = signed_x.T @ alpha
    assert svm_objective(x, y, weights, intercept) <= 1.001 * (
        alpha.sum() - weights @ weights / 2
    )
    return weights, intercept
