"""Document quality scoring by ordinal regression with a cumulative logit link (McCullagh 1980).

A single weight vector over hashed text features gives each document a score ``s``, and ordered thresholds map scores to
grades: ``P(grade above the k-th) = sigmoid(s - threshold[k])``.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gristwork.llm.arrays import (
    GOLDEN_GAMMA,
    is_run_start,
    concat_ranges,
    run_length_encode,
    mix64,
)
from gristwork.llm.frames import settled, uniform_draw
from gristwork.llm.ftrl import Ftrl, SparseRows, count_features
from gristwork.llm.texts import ASCII_LOWER, Texts, per_text, text_slices
from gristwork.operators.batches import (
    ArrowColumn,
    list_values,
    list_parent_indices,
    to_numpy,
)
from gristwork.sources.commits import CommitFolder
from gristwork.sources.tables import create_small_df
from gristwork.workspace import spread

_BITS = 20
_MAX_GRADES = 100

# Word prefixes of these byte lengths act as stem features, so inflected forms of a word share weights.
_STEM_BYTES = (4, 6)

# Additive smoothing for log-count ratios: a pseudocount of texts that follow the overall grade distribution.
_LOG_RATIO_SMOOTHING = 8

# Added to each text's word count when computing word shares, so short texts do not produce extreme values.
_SHARE_SMOOTHING = 10
_SHARE_THRESHOLDS = np.array([1 / 32, 1 / 16, 1 / 8, 1 / 4, 3 / 8, 1 / 2, 5 / 8, 3 / 4])

_BYTES = np.arange(256, dtype=np.uint8)
_IS_UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_IS_LOWER = (_BYTES >= ord("a")) & (_BYTES <= ord("z")) | (_BYTES > 127)
_IS_DIGIT = (_BYTES >= ord("0")) & (_BYTES <= ord("9"))
_BYTE_CLASSES = np.select(
    [_IS_LOWER, _IS_UPPER, _IS_DIGIT, np.isin(_BYTES, list(b".,"))], [0, 1, 2, 3], 4
)
_ALNUM_LOWER = np.where(_IS_UPPER | _IS_LOWER | _IS_DIGIT, ASCII_LOWER, np.uint8(0x20))

# Word trait ids: 0-24 encode the word shape (classes of its first and last byte); 25 marks a repeated bigram.
_REPEAT = 25
_TRAIT_BITS = 5


def _trait_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and hashes for threshold features such as "over a quarter of the words end in a symbol"."""
    words = texts.words()
    row = list_parent_indices(words.per_text)
    hashes = texts.hashes(words)
    shapes = (
        5 * _BYTE_CLASSES[texts.data[words.first]]
        + _BYTE_CLASSES[texts.data[words.first + words.length - 1]]
    )
    bigrams = (
        row << 40
        | ((hashes + np.roll(hashes, 1) * GOLDEN_GAMMA) >> 24).astype(np.int64)
    )[~is_run_start(row)]
    bigrams.sort()
    repeat_rows = bigrams[~is_run_start(bigrams)] >> 40
    keys, counts = run_length_encode(
        np.sort(
            np.append(row << _TRAIT_BITS | shapes, repeat_rows << _TRAIT_BITS | _REPEAT)
        )
    )
    row, trait = np.divmod(keys, 1 << _TRAIT_BITS)
    n_exceeded = _SHARE_THRESHOLDS.searchsorted(
        counts / (words.per_text[row] + _SHARE_SMOOTHING)
    )
    feature_ids = np.repeat(trait, n_exceeded) * len(_SHARE_THRESHOLDS) + concat_ranges(
        1, n_exceeded
    )
    return np.repeat(row, n_exceeded), mix64(feature_ids.astype(np.uint64))


def text_features(column: ArrowColumn) -> SparseRows:
    """Extract hashed binary features for each text's lowercased words, stems and word trait frequencies."""
    texts = Texts.of(column)
    normalized = texts.translate(_ALNUM_LOWER)
    words = normalized.words()
    trait_rows, trait_hashes = _trait_features(texts)
    word_forms = [
        words,
        *(
            replace(words, length=np.minimum(words.length, length))
            for length in _STEM_BYTES
        ),
    ]
    rows = np.append(
        np.tile(list_parent_indices(words.per_text), len(word_forms)), trait_rows
    ).astype(np.uint64)
    hashes = np.concatenate([*map(normalized.hashes, word_forms), trait_hashes])
    feature_counts = count_features(
        rows << _BITS | hashes >> (64 - _BITS), len(column), _BITS
    )
    return replace(feature_counts, values=np.ones_like(feature_counts.values))


def _log_count_ratios(examples: DataFrame) -> np.ndarray:
    """Compute each feature's maximum absolute log-count ratio over all grade splits (Wang and Manning 2012).

    Training scales features by these ratios, so the model learns a text's few discriminative words before it can
    overfit to the many uninformative ones.
    """

    def count_by_label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in text_slices(batch, 2 << 20)
        ):
            rows = text_features(chunk["text"])
            keys, counts = run_length_encode(
                np.sort(
                    np.repeat(to_numpy(chunk["label"]), rows.lengths) << _BITS
                    | rows.columns
                )
            )
            yield pa.record_batch({"key": keys, "n": counts})

    count_table = (
        examples.mapInArrow(count_by_label, "key long, n long")
        .groupBy("key")
        .sum("n")
        .toArrow()
    )
    (labels, features), counts = np.divmod(
        to_numpy(count_table[0]), 1 << _BITS
    ), to_numpy(count_table[1])
    totals = np.bincount(features, counts, 1 << _BITS)
    log_ratios = np.zeros(1 << _BITS)
    for label in np.flatnonzero(np.bincount(labels))[1:]:
        n_below = np.bincount(features, counts * (labels < label), 1 << _BITS)
        share = n_below.sum() / totals.sum()
        ratios = (n_below / share + _LOG_RATIO_SMOOTHING) / (
            (totals - n_below) / (1 - share) + _LOG_RATIO_SMOOTHING
        )
        log_ratios = np.maximum(log_ratios, np.abs(np.log(ratios)))
    return log_ratios.astype(np.float32)


def _thresholds(offsets: np.ndarray) -> np.ndarray:
    """Convert offsets to ordered thresholds: the first is used as is, and softplus turns the rest into positive gaps."""
    return np.cumsum(np.append(offsets[:1], np.logaddexp(0, offsets[1:])))


def _tails(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Given a column vector of scores, return ``P(grade >= g)`` for each grade ``g``, plus a trailing zero column."""
    return (
        1 + np.tanh((scores - np.concatenate([[-np.inf], thresholds, [np.inf]])) / 2)
    ) / 2


@dataclass(frozen=True)
class CumulativeLogit:
    """Negative log-likelihood loss for ordinal grades. ``n_offsets`` is the number of grades minus one."""

    n_offsets: int
    n_scores: int = 1

    def gradients(
        self, scores: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        thresholds = _thresholds(offsets)
        rows = np.arange(len(labels))
        tail_probs = _tails(scores, thresholds)
        prob_below = 1 - tail_probs[rows, labels]
        prob_above = tail_probs[rows, labels + 1]
        gaps = np.concatenate([[np.inf], np.diff(thresholds), [np.inf]])
        gap_term = 1 / np.expm1(np.clip(gaps, 1e-9, 500))[labels]
        n_grades = self.n_offsets + 1
        lower_terms = np.bincount(labels, prob_below + gap_term, n_grades)[1:]
        upper_terms = np.bincount(labels, prob_above + gap_term, n_grades)[:-1]
        slopes = np.append(1, (1 + np.tanh(offsets[1:] / 2)) / 2)
        return (prob_above - prob_below)[:, None], np.cumsum(
            (lower_terms - upper_terms)[::-1]
        )[::-1] * slopes


@dataclass(frozen=True)
class QualityModel:
    grades: tuple[int, ...]
    thresholds: np.ndarray
    weights: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        grades, thresholds, weights = map(
            list_values, CommitFolder(spark, path).latest("model").toArrow().columns
        )
        return cls(tuple(grades.tolist()), thresholds, weights[None])

    def save(self, spark: SparkSession, path: str) -> None:
        params = list(self.grades), self.thresholds, self.weights[0]
        schema = "grades array<long>, thresholds array<double>, weights array<float>"
        CommitFolder(spark, path).commit(model=create_small_df(spark, [params], schema))

    def predict(self, text: Column | str, min_grade: int) -> Column:
        """Return a struct of the full text's ``expected_grade`` and ``tail_probability``, ``P(grade >= min_grade)``.

        Null text is treated as empty and scored from the thresholds alone. A model trained on a single grade always
        predicts that grade, and one trained on no grades returns nulls.
        """

        def predict_batch(texts: pa.Array) -> dict:
            if not self.grades:
                return dict.fromkeys(
                    ["expected_grade", "tail_probability"],
                    pa.nulls(len(texts), pa.float64()),
                )
            tail_probs = _tails(
                text_features(texts).times(self.weights), self.thresholds
            )
            return {
                "expected_grade": -np.diff(tail_probs)
                @ np.array(self.grades, np.float64),
                "tail_probability": tail_probs[:, bisect_left(self.grades, min_grade)],
            }

        return per_text(
            text, predict_batch, "expected_grade double, tail_probability double"
        )

    def select(
        self, docs: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Return ``(doc_id, expected_grade, tail_probability, keep)`` for every row of ``docs``, including duplicates.

        A model trained on no ratings keeps every row. Columns other than ``doc_id`` and ``text`` are ignored.
        """
        scored = spread(docs.select("doc_id", "text")).select(
            "doc_id", self.predict("text", min_grade).alias("grade")
        )
        keep = F.coalesce(
            F.col("grade.tail_probability") >= min_probability, F.lit(True)
        )
        return scored.select("doc_id", "grade.*", keep.alias("keep"))


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_rows: int = 30_000,
    trainer: Ftrl = Ftrl(rate=0.5, l1=0.5, l2=0.01),
) -> QualityModel:
    """Train on ``ratings`` of ``(doc_id, grade)`` joined to the texts in ``docs``. Higher integer grades are better.

    Fits on up to roughly ``max_rows`` ratings, sampled by id before the join so that only sampled texts are shuffled.
    Each distinct rating of a document is a separate example, and duplicate rows count once. Rows with a null id, a
    null grade or no matching document are skipped. Other columns are ignored.
    """
    ratings = ratings.select(
        F.col("doc_id").cast("long"), F.col("grade").cast("long")
    ).dropna()
    counts = dict(
        ratings.groupBy("grade")
        .count()
        .orderBy("grade")
        .limit(_MAX_GRADES + 1)
        .collect()
    )
    if len(counts) > _MAX_GRADES:
        raise ValueError(f"the column grade has more than {_MAX_GRADES} values")
    if len(counts) < 2:
        return QualityModel(
            tuple(counts), np.empty(0), np.zeros((1, 1 << _BITS), np.float32)
        )

    is_sampled = (
        uniform_draw("doc_id", F.lit("rating")) * sum(counts.values()) < max_rows
    )
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text"),
    )
    label = (
        F.array_position(F.lit(list(counts)).cast("array<long>"), F.col("grade")) - 1
    )
    rated = (
        texts.filter(is_sampled).join(ratings.filter(is_sampled), "doc_id").distinct()
    )
    examples = settled(
        rated.select(
            F.xxhash64("doc_id", "grade").alias("key"), "text", label.alias("label")
        )
    )
    log_ratios = _log_count_ratios(examples)

    def extract_scaled_features(column: ArrowColumn) -> SparseRows:
        rows = text_features(column)
        return replace(rows, values=log_ratios[rows.columns])

    offsets, weights = trainer.fit(
        examples, extract_scaled_features, 1 << _BITS, CumulativeLogit(len(counts) - 1)
    )
    return QualityModel(tuple(counts), _thresholds(offsets), weights * log_ratios)
