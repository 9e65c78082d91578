"""Language identification by multinomial logistic regression on TF-IDF character n-grams."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gristwork.llm.arrays import list_sums, concat_ranges
from gristwork.llm.frames import settled, uniform_draw
from gristwork.llm.ftrl import Ftrl, SparseRows, count_features
from gristwork.llm.texts import per_text, text_slices
from gristwork.operators.batches import ArrowColumn, list_values, to_matrix, to_numpy
from gristwork.sources.commits import CommitFolder
from gristwork.sources.tables import create_small_df
from gristwork.workspace import spread

UNDETERMINED = "und"

_BITS = 18
_MAX_NGRAM_LENGTH = 3
_SLICE_BYTES = 1 << 17
_MAX_LANGUAGES = 500

# Hold out one in this many sampled texts per language for calibration, provided the language has enough rows.
_CALIBRATION_ONE_IN = 8
_CALIBRATION_MIN_ROWS = 24
_TEMPERATURES = np.geomspace(1 / 16, 16, 129)

# Digits, punctuation and whitespace carry little language signal, so map non-letter ASCII bytes to spaces.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 0x20 for byte in range(256)
)


def _count_ngrams(column: ArrowColumn) -> SparseRows:
    """Count the hashed character 1- to 3-grams in each lowercased, space-padded text."""
    texts = [
        f" {text.lower()}{' ' * (_MAX_NGRAM_LENGTH - 1)}" for text in column.to_pylist()
    ]
    lengths = np.array([len(text) for text in texts], np.int64)
    joined = "".join(texts).encode().translate(_LETTERS_ONLY).decode()
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    is_start = np.ones(len(code_points), bool)
    is_start[
        concat_ranges(
            np.cumsum(lengths) - _MAX_NGRAM_LENGTH + 1,
            np.full(len(texts), _MAX_NGRAM_LENGTH - 1),
        )
    ] = False
    key_type = np.uint32 if len(texts) <= 1 << (32 - _BITS) else np.uint64
    row_prefixes = np.repeat(
        np.arange(len(texts), dtype=key_type) << _BITS, lengths - _MAX_NGRAM_LENGTH + 1
    )
    hashes = np.zeros(len(code_points), np.uint32)
    keys = []
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = ((hashes ^ (hashes >> 15)) + np.roll(code_points, -shift)) * np.uint32(
            0x9E3779B1
        )
        keys.append(row_prefixes | hashes[is_start] >> (32 - _BITS))
    return count_features(np.concatenate(keys), len(texts), _BITS)


def _tfidf(column: ArrowColumn, idf: np.ndarray) -> SparseRows:
    ngrams = _count_ngrams(column)
    values = (1 + np.log(ngrams.values)) * idf[ngrams.columns]
    return replace(
        ngrams,
        values=values
        / np.repeat(np.sqrt(list_sums(values**2, ngrams.lengths)), ngrams.lengths),
    )


def _sum_over_slices(
    df: DataFrame, slice_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``slice_fn`` to each slice of rows and sum the resulting arrays of length ``size``."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (
                slice_fn(chunk)
                for batch in batches
                for chunk in text_slices(batch, _SLICE_BYTES)
            ),
            np.zeros(size),
        )
        indices = np.flatnonzero(total)
        yield pa.record_batch({"place": indices, "total": total[indices]})

    indices, sums = (
        df.mapInArrow(sum_partition, "place long, total double")
        .groupBy("place")
        .sum("total")
        .toArrow()
        .columns
    )
    return np.bincount(to_numpy(indices), to_numpy(sums), size)


def _inverse_document_frequencies(texts: DataFrame, n_texts: int) -> np.ndarray:
    def count_doc_freqs(batch: pa.RecordBatch) -> np.ndarray:
        return np.bincount(_count_ngrams(batch["text"]).columns, minlength=1 << _BITS)

    return (
        np.log(
            (1 + n_texts) / (1 + _sum_over_slices(texts, count_doc_freqs, 1 << _BITS))
        )
        + 1
    ).astype(np.float32)


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(axis=-1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=-1, keepdims=True))


@dataclass(frozen=True)
class CrossEntropy:
    """Cross-entropy loss for multinomial logistic regression, with one intercept per class."""

    n_scores: int

    @property
    def n_offsets(self) -> int:
        return self.n_scores

    def gradients(
        self, scores: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        errors = np.exp(_log_softmax(scores + offsets))
        errors[np.arange(len(labels)), labels] -= 1
        return errors, errors.sum(axis=0)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    idf: np.ndarray
    intercepts: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        store = CommitFolder(spark, path)
        common = store.latest("common").toArrow()
        per_language = store.latest("languages").toArrow().sort_by("lang")
        params = (
            list_values(common["idf"]),
            to_numpy(per_language["intercept"]),
            to_matrix(per_language["weights"], 1 << _BITS),
        )
        return cls(
            tuple(per_language["lang"].to_pylist()),
            *params,
            common["temperature"][0].as_py(),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        per_language = zip(self.languages, self.intercepts, self.weights)
        CommitFolder(spark, path).commit(
            common=create_small_df(
                spark,
                [(self.idf, self.temperature)],
                "idf array<float>, temperature double",
            ),
            languages=create_small_df(
                spark,
                per_language,
                "lang string, intercept double, weights array<float>",
            ),
        )

    def logits(self, texts: ArrowColumn) -> np.ndarray:
        return _tfidf(texts, self.idf).times(self.weights) + self.intercepts

    def _identify(self, texts: pa.Array) -> dict:
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = np.array(
                [any(map(str.isalpha, text)) for text in texts.to_pylist()], bool
            )
            probs = np.exp(_log_softmax(self.logits(texts) / self.temperature))[
                has_letter
            ]
            labels[has_letter], scores[has_letter] = probs.argmax(axis=1), probs.max(
                axis=1
            )
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(labels),
            "score": scores,
        }

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the full text's most likely language (``lang_pred``) and calibrated probability (``score``).

        Returns ``und`` and 0 if the text is null or has no letters, or if the model has no languages. Ties go to the
        language that sorts first.
        """
        return per_text(
            text, self._identify, "lang_pred string, score double", _SLICE_BYTES
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter ``docs`` to rows whose ``text`` has a language score of at least ``min_score``. Adds no columns."""
        return docs.filter(self.predict("text")["score"] >= min_score)


def _fit_temperature(model: LanguageModel, examples: DataFrame) -> float:
    """Find the temperature that minimizes cross-entropy on held-out examples (Guo et al. 2017).

    Targets are smoothed as in Platt (1999); otherwise a perfectly classified set would drive the temperature to zero.
    """
    n_examples = examples.count()
    n_languages = len(model.languages)
    if n_examples < n_languages or n_languages < 2:
        return 1.0
    targets = (np.eye(n_languages) * n_examples + 1 / n_languages) / (n_examples + 1)

    def compute_losses(batch: pa.RecordBatch) -> np.ndarray:
        log_probs = _log_softmax(
            model.logits(batch["text"]) / _TEMPERATURES[:, None, None]
        )
        return -(log_probs * targets[to_numpy(batch["label"])]).sum(axis=(1, 2))

    return float(
        _TEMPERATURES[
            _sum_over_slices(examples, compute_losses, len(_TEMPERATURES)).argmin()
        ]
    )


def train_language_model(
    docs: DataFrame,
    rows_per_language: int = 3000,
    trainer: Ftrl = Ftrl(rate=4.0, l1=0.002, l2=0.001, rounds=2),
) -> LanguageModel:
    """Train a language classifier on the ``text`` and ``lang`` columns. Other columns are ignored.

    Document frequencies use all labelled texts. The weights and temperature are fitted on a deduplicated sample of
    up to roughly ``rows_per_language`` full texts per language. Rows with a null language or no letters are skipped;
    if no rows remain, an empty model is returned.
    """
    labelled = docs.select(
        F.make_valid_utf8("text").alias("text"), F.col("lang").cast("string")
    )
    labelled = spread(
        labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    )
    counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(_MAX_LANGUAGES + 1)
        .collect()
    )
    if len(counts) > _MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {_MAX_LANGUAGES} values")
    if not counts:
        return LanguageModel((), np.empty(0), np.empty(0), np.empty((0, 0)))
    idf = _inverse_document_frequencies(labelled.select("text"), sum(counts.values()))

    label = F.array_position(F.lit(list(counts)), F.col("lang")).cast("int") - 1
    examples = labelled.select(
        F.xxhash64("text", "lang").alias("key"), "text", label.alias("label")
    )
    n_rows = F.lit(list(counts.values()))[F.col("label")]
    examples = settled(
        examples.filter(uniform_draw("key") * n_rows < rows_per_language).distinct()
    )
    is_holdout = (uniform_draw("key", "label") * _CALIBRATION_ONE_IN < 1) & (
        n_rows >= _CALIBRATION_MIN_ROWS
    )

    loss = CrossEntropy(len(counts))
    params = trainer.fit(
        examples.filter(~is_holdout), lambda texts: _tfidf(texts, idf), 1 << _BITS, loss
    )
    model = LanguageModel(tuple(counts), idf, *params)
    return replace(
        model, temperature=_fit_temperature(model, examples.filter(is_holdout))
    )
