"""Minimizing ``|w|^2 / 2 + C * sum(hinge)`` with a free intercept, one scan of the examples per step.

MLlib's ``LinearSVC`` needs fifty or more iterations, and on unscaled features a single outlier can stop it far
from the minimum without notice. Here the hinge is smoothed and minimized by Newton steps (Chapelle 2007), the
smoothing shrinks as far as needed, and the fit ends only when the dual objective proves that it is close.

A few ``core`` features, the intercept last among them, get full rows of the Hessian. The others are the ``levels`` of
large categories and get a diagonal, which is exact for one category and an upper bound for several. The solver itself
holds only the core. Examples and levels reach it as sums of a fixed size, so either may be spread over any number of
tasks. A block of levels is a matrix with a row for each: its weight, its last step, and its examples' summed terms.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gristwork.operators.batches import (
    list_lengths,
    list_values,
    list_parent_indices,
    to_numpy,
)

# The fit ends within this share of the minimum.
TOLERANCE = 0.01

# The longest step of a rare level, in smoothing widths, and the factor by which that width shrinks.
_MAX_STEP = 6
_SHRINK_FACTOR = 0.4

# The parts of a step at which a scan also evaluates the objective, in case the whole step overshoots.
_STEP_FRACTIONS = np.append(0.6 ** np.arange(24), 0)


@dataclass(frozen=True)
class Examples:
    """One batch of ``(label, feature_nos, feature_values)``: the core as a matrix, and which row has which level."""

    signs: np.ndarray
    dense: np.ndarray
    rows: np.ndarray
    levels: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, core: np.ndarray) -> "Examples":
        rows = list_parent_indices(list_lengths(batch["feature_nos"]))
        values = list_values(batch["feature_values"])
        feature_nos = list_values(batch["feature_nos"])
        places = core.searchsorted(feature_nos)
        is_core = core[places] == feature_nos
        dense = np.zeros((len(batch), len(core)))
        dense[rows[is_core], places[is_core]] = values[is_core]
        dense[:, -1] = 1
        return cls(
            2.0 * to_numpy(batch["label"]) - 1,
            dense,
            rows[~is_core],
            feature_nos[~is_core],
        )

    def by_row(self, per_level: np.ndarray) -> np.ndarray:
        """Each column of a matrix with a row per feature, summed over the levels of each example."""
        return np.column_stack(
            [
                np.bincount(self.rows, column[self.levels], len(self.signs))
                for column in per_level.T
            ]
        )

    def by_level(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The levels that occur, and for each the sums of its examples' rows of ``terms``."""
        levels, place = np.unique(self.levels, return_inverse=True)
        return levels, np.column_stack(
            [np.bincount(place, column[self.rows]) for column in terms.T]
        ).astype(float)


class _ExampleSums(NamedTuple):
    hinge: np.ndarray
    dual_loss: np.ndarray
    n_correct: np.ndarray
    losses_along_step: np.ndarray
    pull_by_label: np.ndarray
    hessian: np.ndarray


class _LevelSums(NamedTuple):
    """Products of the levels' weights and steps, of their pulls, and of their gradients and rows of the Hessian."""

    moves: np.ndarray
    pulls: np.ndarray
    eliminated: np.ndarray


def _flatten(sums: tuple) -> np.ndarray:
    return np.concatenate([np.ravel(part) for part in sums])


def _unflatten(flat: np.ndarray, shapes: list[tuple]) -> list[np.ndarray]:
    return list(
        map(
            np.reshape,
            np.split(flat, np.cumsum([math.prod(shape) for shape in shapes])),
            shapes,
        )
    )


class Solver:
    """The state of one fit. ``measure``, ``summarize`` and ``moved`` run in tasks, and ``advance`` takes their sums."""

    def __init__(self, n_core: int):
        self._penalized = np.arange(n_core) < n_core - 1
        self._example_shapes = [
            (),
            (),
            (),
            _STEP_FRACTIONS.shape,
            (2, n_core),
            (n_core, n_core),
        ]
        self._level_shapes = [(2, 2), (2, 2), (n_core + 1, n_core + 1)]
        self.n_example_sums = sum(map(math.prod, self._example_shapes))
        self.n_level_sums = sum(map(math.prod, self._level_shapes))
        self.n_terms = 3 + n_core
        self.weights = np.zeros(n_core)
        self._step = np.zeros(n_core)
        self._smoothing = 1.0
        # How the last step came about: as this part of the one before it, or else by Newton's method at this smoothing.
        self._kept_part, self._step_smoothing = None, 1.0
        self.objective = np.inf
        self.lower_bound = 0.0
        self.n_correct = 0
        self.n_scans = 0

    @property
    def is_close(self) -> bool:
        return self.objective <= (1 + TOLERANCE) * self.lower_bound

    def measure(
        self,
        examples: Examples,
        from_levels: np.ndarray,
        costs: np.ndarray,
        scored: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """A batch's sums, and the terms that each example adds to its levels.

        ``from_levels`` holds each example's summed weights and steps of levels. ``costs`` weighs an example in the
        objective, and ``scored`` in ``n_correct``.
        """
        from_core = examples.dense @ np.column_stack([self.weights, self._step])
        margins, gained = examples.signs * (from_core + from_levels).T
        shortfall = 1 - margins
        squared = self._smoothing**2
        root = np.sqrt(shortfall**2 + squared)
        dual = costs * (1 + shortfall / root) / 2
        curvature = costs * squared / (2 * root**3)
        is_correct = np.where(examples.signs > 0, margins > 0, margins >= 0)
        earlier = shortfall + np.outer(1 - _STEP_FRACTIONS, gained)
        weighted = examples.dense.T * curvature
        per_label = np.stack([dual * (examples.signs == sign) for sign in (1, -1)])
        sums = _ExampleSums(
            hinge=costs @ np.maximum(shortfall, 0),
            dual_loss=dual @ shortfall,
            n_correct=scored @ is_correct,
            losses_along_step=(earlier + np.sqrt(earlier**2 + squared)) @ costs / 2,
            pull_by_label=per_label @ examples.dense,
            hessian=weighted @ examples.dense,
        )
        diagonal = curvature * np.bincount(examples.rows, minlength=len(costs))
        return _flatten(sums), np.vstack([per_label, diagonal, weighted]).T

    @staticmethod
    def _newton_rows(
        levels: np.ndarray, smoothing: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each level: its gradient followed by its row of the Hessian with the core, and its diagonal entry."""
        gradient = levels[:, 0] - levels[:, 2] + levels[:, 3]
        # A rare level has almost no curvature away from the margin, so its step is held to a few smoothing widths.
        diagonal = levels[:, 4] + 1 + np.abs(gradient) / (_MAX_STEP * smoothing)
        return np.column_stack([gradient, levels[:, 5:]]), diagonal

    def summarize(self, levels: np.ndarray) -> np.ndarray:
        """The sums of a block of levels."""
        moves, pulls = levels[:, :2], levels[:, 2:4]
        rows, diagonal = self._newton_rows(levels, self._smoothing)
        return _flatten(
            _LevelSums(moves.T @ moves, pulls.T @ pulls, (rows.T / diagonal) @ rows)
        )

    def moved(self, levels: np.ndarray) -> np.ndarray:
        """The weights and steps of a block of levels after ``advance``."""
        weights, steps = levels[:, :2].T
        if self._kept_part is not None:
            return np.column_stack(
                [weights - (1 - self._kept_part) * steps, self._kept_part * steps]
            )
        rows, diagonal = self._newton_rows(levels, self._step_smoothing)
        steps = -(rows @ np.append(1, self._step)) / diagonal
        return np.column_stack([weights + steps, steps])

    def advance(self, of_examples: np.ndarray, of_levels: np.ndarray) -> None:
        """Judge the point that was measured and, unless it is close enough, move on to the next."""
        sums = _ExampleSums(*_unflatten(of_examples, self._example_shapes))
        levels = _LevelSums(*_unflatten(of_levels, self._level_shapes))
        back = np.column_stack([np.ones(len(_STEP_FRACTIONS)), _STEP_FRACTIONS - 1])
        along = back @ np.stack([self.weights, self._step])
        penalties = (
            along**2 @ self._penalized + (back @ levels.moves * back).sum(1)
        ) / 2
        self.objective, self.n_correct = float(penalties[0] + sums.hinge), int(
            sums.n_correct
        )
        self.lower_bound = max(
            self.lower_bound, self._dual_objective(sums.pull_by_label, levels.pulls)
        )
        self.n_scans, self._kept_part = self.n_scans + 1, 1.0
        if self.is_close:
            return

        smoothed = sums.losses_along_step + penalties
        if smoothed[0] > smoothed[-1] and (self._step.any() or levels.moves[1, 1]):
            best = smoothed[:-1].argmin()
            self.weights, self._step, self._kept_part = (
                along[best],
                self._step * _STEP_FRACTIONS[best],
                _STEP_FRACTIONS[best],
            )
            return

        gain = self._newton_step(sums, levels.eliminated)
        # Smooth less once the smoothing costs more than the step is about to gain.
        if sums.hinge - sums.dual_loss > max(gain, 0.75 * TOLERANCE * self.objective):
            self._smoothing *= _SHRINK_FACTOR

    @staticmethod
    def _dual_objective(pulls: np.ndarray, level_pulls: np.ndarray) -> float:
        """A lower bound of the minimum, from the dual values scaled down until the two labels balance."""
        balance = pulls[:, -1].min()
        if balance <= 0:
            return 0.0
        scales = balance / pulls[:, -1] * [1, -1]
        weights = scales @ pulls
        return float(
            2 * balance - (weights @ weights + scales @ level_pulls @ scales) / 2
        )

    def _newton_step(self, sums: _ExampleSums, eliminated: np.ndarray) -> float:
        """Move the core, with the levels eliminated and on a common scale. Gives the slope of the whole step."""
        gradient = (
            self.weights * self._penalized
            - sums.pull_by_label[0]
            + sums.pull_by_label[1]
            - eliminated[0, 1:]
        )
        hessian = sums.hessian + np.diag(self._penalized)
        scale = 1 / np.sqrt(np.diag(hessian))
        reduced = (hessian - eliminated[1:, 1:]) * np.outer(scale, scale)
        self._step = -scale * np.linalg.lstsq(reduced, scale * gradient)[0]
        self.weights, self._kept_part, self._step_smoothing = (
            self.weights + self._step,
            None,
            self._smoothing,
        )
        return eliminated[0, 0] - gradient @ self._step
