"""Run ``Solver`` over a table of examples ``(fold, label, copies, feature_nos, feature_values)``.

For models within the feature limit, the weights are sent to every task and all folds share each scan. For larger
models, the weights stay in a table that is joined to the examples and updated from their terms, summed per category
level. Both strategies take the same optimization steps.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gristwork.limits import MODEL_FEATURES, SOLVER_SCANS
from gristwork.operators.batches import to_numpy
from gristwork.operators.hinge_solver import Examples, Solver
from gristwork.operators.lookup import Lookup
from gristwork.operators.scans import RepeatedScan
from gristwork.sources.tables import create_small_df
from gristwork.workspace import checkpoint_to_parquet

_LEVEL_SCHEMA = "feature_no int, weight double, step double"

# A converged solver and its ``(feature_no, weight)`` table, with the intercept indexed last.
FitResult = tuple[Solver, DataFrame]


def _stack_columns(batch: pa.RecordBatch, col_names: Iterable[str]) -> np.ndarray:
    return np.column_stack([to_numpy(batch[name]) for name in col_names])


@dataclass(frozen=True)
class _Fit:
    """A fit evaluated on the ``held_out`` fold and trained on the rest. ``None`` trains and evaluates on all folds."""

    solver: Solver
    held_out: int | None
    c: float

    def measure(
        self, batch: pa.RecordBatch, examples: Examples, level_scores: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        counts = to_numpy(batch["copies"])
        is_held_out = to_numpy(batch["fold"]) == self.held_out
        eval_weights = counts * (self.held_out is None or is_held_out)
        return self.solver.measure(
            examples, level_scores, self.c * counts * ~is_held_out, eval_weights
        )

    def advance(
        self, example_sums: np.ndarray, level_sums: np.ndarray, max_scans: int
    ) -> None:
        solver = self.solver
        solver.advance(example_sums, level_sums)
        if not solver.is_close and solver.n_scans >= max_scans:
            raise RuntimeError(
                f"after {solver.n_scans} scans the objective is {solver.objective:g} and its minimum is only known to "
                f"be above {solver.lower_bound:g}: scale the numeric features, or raise {SOLVER_SCANS.key}"
            )


def _solve_in_memory(
    df: DataFrame, dense_indices: np.ndarray, fits: list[_Fit]
) -> list[DataFrame]:
    spark = df.sparkSession
    n_weights = dense_indices[-1] + 1
    solver = fits[0].solver
    state = {fit.held_out: np.zeros((n_weights, 2)) for fit in fits}

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        examples = Examples.of(batch, dense_indices)
        totals = []
        for fit in active_fits:
            sums, terms = fit.measure(
                batch, examples, examples.by_row(state[fit.held_out])
            )
            per_level, (levels, term_sums) = np.zeros(
                (n_weights, terms.shape[1])
            ), examples.by_level(terms)
            per_level[levels] = term_sums
            totals.append(np.append(sums, per_level))
        return np.stack(totals)

    with RepeatedScan(df) as scan:
        while active_fits := [fit for fit in fits if not fit.solver.is_close]:
            totals = scan.total(
                aggregate_batch,
                (len(active_fits), solver.n_example_sums + n_weights * solver.n_terms),
            )
            for fit, total in zip(active_fits, totals):
                sums, per_level = np.split(total, [solver.n_example_sums])
                levels = np.hstack(
                    [state[fit.held_out], per_level.reshape(n_weights, -1)]
                )
                fit.advance(sums, fit.solver.summarize(levels), SOLVER_SCANS.of(spark))
                state[fit.held_out] = fit.solver.moved(levels)
    for fit in fits:
        state[fit.held_out][dense_indices, 0] = fit.solver.weights
    return [
        create_small_df(
            spark, enumerate(state[fit.held_out][:, 0]), "feature_no int, weight double"
        )
        for fit in fits
    ]


def _with_level_sums(df: DataFrame, levels: Lookup, max_levels: int) -> DataFrame:
    """Add ``weights`` and ``steps``, summed over each row's ``levels`` (at most ``max_levels`` per row)."""
    df = df.withColumns({"weights": F.lit(0.0), "steps": F.lit(0.0)})
    for idx in range(max_levels):
        joined = levels.join(
            df.withColumn("feature_no", F.get("levels", idx)),
            ["feature_nos", "feature_values"],
        )
        running_sums = {
            f"{name}s": F.col(f"{name}s") + F.coalesce(name, F.lit(0.0))
            for name in ("weight", "step")
        }
        df = joined.withColumns(running_sums).select(df.columns)
    return df


def _solve_with_joins(df: DataFrame, dense_indices: np.ndarray, fit: _Fit) -> DataFrame:
    spark, solver = df.sparkSession, fit.solver
    term_cols = [f"term_{idx}" for idx in range(solver.n_terms)]
    cols = ["weight", "step", *term_cols]

    def evaluate_batch(
        batch: pa.RecordBatch,
    ) -> tuple[Examples, np.ndarray, np.ndarray]:
        examples = Examples.of(batch, dense_indices)
        return examples, *fit.measure(
            batch, examples, _stack_columns(batch, ["weights", "steps"])
        )

    def sum_by_level(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for examples, _, per_example in map(evaluate_batch, batches):
            feature_indices, term_sums = examples.by_level(per_example)
            yield pa.record_batch(
                [feature_indices, *term_sums.T], ["feature_no", *term_cols]
            )

    def update_weights(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights, steps = solver.moved(_stack_columns(batch, cols)).T
            yield pa.record_batch(
                {"feature_no": batch["feature_no"], "weight": weights, "step": steps}
            )

    df = checkpoint_to_parquet(
        df.withColumn(
            "levels", F.array_except("feature_nos", F.lit(dense_indices.tolist()))
        )
    )
    max_levels = df.agg(F.max(F.size("levels"))).first()[0]
    levels = Lookup(create_small_df(spark, [], _LEVEL_SCHEMA), "feature_no")
    while not solver.is_close:
        rows = checkpoint_to_parquet(_with_level_sums(df, levels, max_levels))
        partials = rows.mapInArrow(
            sum_by_level,
            ", ".join(["feature_no int", *(f"{col} double" for col in term_cols)]),
        )
        combined = partials.unionByName(levels.table, allowMissingColumns=True).fillna(
            0.0
        )
        totals = checkpoint_to_parquet(
            combined.groupBy("feature_no").agg(*(F.sum(col).alias(col) for col in cols))
        )
        fit.advance(
            RepeatedScan(rows).total(
                lambda batch: evaluate_batch(batch)[1], (solver.n_example_sums,)
            ),
            RepeatedScan(totals).total(
                lambda batch: solver.summarize(_stack_columns(batch, cols)),
                (solver.n_level_sums,),
            ),
            SOLVER_SCANS.of(spark),
        )
        levels = Lookup(totals.mapInArrow(update_weights, _LEVEL_SCHEMA), "feature_no")
    dense_weights = create_small_df(
        spark,
        zip(dense_indices.tolist(), solver.weights),
        "feature_no int, weight double",
    )
    return levels.table.drop("step").union(dense_weights)


def solve(
    df: DataFrame, dense_indices: np.ndarray, folds: Iterable[int | None], c: float
) -> dict[int | None, FitResult]:
    """Fit one model per held-out fold in ``folds``.

    ``dense_indices`` lists the dense features in order, ending with the intercept, whose index follows all features.
    Raises an error if a fit cannot certify convergence within ``SOLVER_SCANS`` scans.
    """
    fits = [_Fit(Solver(len(dense_indices)), fold, c) for fold in folds]
    if fits and dense_indices[-1] <= MODEL_FEATURES.of(df.sparkSession):
        weights = _solve_in_memory(df, dense_indices, fits)
    else:
        weights = [_solve_with_joins(df, dense_indices, fit) for fit in fits]
    return {
        fit.held_out: (fit.solver, fit_weights)
        for fit, fit_weights in zip(fits, weights)
    }
