"""Damped Newton solver for L2-regularised logistic regression, using Spark aggregations.

Each pass over the loans computes the loss, gradient and Hessian per combination of categorical
levels, for any number of models at once. Convergence takes about seven passes. Unlike
first-order methods, the solver is insensitive to feature scaling.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.columns import nested_literal
from loanloom.scoring.features import (
    CATEGORICAL_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    OneHotEncoding,
)
from loanloom.sources.scratch import cached

MAX_PASSES = 200
# A fit has converged when the next step would reduce the objective by less than this fraction...
TOLERANCE = 1e-10
# ...and change no loan's log-odds by more than this. While an outlier dominates the
# Hessian, steps barely reduce the objective even though the minimum is still far away.
LOG_ODDS_TOLERANCE = 0.1
ROUNDING_TOLERANCE = 1e-12

# Dense terms: the constant 1 (shared by the intercept and indicators) and the numeric features.
_DENSE_TERMS = ("1", *NUMERIC_FEATURES)
_SUM_TERMS = (
    "1",
    LABEL,
    "greatest(against, 0) + log1p(exp(-abs(against)))",
    *(f"residual * {x}" for x in _DENSE_TERMS),
    *(
        f"variance * {x} * {y}"
        for x, y in combinations_with_replacement(_DENSE_TERMS, 2)
    ),
)
_AGGREGATE_EXPRS = [f"sum({term})" for term in _SUM_TERMS] + [
    f"{agg}({x})" for agg in ("min", "max") for x in _DENSE_TERMS
]


class Trial(NamedTuple):
    """Settings for one fit: a training row filter and the inverse regularisation strength."""

    learns_from: Column
    c: float = 1.0


def minimise(
    loans_df: DataFrame, encoding: OneHotEncoding, trials: Sequence[Trial]
) -> list[np.ndarray]:
    """Return the optimal intercept and weights for ``encoding.terms``, for each trial.

    The objective is the total log loss plus the sum of squared weights divided by ``2 * c``.
    Raises ``ValueError`` if a trial does not converge.
    """
    states = [_OptimiserState(1 + len(encoding.terms), trial.c) for trial in trials]
    trial_ids = F.array(
        *[F.when(trial.learns_from, i) for i, trial in enumerate(trials)]
    )
    encoded_df = loans_df.filter(F.isnotnull(LABEL)).select(
        LABEL, *encoding.positions(), trial_ids.alias("trials")
    )
    with cached(encoded_df):
        for _ in range(MAX_PASSES):
            active_states = {
                i: state for i, state in enumerate(states) if not state.is_done
            }
            if not active_states:
                return [state.weights for state in states]
            group_stats = _aggregate_loss_statistics(
                encoded_df, [state.next_weights() for state in states]
            )
            for i, state in active_states.items():
                state.advance(group_stats[group_stats[:, 0] == i, 1:])
    raise ValueError(f"The default model has not converged in {MAX_PASSES} passes")


def _aggregate_loss_statistics(
    encoded_df: DataFrame, weights: list[list[float] | None]
) -> np.ndarray:
    """Collect one row per group: the trial, the indicator indices and ``_AGGREGATE_EXPRS``."""
    terms = [f"weights[{index}] * {x}" for index, x in enumerate(_DENSE_TERMS)]
    terms += [f"weights[{name}]" for name in CATEGORICAL_FEATURES]
    group_stats_df = (
        encoded_df.withColumn("trial", F.explode("trials"))
        .withColumn(
            "weights", nested_literal(weights, "array<array<double>>")[F.col("trial")]
        )
        .filter("weights IS NOT NULL")
        .selectExpr("*", f"(1 - 2 * {LABEL}) * ({' + '.join(terms)}) AS against")
        .selectExpr(
            "*",
            f"(1 - 2 * {LABEL}) / (1 + exp(-against)) AS residual",
            "1 / (2 + 2 * cosh(against)) AS variance",
        )
        .groupBy("trial", *CATEGORICAL_FEATURES)
        .agg(F.expr(f"array({', '.join(_AGGREGATE_EXPRS)})"))
    )
    rows = sorted(
        [*keys, *aggregates] for *keys, aggregates in group_stats_df.collect()
    )
    return np.array(rows).reshape(
        len(rows), 1 + len(CATEGORICAL_FEATURES) + len(_AGGREGATE_EXPRS)
    )


class _OptimiserState:
    """The optimiser state of one trial, carried between passes."""

    def __init__(self, num_weights: int, c: float):
        self.weights = np.zeros(num_weights)
        self.is_done = False
        self._step = np.zeros(num_weights)
        self._objective = np.inf
        self._penalty = np.append(0, np.full(num_weights - 1, 1 / c))

    def next_weights(self) -> list[float] | None:
        """Return the candidate weights, or ``None`` once converged.

        A trailing 0 serves as the weight for levels without an indicator.
        """
        return None if self.is_done else [*(self.weights + self._step).tolist(), 0.0]

    def advance(self, group_stats: np.ndarray) -> None:
        """Accept the candidate step and compute the next, or backtrack if the objective increased."""
        candidate_weights = self.weights + self._step
        loss, gradient, hessian, feature_mins, feature_maxes = (
            _assemble_loss_statistics(group_stats, len(candidate_weights))
        )
        objective = loss + self._penalty @ candidate_weights**2 / 2
        if not objective <= self._objective * (1 + ROUNDING_TOLERANCE):
            self._step /= 4
            return
        gradient += self._penalty * candidate_weights
        hessian += np.diag(self._penalty)
        # Constant features are collinear with the intercept, so their weights stay fixed at 0.
        is_trainable = (feature_mins < feature_maxes) | (self._penalty == 0)
        scale = is_trainable / np.sqrt(hessian.diagonal())
        step = (
            -scale
            * np.linalg.lstsq(hessian * np.outer(scale, scale), scale * gradient)[0]
        )
        self.is_done = (
            -gradient @ step <= TOLERANCE * objective
            and np.maximum(feature_maxes, -feature_mins) @ np.abs(step)
            <= LOG_ODDS_TOLERANCE
        )
        self.weights = candidate_weights + step if self.is_done else candidate_weights
        self._step, self._objective = step, objective


def _assemble_loss_statistics(
    group_stats: np.ndarray, num_weights: int
) -> tuple[np.ndarray, ...]:
    """Combine group aggregates into the loss, gradient, Hessian and per-feature min and max."""
    num_dense = len(_DENSE_TERMS)
    offsets = np.cumsum(
        [
            len(CATEGORICAL_FEATURES),
            3,
            num_dense,
            num_dense * (num_dense + 1) // 2,
            num_dense,
        ]
    )
    indicator_indices, totals, gradient_sums, hessian_sums, group_mins, group_maxes = (
        np.split(group_stats, offsets, axis=1)
    )
    num_loans, num_defaults, loss = totals.sum(axis=0)
    if num_defaults in (0, num_loans):
        raise ValueError(
            "Training needs both defaulted and other loans, "
            f"but {num_defaults:.0f} of the {num_loans:.0f} training loans have defaulted"
        )

    # Each group contributes to the dense terms and its active indicators. An active indicator
    # equals 1, so it reuses the intercept's aggregates.
    target_indices = np.hstack(
        [
            np.tile(np.arange(num_dense), (len(group_stats), 1)),
            indicator_indices.astype(int),
        ]
    )
    source_indices = [*range(num_dense), *[0] * len(CATEGORICAL_FEATURES)]
    pair_indices = np.zeros((num_dense, num_dense), int)
    pair_indices[np.triu_indices(num_dense)] = range(hessian_sums.shape[1])
    pair_indices = np.maximum(pair_indices, pair_indices.T)[
        np.ix_(source_indices, source_indices)
    ]

    gradient = np.zeros(num_weights + 1)
    hessian = np.zeros((num_weights + 1, num_weights + 1))
    np.add.at(gradient, target_indices, gradient_sums[:, source_indices])
    np.add.at(
        hessian,
        (target_indices[:, :, None], target_indices[:, None, :]),
        hessian_sums[:, pair_indices],
    )

    # An indicator is 0 in groups where it is inactive.
    feature_mins = np.where(
        np.bincount(target_indices.ravel(), minlength=num_weights + 1)
        < len(group_stats),
        0,
        np.inf,
    )
    feature_maxes = -feature_mins
    np.minimum.at(feature_mins, target_indices, group_mins[:, source_indices])
    np.maximum.at(feature_maxes, target_indices, group_maxes[:, source_indices])
    return (
        loss,
        gradient[:num_weights],
        hessian[:num_weights, :num_weights],
        feature_mins[:num_weights],
        feature_maxes[:num_weights],
    )
