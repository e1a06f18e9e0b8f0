"""Linear regression with Huber loss: quadratic for small residuals, linear beyond a threshold.

MLlib's Huber loss estimates its own threshold, so it cannot use a fixed one in the label's units.
"""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.execution import cached
from curbside.models.linear import LinearModel, fit_least_squares
from curbside.models.moments import Moments, MomentsAggregator, compute_moments

# The fit has converged once the next step's expected decrease is below this fraction of the loss.
_CONVERGENCE_TOLERANCE = 1e-9
_MAX_ITERATIONS = 500
_MIN_DAMPING = 1e-3


class RobustFit(NamedTuple):
    """A fitted model with its training row count and mean loss."""

    model: LinearModel
    rows: int
    mean_loss: float | None


class _ModelEvaluation(NamedTuple):
    """A model, its total loss, and the weighted residual moments of its inliers (``near``) and outliers (``far``)."""

    model: LinearModel
    loss: float
    near: Moments
    far: Moments


def fit_huber(
    df: DataFrame, features: Sequence[str], label: str, threshold: float
) -> RobustFit:
    """Minimise Huber loss with damped Newton steps from the least-squares fit, using one aggregation per step."""
    with cached(df.select(*features, label)) as examples:
        moments = compute_moments(examples, [*features, label])
        best, damping = (
            _evaluate_model(fit_least_squares(moments), examples, label, threshold),
            _MIN_DAMPING,
        )
        for _ in range(_MAX_ITERATIONS):
            candidate, expected_decrease = _damped_newton_step(best, damping)
            if not expected_decrease > _CONVERGENCE_TOLERANCE * (
                best.loss + _CONVERGENCE_TOLERANCE
            ):
                return RobustFit(
                    best.model,
                    moments.count,
                    best.loss / moments.count if moments.count else None,
                )
            evaluation = _evaluate_model(candidate, examples, label, threshold)
            if evaluation.loss < best.loss:
                best, damping = evaluation, max(damping / 4, _MIN_DAMPING)
            else:
                damping = min(damping * 16, 1.0)
    raise RuntimeError(f"The robust fit did not settle within {_MAX_ITERATIONS} passes")


def _evaluate_model(
    model: LinearModel, examples: DataFrame, label: str, threshold: float
) -> _ModelEvaluation:
    aggregator = MomentsAggregator([*model.coefficients, "_residual"], weight="_weight")
    delta = f"double({threshold})"
    residuals = examples.withColumn(
        "_residual", F.col(label) - model.prediction()
    ).selectExpr(
        "*",
        f"abs(_residual) > {delta} AS _far",
        f"{delta} / greatest(abs(_residual), {delta}) AS _weight",
    )
    loss = F.expr(
        f"sum(if(_far, {delta} * (abs(_residual) - {delta} / 2), _residual * _residual / 2))"
    )
    groups = residuals.groupBy("_far").agg(loss, aggregator.aggregate()).collect()
    moments = {is_outlier: aggregator.read(sums) for is_outlier, _, sums in groups}
    inliers, outliers = (
        moments.get(is_outlier, Moments.empty(aggregator.columns))
        for is_outlier in (False, True)
    )
    return _ModelEvaluation(
        model, sum(group_loss for _, group_loss, _ in groups), inliers, outliers
    )


def _damped_newton_step(
    evaluation: _ModelEvaluation, damping: float
) -> tuple[LinearModel, float]:
    """Return the next candidate model and its expected decrease in loss.

    Outliers contribute to the gradient but not the Hessian. Scaling their weight by ``damping``
    and their residual by its inverse preserves the gradient and shrinks the curvature. Near 0 this
    is a fast Newton step; at 1 it is reweighted least squares, which is slow but never overshoots.
    """
    outliers = evaluation.far
    scale = np.append(np.ones(len(outliers.columns) - 1), 1 / damping)
    moments = evaluation.near + replace(
        outliers,
        count=outliers.count * damping,
        mean=outliers.mean * scale,
        scatter=outliers.scatter * np.outer(scale, scale) * damping,
    )
    step = fit_least_squares(moments)
    explained_sum_squares = np.dot(
        list(step.coefficients.values()), moments.scatter[:-1, -1]
    )
    new_coefficients = {
        name: value + step.coefficients[name]
        for name, value in evaluation.model.coefficients.items()
    }
    expected_decrease = (
        explained_sum_squares + moments.count * moments.mean[-1] ** 2
    ) / 2
    return (
        LinearModel(evaluation.model.intercept + step.intercept, new_coefficients),
        expected_decrease,
    )
