"""Linear models with an intercept, fitted from moments and applied as column expressions."""

import json
import math
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.models.moments import Moments
from curbside.sources import files

# Features count as collinear when their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one coefficient per feature column, in the feature's original units."""

    intercept: float
    coefficients: dict[str, float]

    def prediction(self) -> Column:
        """Return a column expression for the predicted value."""
        terms = [
            f"double('{weight!r}') * `{name}`"
            for name, weight in self.coefficients.items()
        ]
        return F.expr(" + ".join([f"double('{self.intercept!r}')", *terms]))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, as an MLlib model does. Also supports streaming DataFrames."""
        return df.withColumn("prediction", self.prediction())

    def terms(self) -> list[tuple[str, float]]:
        """Return the intercept and coefficients as ``(name, value)`` pairs."""
        return [("intercept", self.intercept), *self.coefficients.items()]

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to ``model_dir``, which must not already contain one."""
        files.publish_text(spark, f"{model_dir}/model.json", json.dumps(asdict(self)))

    @staticmethod
    def is_saved(spark: SparkSession, model_dir: str) -> bool:
        """Return whether ``model_dir`` contains a complete model."""
        return files.exists(spark, f"{model_dir}/model.json")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LinearModel":
        """Load a saved model from ``model_dir``."""
        return cls(**json.loads(files.read_text(spark, f"{model_dir}/model.json")))


class RegressionScores(NamedTuple):
    """Regression metrics, with ``None`` for any that are undefined."""

    rmse: float | None = None
    r2: float | None = None


def has_unique_fit(moments: Moments) -> bool:
    """Return whether the least-squares solution is unique, i.e. no features are constant or collinear."""
    return bool(
        np.linalg.eigvalsh(moments.correlations()[:-1, :-1]).min()
        > _COLLINEARITY_TOLERANCE
    )


def fit_least_squares(moments: Moments) -> LinearModel:
    """Regress the last column on the others. If rank-deficient, use the standardized minimum-norm solution."""
    scale = moments.spread
    correlations = moments.correlations()
    inverse = np.linalg.pinv(
        correlations[:-1, :-1],
        rcond=_COLLINEARITY_TOLERANCE / len(scale),
        hermitian=True,
    )
    slopes = inverse @ correlations[:-1, -1] * scale[-1] / scale[:-1]
    intercept = moments.mean[-1] - slopes @ moments.mean[:-1]
    return LinearModel(
        float(intercept), dict(zip(moments.columns[:-1], slopes.tolist(), strict=True))
    )


def score(model: LinearModel, moments: Moments) -> RegressionScores:
    """Compute the model's RMSE and R-squared from ``moments``, using the last column as the target."""
    if not moments.count:
        return RegressionScores()
    residual_coeffs = np.array(
        [*(model.coefficients[name] for name in moments.columns[:-1]), -1.0]
    )
    bias = model.intercept + residual_coeffs @ moments.mean
    squared_error = float(
        max(residual_coeffs @ moments.scatter @ residual_coeffs, 0.0)
        + moments.count * bias**2
    )
    r2 = (
        1 - squared_error / float(moments.scatter[-1, -1])
        if moments.varies[-1]
        else None
    )
    return RegressionScores(math.sqrt(squared_error / moments.count), r2)
