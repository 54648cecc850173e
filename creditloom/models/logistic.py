"""L2-regularized logistic regression on unscaled features, fitted by Newton's method.

The features are ill-conditioned: they mix time codes in the billions with 0/1 flags, and several
are differences of others. That slows down gradient methods, but not Newton's method, which needs
about ten passes. Each pass is a Spark job that sums the loss, its gradient and its Hessian.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.inputs import build_input_sql
from creditloom.models.batches import to_matrix, reduce_batches
from creditloom.operators.encoding import assemble_features
from creditloom.operators.frames import create_small_dataframe
from creditloom.schemas import DOUBLE, TEXT, build_schema
from creditloom.storage.folders import read_json, write_json

MAX_PASSES = 200

# The fit has converged when a full step's expected decrease is below this fraction of the objective.
_TOLERANCE = 1e-12
_SMALLEST_EIGENVALUE = 1e-12


@dataclass(frozen=True)
class LogisticModel:
    """A linear model of the log-odds: an intercept plus a weighted sum of inputs, with null as 0."""

    features: list[str]
    weights: list[float]
    intercept: float
    objective: float

    kind = "logistic"

    @classmethod
    def read(cls, spark: SparkSession, folder: str, metadata: dict[str, Any]) -> Self:
        """Load a model saved by :meth:`write`."""
        return cls(**read_json(spark, f"{folder}/coefficients.json"))

    def write(self, spark: SparkSession, folder: str) -> None:
        """Save the coefficients in ``folder``."""
        write_json(spark, f"{folder}/coefficients.json", vars(self))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature and one for the ``intercept``, each with the final ``objective``."""
        coefficients_pdf = pd.DataFrame(
            {
                "feature": [*self.features, "intercept"],
                "weight": [*self.weights, self.intercept],
                "objective": self.objective,
            }
        )
        return create_small_dataframe(
            spark,
            coefficients_pdf,
            build_schema(feature=TEXT, weight=DOUBLE, objective=DOUBLE),
        )

    def with_margin(self, df: DataFrame, output_col: str = "margin") -> DataFrame:
        """Add a column with each row's log-odds."""
        columns = df.columns
        terms = (
            f"{weight!r}D * coalesce({build_input_sql(feature, columns)}, 0)"
            for feature, weight in zip(self.features, self.weights)
        )
        return df.withColumn(
            output_col, F.expr(" + ".join([f"{self.intercept!r}D", *terms]))
        )


def train_logistic(
    df: DataFrame, features: Sequence[str], C: float = 1.0
) -> LogisticModel:
    """Minimise the summed log loss plus the sum of squared weights divided by ``2 * C``.

    Trains on the rows whose ``label`` is 0 or 1, weighted equally. The intercept is not penalised,
    and an infinite ``C`` disables the penalty. A feature that is always 0 gets a weight of 0.
    """
    if not C > 0:
        raise ValueError(f"C must be positive, not {C}")
    labelled_df = assemble_features(
        df.where("label IN (0, 1)"), features, missing="fill"
    )
    train_df = labelled_df.select("inputs", "label").persist()
    try:
        coefficients, objective = _minimise_newton(
            train_df, np.append(np.full(len(features), 1 / C), 0.0)
        )
    finally:
        train_df.unpersist()
    *weights, intercept = coefficients.tolist()
    return LogisticModel(list(features), weights, intercept, objective)


def _minimise_newton(df: DataFrame, penalty: np.ndarray) -> tuple[np.ndarray, float]:
    """Run Newton's method with step halving; return the coefficients (intercept last) and objective.

    Derivatives are taken in a whitened basis, in which the previous Hessian is the identity. In
    the original units, rounding errors would make nearly collinear features indistinguishable.
    """
    num_partitions = df.rdd.getNumPartitions()
    basis = np.eye(len(penalty))
    best_coefficients = np.zeros(len(penalty))
    step = np.zeros(len(penalty))
    best_objective, expected_decrease = np.inf, np.inf
    for _ in range(MAX_PASSES):
        candidate = best_coefficients - step
        loss, gradient, hessian = _compute_loss_derivatives(
            df, num_partitions, candidate, basis
        )
        objective = float(loss + penalty @ np.square(candidate) / 2)
        if objective <= best_objective:
            best_coefficients = candidate
            best_objective = objective
            active = np.diag(hessian) > 0
            basis = basis[:, active]
            gradient = gradient[active]
            gradient = gradient + basis.T @ (penalty * candidate)
            whitening = _inverse_sqrt(
                hessian[np.ix_(active, active)] + (basis.T * penalty) @ basis
            )
            basis = basis @ whitening
            gradient = whitening.T @ gradient
            step = basis @ gradient
            expected_decrease = gradient @ gradient / 2
        else:
            step = step / 2
            expected_decrease = expected_decrease / 2
        if expected_decrease <= _TOLERANCE * max(best_objective, 1.0):
            return best_coefficients, best_objective
    raise RuntimeError(f"logistic regression did not converge in {MAX_PASSES} passes")


def _compute_loss_derivatives(
    df: DataFrame, num_partitions: int, coefficients: np.ndarray, basis: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the summed log loss at ``coefficients``, with its gradient and Hessian in ``basis``."""
    num_features = len(coefficients) - 1
    dim = basis.shape[1]

    def summarize_batch(batch: pa.RecordBatch) -> np.ndarray:
        inputs = np.column_stack(
            [to_matrix(batch["inputs"], num_features), np.ones(batch.num_rows)]
        )
        labels = batch["label"].to_numpy()
        margins = inputs @ coefficients
        loss_if_0 = np.logaddexp(0, margins)
        loss_if_1 = np.logaddexp(0, -margins)
        projected = inputs @ basis
        gradient = projected.T @ (np.exp(-loss_if_1) - labels)
        hessian = (projected.T * np.exp(-loss_if_0 - loss_if_1)) @ projected
        loss = np.where(labels == 1, loss_if_1, loss_if_0).sum()
        return np.concatenate([[loss], gradient, hessian.ravel()])

    sums = reduce_batches(
        df, num_partitions, summarize_batch, lambda: np.zeros(1 + dim + dim**2)
    )
    return sums[0], sums[1 : 1 + dim], sums[1 + dim :].reshape(dim, dim)


def _inverse_sqrt(hessian: np.ndarray) -> np.ndarray:
    """Return a matrix W such that ``W.T @ hessian @ W`` is the identity, up to rounding error."""
    scale = 1 / np.sqrt(np.diag(hessian))
    eigenvalues, eigenvectors = np.linalg.eigh(hessian * np.outer(scale, scale))
    return (
        scale[:, None]
        * eigenvectors
        / np.sqrt(np.maximum(eigenvalues, _SMALLEST_EIGENVALUE))
    )
