"""Calibrate model margins into probabilities that match observed rates (Platt scaling)."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.columns import sigmoid
from creditloom.models.logistic import train_logistic


@dataclass(frozen=True)
class Calibration:
    """Platt scaling parameters. The calibrated log-odds are ``slope * margin + offset``."""

    slope: float
    offset: float

    def probability(self, margin: str = "margin") -> Column:
        """Return the calibrated probability that a loan is overdue."""
        return sigmoid(self.slope * F.col(margin) + self.offset)


def fit_calibration(scores: DataFrame) -> Calibration | None:
    """Fit the calibration that minimises log loss over the labelled rows.

    Returns ``None`` if a class is absent or a margin threshold separates the classes, since there
    is then no unique, finite optimum for the slope and offset.
    """
    classes_overlap = F.expr(
        "min(margin) FILTER (WHERE label = 1) < max(margin) FILTER (WHERE label = 0)"
        " AND min(margin) FILTER (WHERE label = 0) < max(margin) FILTER (WHERE label = 1)"
    )
    if not scores.agg(classes_overlap).first()[0]:
        return None
    model = train_logistic(scores, ["margin"], C=math.inf)
    return Calibration(model.weights[0], model.intercept)
