"""Pairwise Pearson correlation of features, computed in a single shuffle-free pass."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from creditloom.functions.inputs import build_input_array
from creditloom.models.batches import to_matrix, reduce_batches


class _Moments(NamedTuple):
    """Pairwise statistics: entry (i, j) describes feature j over rows where i and j are non-null.

    ``squares`` and ``products`` are computed from deviations from the means, which avoids
    catastrophic cancellation on large values such as timestamps.
    """

    rows: np.ndarray
    means: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray


def correlation_matrix(
    df: DataFrame, features: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature pair's row count and correlation, over rows where both are non-null.

    The correlation is NaN if there are no such rows or either feature is constant over them.
    """
    inputs_df = df.select(build_input_array(features, df.columns, missing="keep"))
    summary = reduce_batches(
        inputs_df,
        inputs_df.rdd.getNumPartitions(),
        lambda batch: _compute_moments(to_matrix(batch.column(0), len(features))),
        partial(_compute_moments, np.empty((0, len(features)))),
        _merge_moments,
    )
    moments = _Moments(*summary)
    # Comparing min and max detects constant features exactly; the variance has rounding error.
    norms = np.sqrt(np.where(moments.lowest < moments.highest, moments.squares, np.nan))
    return moments.rows.astype(np.int64), (moments.products / (norms * norms.T)).clip(
        -1, 1
    )


def _compute_moments(values: np.ndarray) -> np.ndarray:
    """Compute the stacked :class:`_Moments` of a matrix, treating NaN as missing."""
    columns = np.ascontiguousarray(values.T)
    present = ~np.isnan(columns)
    moments = _Moments(*np.zeros((len(_Moments._fields), len(columns), len(columns))))
    for i, present_i in enumerate(present):
        both_present = present & present_i
        moments.rows[i] = both_present.sum(axis=1)
        moments.means[i] = np.where(both_present, columns, 0).sum(
            axis=1
        ) / moments.rows[i].clip(1)
        paired_values = columns[:, present_i]
        moments.lowest[i] = np.fmin.reduce(paired_values, axis=1, initial=np.inf)
        moments.highest[i] = np.fmax.reduce(paired_values, axis=1, initial=-np.inf)
    for i, present_i in enumerate(present):
        both_present = present & present_i
        centered_j = np.where(both_present, columns - moments.means[i, :, None], 0)
        centered_i = np.where(both_present, columns[i] - moments.means[:, i, None], 0)
        moments.squares[i], moments.products[i] = np.vecdot(
            centered_j, centered_j
        ), np.vecdot(centered_i, centered_j)
    return np.stack(moments)


def _merge_moments(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    left, right = _Moments(*first), _Moments(*second)
    counts = left.rows + right.rows
    delta = right.means - left.means
    right_weight = right.rows / counts.clip(1)
    merged = _Moments(
        rows=counts,
        means=left.means + delta * right_weight,
        squares=left.squares + right.squares + left.rows * right_weight * delta * delta,
        products=left.products
        + right.products
        + left.rows * right_weight * delta * delta.T,
        lowest=np.minimum(left.lowest, right.lowest),
        highest=np.maximum(left.highest, right.highest),
    )
    return np.stack(merged)
