"""Train and validation AUC during boosting, estimated from per-class histograms of the margins.

The only error comes from pairs with unequal margins in the same bin, which gives an error bound.
If that bound exceeds ``AUC_TOLERANCE``, the affected bins are subdivided and the rows recounted.
"""

from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np

from creditloom.models.objective import fixed_point_scale

AUC_TOLERANCE = 0.001
MARGIN_BINS = 8192

# Rows are counted by role: the two labels of the training rows, then those of the held-out rows.
_NUM_ROLES = 4

# Either (ranking report fields as plain values, None) or (None, margin ranges to subdivide).
RankingPassResult = tuple[tuple, None] | tuple[None, np.ndarray]


class DatasetReport(NamedTuple):
    """Metrics for one dataset. ``log_loss`` is None if it is empty, and ``auc`` if a class is absent."""

    positives: int
    negatives: int
    log_loss: float | None
    auc: float | None


class RankingReport(NamedTuple):
    """Train and validation metrics, with the minimum and maximum margin."""

    train: DatasetReport
    val: DatasetReport
    lowest: float
    highest: float


class MarginHistogram(NamedTuple):
    """Builds flat integer summaries: loss per role, counts per role and bin, and min/max per bin."""

    edges: np.ndarray
    loss_scale: float

    @property
    def bins(self) -> int:
        """The number of bins."""
        return len(self.edges) + 1

    def empty(self) -> np.ndarray:
        """Return the summary for zero rows."""
        return self.count(np.empty(0), np.empty(0, np.uint8))

    def count(self, margins: np.ndarray, roles: np.ndarray) -> np.ndarray:
        """Return the summary of the given rows."""
        bin_indices = self.edges.searchsorted(margins, "right")
        losses = np.zeros(_NUM_ROLES, np.int64)
        row_losses = (
            np.logaddexp(0, np.where(roles % 2, -margins, margins)) * self.loss_scale
        )
        np.add.at(losses, roles, np.rint(row_losses).astype(np.int64))
        counts = np.bincount(
            roles.astype(np.intp) * self.bins + bin_indices,
            minlength=_NUM_ROLES * self.bins,
        )
        extrema = np.full((2, self.bins), np.inf)
        np.minimum.at(extrema[0], bin_indices, margins)
        np.minimum.at(extrema[1], bin_indices, -margins)
        return np.concatenate([losses, counts, extrema.ravel().view(np.int64)])

    def combine(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge two summaries. Any extra integers prepended to both are summed elementwise."""
        merged = left + right
        extrema_slice = slice(-2 * self.bins, None)
        merged[extrema_slice] = np.minimum(
            left[extrema_slice].view(float), right[extrema_slice].view(float)
        ).view(np.int64)
        return merged

    def conclude(self, summary: np.ndarray) -> RankingPassResult:
        """Return the report fields, or the ranges to subdivide if the AUC error bound is too large."""
        losses, counts, extrema = np.split(
            summary, [_NUM_ROLES, _NUM_ROLES * (1 + self.bins)]
        )
        bin_min, bin_max = extrema.view(float).reshape(2, -1) * [[1], [-1]]
        counts = counts.reshape(2, 2, -1)
        fractions = counts / np.maximum(counts.sum(axis=2, keepdims=True), 1)
        error_bounds = fractions.prod(axis=1) * (bin_min < bin_max) / 2
        if error_bounds.sum(axis=1).max() <= AUC_TOLERANCE:
            train, val = map(
                _build_dataset_report,
                counts,
                losses.reshape(2, 2).sum(axis=1) / self.loss_scale,
            )
            margin_range = (
                (float(bin_min.min()), float(bin_max.max()))
                if counts.any()
                else (0.0, 0.0)
            )
            return (tuple(train), tuple(val), *margin_range), None
        bin_errors = error_bounds.max(axis=0)
        bins_to_refine = np.flatnonzero(
            bin_errors >= bin_errors[bin_errors > 0].mean() / 2
        )
        return None, np.stack([bin_min[bins_to_refine], bin_max[bins_to_refine]])

    def refined(self, low: np.ndarray, high: np.ndarray) -> Self:
        """Return a copy with additional bin edges from each ``low`` to its ``high``."""
        new_edges = np.linspace(low, high, max(4, MARGIN_BINS // len(low)))
        return self._replace(edges=np.union1d(self.edges, new_edges))


def evaluate_ranking(
    run_pass: Callable[[MarginHistogram], np.ndarray | RankingPassResult],
    min_margin: float,
    max_margin: float,
    row_count: int,
) -> RankingReport:
    """Compute train and validation metrics for ``row_count`` margins within the given range.

    ``run_pass`` aggregates all margins in one pass. It returns either the summary or, to avoid
    transferring it, the result of :meth:`MarginHistogram.conclude`.
    """
    loss_scale = fixed_point_scale(row_count * (max(-min_margin, max_margin) + 1))
    histogram = MarginHistogram(
        np.unique(np.linspace(min_margin, max_margin, MARGIN_BINS - 1)), loss_scale
    )
    while True:
        result = run_pass(histogram)
        metrics, ranges_to_refine = (
            histogram.conclude(result) if isinstance(result, np.ndarray) else result
        )
        if metrics is not None:
            train, val, *margin_range = metrics
            return RankingReport(
                DatasetReport(*train), DatasetReport(*val), *margin_range
            )
        histogram = histogram.refined(*ranges_to_refine)


def _build_dataset_report(counts: np.ndarray, loss: float) -> DatasetReport:
    negatives, positives = counts.sum(axis=1).tolist()
    concordant_pairs = counts[1] @ (counts[0].cumsum() - counts[0] / 2)
    return DatasetReport(
        positives,
        negatives,
        float(loss / (positives + negatives)) if positives + negatives else None,
        (
            float(concordant_pairs / (positives * negatives))
            if positives * negatives
            else None
        ),
    )
