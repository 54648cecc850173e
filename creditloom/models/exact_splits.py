"""Exact split finding over all distinct values of every feature, without sorting the rows.

One Spark job sums gradients (G) and Hessians (H) over a few hundred value ranges per feature,
called cells. This gives the exact gain of a threshold at the start of each cell, and an upper bound
for any threshold inside it. Further jobs subdivide only the cells whose bound could beat the best
gain, until none remain (branch and bound). The executors evaluate the cells and merge the pruned
ones before returning results to the driver.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.functions.inputs import build_input_sql
from creditloom.models.batches import reduce_batches
from creditloom.models.binning import compute_input_edges
from creditloom.models.objective import (
    Objective,
    compute_derivatives,
    fixed_point_scale,
)
from creditloom.models.trees import TreeEnsemble
from creditloom.storage.scratch import CachedTable

# Maps each feature index to the ascending lower bounds of its cells.
CellStarts = Mapping[int, np.ndarray]

# Gains within this relative tolerance of the best gain are treated as ties.
GAIN_TOLERANCE = 1e-9

# Maximum number of cells subdivided per pass, highest gain bound first.
MAX_CELLS_CUT = 512

# The dtype and merge function of each per-cell statistic. "rise" is the sum of the positive
# gradients. A feature's null cell has NaN for "low" and "high".
_CELL_FIELDS = {
    "users": (np.int64, np.add),
    "gradient": (np.int64, np.add),
    "hessian": (np.int64, np.add),
    "rise": (np.int64, np.add),
    "low": (np.float64, np.fmin),
    "high": (np.float64, np.fmax),
}
_SUMS = ["users", "gradient", "hessian"]


class GradientSums(NamedTuple):
    """The row count, gradient sum (G) and Hessian sum (H) of a set of rows."""

    users: int
    gradient: float
    hessian: float


@dataclass(frozen=True)
class Split:
    """A split that sends values below ``threshold`` left, along with nulls if ``missing_left``."""

    feature: str
    threshold: float
    missing_left: bool
    gain: float
    left: GradientSums
    right: GradientSums


class SplitSearch:
    """Exact split finding over a fixed set of labelled rows, optionally on top of an existing model.

    Ties are broken by feature name, then by lowest threshold, then by sending nulls right.
    ``pieces`` is the number of subdivisions of a feature or cell per pass and does not affect the
    result.
    """

    def __init__(
        self,
        df: DataFrame,
        features: Sequence[str],
        objective: Objective,
        pieces: int = 256,
    ) -> None:
        self._features = sorted(features)
        self._objective = objective
        self._pieces = pieces
        labelled_df = df.where("label IN (0, 1)")
        input_exprs = (build_input_sql(name, df.columns) for name in self._features)
        aliased_exprs = (
            f"{sql} AS input_{feature_no}" for feature_no, sql in enumerate(input_exprs)
        )
        self._table = CachedTable(labelled_df.selectExpr("label", *aliased_exprs))
        self._scale = fixed_point_scale(labelled_df.count())
        edges = compute_input_edges(labelled_df, self._features, pieces)
        self._first_starts = dict(enumerate(map(_build_initial_starts, edges)))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._table.discard()

    def best_overall(
        self, model: TreeEnsemble | None = None
    ) -> tuple[Split | None, GradientSums]:
        """Return the best valid split across features (or ``None``) and the sums over all rows."""
        splits, total = self._search(model, per_feature=False)
        return next(iter(splits), None), total

    def best_per_feature(self, model: TreeEnsemble | None = None) -> list[Split]:
        """Return the best valid split of each feature that has one, even if its gain is negative."""
        return self._search(model, per_feature=True)[0]

    def _search(
        self, model: TreeEnsemble | None, per_feature: bool
    ) -> tuple[list[Split], GradientSums]:
        evaluate = partial(
            _Rating,
            scale=self._scale,
            objective=self._objective,
            per_feature=per_feature,
        )
        cells = self._measure(self._first_starts, model, evaluate)
        if cells.empty:
            return [], GradientSums(0, 0.0, 0.0)
        while True:
            evaluation = evaluate(cells)
            candidates = cells.loc[evaluation.undecided_cells()[:MAX_CELLS_CUT]]
            if candidates.empty:
                return evaluation.winners(self._features), evaluation.total
            starts = {
                feature_no: np.union1d(
                    cells.low[cells.feature_no == feature_no],
                    _subdivide_cells(group, self._pieces),
                )
                for feature_no, group in candidates.groupby("feature_no")
            }
            cells = self._measure(
                starts, model, evaluate, uncut=cells.drop(candidates.index)
            )

    def _measure(
        self,
        starts: CellStarts,
        model: TreeEnsemble | None,
        evaluate: Callable[[pd.DataFrame], "_Rating"],
        uncut: pd.DataFrame | None = None,
    ) -> pd.DataFrame:
        """Aggregate the cells at ``starts`` in one Spark job and compact them along with ``uncut``."""
        scale = self._scale
        tree_arrays = model.routes if model else None
        model_feature_nos = (
            [self._features.index(name) for name in model.features] if model else []
        )
        cell_counts = [len(feature_starts) for feature_starts in starts.values()]

        def summarize(batch: pa.RecordBatch) -> np.ndarray:
            def read_input(feature_no: int) -> np.ndarray:
                # Adding 0.0 casts every input to double and normalises -0.0 to 0.0.
                return batch[f"input_{feature_no}"].to_numpy(zero_copy_only=False) + 0.0

            input_matrix = np.reshape(
                [*map(read_input, model_feature_nos)], (-1, batch.num_rows)
            ).T
            margins = (
                tree_arrays.margins(input_matrix)
                if tree_arrays
                else np.zeros(batch.num_rows)
            )
            g, h = compute_derivatives(
                margins, batch["label"].to_numpy(), scale
            ).astype(np.int64)
            return np.concatenate(
                [_aggregate_cells(read_input(i), starts[i], g, h) for i in starts]
            )

        def finalize(total: np.ndarray) -> np.ndarray:
            new_cells = pd.DataFrame(total).assign(
                feature_no=np.repeat(list(starts), cell_counts)
            )
            cells = pd.concat(
                [uncut, new_cells[new_cells.users > 0]], ignore_index=True
            )
            # Deduplication keeps the uncut cells, which come first, so pruned cells stay pruned.
            cells = cells.drop_duplicates(["feature_no", "low"])
            return (cells if cells.empty else evaluate(cells).condensed()).to_records(
                index=False
            )

        input_cols = (
            f"input_{feature_no}"
            for feature_no in sorted({*starts, *model_feature_nos})
        )
        inputs_df = self._table.rows.selectExpr("label", *input_cols)
        make_empty = partial(_empty_cells, sum(cell_counts))
        records = reduce_batches(
            inputs_df,
            self._table.partitions,
            summarize,
            make_empty,
            _merge_cells,
            finalize,
        )
        return pd.DataFrame(records)


def _build_initial_starts(edges: np.ndarray) -> np.ndarray:
    """Give each edge, each infinity and NaN its own cell, so frequent values never share one."""
    points = np.append(edges, [-np.inf, np.inf, np.nan])
    return np.union1d(points, np.nextafter(points, np.inf))


def _subdivide_cells(cells: pd.DataFrame, pieces: int) -> np.ndarray:
    """Return evenly spaced starts within each cell, always separating its minimum and maximum."""
    low = cells[["low"]].to_numpy()
    high = cells[["high"]].to_numpy()
    steps = np.linspace(0, 1, pieces + 1)
    return np.clip(low * (1 - steps) + high * steps, low, high)


def _empty_cells(size: int) -> np.ndarray:
    cells = np.zeros(size, [(name, dtype) for name, (dtype, _) in _CELL_FIELDS.items()])
    cells["low"] = cells["high"] = np.nan
    return cells


def _aggregate_cells(
    values: np.ndarray, starts: np.ndarray, g: np.ndarray, h: np.ndarray
) -> np.ndarray:
    cells = _empty_cells(len(starts))
    cell_indices = starts.searchsorted(values, "right") - 1
    terms = (1, g, h, np.maximum(g, 0), values, values)
    for (name, (_, combine)), term in zip(_CELL_FIELDS.items(), terms):
        combine.at(cells[name], cell_indices, term)
    return cells


def _merge_cells(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    cells = np.empty_like(first)
    for name, (_, combine) in _CELL_FIELDS.items():
        cells[name] = combine(first[name], second[name])
    return cells


class _Rating:
    """Evaluates candidate splits from cell statistics. Array axes are (cell, null direction)."""

    def __init__(
        self, cells: pd.DataFrame, scale: float, objective: Objective, per_feature: bool
    ) -> None:
        self._objective, self._scale = objective, scale
        divisors = np.array([1, scale, scale])
        num_rows, g, h = (
            cells.loc[cells.feature_no == 0, _SUMS].sum().to_numpy() / divisors
        )
        self.total = GradientSums(int(num_rows), g, h)

        self._cells = cells[cells.low.notna()].sort_values(["feature_no", "low"])
        feature_no = self._cells.feature_no.to_numpy()
        self._nulls = cells[cells.low.isna()]
        nulls_by_feature = self._nulls.set_index("feature_no")[_SUMS]
        null_sums = nulls_by_feature.reindex(feature_no, fill_value=0).to_numpy()
        prefix_sums = (
            self._cells.groupby("feature_no")[_SUMS].cumsum() - self._cells[_SUMS]
        ).to_numpy()
        self._left = np.stack([prefix_sums, prefix_sums + null_sums], axis=1) / divisors
        self._gains = objective.allowed_gain(
            self._left[..., 1], self._left[..., 2], g, h
        )

        self._rivals = feature_no if per_feature else np.zeros_like(feature_no)
        best_gain = (
            pd.Series(self._gains.max(axis=1))
            .groupby(self._rivals)
            .transform("max")
            .to_numpy()
        )
        self._good_enough = (best_gain - GAIN_TOLERANCE * np.abs(best_gain))[:, None]
        self._leading = np.isfinite(self._gains) & (self._gains >= self._good_enough)

    def undecided_cells(self) -> pd.Index:
        """Return the cells where an inner threshold could reach the best gain, highest bound first."""
        cells, (_, g, h) = self._cells, self.total
        positive_g, cell_g, cell_h = (
            cells[[name]].to_numpy() / self._scale
            for name in ("rise", "gradient", "hessian")
        )
        left_g = self._left[..., 1]
        left_h = self._left[..., 2]
        min_weight = self._objective.min_child_weight
        min_left_h = np.maximum(left_h, min_weight)
        max_left_h = np.minimum(left_h + cell_h, h - min_weight)
        # The gain is convex in the left sums, so it peaks at a corner of their feasible range.
        corner_gains = [
            self._objective.gain(corner_g, corner_h, g, h)
            for corner_g in (left_g + positive_g, left_g + cell_g - positive_g)
            for corner_h in (min_left_h, max_left_h)
        ]
        upper_bound = np.max(corner_gains, axis=0)
        can_reach_best = (min_left_h <= max_left_h) & (upper_bound >= self._good_enough)
        is_candidate = can_reach_best.any(axis=1) & (cells.low < cells.high).to_numpy()
        return cells.index[is_candidate][
            np.argsort(-upper_bound.max(axis=1)[is_candidate], kind="stable")
        ]

    def condensed(self) -> pd.DataFrame:
        """Merge each run of adjacent cells in which no inner threshold can reach the best gain.

        The best gain never decreases, so these cells are pruned permanently. They are marked by
        setting ``high`` to ``low``, which leaves nothing to subdivide.
        """
        is_candidate = self._cells.index.isin(self.undecided_cells())
        feature_no = self._cells.feature_no.to_numpy()
        is_boundary = (
            is_candidate | np.roll(is_candidate, 1) | self._leading.any(axis=1)
        )
        run_starts = np.flatnonzero(is_boundary | (np.diff(feature_no, prepend=-1) > 0))
        merged = {
            name: combine.reduceat(self._cells[name].to_numpy(), run_starts)
            for name, (_, combine) in _CELL_FIELDS.items()
        }
        merged["high"] = np.where(
            is_candidate[run_starts], merged["high"], merged["low"]
        )
        return pd.concat(
            [
                pd.DataFrame(merged).assign(feature_no=feature_no[run_starts]),
                self._nulls,
            ]
        )

    def winners(self, features: Sequence[str]) -> list[Split]:
        """Return the best split per feature or overall, taking the first in case of a tie."""
        cell_indices, null_directions = np.nonzero(self._leading)
        _, first_indices = np.unique(self._rivals[cell_indices], return_index=True)
        splits = []
        for cell_index, null_direction in zip(
            cell_indices[first_indices], null_directions[first_indices]
        ):
            num_rows, gradient, hessian = self._left[cell_index, null_direction]
            left = GradientSums(int(num_rows), gradient, hessian)
            splits.append(
                Split(
                    feature=features[self._cells.feature_no.iloc[cell_index]],
                    threshold=float(self._cells.low.iloc[cell_index]),
                    missing_left=bool(null_direction),
                    gain=float(self._gains[cell_index, null_direction]),
                    left=left,
                    right=GradientSums(
                        *(total - left_sum for total, left_sum in zip(self.total, left))
                    ),
                )
            )
        return splits
