"""Candidate thresholds for tree splits, computed by a shuffle-free histogram quantile search."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from creditloom.functions.inputs import build_input_array, is_binary_input
from creditloom.models.batches import to_matrix, reduce_batches
from creditloom.operators.frames import create_small_dataframe
from creditloom.schemas import DOUBLE, INT, LONG, TEXT, build_schema

# Approximate total number of cells that a feature's oversized cells are split into per pass.
CELLS_PER_PASS = 8192

_EDGES_SCHEMA = build_schema(feature=TEXT, edge_no=INT, edge=DOUBLE, value_count=LONG)


class Quantiles(NamedTuple):
    """A feature's quantiles from minimum to maximum (empty if all null) and its non-null count."""

    values: np.ndarray
    count: int


def compute_input_edges(
    df: DataFrame, inputs: Sequence[str], bins: int
) -> list[np.ndarray]:
    """Return each model input's distinct, ascending quantiles, accurate to a tenth of a bin."""
    columns = df.columns
    numeric_inputs = [name for name in inputs if not is_binary_input(name, columns)]
    quantiles = dict(
        zip(
            numeric_inputs,
            search_quantiles(df, numeric_inputs, bins, rank_error=0.1 / bins),
        )
    )
    return [
        np.unique(quantiles[name].values if name in quantiles else [0.0, 1.0])
        for name in inputs
    ]


def approximate_edges(
    df: DataFrame, features: Sequence[str], bins: int, rank_error: float = 0.0005
) -> DataFrame:
    """Return the inner edges of equal-frequency bins per feature, using :func:`search_quantiles`."""
    edge_rows = [
        (name, edge_no, edge, count)
        for name, (values, count) in zip(
            features, search_quantiles(df, features, bins, rank_error)
        )
        for edge_no, edge in enumerate(values[1:-1], start=1)
    ]
    return create_small_dataframe(
        df.sparkSession,
        pd.DataFrame(edge_rows, columns=_EDGES_SCHEMA.names),
        _EDGES_SCHEMA,
    )


def search_quantiles(
    df: DataFrame, features: Sequence[str], parts: int, rank_error: float
) -> list[Quantiles]:
    """Find the quantiles that split each feature into ``parts`` equal groups, within ``rank_error``.

    Each pass computes the count, minimum and maximum of every histogram cell. The executors return
    only the cells that contain a target rank, and oversized ones are subdivided for the next pass.
    This usually takes three or four passes. Unlike a quantile sketch, the result does not depend
    on the partitioning.
    """
    if not features:
        return []
    inputs_df = df.select(build_input_array(features, df.columns, missing="keep"))
    num_partitions, borders = inputs_df.rdd.getNumPartitions(), [np.empty(0)] * len(
        features
    )
    while True:
        summarize = partial(_summarize_cells, borders)
        target_cells = reduce_batches(
            inputs_df,
            num_partitions,
            lambda batch: summarize(to_matrix(batch.column(0), len(features))),
            partial(summarize, np.empty((0, len(features)))),
            _merge_summaries,
            partial(
                _find_cells_at_ranks,
                [len(feature_borders) + 1 for feature_borders in borders],
                parts,
            ),
        )
        quantiles, borders, converged = zip(
            *(_refine_quantiles(*entry, rank_error) for entry in target_cells)
        )
        if all(converged):
            return list(quantiles)


def _summarize_cells(borders: Sequence[np.ndarray], matrix: np.ndarray) -> np.ndarray:
    """Return each cell's count, minimum and negated maximum, concatenated across features."""
    summaries = []
    for feature_borders, column in zip(borders, matrix.T):
        # Adding 0 normalises -0.0 to 0.0.
        values = np.sort(column[~np.isnan(column)]) + 0.0
        offsets = np.concatenate(
            [[0], values.searchsorted(feature_borders), [len(values)]]
        )
        summary = np.full((3, len(feature_borders) + 1), np.inf)
        summary[0] = np.diff(offsets)
        non_empty = np.flatnonzero(summary[0])
        summary[1:, non_empty] = (
            values[offsets[non_empty]],
            -values[offsets[non_empty + 1] - 1],
        )
        summaries.append(summary)
    return np.hstack(summaries)


def _merge_summaries(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.vstack([one[0] + other[0], np.minimum(one[1:], other[1:])])


def _find_cells_at_ranks(
    sizes: Sequence[int], parts: int, summary: np.ndarray
) -> list[tuple[np.ndarray, int]]:
    """For each feature, return the cells containing the target ranks and its non-null count."""
    target_cells = []
    for cells in np.split(summary, np.cumsum(sizes)[:-1], axis=1):
        total = int(cells[0].sum())
        ranks = np.maximum(min(1, total), -(-np.arange(parts + 1) * total // parts))
        target_cells.append((cells[:, cells[0].cumsum().searchsorted(ranks)], total))
    return target_cells


def _refine_quantiles(
    cells: np.ndarray, total: int, rank_error: float
) -> tuple[Quantiles, np.ndarray, bool]:
    """Return one feature's current quantiles, its next cell borders and whether it has converged."""
    if not total:
        return Quantiles(np.empty(0), 0), np.empty(0), True
    counts, low, high = cells * [[1], [1], [-1]]
    oversized = (counts - 1 > rank_error * total) & (low < high)
    starts = np.unique(low[oversized])
    ends = np.unique(high[oversized])
    steps = np.linspace(0, 1, max(4, CELLS_PER_PASS // (2 * len(starts) or 1)))[:, None]
    # Linear spacing suits most features; logarithmic spacing handles long-tailed ones.
    with np.errstate(all="ignore"):
        linear = starts * (1 - steps) + ends * steps
        logarithmic = np.sinh(
            np.arcsinh(starts) * (1 - steps) + np.arcsinh(ends) * steps
        )
    cell_bounds = [low, np.nextafter(starts, np.inf), ends, np.nextafter(high, np.inf)]
    borders = np.unique(
        np.concatenate([*cell_bounds, linear.ravel(), logarithmic.ravel()])
    )
    quantiles = Quantiles(np.append(low[:-1], high[-1]), total)
    return quantiles, borders[~np.isnan(borders)], not oversized.any()
