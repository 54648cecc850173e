"""Partial dependence: how a tree model's mean prediction responds to one feature at a time."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.models.batches import to_matrix, reduce_batches
from creditloom.models.trees import TreeEnsemble
from creditloom.operators.frames import (
    collect_bounded,
    create_small_dataframe,
    unpivot_features,
)
from creditloom.operators.ordering import exact_quantiles
from creditloom.schemas import DOUBLE, INT, TEXT, build_schema

_CURVES_SCHEMA = build_schema(
    feature=TEXT, point_no=INT, feature_value=DOUBLE, mean_probability=DOUBLE
)


def compute_response_curves(
    model: TreeEnsemble, df: DataFrame, features: Sequence[str], num_points: int = 9
) -> DataFrame:
    """Compute the mean probability with each feature in turn set to null (point 0) or a quantile.

    All other features keep their original values. The quantiles are exact. All grid points are
    then evaluated in one pass without a shuffle, re-evaluating for each point only the trees that
    split on its feature. ``df`` is read more than once.
    """
    quantiles_df = exact_quantiles(
        unpivot_features(df, features), "value", num_points + 1, ["feature_no"]
    )
    interior_df = quantiles_df.where(f"quantile_no BETWEEN 1 AND {num_points}")
    quantiles_pdf = collect_bounded(
        interior_df, len(features) * num_points, "quantiles"
    )
    grid = [(name, 0, np.nan) for name in features]
    grid += [
        (features[feature_no], k, value)
        for feature_no, k, value in quantiles_pdf.itertuples(index=False)
    ]

    get_trees = model.share(df.sparkSession)
    model_features = model.features
    tree_indices_by_feature = {
        name: np.searchsorted(model.tree_numbers, tree_numbers.unique())
        for name, tree_numbers in model.nodes[~model.nodes.is_leaf]
        .groupby("feature")
        .tree_no
    }

    def summarize_batch(batch: pa.RecordBatch) -> np.ndarray:
        values = to_matrix(batch.column(0), len(model_features))
        margins, sums = get_trees().margins(values), {}
        for name in features:
            feature_trees = get_trees().of_trees(
                tree_indices_by_feature.get(name, slice(0))
            )
            other_margins = margins - feature_trees.margins(values)
            modified_values = values.copy()
            for _, point_no, value in (point for point in grid if point[0] == name):
                modified_values[:, np.array(model_features, str) == name] = value
                sums[name, point_no] = np.sum(
                    1
                    / (
                        1
                        + np.exp(
                            -other_margins - feature_trees.margins(modified_values)
                        )
                    )
                )
        return np.array(
            [len(values), *(sums[name, point_no] for name, point_no, _ in grid)]
        )

    inputs_df = df.select(model.inputs(df))
    empty = partial(np.zeros, 1 + len(grid))
    row_count, *totals = reduce_batches(
        inputs_df, inputs_df.rdd.getNumPartitions(), summarize_batch, empty
    )
    records = (
        [(*point, total / row_count) for point, total in zip(grid, totals)]
        if row_count
        else []
    )
    return create_small_dataframe(
        df.sparkSession,
        pd.DataFrame(records, columns=_CURVES_SCHEMA.names),
        _CURVES_SCHEMA,
    )
