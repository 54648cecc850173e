"""Global feature usage and per-applicant feature contributions for tree ensembles."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from creditloom.models.batches import to_matrix
from creditloom.models.trees import FlatTreeArrays, TreeEnsemble
from creditloom.operators.frames import (
    collect_bounded,
    lookup_feature_name,
    create_small_dataframe,
)
from creditloom.operators.rollups import rollup_sum
from creditloom.schemas import DOUBLE, KEY, LONG, TEXT, build_schema

# Only contributions above the minimum are reported; those within the tolerance count as ties.
MIN_CONTRIBUTION = 1e-6
CONTRIBUTION_TOLERANCE = 1e-9

_USAGE_SCHEMA = build_schema(
    feature=TEXT,
    splits=LONG,
    trees=LONG,
    visits=LONG,
    missing_visits=LONG,
    visit_share=DOUBLE,
)
_REASONS_TYPE = ArrayType(build_schema(feature_no=LONG, contribution=DOUBLE))


def compute_feature_usage(model: TreeEnsemble, df: DataFrame) -> DataFrame:
    """Return usage counts for each feature the model splits on, even if no row reaches its splits.

    ``visits`` counts how often a row of ``df`` reaches one of the feature's ``splits``, and
    ``missing_visits`` counts the visits where the row's value is null.
    """
    get_tree_arrays = model.share(df.sparkSession)
    num_features = len(model.features)
    num_nodes = len(model.nodes)

    def count_visits(values: np.ndarray) -> np.ndarray:
        tree_arrays = get_tree_arrays()
        is_missing = np.tile(np.isnan(values), 2).ravel()
        row_offsets = np.arange(len(values)) * 2 * num_features
        counts = np.zeros(2 * num_nodes, np.int64)
        for path in tree_arrays.paths(values):
            for node in path[:-1]:
                np.add.at(
                    counts,
                    2 * node + is_missing[row_offsets + tree_arrays.column[node]],
                    1,
                )
        return counts

    present, missing = (
        _sum_over_inputs(model, df, count_visits, 2 * num_nodes).reshape(num_nodes, 2).T
    )
    nodes = model.nodes.assign(visits=present + missing, missing_visits=missing)
    usage = (
        nodes[~nodes.is_leaf]
        .groupby("feature", as_index=False)
        .agg(
            splits=("node_no", "size"),
            trees=("tree_no", "nunique"),
            visits=("visits", "sum"),
            missing_visits=("missing_visits", "sum"),
        )
    )
    return create_small_dataframe(
        df.sparkSession,
        usage.assign(visit_share=usage.visits / usage.visits.sum()),
        _USAGE_SCHEMA,
    )


def compute_node_expectations(model: TreeEnsemble, df: DataFrame) -> np.ndarray:
    """Return the mean leaf value of the rows that reach each node, or 0 if none do."""
    tree_arrays = model.routes
    get_tree_arrays = model.share(df.sparkSession)
    num_nodes = len(model.nodes)

    def count_leaf_rows(values: np.ndarray) -> np.ndarray:
        counts = np.zeros(num_nodes, np.int64)
        for path in get_tree_arrays().paths(values):
            np.add.at(counts, path[-1], 1)
        return counts

    leaf_counts = _sum_over_inputs(model, df, count_leaf_rows, num_nodes)
    totals = np.stack([leaf_counts, leaf_counts * tree_arrays.leaf_value])
    internal_nodes = np.flatnonzero(~model.nodes.is_leaf)
    left_children = tree_arrays.left_child[internal_nodes]
    for _ in range(tree_arrays.depths.max()):
        totals[:, internal_nodes] = (
            totals[:, left_children] + totals[:, left_children + 1]
        )
    return totals[1] / np.maximum(totals[0], 1)


def explain_scores(
    model: TreeEnsemble, df: DataFrame, key: str = KEY, top: int = 3
) -> DataFrame:
    """Return up to ``top`` features per row that raised its margin most, ranked by ``reason_rank``.

    Each split on a row's decision path attributes the change in expected leaf value, computed over
    ``df``, to the split's feature. A row's contributions sum to its margin minus the mean margin.
    Ties are broken by feature name. ``df`` is scanned twice.
    """
    expected_values = compute_node_expectations(model, df)
    num_features = len(model.features)

    def compute_reasons(tree_arrays: FlatTreeArrays, values: np.ndarray) -> pa.Array:
        contributions = np.zeros(values.size)
        row_offsets = np.arange(len(values)) * num_features
        feature_no = tree_arrays.column % max(num_features, 1)
        for path in tree_arrays.paths(values):
            for parent, child in zip(path, path[1:]):
                contributions[row_offsets + feature_no[parent]] += (
                    expected_values[child] - expected_values[parent]
                )
        return _largest(contributions.reshape(values.shape), min(top, num_features))

    reasons_df = df.select(
        key, model.map_inputs(df, compute_reasons, _REASONS_TYPE).alias("reasons")
    )
    return reasons_df.select(key, F.posexplode("reasons")).select(
        key,
        F.expr("pos + 1 AS reason_rank"),
        lookup_feature_name(model.features, "col.feature_no").alias("feature"),
        "col.contribution",
    )


def _largest(contributions: np.ndarray, top: int) -> pa.ListArray:
    """Return each row's top contributions above ``MIN_CONTRIBUTION``, with their feature indices."""
    remaining = np.where(contributions > MIN_CONTRIBUTION, contributions, -np.inf)
    row_indices = np.arange(len(remaining))
    top_features = np.zeros((len(row_indices), top), np.int64)
    top_values = np.zeros((len(row_indices), top))
    for rank in range(top):
        near_best = (
            remaining >= remaining.max(axis=1, keepdims=True) - CONTRIBUTION_TOLERANCE
        )
        selected = near_best.argmax(axis=1)
        top_features[:, rank], top_values[:, rank] = (
            selected,
            remaining[row_indices, selected],
        )
        remaining[row_indices, selected] = -np.inf
    is_valid = np.isfinite(top_values)
    offsets = np.concatenate([[0], is_valid.sum(axis=1).cumsum()]).astype(np.int32)
    entries = pa.StructArray.from_arrays(
        [top_features[is_valid], top_values[is_valid]], ["feature_no", "contribution"]
    )
    return pa.ListArray.from_arrays(offsets, entries)


def _sum_over_inputs(
    model: TreeEnsemble,
    df: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    num_counters: int,
) -> np.ndarray:
    """Apply ``count_fn`` to each batch's input matrix and sum the resulting counter arrays."""
    num_features = len(model.features)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_counts = (
            count_fn(to_matrix(batch["inputs"], num_features)) for batch in batches
        )
        counts = sum(batch_counts, np.zeros(num_counters, np.int64))
        yield pa.record_batch(
            {"counter": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    inputs_df = df.select(model.inputs(df).alias("inputs"))
    partial_counts_df = inputs_df.mapInArrow(
        count_partition, build_schema(counter=LONG, n=LONG)
    )
    nonzero_counts = collect_bounded(
        rollup_sum(partial_counts_df, "counter", ["n"]), num_counters, "counters"
    )
    totals = np.zeros(num_counters, np.int64)
    totals[nonzero_counts.counter] = nonzero_counts.n
    return totals
