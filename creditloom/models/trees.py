"""Boosted tree ensemble model and batch scoring."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any, NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from creditloom.functions.inputs import build_input_array
from creditloom.models.batches import to_matrix
from creditloom.operators.frames import collect_bounded, create_small_dataframe
from creditloom.schemas import DOUBLE, LONG, TREE_NODES, build_schema
from creditloom.settings import MAX_NODES


class NodeRow(NamedTuple):
    """A tree node, matching the ``TREE_NODES`` schema."""

    tree_no: int
    node_no: int
    is_leaf: bool
    feature: str
    threshold: float
    missing_left: bool
    leaf_value: float


def make_leaf_row(tree_no: int, node_no: int, value: float) -> NodeRow:
    """Create a leaf node that adds ``value`` to the margin."""
    return NodeRow(tree_no, node_no, True, "", 0.0, False, value)


def make_split_row(
    tree_no: int, node_no: int, feature: str, threshold: float, missing_left: bool
) -> NodeRow:
    """Create an internal node that splits on ``feature``."""
    return NodeRow(tree_no, node_no, False, feature, threshold, missing_left, 0.0)


class FlatTreeArrays(NamedTuple):
    """Flat array representation of the ensemble, for vectorized tree traversal.

    A right child is stored directly after its left sibling. A leaf is its own left child and has a
    NaN threshold, so rows that reach a leaf stay there for the remaining iterations.
    """

    roots: np.ndarray
    depths: np.ndarray
    column: np.ndarray
    threshold: np.ndarray
    left_child: np.ndarray
    leaf_value: np.ndarray

    def paths(self, values: np.ndarray) -> Iterator[list[np.ndarray]]:
        """Yield, per tree, each row's node index at each depth. NaN in ``values`` means missing."""
        # NaN always goes left and infinity always goes right. Keep one copy of the features with
        # each encoding of missing values; a node reads the one matching its default direction.
        columns = np.ascontiguousarray(values.T)
        cells = np.concatenate(
            [columns, np.where(np.isnan(columns), np.inf, columns)]
        ).ravel()
        column_start = self.column * len(values)
        rows = np.arange(len(values))
        for root, depth in zip(self.roots, self.depths):
            path = [np.full(len(values), root)]
            for _ in range(depth):
                node = path[-1]
                goes_right = cells.take(
                    column_start.take(node) + rows
                ) >= self.threshold.take(node)
                path.append(self.left_child.take(node) + goes_right)
            yield path

    def margins(self, values: np.ndarray) -> np.ndarray:
        """Return the margin of each row."""
        return sum(self.leaf_value.take(path[-1]) for path in self.paths(values))

    def of_trees(self, indices: np.ndarray | slice) -> Self:
        """Return the subset of trees at ``indices``."""
        return self._replace(roots=self.roots[indices], depths=self.depths[indices])

    def running_margins(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the cumulative margin of each row after each tree."""
        margins = np.zeros(len(values))
        for path in self.paths(values):
            margins = margins + self.leaf_value.take(path[-1])
            yield margins


class TreeEnsemble:
    """An ensemble of trees whose leaf values sum to the log-odds of an overdue loan.

    At an internal node, values below ``threshold`` go left and all others go right. Nulls go left
    only if ``missing_left`` is set.
    """

    kind = "trees"

    def __init__(self, nodes: pd.DataFrame) -> None:
        ordered = (
            nodes[TREE_NODES.names]
            .drop_duplicates()
            .sort_values(["tree_no", "node_no"])
        )
        self.nodes = ordered.reset_index(drop=True)
        self.tree_numbers: list[int] = self.nodes.tree_no.unique().tolist()
        if self.nodes.empty:
            raise ValueError("a model needs at least one node")
        self.features: list[str] = sorted(
            self.nodes.feature[~self.nodes.is_leaf].unique()
        )
        self.routes = _flatten_trees(self.nodes, self.features)
        self._broadcasts: dict[str, Broadcast] = {}

    @classmethod
    def from_rows(cls, rows: Iterable[NodeRow]) -> Self:
        """Build the ensemble from its nodes, in any order."""
        return cls(pd.DataFrame(rows, columns=TREE_NODES.names))

    @classmethod
    def from_table(cls, nodes: DataFrame) -> Self:
        """Load a table with one row per node. Raises if a root or child node is missing."""
        return cls(
            collect_bounded(nodes.select(*TREE_NODES.names), MAX_NODES, "tree nodes")
        )

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, description: dict[str, Any]
    ) -> Self:
        """Load an ensemble saved by :meth:`write`."""
        return cls.from_table(
            spark.read.schema(TREE_NODES).parquet(f"{folder}/tree_nodes.parquet")
        )

    def write(self, spark: SparkSession, folder: str) -> None:
        """Save the nodes as the table ``tree_nodes`` in ``folder``."""
        self.to_table(spark).coalesce(1).write.parquet(f"{folder}/tree_nodes.parquet")

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per node and a sequential ``node_id``."""
        numbered = self.nodes.assign(node_id=self.nodes.index + 1)
        return create_small_dataframe(
            spark, numbered, build_schema(build_schema(node_id=LONG), TREE_NODES)
        )

    def inputs(self, df: DataFrame) -> Column:
        """Return the features used in splits as an array column. Raises on an unknown feature."""
        return build_input_array(self.features, df.columns, missing="keep")

    def share(self, spark: SparkSession) -> Callable[[], FlatTreeArrays]:
        """Broadcast the tree arrays once per application and return a getter for use in tasks."""
        context = spark.sparkContext
        if context.applicationId not in self._broadcasts:
            self._broadcasts[context.applicationId] = context.broadcast(
                tuple(self.routes)
            )
        broadcast = self._broadcasts[context.applicationId]
        return lambda: FlatTreeArrays(*broadcast.value)

    def map_inputs(
        self,
        df: DataFrame,
        func: Callable[[FlatTreeArrays, np.ndarray], pa.Array],
        return_type: DataType,
    ) -> Column:
        """Return a column that applies ``func`` to the trees and each batch's feature matrix."""
        get_trees = self.share(df.sparkSession)
        num_features = len(self.features)

        @F.arrow_udf(return_type)
        def apply_trees(inputs: pa.Array) -> pa.Array:
            return func(get_trees(), to_matrix(inputs, num_features))

        # This stops the optimizer from inlining the UDF into filters and scoring every row twice.
        return apply_trees.asNondeterministic()(self.inputs(df))

    def with_margin(self, df: DataFrame, name: str = "margin") -> DataFrame:
        """Add a column with each row's log-odds. Scoring does not require a shuffle."""
        margin = self.map_inputs(
            df, lambda trees, rows: pa.array(trees.margins(rows)), DOUBLE
        )
        return df.withColumn(name, margin)


def _flatten_trees(nodes: pd.DataFrame, features: list[str]) -> FlatTreeArrays:
    """Validate the tree structure of the sorted nodes and convert them to index-linked arrays."""
    tree_no = nodes.tree_no.to_numpy(np.int64)
    node_no = nodes.node_no.to_numpy(np.int64)
    node_index = pd.MultiIndex.from_arrays([tree_no, node_no])
    if node_index.has_duplicates:
        tree, node = node_index[node_index.duplicated()][0]
        raise ValueError(f"tree {tree} has more than one node {node}")

    def locate_nodes(trees: np.ndarray, node_nos: np.ndarray) -> np.ndarray:
        indices = node_index.get_indexer(pd.MultiIndex.from_arrays([trees, node_nos]))
        if (indices < 0).any():
            raise ValueError(
                f"tree {trees[indices < 0][0]} lacks node {node_nos[indices < 0][0]}"
            )
        return indices

    is_split = ~nodes.is_leaf.to_numpy(bool)
    trees = np.unique(tree_no)
    roots = locate_nodes(trees, np.ones_like(trees))
    left_child = np.arange(len(nodes))
    left_child[is_split] = locate_nodes(tree_no[is_split], 2 * node_no[is_split])
    locate_nodes(tree_no[is_split], 2 * node_no[is_split] + 1)

    feature_no = pd.Index(features).get_indexer(nodes.feature)
    column = feature_no + len(features) * ~nodes.missing_left.to_numpy(bool)
    max_node_nos = nodes.groupby("tree_no").node_no.max()
    return FlatTreeArrays(
        roots=roots,
        depths=np.array([int(number).bit_length() - 1 for number in max_node_nos])
        * is_split[roots],
        column=np.where(is_split, column, 0),
        threshold=np.where(is_split, nodes.threshold.to_numpy(float), np.nan),
        left_child=left_child,
        leaf_value=np.where(is_split, 0.0, nodes.leaf_value.to_numpy(float)),
    )
