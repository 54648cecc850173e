"""Binned training data and distributed histogram aggregation for gradient boosting.

Rows are stored in blocks, with one column per feature that holds a byte per row. Each pass sends
the current tree to the executors, reads only the required features, and sums gradients (G) and
Hessians (H) per node, feature and bin. The executors merge these histograms and return only each
node's best split. The rows are never shuffled.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.inputs import build_input_array
from creditloom.models.batches import Result, to_matrix, reduce_batches, splitmix64
from creditloom.models.binning import compute_input_edges
from creditloom.models.monitoring import (
    RankingPassResult,
    MarginHistogram,
    RankingReport,
    evaluate_ranking,
)
from creditloom.models.objective import (
    BoostingParams,
    Objective,
    compute_derivatives,
    fixed_point_scale,
)
from creditloom.models.trees import NodeRow
from creditloom.schemas import KEY
from creditloom.settings import CHECKPOINT_ROUNDS
from creditloom.storage.scratch import CachedTable

# Bin for missing values. Any other bin b holds the values from edge b (1-based) up to the next edge.
MISSING_BIN = 0

BLOCK_ROWS = 2**14

# Every pass re-evaluates the trees added since the cached margins were last updated. The cache is
# updated once that work exceeds the cost of an update, given here in tree traversal steps per row
# and per task.
_UPDATE_STEPS_PER_ROW = 100
_UPDATE_STEPS_PER_TASK = 60_000_000

# Each cached update nests the previous query plan, and about fifty levels are too deep for the JVM.
_MAX_CACHED_UPDATES = 12

# A row's role encodes its label and dataset: the label, plus this offset for held-out rows.
_HELD_OUT = 2
_EXACT_FLOAT_BITS = 53

# A leaf's best split, with (G, H) of the leaf and of its left child. The gain is -inf if the leaf
# has no valid split.
_CUT = np.dtype(
    [
        ("gain", np.float64),
        ("feature", np.int32),
        ("edge_no", np.uint8),
        ("missing_left", bool),
        ("sums", np.int64, 2),
        ("left", np.int64, 2),
    ]
)


class BinnedTree(NamedTuple):
    """A tree that splits on bins, as per-node arrays. A leaf has feature -1 and is its own left child."""

    depth: int
    feature: np.ndarray
    first_right_bin: np.ndarray
    missing_right: np.ndarray
    left_child: np.ndarray
    leaf_value: np.ndarray

    def reach(self, block: "_Block") -> np.ndarray:
        """Return the node index of the leaf that each row of the block reaches."""
        num_rows = len(block.margins)
        num_bins = block.bin_count
        goes_right = np.arange(num_bins) >= self.first_right_bin[:, None]
        goes_right[:, MISSING_BIN] = self.missing_right
        next_node = self.left_child[:, None] + goes_right
        feature_offsets = block.features.searchsorted(self.feature) * num_rows
        row_indices = np.arange(num_rows)
        node = np.zeros(num_rows, np.intp)
        for _ in range(self.depth):
            node = next_node.take(
                node * num_bins
                + block.bins.take(feature_offsets.take(node) + row_indices)
            )
        return node


class _Block(NamedTuple):
    """The decoded columns of a block. ``bins`` has a row per entry of ``features``, in order."""

    features: np.ndarray
    bin_count: int
    bins: np.ndarray
    margins: np.ndarray
    roles: np.ndarray
    tickets: np.ndarray


class _ScanSpec(NamedTuple):
    """The features that a pass reads, and the trees not yet applied to the stored margins."""

    features: np.ndarray
    bin_count: int
    newer_trees: list[BinnedTree]
    with_tickets: bool

    def column(self) -> Column:
        row_hashes_sql = "tickets" if self.with_tickets else "X''"
        column_exprs = [
            "margins",
            "roles",
            row_hashes_sql,
            *(f"bins_{feature_idx}" for feature_idx in self.features),
        ]
        return F.expr(f"array({', '.join(column_exprs)})")

    def decode(self, encoded_blocks: pa.ListArray) -> Iterator[_Block]:
        for encoded_block in encoded_blocks:
            margins, roles, row_hashes, *bins = (
                field.as_buffer() for field in encoded_block.values
            )
            block = _Block(
                self.features,
                self.bin_count,
                np.frombuffer(b"".join(bins), np.uint8).reshape(len(bins), roles.size),
                np.frombuffer(margins, np.float64).copy(),
                np.frombuffer(roles, np.uint8),
                np.frombuffer(row_hashes, np.uint64),
            )
            for tree in self.newer_trees:
                block.margins[:] += tree.leaf_value.take(tree.reach(block))
            yield block


class RowSampler(NamedTuple):
    """Samples one tree's training rows by salted row hash, each with probability ``share``."""

    share: float
    salt: np.uint64

    def keeps(self, block: _Block) -> np.ndarray:
        """Return a boolean mask of the block's rows that are sampled for training."""
        is_train = block.roles < _HELD_OUT
        if self.share == 1:
            return is_train
        return is_train & (
            splitmix64(block.tickets ^ self.salt) < int(self.share * 2**64)
        )


@dataclass(frozen=True)
class BinnedRows:
    """Labelled rows, binned and stored in blocks. Several boosting runs can share them."""

    features: list[str]
    edges: list[np.ndarray]
    row_count: int
    train_count: int
    blocks: CachedTable

    @classmethod
    def build(
        cls,
        df: DataFrame,
        features: Sequence[str],
        max_bins: int,
        held_out: Column | None = None,
    ) -> Self:
        """Bin the given features of the rows whose ``label`` is 0 or 1.

        The ``held_out`` rows are included for evaluation only and affect neither bins nor trees.
        """
        held_out = F.lit(False) if held_out is None else held_out
        labelled_df = df.filter("label IN (0, 1)")
        edges = compute_input_edges(labelled_df.filter(~held_out), features, max_bins)
        column_names = [
            "margins",
            "roles",
            "tickets",
            *(f"bins_{i}" for i in range(len(features))),
        ]

        def encode_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, BLOCK_ROWS):
                    rows = batch.slice(start, BLOCK_ROWS)
                    values = to_matrix(rows["inputs"], len(edges)).T
                    bins = np.array(
                        [e.searchsorted(v, "right") for e, v in zip(edges, values)]
                    )
                    bins[np.isnan(values)] = MISSING_BIN
                    roles = rows["role"].to_numpy()
                    row_hashes = rows["ticket"].to_numpy()
                    arrays = [
                        np.zeros(len(rows)),
                        roles,
                        row_hashes,
                        *bins.astype(np.uint8),
                    ]
                    yield pa.record_batch(
                        [[array.tobytes()] for array in arrays], column_names
                    )

        inputs = build_input_array(features, df.columns, missing="keep")
        input_df = labelled_df.select(
            inputs.alias("inputs"),
            (F.col("label") + _HELD_OUT * held_out.cast("int"))
            .cast("byte")
            .alias("role"),
            F.xxhash64(KEY if KEY in df.columns else inputs).alias("ticket"),
        )
        schema = ", ".join(f"{name} BINARY" for name in column_names)
        counts = labelled_df.agg(F.count("*"), F.count_if(~held_out)).first()
        return cls(
            list(features),
            edges,
            *counts,
            CachedTable(input_df.mapInArrow(encode_blocks, schema)),
        )

    @property
    def bin_count(self) -> int:
        """The maximum number of bins of any feature, including the missing bin."""
        return 1 + max(1, *map(len, self.edges))

    def bin_tree(self, nodes: Sequence[NodeRow]) -> BinnedTree:
        """Convert a tree to binned form. Nodes must be in ascending order and split at bin edges."""
        index_by_node_no = {node.node_no: idx for idx, node in enumerate(nodes)}
        tree = BinnedTree(
            depth=nodes[-1].node_no.bit_length() - 1,
            feature=np.full(len(nodes), -1, np.int32),
            first_right_bin=np.full(len(nodes), self.bin_count, np.int16),
            missing_right=np.zeros(len(nodes), bool),
            left_child=np.arange(len(nodes)),
            leaf_value=np.array([node.leaf_value for node in nodes]),
        )
        for idx, node in enumerate(nodes):
            if not node.is_leaf:
                tree.feature[idx] = self.features.index(node.feature)
                edges = self.edges[tree.feature[idx]]
                tree.first_right_bin[idx] = edges.searchsorted(node.threshold, "right")
                tree.missing_right[idx] = not node.missing_left
                tree.left_child[idx] = index_by_node_no[2 * node.node_no]
        return tree

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.blocks.discard()


class HistogramResult(NamedTuple):
    """The result of a histogram request: the row count, and each leaf's sums and best split."""

    rows: int
    cuts: np.ndarray


class HistogramRequest(NamedTuple):
    """The leaves to build histograms for, by node index, with the tree's feature and row samples.

    ``widths`` holds the number of bins of each of the ``features``, including the missing bin.
    """

    tree: BinnedTree
    nodes: np.ndarray
    features: np.ndarray
    widths: np.ndarray
    draw: RowSampler

    def empty(self) -> np.ndarray:
        """Return the result of :meth:`measure` for zero rows."""
        return np.zeros(1 + 2 * len(self.nodes) * self.widths.sum(), np.int64)

    def measure(self, block: _Block, scaled_weights: np.ndarray) -> np.ndarray:
        """Return the block's sampled row count in these leaves, then sums by feature, G/H, leaf, bin."""
        leaf_index_by_node = np.full(len(self.tree.leaf_value), -1)
        leaf_index_by_node[self.nodes] = np.arange(len(self.nodes))
        leaves = leaf_index_by_node.take(self.tree.reach(block))
        row_indices = np.flatnonzero((leaves >= 0) & self.draw.keeps(block))
        leaves = leaves.take(row_indices)
        labels = block.roles.take(row_indices)
        derivatives = compute_derivatives(
            block.margins.take(row_indices), labels, scaled_weights.take(labels)
        )
        sums = [[len(row_indices)]]
        for feature_idx, num_bins in zip(
            block.features.searchsorted(self.features), self.widths
        ):
            flat_bins = leaves * num_bins + block.bins[feature_idx].take(row_indices)
            sums += [
                np.bincount(flat_bins, derivative, len(self.nodes) * num_bins)
                for derivative in derivatives
            ]
        return np.concatenate(sums, dtype=np.int64, casting="unsafe")

    def best_cuts(
        self, sums: np.ndarray, objective: Objective, scale: float
    ) -> tuple[int, np.ndarray]:
        """Return the row count and each leaf's best split, from merged sums in units of ``1 / scale``."""
        splits = np.zeros(len(self.nodes), _CUT)
        splits["gain"], leaves = -np.inf, np.arange(len(splits))
        histograms = np.split(sums[1:], 2 * len(splits) * self.widths.cumsum()[:-1])
        splits["sums"] = histograms[0].reshape(2, len(splits), -1).sum(axis=2).T
        for feature, histogram in zip(self.features, histograms):
            missing, non_missing = np.split(
                histogram.reshape(2, len(splits), -1), [1], axis=2
            )
            if not non_missing.size:
                continue
            prefix_sums = non_missing.cumsum(axis=2) - non_missing
            # Ties go to the first split, ordered by feature, threshold and direction for nulls.
            left_sums = np.stack([prefix_sums, prefix_sums + missing], axis=3).reshape(
                2, len(splits), -1
            )
            gains = objective.allowed_gain(
                *left_sums / scale, *splits["sums"].T[..., None] / scale
            )
            improved = leaves[gains.max(axis=1) > splits["gain"]]
            best_idx = gains.argmax(axis=1)[improved]
            splits["gain"][improved], splits["feature"][improved] = (
                gains[improved, best_idx],
                feature,
            )
            splits["edge_no"][improved], splits["missing_left"][improved] = np.divmod(
                best_idx, 2
            )
            splits["left"][improved] = left_sums[:, improved, best_idx].T
        return int(sums[0]), splits


class MarginCache:
    """Tracks the margins of one boosting run over :class:`BinnedRows` as trees are added.

    Margins are updated in the executors' caches. The blocks are checkpointed to the shared folder
    only every ``spark.creditloom.checkpointRounds`` trees, or after ``_MAX_CACHED_UPDATES`` cached
    updates. This bounds the depth of the query plan and the recomputation needed when an executor
    is lost.
    """

    def __init__(self, rows: BinnedRows, params: BoostingParams) -> None:
        self._rows = rows
        self._params = params
        self._subsampled = params.subsample < 1
        self._durable = rows.blocks
        self._current = rows.blocks.rows
        self._checkpoint_rounds = CHECKPOINT_ROUNDS.of(self._current.sparkSession)
        self._newer_trees: list[BinnedTree] = []
        self._replayed_steps = self._unsaved_trees = self._cached_updates = 0
        max_weight = max(1.0, params.positive_weight)
        self.scale = min(
            fixed_point_scale(rows.train_count * max_weight),
            fixed_point_scale(BLOCK_ROWS * max_weight, _EXACT_FLOAT_BITS),
        )
        self._scaled_weights = np.array([1.0, params.positive_weight]) * self.scale

    def add(self, tree: BinnedTree) -> None:
        """Add a finished tree's leaf values to the margins."""
        self._newer_trees.append(tree)
        self._unsaved_trees += 1

    def best_cuts(self, request: HistogramRequest) -> HistogramResult:
        """Find each leaf's best split in one pass, with G and H in units of ``1 / scale``."""
        summarize_block = partial(request.measure, scaled_weights=self._scaled_weights)
        finalize = partial(request.best_cuts, objective=self._params, scale=self.scale)
        return HistogramResult(
            *self._reduce(
                request.features, summarize_block, request.empty, np.add, finalize
            )
        )

    def best_cuts_and_ranking(
        self, request: HistogramRequest, lowest: float, highest: float
    ) -> tuple[HistogramResult, RankingReport]:
        """Compute :meth:`best_cuts` and, in the same pass, ranking metrics for margins in this range."""
        histogram_size = len(request.empty())
        weights = self._scaled_weights
        find_best_splits = partial(
            request.best_cuts, objective=self._params, scale=self.scale
        )
        split_results = []

        def run_pass(margin_histogram: MarginHistogram) -> RankingPassResult:
            def summarize_block(block: _Block) -> np.ndarray:
                sums = request.measure(block, weights)
                return np.append(
                    sums, margin_histogram.count(block.margins, block.roles)
                )

            def empty() -> np.ndarray:
                return np.append(request.empty(), margin_histogram.empty())

            def finalize(
                total: np.ndarray,
            ) -> tuple[tuple[int, np.ndarray], RankingPassResult]:
                return find_best_splits(
                    total[:histogram_size]
                ), margin_histogram.conclude(total[histogram_size:])

            split_result, ranking_result = self._reduce(
                request.features,
                summarize_block,
                empty,
                margin_histogram.combine,
                finalize,
            )
            split_results.append(split_result)
            return ranking_result

        ranking = evaluate_ranking(run_pass, lowest, highest, self._rows.row_count)
        return HistogramResult(*split_results[0]), ranking

    def _reduce(
        self,
        features: Iterable[int],
        summarize_block: Callable[[_Block], np.ndarray],
        empty: Callable[[], np.ndarray],
        combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
        finalize: Callable[[np.ndarray], Result],
    ) -> Result:
        self._update_if_due()
        scan_spec = self._reading(features)

        def summarize_batch(batch: pa.RecordBatch) -> np.ndarray:
            total = empty()
            for block in scan_spec.decode(batch.column(0)):
                total = combine(total, summarize_block(block))
            return total

        blocks_df = self._current.select(scan_spec.column())
        return reduce_batches(
            blocks_df,
            self._durable.partitions,
            summarize_batch,
            empty,
            combine,
            finalize,
        )

    def _reading(self, features: Iterable[int] = ()) -> _ScanSpec:
        used_features = np.unique(
            np.concatenate([[-1, *features], *(t.feature for t in self._newer_trees)])
        )
        # Spark compiles a reader for each column count, so prune columns only if that skips at
        # least half of the features.
        num_features = len(self._rows.features)
        scanned_features = (
            used_features[1:]
            if 2 * len(used_features[1:]) <= num_features
            else np.arange(num_features)
        )
        return _ScanSpec(
            scanned_features,
            self._rows.bin_count,
            list(self._newer_trees),
            self._subsampled,
        )

    def _update_if_due(self) -> None:
        self._replayed_steps += sum(1 + tree.depth for tree in self._newer_trees)
        excess_steps = (
            self._replayed_steps - _UPDATE_STEPS_PER_ROW
        ) * self._rows.row_count
        checkpoint_due = self._unsaved_trees >= self._checkpoint_rounds
        if (
            checkpoint_due
            or excess_steps > _UPDATE_STEPS_PER_TASK * self._durable.partitions
        ):
            self._update(checkpoint_due or self._cached_updates >= _MAX_CACHED_UPDATES)

    def _update(self, checkpoint: bool) -> None:
        scan_spec = self._reading()

        @F.arrow_udf("binary")
        def update_margins(encoded_blocks: pa.Array) -> pa.Array:
            return pa.array(
                [block.margins.tobytes() for block in scan_spec.decode(encoded_blocks)],
                "binary",
            )

        updated_df = self._current.withColumn(
            "margins", update_margins(scan_spec.column())
        )
        if checkpoint:
            checkpoint_table = CachedTable(updated_df)
            self._release()
            self._durable, self._current = checkpoint_table, checkpoint_table.rows
            self._unsaved_trees = self._cached_updates = 0
        else:
            updated_df.persist().count()
            self._release_cached_update()
            self._current = updated_df
            self._cached_updates += 1
        self._newer_trees, self._replayed_steps = [], 0

    def _release_cached_update(self) -> None:
        if self._current is not self._durable.rows:
            self._current.unpersist()

    def _release(self) -> None:
        self._release_cached_update()
        if self._durable is not self._rows.blocks:
            self._durable.discard()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._release()
