"""Gradient-boosted trees with regularisation options that MLlib lacks.

Supports an L2 penalty on leaf values, a minimum split gain, a minimum Hessian per child, per-tree
feature and row subsampling, and a learned default direction for nulls at every split. Trees grow
level-wise, with one pass over the data per level (see :mod:`creditloom.models.histograms`).
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Any, NamedTuple, Self

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession

from creditloom.models.histograms import (
    BinnedRows,
    HistogramRequest,
    MarginCache,
    HistogramResult,
    RowSampler,
)
from creditloom.models.journal import TrainingCheckpoint
from creditloom.models.monitoring import DatasetReport, RankingReport
from creditloom.models.objective import BoostingParams
from creditloom.models.trees import NodeRow, TreeEnsemble, make_leaf_row, make_split_row
from creditloom.operators.frames import create_small_dataframe
from creditloom.schemas import DOUBLE, INT, LONG, TEXT, build_schema

log = logging.getLogger(__name__)

_LEARNING_CURVE_SCHEMA = build_schema(
    round_no=INT,
    dataset=TEXT,
    positives=LONG,
    negatives=LONG,
    log_loss=DOUBLE,
    auc=DOUBLE,
)


class BoostingRound(NamedTuple):
    """A fitted tree, its sampled row count, and the model's metrics after adding it."""

    nodes: list[NodeRow]
    drawn_rows: int
    ranking: RankingReport

    def to_document(self) -> dict[str, Any]:
        """Convert the round to a JSON-serialisable dict with metrics keyed by name."""
        reports = {
            "train": self.ranking.train._asdict(),
            "val": self.ranking.val._asdict(),
        }
        return (
            self.ranking._asdict()
            | reports
            | {"drawn_rows": self.drawn_rows, "nodes": self.nodes}
        )

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> Self:
        """Restore a round from the output of :meth:`to_document`."""
        train = DatasetReport(**document["train"])
        val = DatasetReport(**document["val"])
        ranking = RankingReport(train, val, document["lowest"], document["highest"])
        return cls(
            [NodeRow(*node) for node in document["nodes"]],
            document["drawn_rows"],
            ranking,
        )


@dataclass(frozen=True)
class BoostingRun:
    """The completed rounds of a training run, in order."""

    rounds: list[BoostingRound]

    @property
    def best_round(self) -> int:
        """The earliest round (1-based) with the highest validation AUC, or 1 if none has one."""
        return 1 + int(
            np.argmax([round_.ranking.val.auc or 0 for round_ in self.rounds])
        )

    def model(self, rounds: int | None = None) -> TreeEnsemble:
        """Build an ensemble from the first ``rounds`` rounds (all rounds by default)."""
        return TreeEnsemble.from_rows(
            node for round_ in self.rounds[:rounds] for node in round_.nodes
        )

    def curve(self, spark: SparkSession) -> DataFrame:
        """Return log loss and AUC (accurate to 0.001) per round and non-empty ``dataset``."""
        metric_rows = [
            (round_no, name, *report)
            for round_no, round_ in enumerate(self.rounds, start=1)
            for name, report in (
                ("train", round_.ranking.train),
                ("val", round_.ranking.val),
            )
            if report.log_loss is not None
        ]
        return create_small_dataframe(
            spark,
            pd.DataFrame(metric_rows, columns=_LEARNING_CURVE_SCHEMA.names),
            _LEARNING_CURVE_SCHEMA,
        )

    def is_finished(self, params: BoostingParams) -> bool:
        """Return whether all rounds are complete or early stopping has been triggered."""
        num_rounds = len(self.rounds)
        stop_early = (
            num_rounds > 0 and 0 < params.patience <= num_rounds - self.best_round
        )
        return stop_early or num_rounds >= params.rounds


def train_regularized_gbt(
    df: DataFrame,
    features: Sequence[str],
    params: BoostingParams,
    journal_dir: str | None = None,
) -> TreeEnsemble:
    """Train on all labelled rows with :func:`run_boosting` and return the model."""
    return run_boosting(df, features, params, journal_dir=journal_dir).model()


def run_boosting(
    df: DataFrame,
    features: Sequence[str],
    params: BoostingParams,
    held_out: Column | None = None,
    journal_dir: str | None = None,
) -> BoostingRun:
    """Train on rows whose ``label`` is 0 or 1, reserving the ``held_out`` ones for validation.

    The trees depend only on the data and parameters, not on row order or partitioning. AUCs are
    logged after each round. If ``journal_dir`` is set, each round's tree and metrics are also
    checkpointed there, and an interrupted run resumes from the checkpoint.
    """
    if params.patience and held_out is None:
        raise ValueError("stopping early needs held-out rows")
    checkpoint = (
        TrainingCheckpoint(journal_dir, df, features, params, held_out)
        if journal_dir
        else None
    )
    with BinnedRows.build(df, features, params.max_bins, held_out) as rows:
        return run_boosting_on_binned(rows, params, checkpoint)


def run_boosting_on_binned(
    rows: BinnedRows,
    params: BoostingParams,
    checkpoint: TrainingCheckpoint | None = None,
) -> BoostingRun:
    """Train like :func:`run_boosting`, but on rows that are already binned."""
    run = BoostingRun(
        list(
            map(
                BoostingRound.from_document,
                checkpoint.finished_trees() if checkpoint else [],
            )
        )
    )
    with MarginCache(rows, params) as margins:
        for restored_round in run.rounds:
            margins.add(rows.bin_tree(restored_round.nodes))
        builder, root_result = (
            _TreeBuilder(len(run.rounds) + 1, rows, margins, params),
            None,
        )
        while not run.is_finished(params):
            root_result = root_result or margins.best_cuts(builder.request_root())
            nodes, num_sampled_rows = builder.grow(root_result), root_result.rows
            margins.add(rows.bin_tree(nodes))

            # A single pass evaluates this round and computes the next tree's root histogram.
            min_margin, max_margin = (
                run.rounds[-1].ranking[2:] if run.rounds else (0.0, 0.0)
            )
            leaf_values = [node.leaf_value for node in nodes if node.is_leaf]
            builder = _TreeBuilder(len(run.rounds) + 2, rows, margins, params)
            root_result, ranking = margins.best_cuts_and_ranking(
                builder.request_root(),
                min_margin + min(leaf_values),
                max_margin + max(leaf_values),
            )
            run.rounds.append(BoostingRound(nodes, num_sampled_rows, ranking))
            if checkpoint:
                checkpoint.record(len(run.rounds), run.rounds[-1].to_document())
            aucs = (
                report.auc and round(report.auc, 4)
                for report in (ranking.train, ranking.val)
            )
            log.info("tree %d: train AUC %s, val AUC %s", len(run.rounds), *aucs)
    return run


def sample_rows(params: BoostingParams, tree_no: int) -> RowSampler:
    """Return the seeded sampler that selects one tree's training rows."""
    rng = np.random.default_rng([params.seed, tree_no, 1])
    return RowSampler(params.subsample, rng.integers(2**64, dtype=np.uint64))


def sample_features(
    feature_count: int, params: BoostingParams, tree_no: int
) -> np.ndarray:
    """Return a seeded sample of feature indices for one tree (size rounded down, at least 1)."""
    size = max(1, math.floor(Fraction(str(params.feature_fraction)) * feature_count))
    rng = np.random.default_rng([params.seed, tree_no])
    return np.sort(rng.choice(feature_count, size, replace=False))


@dataclass
class _Node:
    number: int
    sums: np.ndarray
    split: NodeRow | None = None


class _TreeBuilder:
    """Builds a single tree. Node gradient and Hessian sums are fixed-point integers."""

    def __init__(
        self,
        tree_no: int,
        rows: BinnedRows,
        margins: MarginCache,
        params: BoostingParams,
    ) -> None:
        self._tree_no = tree_no
        self._rows = rows
        self._margins = margins
        self._params = params
        self._features = sample_features(len(rows.features), params, tree_no)
        self._draw = sample_rows(params, tree_no)
        self._nodes = {1: _Node(1, np.zeros(2, np.int64))}

    def request_root(self) -> HistogramRequest:
        """Return the root node's histogram request, whose result :meth:`grow` needs."""
        return self._request([self._nodes[1]])

    def grow(self, root_result: HistogramResult) -> list[NodeRow]:
        """Grow the tree level-wise up to ``max_depth`` while splits qualify, and return its nodes."""
        level, splits = [self._nodes[1]], root_result.cuts
        (self._nodes[1].sums,) = splits["sums"]
        min_split_hessian = 2 * self._params.min_child_weight * self._margins.scale
        for depth in range(1, self._params.max_depth + 1):
            children = [
                child
                for node, split in zip(level, splits)
                for child in self._split(node, split)
            ]
            level = [child for child in children if child.sums[1] >= min_split_hessian]
            if not level or depth == self._params.max_depth:
                break
            splits = self._margins.best_cuts(self._request(level)).cuts
        return self._node_rows()

    def _node_rows(self) -> list[NodeRow]:
        def to_leaf_row(node: _Node) -> NodeRow:
            value = self._params.leaf_value(*node.sums / self._margins.scale)
            return make_leaf_row(self._tree_no, node.number, value)

        return [
            node.split or to_leaf_row(node) for _, node in sorted(self._nodes.items())
        ]

    def _request(self, leaves: list[_Node]) -> HistogramRequest:
        leaf_indices = np.searchsorted(
            sorted(self._nodes), [leaf.number for leaf in leaves]
        )
        tree = self._rows.bin_tree(self._node_rows())
        widths = np.array(
            [1 + len(self._rows.edges[feature]) for feature in self._features]
        )
        return HistogramRequest(tree, leaf_indices, self._features, widths, self._draw)

    def _split(self, node: _Node, split: np.void) -> list[_Node]:
        """Apply the node's best split if its gain exceeds the penalty, and return any children."""
        # The penalty is compared with the full increase in G^2 / (H + L), which is twice the gain.
        if 2 * split["gain"] <= self._params.split_penalty:
            return []

        name = self._rows.features[split["feature"]]
        edges = self._rows.edges[split["feature"]]
        threshold = float(edges[split["edge_no"]])
        missing_left = bool(split["missing_left"])
        node.split = make_split_row(
            self._tree_no, node.number, name, threshold, missing_left
        )
        child_sums = enumerate(
            [split["left"], node.sums - split["left"]], 2 * node.number
        )
        children = {node_no: _Node(node_no, sums) for node_no, sums in child_sums}
        self._nodes |= children
        return list(children.values())
