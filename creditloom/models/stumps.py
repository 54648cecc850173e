"""Resumable training of a scorecard of gradient-boosted decision stumps.

Every distinct value of every feature is a candidate threshold and there is no random sampling, so
training is deterministic across runs and clusters.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

from creditloom.models.exact_splits import Split, SplitSearch, GradientSums
from creditloom.models.journal import TrainingCheckpoint
from creditloom.models.objective import Objective
from creditloom.models.trees import TreeEnsemble, make_leaf_row, make_split_row
from creditloom.operators.encoding import Levels


@dataclass(frozen=True)
class StumpParams(Objective):
    """Hyperparameters for stump boosting. All rows are weighted equally."""

    l2_penalty: float = 1.0
    rounds: int = 20


@dataclass(frozen=True)
class Stump:
    """A decision stump. Without a split, only the two leaf values are set, and they are equal."""

    left_value: float
    right_value: float
    feature: str | None = None
    threshold: float | None = None
    missing_left: bool | None = None
    gain: float | None = None

    @classmethod
    def from_split(
        cls, split: Split | None, total: GradientSums, objective: Objective
    ) -> Self:
        """Build a stump from ``split``, or a constant one if no gain exceeds the split penalty."""
        if split is None or split.gain <= objective.split_penalty:
            value = objective.leaf_value(total.gradient, total.hessian)
            return cls(value, value)
        left = objective.leaf_value(split.left.gradient, split.left.hessian)
        right = objective.leaf_value(split.right.gradient, split.right.hessian)
        return cls(
            left, right, split.feature, split.threshold, split.missing_left, split.gain
        )


def boost_stumps(
    df: DataFrame,
    features: Sequence[str],
    params: StumpParams,
    prior_stumps: Sequence[Stump] = (),
) -> Iterator[Stump]:
    """Continue boosting from ``prior_stumps``, yielding each new stump as it is fitted."""
    stumps = list(prior_stumps)
    if len(stumps) >= params.rounds:
        return
    with SplitSearch(df, features, params) as search:
        while len(stumps) < params.rounds:
            split, total = search.best_overall(
                stumps_to_ensemble(stumps) if stumps else None
            )
            stumps.append(Stump.from_split(split, total, params))
            yield stumps[-1]


def train_stumps(
    df: DataFrame,
    features: Sequence[str],
    levels: Levels,
    params: StumpParams,
    checkpoint_dir: str,
    stop_after: int | None = None,
) -> list[Stump]:
    """Train and checkpoint the stumps not yet in ``checkpoint_dir``, then return all stumps.

    Call this again to resume a run that failed or stopped at ``stop_after`` stumps. Resuming with
    different hyperparameters, features, levels or training data raises an error.
    """
    known_levels = {name: list(codes) for name, codes in levels.items()}
    checkpoint = TrainingCheckpoint(
        checkpoint_dir, df, features, params, levels=known_levels
    )
    stumps = [Stump(**saved) for saved in checkpoint.finished_trees()]
    last_round = params.rounds if stop_after is None else min(stop_after, params.rounds)
    for stump in boost_stumps(df, features, replace(params, rounds=last_round), stumps):
        stumps.append(stump)
        checkpoint.record(len(stumps), asdict(stump))
    return stumps


def stumps_to_ensemble(stumps: Sequence[Stump]) -> TreeEnsemble:
    """Convert stumps to a :class:`TreeEnsemble` for scoring, explanation and persistence."""
    nodes = []
    for tree_no, stump in enumerate(stumps, start=1):
        if stump.feature is None:
            nodes.append(make_leaf_row(tree_no, 1, stump.left_value))
        else:
            nodes.append(
                make_split_row(
                    tree_no, 1, stump.feature, stump.threshold, stump.missing_left
                )
            )
            nodes.append(make_leaf_row(tree_no, 2, stump.left_value))
            nodes.append(make_leaf_row(tree_no, 3, stump.right_value))
    return TreeEnsemble.from_rows(nodes)
