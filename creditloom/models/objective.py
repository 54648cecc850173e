"""The regularized second-order objective that both tree trainers minimise.

See Chen and Guestrin, KDD 2016, section 2. G and H stand for the sums of the logistic loss's
gradients and Hessians over the rows of a node.
"""

from dataclasses import dataclass

import numpy as np

from creditloom.operators.labels import POSITIVE_WEIGHT

# Node numbers must fit in a 32-bit integer, and bin indices in one byte.
MAX_DEPTH = 30
MAX_BINS = 254


@dataclass(frozen=True)
class Objective:
    """The learning rate and regularization settings that determine leaf values and split gains."""

    learning_rate: float = 0.1
    min_child_weight: float = 5.0
    split_penalty: float = 0.2
    l2_penalty: float = 300.0

    def __post_init__(self) -> None:
        if self.learning_rate <= 0:
            raise ValueError("learning_rate must be positive")
        if min(self.min_child_weight, self.split_penalty, self.l2_penalty) < 0:
            raise ValueError("min_child_weight and the penalties must not be negative")

    def leaf_value(self, gradient: float, hessian: float) -> float:
        """Return the margin contribution of a leaf with these gradient and Hessian sums."""
        curvature = hessian + self.l2_penalty
        return (
            float(-self.learning_rate * gradient / curvature) if curvature > 0 else 0.0
        )

    def gain(
        self, left_g: np.ndarray, left_h: np.ndarray, g: float, h: float
    ) -> np.ndarray:
        """Return the loss reduction of a split, given the left child's and the parent's sums."""

        def structure_score(
            gradient: np.ndarray | float, hessian: np.ndarray | float
        ) -> np.ndarray:
            return np.square(gradient) / np.maximum(hessian + self.l2_penalty, 1e-100)

        return (
            structure_score(left_g, left_h)
            + structure_score(g - left_g, h - left_h)
            - structure_score(g, h)
        ) / 2

    def allowed_gain(
        self, left_g: np.ndarray, left_h: np.ndarray, g: float, h: float
    ) -> np.ndarray:
        """Return :meth:`gain`, or ``-inf`` where a child is empty or below ``min_child_weight``."""
        min_child_h = np.minimum(left_h, h - left_h)
        is_valid = (min_child_h >= self.min_child_weight) & (min_child_h > 0)
        return np.where(is_valid, self.gain(left_g, left_h, g, h), -np.inf)


@dataclass(frozen=True)
class BoostingParams(Objective):
    """Hyperparameters of a boosting run. The defaults match the production model.

    Each tree is trained on a new random ``subsample`` fraction of the rows. If ``patience`` is
    above 0, training stops early after that many rounds without a better validation AUC.
    """

    rounds: int = 1000
    max_depth: int = 10
    feature_fraction: float = 0.2
    subsample: float = 1.0
    patience: int = 0
    positive_weight: float = POSITIVE_WEIGHT
    max_bins: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.rounds < 1 or self.positive_weight <= 0:
            raise ValueError("rounds and positive_weight must be positive")
        if not (0 < self.feature_fraction <= 1 and 0 < self.subsample <= 1):
            raise ValueError(
                "feature_fraction and subsample must be above 0 and at most 1"
            )
        if self.patience < 0:
            raise ValueError("patience must not be negative")
        if not (1 <= self.max_depth <= MAX_DEPTH and 2 <= self.max_bins <= MAX_BINS):
            raise ValueError(
                f"max_depth must be 1 to {MAX_DEPTH} and max_bins 2 to {MAX_BINS}"
            )


# For experiments and small datasets. The first trees mostly move the margin from 0 to the base
# rate, and any penalty would keep them from splitting, so short runs disable the penalties.
QUICK_PARAMS = BoostingParams(rounds=20, max_depth=4, split_penalty=0.0, l2_penalty=0.0)


def compute_derivatives(
    margins: np.ndarray, labels: np.ndarray, scale: np.ndarray | float
) -> np.ndarray:
    """Return each row's logistic loss gradient and Hessian, multiplied by ``scale`` and rounded."""
    p = 1 / (1 + np.exp(-margins))
    return np.rint(scale * np.stack([p - labels, p * (1 - p)]))


def fixed_point_scale(max_sum: float, bits: int = 62) -> float:
    """Return the power of two that scales ``max_sum`` to just fit in ``bits`` bits.

    Gradients are scaled by it and rounded to integers. Integer sums do not depend on the order of
    their terms, so training is deterministic under any partitioning and across task retries.
    """
    return 2.0 ** (bits - int(max_sum + 1).bit_length())
