"""Brute-force reference implementations for verifying the library on small inputs."""

from collections.abc import Iterator

import numpy as np
import pandas as pd


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))


def pair_outcomes(labels: pd.Series, scores: pd.Series) -> np.ndarray:
    """Compare positive (row) and negative (column) scores: 1 if higher, 0.5 if tied, 0 if lower."""
    positive, negative = (
        np.asarray(scores)[np.asarray(labels) == label] for label in (1, 0)
    )
    return (np.sign(positive[:, None] - negative) + 1) / 2


def auc(labels: pd.Series, scores: pd.Series) -> float:
    return pair_outcomes(labels, scores).mean()


def delong_standard_error(labels: pd.Series, scores: pd.Series) -> float:
    """Compute DeLong's standard error of the AUC."""
    outcomes = pair_outcomes(labels, scores)
    return np.sqrt(
        sum(
            means.var(ddof=1) / len(means)
            for means in (outcomes.mean(0), outcomes.mean(1))
        )
    )


def get_feature_values(pdf: pd.DataFrame, feature: str) -> np.ndarray:
    """Return the values of the named feature, with nulls as NaN."""
    if "#" in feature:
        column, level = feature.split("#")
        return (pdf[column] == int(level)).to_numpy(float)
    if feature.endswith("_missing"):
        return pdf[feature.removesuffix("_missing")].isna().to_numpy(float)
    return pdf[feature].to_numpy(float)


def goes_left(values: np.ndarray, threshold: float, missing_left: bool) -> np.ndarray:
    return np.where(np.isnan(values), missing_left, values < threshold)


def iter_node_masks(
    tree: pd.DataFrame, pdf: pd.DataFrame
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Yield each node of a tree with a boolean mask of the rows that reach it."""
    masks = {1: np.ones(len(pdf), bool)}
    for node in tree.sort_values("node_no").itertuples():
        mask = masks[node.node_no]
        if not node.is_leaf:
            left = goes_left(
                get_feature_values(pdf, node.feature), node.threshold, node.missing_left
            )
            masks[2 * node.node_no], masks[2 * node.node_no + 1] = (
                mask & left,
                mask & ~left,
            )
        yield node, mask


def margins(nodes: pd.DataFrame, pdf: pd.DataFrame) -> np.ndarray:
    total_margin = np.zeros(len(pdf))
    for _, tree in nodes.groupby("tree_no"):
        for node, mask in iter_node_masks(tree, pdf):
            total_margin += mask * node.leaf_value
    return total_margin


def iter_candidate_splits(
    pdf: pd.DataFrame,
    features: list[str],
    grad: np.ndarray,
    hess: np.ndarray,
    l2: float,
    floor: float,
) -> Iterator[tuple[float, str, float, bool]]:
    """Yield ``(gain, feature, threshold, missing_left)`` for each valid split, in tie-break order."""

    def structure_score(mask: np.ndarray) -> float:
        return grad[mask].sum() ** 2 / (hess[mask].sum() + l2)

    for feature in sorted(features):
        values = get_feature_values(pdf, feature)
        for threshold in np.unique(values[~np.isnan(values)]):
            for missing_left in (False, True):
                left = goes_left(values, threshold, missing_left)
                if left.any() and min(hess[left].sum(), hess[~left].sum()) >= floor:
                    gain = (
                        structure_score(left)
                        + structure_score(~left)
                        - structure_score(left | ~left)
                    ) / 2
                    yield gain, feature, threshold, missing_left


def fit_stumps(
    pdf: pd.DataFrame, features: list[str], num_stumps: int
) -> tuple[list[tuple], np.ndarray]:
    """Fit the default scorecard. Return its stumps (log loss last in each) and the final margins."""
    labels = pdf.label.to_numpy()
    total_margin = np.zeros(len(pdf))
    stumps = []
    for _ in range(num_stumps):
        p = sigmoid(total_margin)
        grad, hess = p - labels, p * (1 - p)
        splits = list(iter_candidate_splits(pdf, features, grad, hess, l2=1, floor=5))
        best_gain = max((split[0] for split in splits), default=0)
        if best_gain > 0.2:
            gain, *split = next(
                split for split in splits if split[0] >= best_gain * (1 - 1e-9)
            )
            left = goes_left(get_feature_values(pdf, split[0]), *split[1:])
            right = ~left
        else:
            gain, split = None, [None] * 3
            left = right = np.ones(len(pdf), bool)
        leaf_values = [
            -0.1 * grad[mask].sum() / (hess[mask].sum() + 1) for mask in (left, right)
        ]
        total_margin = total_margin + np.where(left, *leaf_values)
        stumps.append(
            (
                *split,
                gain,
                *leaf_values,
                np.mean(np.logaddexp(0, total_margin) - labels * total_margin),
            )
        )
    return stumps, total_margin


def design_matrix(pdf: pd.DataFrame, features: list[str]) -> np.ndarray:
    """Build the design matrix, with nulls imputed as 0 and a trailing intercept column."""
    columns = [get_feature_values(pdf, feature) for feature in features]
    return np.nan_to_num(np.column_stack([*columns, np.ones(len(pdf))]))


def logistic_objective(
    x: np.ndarray, y: np.ndarray, coefficients: np.ndarray, c: float
) -> float:
    z = x @ coefficients
    return (np.logaddexp(0, z) - y * z).sum() + np.square(coefficients[:-1]).sum() / (
        2 * c
    )


def fit_logistic(x: np.ndarray, y: np.ndarray, c: float) -> np.ndarray:
    """Fit logistic regression by damped IRLS on the full matrix, without forming a Hessian."""
    scale = np.maximum(np.abs(x).max(axis=0), 1)
    ridge = np.diag(np.append(np.full(x.shape[1] - 1, c**-0.5), 0))
    coefficients = np.zeros(x.shape[1])
    for _ in range(150):
        p = sigmoid(np.clip(x @ coefficients, -30, 30))
        sqrt_weights = np.sqrt(p * (1 - p))
        augmented_x = np.vstack([x * sqrt_weights[:, None], ridge]) / scale
        residuals = np.concatenate([(y - p) / sqrt_weights, -ridge @ coefficients])
        coefficients += np.linalg.lstsq(augmented_x, residuals)[0] / scale / 2
    return coefficients
