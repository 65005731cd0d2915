"""Logistic regression for training sets that Spark has already reduced to a bounded size."""

import numpy as np

_MIN_LOGIT = -20.0


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * logits))


def fit_logistic(
    features: np.ndarray, soft_labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights for a few dense features using Newton's method.

    The weights have a unit-variance Gaussian prior with mean `prior`. Row i represents `counts[i]`
    examples, each positive with probability `soft_labels[i]`.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = counts @ (np.logaddexp(0, logits) - soft_labels * logits)
        return log_loss + 0.5 * np.sum((weights - prior) ** 2)

    weights = prior
    for _ in range(100):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - soft_labels)) + weights - prior
        hessian = (features.T * (counts * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + np.eye(len(prior)), gradient)
        while np.abs(step).max() > 1e-8 and loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() <= 1e-8:
            break
    return weights


def fit_sparse_logistic(
    sparse: tuple[np.ndarray, np.ndarray, np.ndarray],
    n_sparse: int,
    dense: np.ndarray,
    target: np.ndarray,
    l1: float = 1.0,
    l2: float = 0.1,
    steps: int = 200,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit an elastic-net logistic regression using full-batch Adam.

    `sparse` holds `n_sparse` features in COO format (rows, columns, values); their weights are
    constrained to be non-negative. `target` is 1, 0, or -1 for a row to ignore. Returns the sparse
    weights, the dense weights and the bias.
    """
    if not (target == 1).any():
        return np.zeros(n_sparse), np.zeros(dense.shape[1]), _MIN_LOGIT
    is_labeled = target >= 0
    rows, columns, values = (part[is_labeled[sparse[0]]] for part in sparse)
    rows = rows.astype(np.intp)
    dense = np.column_stack([dense, np.ones(len(target))])
    l1_penalty = np.r_[np.full(n_sparse, l1), np.zeros(dense.shape[1])]
    lower_bounds = np.r_[np.zeros(n_sparse), np.full(dense.shape[1], -np.inf)]
    weights, moment1, moment2 = np.zeros((3, n_sparse + dense.shape[1]))
    weights[-1] = np.log((target == 1).sum() / max(1, (target == 0).sum()))
    for step in range(1, steps + 1):
        sparse_logits = np.bincount(rows, values * weights[columns], len(target))
        errors = (
            sigmoid(sparse_logits + dense @ weights[n_sparse:]) - target
        ) * is_labeled
        gradient = np.r_[
            np.bincount(columns, values * errors[rows], n_sparse), errors @ dense
        ]
        gradient += l1_penalty + l2 * weights
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.9 * moment2 + 0.1 * gradient**2
        lr = 0.2 * (1 - step / (steps + 1))
        weights = np.maximum(
            weights - lr * moment1 / (np.sqrt(moment2) + 1e-9), lower_bounds
        )
    return weights[:n_sparse], weights[n_sparse:-1], float(weights[-1])
