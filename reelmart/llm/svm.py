"""Linear SVM with probability calibration, trained on a bounded sample of sparse rows."""

from collections.abc import Sequence

import numpy as np

# A row's feature indices and their values.
SparseRow = tuple[np.ndarray, np.ndarray]


def fit_hinge(
    rows: Sequence[SparseRow],
    signs: np.ndarray,
    width: int,
    cost: float = 1.0,
    tolerance: float = 0.1,
    max_sweeps: int = 30,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM by dual coordinate descent and return its weights and bias.

    Follows Hsieh et al., ICML 2008. Each step solves exactly for one row's dual variable, between
    0 and ``cost``. The bias is the weight of a constant feature, and ``signs`` are +1 or -1 labels.
    """
    weights, bias = np.zeros(width, np.float32), 0.0
    alphas, labels = [0.0] * len(rows), signs.tolist()
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(max_sweeps):
        max_violation = 0.0
        for i in rng.permutation(len(rows)).tolist():
            indices, values = rows[i]
            gradient = labels[i] * (float(weights.take(indices) @ values) + bias) - 1
            new_alpha = min(max(alphas[i] - gradient / hessian_diag[i], 0), cost)
            if delta := new_alpha - alphas[i]:
                max_violation = max(max_violation, abs(gradient))
                alphas[i] = new_alpha
                weights[indices] += delta * labels[i] * values
                bias += delta * labels[i]
        if max_violation < tolerance:
            break
    return weights, bias


def fit_sigmoid(
    margins: np.ndarray, signs: np.ndarray, max_iter: int = 200
) -> tuple[float, float]:
    """Return the slope and intercept that map margins to log odds (Platt scaling).

    Targets are smoothed with one pseudo-count per class, so separable data still gives a finite
    slope. Each iteration minimises a quadratic upper bound of the loss, so it cannot overshoot.
    """
    n_pos = np.sum(signs > 0)
    n_neg = np.sum(signs < 0)
    targets = np.where(signs > 0, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    design = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(max_iter):
        abs_logits = np.maximum(np.abs(design @ coefs), 1e-6)
        hessian = design.T @ (
            design * (np.tanh(abs_logits / 2) / (2 * abs_logits))[:, None]
        )
        coefs = np.linalg.solve(hessian + 1e-6 * np.eye(2), design.T @ (targets - 0.5))
    return float(coefs[0]), float(coefs[1])
