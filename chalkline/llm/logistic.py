"""Logistic regression on a bounded set of sparse examples."""

import numpy as np

from chalkline.llm.ragged import RaggedArray


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * np.asarray(logits))


def fit_logistic(
    features: RaggedArray,
    amounts: np.ndarray,
    targets: np.ndarray,
    example_weights: np.ndarray,
    penalties: np.ndarray,
    least_weight: float = -np.inf,
    num_steps: int = 500,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize the weighted log loss plus an L2 (ridge) penalty.

    Each row of ``features`` lists an example's feature indices, ``amounts`` holds their values,
    and ``penalties`` has one entry per feature. Targets may be probabilities. Uses Nesterov
    accelerated gradient descent with step sizes derived from a curvature bound, so there is no
    learning rate to tune.
    """
    num_features = len(penalties)
    row_ids = features.owners()

    def sum_by_feature(example_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            features.values, amounts * example_values[row_ids], num_features
        )

    curvature = 0.25 * example_weights * (features.with_values(amounts).sums() + 1)
    step_sizes = 1 / np.append(
        sum_by_feature(curvature) + penalties, curvature.sum() + 1
    )
    params = lookahead = np.zeros(num_features + 1)
    for step in range(num_steps):
        logits = (
            features.with_values(lookahead[features.values] * amounts).sums()
            + lookahead[-1]
        )
        errors = example_weights * (sigmoid(logits) - targets)
        gradient = np.append(
            sum_by_feature(errors) + penalties * lookahead[:-1], errors.sum()
        )
        prev_params = params
        params = lookahead - step_sizes * gradient
        params[:-1] = np.maximum(params[:-1], least_weight)
        lookahead = params + step / (step + 3) * (params - prev_params)
    return params[:-1], float(params[-1])
