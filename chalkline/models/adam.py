"""Full-batch Adam optimizer (Kingma and Ba, 2015)."""

from collections.abc import Callable

import numpy as np

EPOCHS = 2000
LEARNING_RATE = 1e-3
BETAS = (0.9, 0.999)
EPSILON = 1e-8
RECORD_EVERY = 100

LossHistory = list[tuple[int, float]]


def minimise(
    objective: Callable[[np.ndarray, int], tuple[float, np.ndarray]],
    weights: np.ndarray,
    epochs: int = EPOCHS,
) -> tuple[np.ndarray, LossHistory]:
    """Run one Adam update per epoch; ``objective(weights, epoch)`` returns the loss and gradient.

    Returns the final weights and the pre-update loss at epochs 1, 101, 201 and so on.
    """
    beta1, beta2 = BETAS
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    history = []
    for epoch in range(1, epochs + 1):
        loss, gradient = objective(weights, epoch)
        if epoch % RECORD_EVERY == 1:
            history.append((epoch, float(loss)))
        first_moment = beta1 * first_moment + (1 - beta1) * gradient
        second_moment = beta2 * second_moment + (1 - beta2) * gradient**2
        denominator = np.sqrt(second_moment / (1 - beta2**epoch)) + EPSILON
        weights = (
            weights - LEARNING_RATE * (first_moment / (1 - beta1**epoch)) / denominator
        )
    return weights, history
