"""Forward and backward passes of a two-layer LSTM, run by a task on each block of sequences.

A block is an array of shape (steps, features, sequences). All weights are stored in one flat
array, so gradients can be summed directly across tasks.
"""

import math
from collections.abc import Sequence
from functools import lru_cache

import numpy as np

from chalkline.columns import FEATURES

UNITS = 64

# Layout of the flat weights. A layer's rows are its input, forget, candidate and output gates.
SHAPES = {
    "l1_input": (4 * UNITS, len(FEATURES)),
    "l1_hidden": (4 * UNITS, UNITS),
    "l1_bias": (4 * UNITS, 1),
    "l2_input": (4 * UNITS, UNITS),
    "l2_hidden": (4 * UNITS, UNITS),
    "l2_bias": (4 * UNITS, 1),
    "out_weights": (UNITS,),
    "out_bias": (1,),
}
SIZES = [math.prod(shape) for shape in SHAPES.values()]

# Gate order used for computation: candidate, input, output, forget. This keeps the three sigmoid
# gates contiguous and lets the first step, which has no previous cell state, skip the forget gate.
_GATE_ROWS = np.arange(4 * UNITS).reshape(4, UNITS)[[2, 0, 3, 1]].ravel()


def split_weights(weights: np.ndarray) -> list[np.ndarray]:
    """Split the flat weights into views with the order and shapes of ``SHAPES``."""
    parts = np.split(weights, np.cumsum(SIZES)[:-1])
    return [
        part.reshape(shape) for part, shape in zip(parts, SHAPES.values(), strict=True)
    ]


def as_block(inputs: np.ndarray) -> np.ndarray:
    """Convert a matrix with one flattened sequence per row into a block."""
    return np.ascontiguousarray(inputs.T).reshape(-1, len(FEATURES), len(inputs))


def dropout_mask(
    keys: np.ndarray, steps: int, dropout: float, seed: list[int]
) -> np.ndarray:
    """Return an inverted dropout mask of shape (steps, units, sequences).

    Each sequence's mask is determined by its key and the seed. Multiplying a 64-bit key by random
    numbers is a universal hash whose high bits are uniform.
    """
    multipliers, offsets = _random_multipliers(steps, *seed)
    hashes = multipliers * keys.view(np.uint64)
    hashes += offsets
    return (hashes >= int(dropout * 2**64)) * np.float32(1 / (1 - dropout))


def squared_error_and_gradient(
    weights: np.ndarray, block: np.ndarray, labels: np.ndarray, mask: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return a block's sum of squared errors and its gradient, applying ``mask`` between layers."""
    network = Network(weights)
    return network.add_gradient(block, labels, mask), network.gradient()


class Network:
    """A two-layer LSTM that unpacks its weights once and accumulates gradients across blocks."""

    def __init__(self, weights: np.ndarray) -> None:
        *layer_weights, self.out_weights, self.out_bias = split_weights(weights)
        self.lower = _Layer(*layer_weights[:3])
        self.upper = _Layer(*layer_weights[3:])
        self.d_out = np.zeros(UNITS + 1, weights.dtype)

    def outputs(self, block: np.ndarray, mask: np.ndarray | float = 1.0) -> np.ndarray:
        """Return the prediction for each sequence, applying the dropout ``mask`` between layers."""
        hidden_states = self.upper.forward(self.lower.forward(block), mask)
        return self.out_weights @ hidden_states[-1] + self.out_bias

    def add_gradient(
        self, block: np.ndarray, labels: np.ndarray, mask: np.ndarray
    ) -> float:
        """Accumulate the gradient of a block's sum of squared errors and return that loss."""
        errors = self.outputs(block, mask) - labels
        self.d_out[:-1] += self.upper.states[-1] @ (2 * errors)
        self.d_out[-1] += 2 * errors.sum()
        d_upper = [0.0] * (len(block) - 1) + [np.outer(self.out_weights, 2 * errors)]
        d_lower = self.upper.backward(d_upper, to_steps=True)
        d_lower *= mask
        self.lower.backward(d_lower, to_steps=False)
        return float(errors @ errors)

    def gradient(self) -> np.ndarray:
        """Return the accumulated gradient in the same layout as the flat weights."""
        gradients = *self.lower.gradient(), *self.upper.gradient(), self.d_out
        return np.concatenate(gradients, axis=None)


class _Layer:
    """A single LSTM layer with preallocated buffers that are reused across blocks.

    Allocating arrays for every operation would cost as much as the computation. Each entry of
    ``feeds`` stacks a step's input, a 1 for the bias and the previous hidden state, so one matrix
    multiplication computes all gates.
    """

    def __init__(
        self, w_input: np.ndarray, w_hidden: np.ndarray, bias: np.ndarray
    ) -> None:
        self.width = w_input.shape[1]
        self.weights = np.hstack([w_input, bias, w_hidden])[_GATE_ROWS]
        # Since sigmoid(x) = (1 + tanh(x / 2)) / 2, one tanh call can activate all gates.
        self.halved = self.weights.copy()
        self.halved[UNITS:] *= 0.5
        self.d_weights, self.d_of_step = np.zeros_like(self.weights), np.empty_like(
            self.weights
        )
        self.shape = None

    def forward(self, steps: np.ndarray, mask: np.ndarray | float = 1.0) -> np.ndarray:
        """Return the hidden states for the masked inputs. The next call overwrites the result."""
        if steps.shape != self.shape:
            self._make_room(steps.shape)
        np.multiply(steps, mask, out=self.feeds[:-1, : self.width])
        for t in range(len(steps)):
            rows, columns = self._in_use(t)
            gates = self.gates[t, rows]
            np.matmul(self.halved[rows, columns], self.feeds[t, columns], out=gates)
            sigmoids = np.tanh(gates, out=gates)[UNITS:]
            sigmoids *= 0.5
            sigmoids += 0.5
            candidate, input_gate, output_gate, forget_gate = self.gates[t].reshape(
                4, UNITS, -1
            )
            cell = np.multiply(input_gate, candidate, out=self.written[t])
            if t:
                np.multiply(
                    forget_gate,
                    self.cell if t > 1 else self.written[0],
                    out=self.kept[t],
                )
                cell = np.add(cell, self.kept[t], out=self.cell)
            np.multiply(
                output_gate, np.tanh(cell, out=self.squashed[t]), out=self.states[t]
            )
        return self.states

    def backward(self, d_states: Sequence, to_steps: bool) -> np.ndarray | None:
        """Accumulate the last forward pass's gradients; return input gradients if ``to_steps``."""
        d_candidate, d_input_gate, d_output_gate, d_forget_gate = self.d_gates.reshape(
            4, UNITS, -1
        )
        d_cell, tmp = self.d_cell, self.cell
        grad_rows = slice(0 if to_steps else -UNITS, None)
        d_cell[:] = self.d_feeds[-1, -UNITS:] = 0
        for t in reversed(range(len(d_states))):
            rows, columns = self._in_use(t)
            candidate, input_gate, output_gate, forget_gate = self.gates[t].reshape(
                4, UNITS, -1
            )
            hidden = self.states[t]
            update = self.written[t]
            d_gates = self.d_gates[rows]
            d_hidden = self.d_feeds[t + 1, -UNITS:]
            d_hidden += d_states[t]
            # The derivatives reuse products cached by the forward pass:
            # output_gate * (1 - tanh(cell)**2) = output_gate - hidden * tanh(cell), and
            # input_gate * (1 - candidate**2) = input_gate - update * candidate.
            np.subtract(
                output_gate, np.multiply(hidden, self.squashed[t], out=tmp), out=tmp
            )
            d_cell += np.multiply(tmp, d_hidden, out=tmp)
            np.subtract(
                input_gate,
                np.multiply(update, candidate, out=d_candidate),
                out=d_candidate,
            )
            d_candidate *= d_cell
            np.subtract(1, self.gates[t, rows][UNITS:], out=d_gates[UNITS:])
            d_input_gate *= update
            d_input_gate *= d_cell
            d_output_gate *= hidden
            d_output_gate *= d_hidden
            if t:
                d_forget_gate *= self.kept[t]
                d_forget_gate *= d_cell
                d_cell *= forget_gate
            d_step_weights = self.d_of_step[rows, columns]
            np.matmul(d_gates, self.feeds[t, columns].T, out=d_step_weights)
            self.d_weights[rows, columns] += d_step_weights
            if t or to_steps:
                d_inputs = self.d_feeds[t, columns][grad_rows]
                np.matmul(
                    self.weights[rows, columns].T[grad_rows], d_gates, out=d_inputs
                )
        return self.d_feeds[:-1, : self.width] if to_steps else None

    def gradient(self) -> tuple[np.ndarray, ...]:
        """Return accumulated input weight, hidden weight and bias gradients in storage order."""
        d_weights = self.d_weights[np.argsort(_GATE_ROWS)]
        return (
            d_weights[:, : self.width],
            d_weights[:, -UNITS:],
            d_weights[:, self.width],
        )

    def _in_use(self, t: int) -> tuple[slice, slice]:
        """Return the row and column slices of the weights needed at time step ``t``."""
        return np.s_[:, :] if t else np.s_[:-UNITS, :-UNITS]

    def _make_room(self, shape: tuple[int, ...]) -> None:
        steps, _, batch_size = self.shape = shape

        def allocate(*dims: int) -> np.ndarray:
            return np.empty((*dims, batch_size), self.weights.dtype)

        self.feeds, self.d_feeds = allocate(2, steps + 1, self.width + 1 + UNITS)
        self.feeds[:, self.width] = 1
        self.states = self.feeds[1:, -UNITS:]
        self.gates, self.d_gates = allocate(steps, 4 * UNITS), allocate(4 * UNITS)
        self.written, self.kept, self.squashed = allocate(3, steps, UNITS)
        self.cell, self.d_cell = allocate(2, UNITS)


@lru_cache(maxsize=1)
def _random_multipliers(steps: int, *seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(
        0, 1 << 64, (2, steps, UNITS, 1), np.uint64
    )
