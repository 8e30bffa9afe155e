"""SetSketch (Ertl 2021, "SetSketch: Filling the Gap between MinHash and HyperLogLog").

Each set element samples an exponentially distributed arrival time for each register. A register
stores ``floor(1 - log_b(minimum time))``, clipped to 16 bits. The sketch of a union is therefore
the element-wise maximum of the sketches, and the fraction of equal registers in two sketches
approximates the Jaccard similarity of their sets.
"""

import numpy as np

from chalkline.llm.hashing import GOLDEN_RATIO_64, mix64
from chalkline.llm.ragged import RaggedArray

REGISTER_DTYPE = np.dtype("<u2")

# The paper's b and a: the logarithm base for register values, and the exponential rate.
_BASE, _RATE = 1.001, 20.0
# Grid for the likelihood search, as fractions of the maximum similarity the set sizes allow.
_SIMILARITY_GRID = np.linspace(0, 1, 101)


def sketch_sets(sets: RaggedArray, n_registers: int) -> np.ndarray:
    """Compute one row of registers per set of 64-bit hashes. An empty set gives all zeros.

    Each element's arrival times are sampled in ascending order from a Poisson process and assigned
    to random registers. Sampling stops once the element can no longer update any register of its
    set, so most elements of a large set need only one sample.
    """
    min_times = np.full((len(sets), n_registers), np.inf)
    elements = sets.values
    set_ids = sets.owners()
    last_times = np.zeros(len(sets.values))
    n_samples = 0
    while len(elements):
        sample_indices = np.arange(
            n_samples, n_samples + n_samples // 2 + 1, dtype=np.uint64
        )
        hashes = mix64(elements + (sample_indices[:, None] + 1) * GOLDEN_RATIO_64)
        gaps = np.log(((hashes >> 16).view(np.int64) + 0.5) * 2.0**-48) * (
            -1 / _RATE / n_registers
        )
        times = last_times + np.cumsum(gaps, axis=0)
        indices = set_ids * n_registers + (
            (hashes & 0xFFFF).view(np.int64) * n_registers >> 16
        )
        np.minimum.at(min_times.ravel(), indices.ravel(), times.ravel())
        active = np.flatnonzero(times[-1] < min_times.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_times = times[-1, active]
        n_samples += len(sample_indices)
    registers = np.floor(1 - np.log(min_times) / np.log(_BASE))
    return np.clip(registers, 0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def estimate_jaccard(
    sketch: np.ndarray, size: int, others: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Return the maximum-likelihood Jaccard similarity between one set and each of the others.

    Given the set sizes, the similarity determines the probabilities that a register is greater,
    smaller or equal. Using all three counts is more precise than using only the fraction of equal
    registers. All sets must be non-empty.
    """
    relative_size = (size / (size + other_sizes))[:, None]
    similarities = (
        _SIMILARITY_GRID * np.minimum(size / other_sizes, other_sizes / size)[:, None]
    )

    def compute_p_greater(size_fraction: np.ndarray) -> np.ndarray:
        exclusive = size_fraction - (1 - size_fraction) * similarities
        return -np.log1p(-exclusive * (_BASE - 1) / _BASE) / np.log(_BASE)

    p_greater = compute_p_greater(relative_size)
    p_less = compute_p_greater(1 - relative_size)
    p_equal = 1 - p_greater - p_less
    outcomes = (
        (sketch > others, p_greater),
        (sketch < others, p_less),
        (sketch == others, p_equal),
    )
    log_likelihood = sum(
        observed.sum(axis=1, keepdims=True) * np.log(np.maximum(probability, 1e-12))
        for observed, probability in outcomes
    )
    return similarities[np.arange(len(others)), log_likelihood.argmax(axis=1)]
