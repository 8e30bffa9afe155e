"""A minimal acyclic finite-state transducer from words to token ids, stored as one arc table.

A word's token ids are the concatenated outputs of the arcs on its path. Outputs are pushed towards
the start state and equivalent states are then merged, so words share both prefixes and suffixes
(Mihov and Maurel 2001, "Direct Construction of Minimal Acyclic Subsequential Transducers").
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from os.path import commonprefix
from typing import Self

import numpy as np
import pyarrow as pa

from chalkline.llm.merges import TOKEN_ID_DTYPE
from chalkline.llm.ragged import RaggedArray

# An arc label is either a byte value or the end-of-word marker.
_END, _LABELS = 256, 257


@dataclass(frozen=True)
class Transducer:
    """An arc table sorted by the key ``state * 257 + label``. The start state is numbered last."""

    keys: np.ndarray
    targets: np.ndarray
    outputs: RaggedArray

    @classmethod
    def compile(cls, ids_by_word: Mapping[bytes, Sequence[int]]) -> Self:
        """Build the minimal transducer that accepts exactly the given words."""
        state_ids: dict[tuple, int] = {}

        def build_state(words: list[bytes], depth: int) -> tuple[int, tuple]:
            """Return the state reached after ``depth`` bytes and the common output prefix."""
            arcs = []
            for label, group in groupby(words, lambda word: word[depth : depth + 1]):
                if label:
                    arcs.append((label[0], *build_state(list(group), depth + 1)))
                else:
                    arcs.append((_END, 0, tuple(ids_by_word[words[0]])))
            prefix = commonprefix([ids for _, _, ids in arcs]) if depth else ()
            state = tuple(
                sorted(
                    (label, target, ids[len(prefix) :]) for label, target, ids in arcs
                )
            )
            return state_ids.setdefault(state, len(state_ids)), prefix

        build_state(sorted(ids_by_word), 0)
        arcs = [
            (state_id, *arc)
            for state_id, state in enumerate(state_ids)
            for arc in state
        ]
        return cls(
            np.array(
                [state_id * _LABELS + label for state_id, label, _, _ in arcs], np.int64
            ),
            np.array([target for _, _, target, _ in arcs], np.int64),
            RaggedArray.from_rows([ids for *_, ids in arcs], TOKEN_ID_DTYPE),
        )

    @classmethod
    def memory_map(cls, path: str) -> Self:
        """Memory-map a :meth:`to_bytes` file so that all processes on a host share its pages."""
        arcs = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        outputs = RaggedArray.from_arrow(arcs["output"], TOKEN_ID_DTYPE)
        return cls(arcs["key"].to_numpy(), arcs["target"].to_numpy(), outputs)

    def to_bytes(self) -> bytes:
        """Serialize the arcs as an uncompressed Arrow IPC file."""
        columns = {
            "key": self.keys,
            "target": self.targets,
            "output": self.outputs.to_arrow(),
        }
        arcs = pa.record_batch(columns)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, arcs.schema) as writer:
            writer.write(arcs)
        return sink.getvalue().to_pybytes()

    def look_up(self, words: RaggedArray) -> tuple[np.ndarray, RaggedArray]:
        """Return a mask of accepted words and each word's token ids (empty if rejected).

        The traversal is vectorized: each iteration advances all active words by one arc.
        """
        accepted = np.zeros(len(words), bool)
        labels = np.insert(words.values.astype(np.int16), words.offsets[1:], _END)
        paths = RaggedArray.from_lengths(
            np.zeros(len(labels), np.int64), words.lengths + 1
        )
        active = np.arange(len(words) if len(self.keys) else 0)
        offsets = paths.offsets[active]
        states = np.repeat(self.keys[-1:] // _LABELS, len(active))
        while len(active):
            lookup_keys = states * _LABELS + labels[offsets]
            arcs = np.searchsorted(self.keys[:-1], lookup_keys)
            paths.values[offsets] = arcs
            matched = self.keys[arcs] == lookup_keys
            at_end = labels[offsets] == _END
            accepted[active[matched & at_end]] = True
            pending = np.flatnonzero(matched & ~at_end)
            active = active[pending]
            offsets = offsets[pending] + 1
            states = self.targets[arcs[pending]]
        accepted_paths = paths.where(np.repeat(accepted, paths.lengths))
        return accepted, self.outputs.take(accepted_paths.values).joined(
            accepted_paths.offsets
        )
