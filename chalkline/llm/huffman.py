"""Length-limited canonical Huffman coding, with bitstreams that can be decoded from checkpoints."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from chalkline.llm.merges import TOKEN_ID_DTYPE
from chalkline.llm.ragged import lengths_to_offsets

# A code must fit in a byte-aligned 32-bit read, even if it starts at the last bit of a byte.
_MAX_CODE_LENGTH = 25


@dataclass(frozen=True)
class HuffmanCode:
    """Codebook stored as a code length per token id (0 if unused). Codes ascend by (length, id)."""

    lengths: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, max_bits: int) -> Self:
        """Build optimal codes of at most ``max_bits`` bits from the counts, using package-merge."""
        used_ids = np.flatnonzero(counts)
        if not len(used_ids) <= 1 << max_bits <= 1 << _MAX_CODE_LENGTH:
            raise ValueError(
                f"{len(used_ids)} ids cannot be coded with a limit of {max_bits} bits."
            )
        used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
        weights, leaves_by_level = counts[:0], []
        for _ in range(max_bits):
            weights = np.append(counts[used_ids], weights[:-1:2] + weights[1::2])
            order = np.argsort(weights, kind="stable")
            weights = weights[order]
            leaves_by_level.append(order < len(used_ids))

        lengths = np.zeros(len(counts), np.uint8)
        num_selected = max(2 * len(used_ids) - 2, 1)
        for is_leaf in reversed(leaves_by_level):
            num_leaves = is_leaf[:num_selected].sum()
            lengths[used_ids[:num_leaves]] += 1
            num_selected = 2 * (num_selected - num_leaves)
        return cls(lengths)

    def encode(self, ids: np.ndarray, interval: int) -> tuple[bytes, np.ndarray]:
        """Encode one or more ids, MSB first. Return the bytes and each interval's bit offset."""
        lengths = self.lengths[ids]
        offsets = lengths_to_offsets(lengths)
        starts = offsets[:-1]
        # Each code fits in a 64-bit window aligned to the 32-bit word in which it starts.
        shifted_codes = self._codes[ids] << (64 - lengths - (starts & 31)).view(
            np.uint64
        )
        first_in_word = np.flatnonzero(np.diff(starts >> 5, prepend=-1))
        windows = np.bitwise_or.reduceat(shifted_codes, first_in_word)
        words = np.append(windows >> 32, np.uint64(0))
        words[1:] |= windows & 0xFFFFFFFF
        return (
            words.astype(">u4").tobytes()[: (offsets[-1] + 7) // 8],
            starts[::interval],
        )

    def decode(self, data: bytes, checkpoints: np.ndarray, interval: int) -> np.ndarray:
        """Decode ``interval`` ids per checkpoint. Ids past the end of the stream are undefined.

        All intervals are decoded in lockstep, with one table lookup per id.
        """
        max_bits, table = self._table
        padded = data + bytes(4 * interval + 4)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        offsets = checkpoints.astype(np.int64)
        entries = np.empty((interval, len(offsets)), table.dtype)
        for row in entries:
            row[:] = table[
                windows[offsets >> 3] >> 32 - max_bits - (offsets & 7) & len(table) - 1
            ]
            offsets += row & 31
        return (entries.T >> 5).astype(TOKEN_ID_DTYPE).ravel()

    @cached_property
    def _ranges(self) -> tuple[int, np.ndarray, np.ndarray]:
        """Maximum code length, ids in code order, and the number of decode table entries per id."""
        used_ids = np.flatnonzero(self.lengths)
        ids = used_ids[np.argsort(self.lengths[used_ids], kind="stable")]
        max_bits = int(self.lengths.max())
        return max_bits, ids, 1 << max_bits - self.lengths[ids].astype(np.int64)

    @cached_property
    def _codes(self) -> np.ndarray:
        _, ids, spans = self._ranges
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[ids] = lengths_to_offsets(spans)[:-1] // spans
        return codes

    @cached_property
    def _table(self) -> tuple[int, np.ndarray]:
        """Maximum code length and the decode lookup table.

        The table maps each bit pattern of that length to ``32 * id + length`` of its leading code.
        """
        max_bits, ids, spans = self._ranges
        entries = np.repeat(ids << 5 | self.lengths[ids], spans).astype(np.uint32)
        return max_bits, np.resize(entries, 1 << max_bits)
