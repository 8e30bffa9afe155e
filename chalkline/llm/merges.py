"""Exact byte-pair encoding (BPE) merges: lowest-rank pair first, leftmost on ties."""

import heapq
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pandas as pd

from chalkline.llm.ragged import RaggedArray

TOKEN_ID_DTYPE = np.dtype("<u4")

# Words up to this many bytes are batched into matrices; longer ones are merged individually with a heap.
_MAX_MATRIX_WORD_LENGTH = 64


def byte_symbols() -> list[str]:
    """Return the vocabulary character for each byte, remapping space and non-printable bytes."""
    substitutes = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in characters
    ]


@dataclass(frozen=True)
class MergeTable:
    """Token ids for word-internal and word-final bytes, plus merge pairs and their ids by rank."""

    inner_ids: np.ndarray
    final_ids: np.ndarray
    pairs: pd.Index
    merged_ids: np.ndarray

    @classmethod
    def from_model(cls, model: dict) -> Self | None:
        """Build a table from a tokenizer's ``model``; return None unless it is plain BPE over all bytes."""
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get("type") != "BPE" or any(
            model.get(option) for option in unsupported_options
        ):
            return None
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        inner, final = (
            [vocab.get(symbol + suffix) for symbol in byte_symbols()]
            for suffix in ("", word_suffix)
        )
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        if None in inner + final or not pairs.is_unique:
            return None
        merged_ids = np.array(
            [vocab[left + right] for left, right in merges], TOKEN_ID_DTYPE
        )
        return cls(
            np.array(inner, TOKEN_ID_DTYPE),
            np.array(final, TOKEN_ID_DTYPE),
            pairs,
            merged_ids,
        )

    def apply(self, words: RaggedArray) -> RaggedArray:
        """Encode each word's bytes as token ids. Words must be non-empty.

        Words of equal length are batched into a matrix, and one pair is merged per word. Merged
        words are one token shorter and carry over to the next matrix, so each length is processed
        only once.
        """
        ids = self.inner_ids[words.values]
        last_positions = words.offsets[1:] - 1
        ids[last_positions] = self.final_ids[words.values[last_positions]]
        initial_ranks = self._ranks(ids[:-1], ids[1:])
        lengths = words.lengths

        long_indices = np.flatnonzero(lengths > _MAX_MATRIX_WORD_LENGTH)
        long_tokens = [
            self._merge_one(row.tolist())
            for row in words.with_values(ids).take(long_indices)
        ]
        result_indices = [long_indices]
        results = [RaggedArray.from_rows(long_tokens, TOKEN_ID_DTYPE)]

        word_indices = long_indices[:0]
        symbols = ids[:0]
        ranks = initial_ranks[:0]
        for width in range(min(lengths.max(initial=0), _MAX_MATRIX_WORD_LENGTH), 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            positions = words.offsets[new_indices, None] + np.arange(width)
            word_indices = np.append(word_indices, new_indices)
            symbols = np.append(symbols, ids[positions]).reshape(
                len(word_indices), width
            )
            ranks = np.append(ranks, initial_ranks[positions[:, :-1]]).reshape(
                len(word_indices), width - 1
            )
            done, merged = self._merge_best(symbols, ranks)
            result_indices.append(word_indices[done])
            results.append(
                RaggedArray.from_lengths(
                    symbols[done].ravel(), np.full(done.sum(), width)
                )
            )
            word_indices, (symbols, ranks) = word_indices[~done], merged

        order = np.empty(len(words), np.int64)
        order[np.concatenate(result_indices)] = np.arange(len(words))
        return RaggedArray.concatenate(results).take(order)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the maximum uint32 value if it has no merge rule."""
        return self.pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.uint32
        )

    def _merge_best(
        self, symbols: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, tuple]:
        """Merge the lowest-rank pair in each row.

        Returns a mask of the rows with nothing to merge, and the flattened symbols and ranks of
        the other rows after merging.
        """
        num_rows, num_pairs = ranks.shape
        if not num_pairs:
            return np.ones(num_rows, bool), (symbols[:0], ranks[:0])
        best_pos = ranks.argmin(axis=1)
        best_ranks = ranks.ravel()[np.arange(num_rows) * num_pairs + best_pos]
        done = best_ranks >= len(self.pairs)
        active_rows = np.flatnonzero(~done)
        best_pos, new_ids = (
            best_pos[active_rows],
            self.merged_ids[best_ranks[active_rows]],
        )

        def drop_merge_position(matrix: np.ndarray) -> np.ndarray:
            keep = np.repeat(~done, matrix.shape[1])
            keep[active_rows * matrix.shape[1] + best_pos] = False
            return matrix.ravel()[keep]

        symbols = drop_merge_position(symbols)
        ranks = drop_merge_position(ranks)
        row_idx = np.arange(len(active_rows))
        symbol_idx = row_idx * num_pairs + best_pos
        pair_idx = row_idx * (num_pairs - 1) + best_pos
        symbols[symbol_idx] = new_ids
        left_rows = np.flatnonzero(best_pos > 0)
        right_rows = np.flatnonzero(best_pos < num_pairs - 1)
        ranks[pair_idx[left_rows] - 1] = self._ranks(
            symbols[symbol_idx[left_rows] - 1], new_ids[left_rows]
        )
        ranks[pair_idx[right_rows]] = self._ranks(
            new_ids[right_rows], symbols[symbol_idx[right_rows] + 1]
        )
        return done, (symbols, ranks)

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.pairs.tolist())}

    def _merge_one(self, ids: list[int | None]) -> list[int]:
        """Merge a single word of any length in O(n log n), using a linked list and a heap."""
        size = len(ids)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))

        def get_rank(pos: int) -> int | None:
            if pos < 0 or ids[pos] is None or next_pos[pos] == size:
                return None
            return self._rank_of_pair.get(ids[pos] << 32 | ids[next_pos[pos]])

        heap = sorted(
            (rank, pos) for pos in range(size) if (rank := get_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank == get_rank(pos):
                removed_pos = next_pos[pos]
                ids[pos], ids[removed_pos] = int(self.merged_ids[rank]), None
                next_pos[pos], prev_pos[next_pos[removed_pos]] = (
                    next_pos[removed_pos],
                    pos,
                )
                for changed_pos in (prev_pos[pos], pos):
                    if (rank := get_rank(changed_pos)) is not None:
                        heapq.heappush(heap, (rank, changed_pos))
        return [token_id for token_id in ids if token_id is not None]
