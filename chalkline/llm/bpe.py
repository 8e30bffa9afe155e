"""Vectorized batch BPE encoding that produces the same token ids as the ``tokenizers`` library.

The library encodes word by word, which is too slow for a corpus. This module splits a batch on
whitespace and deduplicates the pieces, then pre-tokenizes and merges each one once, in NumPy. The
library remains the source of truth for character classes and normalization. It is also the fallback
for pieces with context-dependent normalization and for unsupported tokenizer configs.

Token ids are passed between steps as *packed ids*: binary values of little-endian uint32s.
"""

import json
import os
import re
import sys
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from chalkline.llm.hashing import NON_WHITESPACE_CLASSES, translate_bytes
from chalkline.llm.merges import TOKEN_ID_DTYPE, MergeTable
from chalkline.llm.ragged import RaggedArray
from chalkline.sources import storage

# Larger chunks have a higher share of repeated words, so deduplication saves more work.
ENCODING_CHUNK_BYTES = 1 << 23

_UNSEEN, _LETTER, _DIGIT, _MARK, _SPACE, _CONTEXTUAL = range(6)
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# The two supported (normalizer, pre-tokenizer) configs, as serialized in tokenizer files.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_SPACE_PRESERVING_CONFIG = (None, _BYTE_LEVEL | {"use_regex": True})
_WORD_PATTERN = "|".join([*_CONTRACTIONS, r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"])
_SPACE_DROPPING_CONFIG = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            _BYTE_LEVEL | {"use_regex": False},
        ],
    },
)


def read_tokenizer(spark: SparkSession, name: str, directory: str | None = None) -> str:
    """Read a ``tokenizers`` file as a JSON definition that operators send to their tasks.

    ``directory`` is a local path or a URI such as ``hdfs://``, and defaults to ``$TOKENIZER_DIR``.
    """
    path = f"{directory or os.environ['TOKENIZER_DIR']}/{name}"
    uri = path if "://" in path else f"file://{os.path.abspath(path)}"
    return json.dumps(storage.read_json(spark, uri))


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> "BatchEncoder":
    """Return the encoder for a tokenizer definition, cached on each worker across tasks."""
    return BatchEncoder(definition)


class BatchEncoder:
    """Batched ``Tokenizer.encode(text, add_special_tokens=False)``; no padding or truncation."""

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        config = json.loads(definition)
        added_tokens = config["added_tokens"]
        pipeline = config["normalizer"], config["pre_tokenizer"]
        self.specials = {
            token["content"].encode(): token["id"] for token in added_tokens
        }
        self.keeps_spaces = pipeline == _SPACE_PRESERVING_CONFIG
        options = ("single_word", "lstrip", "rstrip", "normalized")
        no_options = not any(
            token[option] for token in added_tokens for option in options
        )
        is_supported = no_options and pipeline in (
            _SPACE_PRESERVING_CONFIG,
            _SPACE_DROPPING_CONFIG,
        )
        self.merges = MergeTable.from_model(config["model"]) if is_supported else None
        self._classes = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)
        self._normal_forms = np.arange(sys.maxunicode + 1, dtype="<u4")

    def encode(
        self,
        texts: pa.Array,
        merge_fn: Callable[[RaggedArray], RaggedArray] | None = None,
    ) -> RaggedArray:
        """Return each text's token ids. If given, ``merge_fn`` replaces the merge table."""
        if self.merges is None:
            return self._by_library(texts)
        pieces, piece_indices = self.distinct_pieces(texts)
        words, word_offsets, fallback_indices = self.words(pieces)
        ids = (merge_fn or self.merges.apply)(words).joined(word_offsets)
        ids = ids.replaced(
            fallback_indices, self._by_library(pieces.take(fallback_indices))
        )
        return ids.take(piece_indices.values).joined(piece_indices.offsets)

    def distinct_pieces(self, texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
        """Split and dictionary-encode the texts, returning distinct pieces and per-text indices.

        Splits occur around special tokens and at the start of each whitespace run. No word spans
        such a boundary, and the text after it cannot affect the words before it.
        """
        rows = RaggedArray.from_arrow(texts)
        data = rows.values
        non_whitespace = translate_bytes(rows.values, NON_WHITESPACE_CLASSES)
        is_boundary = np.zeros(len(data) + 1, bool)
        np.less(non_whitespace[1:], non_whitespace[:-1], out=is_boundary[1:-1])
        # Non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
        is_boundary[2:-1] &= data[:-2] != 0xC2
        is_boundary[3:-1] &= (data[:-3] & 0xFC) != 0xE0
        for start, end in self._special_spans(rows):
            is_boundary[start:end] = False
            is_boundary[[start, end]] = True
        is_boundary[rows.offsets] = True
        offsets = np.flatnonzero(is_boundary)
        pieces = RaggedArray(data, offsets).to_arrow().dictionary_encode()
        indices = RaggedArray(
            pieces.indices.to_numpy(), np.searchsorted(offsets, rows.offsets)
        )
        return pieces.dictionary, indices

    def words(self, pieces: pa.Array) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
        """Return the normalized words, each piece's word offset, and the fallback piece indices.

        Fallback pieces are special tokens or contain a character whose normalization depends on
        context. Their words should be ignored.
        """
        raw = RaggedArray.from_arrow(pieces)
        codepoints = np.frombuffer(
            raw.values.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        lengths = pc.utf8_length(pieces.view(pa.large_string())).to_numpy()
        classes = self._classify(codepoints)
        chars = RaggedArray.from_lengths(self._normal_forms[codepoints], lengths)

        is_special = pc.is_in(pieces, pa.array(list(self.specials), pieces.type))
        is_contextual = chars.where(classes == _CONTEXTUAL).lengths > 0
        fallback_indices = np.flatnonzero(
            is_contextual | is_special.to_numpy(zero_copy_only=False)
        )

        is_start = self._word_starts(chars, classes)
        if not self.keeps_spaces:
            chars = chars.where(classes != _SPACE)
            is_start = is_start[classes != _SPACE]
        data = np.frombuffer(
            chars.values.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        starts = np.flatnonzero(is_start)
        offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80)[starts], len(data))
        return (
            RaggedArray(data, offsets),
            np.searchsorted(starts, chars.offsets),
            fallback_indices,
        )

    def _word_starts(self, chars: RaggedArray, classes: np.ndarray) -> np.ndarray:
        """Return a mask of the characters that start a match of the pre-tokenizer regex."""
        count = len(classes)
        codepoints = np.append(chars.values, np.zeros(3, "<u4"))
        is_piece_start = np.zeros(count + 3, bool)
        is_piece_start[chars.offsets] = True
        is_start = is_piece_start.copy()
        is_start[1:count] |= classes[1:] != classes[:-1]
        if self.keeps_spaces:
            # Split off the last whitespace character before a word; a plain space joins that word.
            is_space = classes == _SPACE
            last_spaces = np.flatnonzero(
                is_space[:-1] & ~is_space[1:] & ~is_piece_start[1:count]
            )
            is_start[last_spaces] = True
            is_start[last_spaces[codepoints[last_spaces] == ord(" ")] + 1] = False
        else:
            is_start[:count] |= classes == _DIGIT
        apostrophes = np.flatnonzero(is_start & (codepoints == ord("'")))
        for contraction in _CONTRACTIONS:
            pos = apostrophes
            for offset, letter in enumerate(contraction[1:], 1):
                pos = pos[
                    (codepoints[pos + offset] == ord(letter))
                    & ~is_piece_start[pos + offset]
                ]
            is_start[pos + 1], is_start[pos + len(contraction)] = False, True
        return is_start[:count]

    def _classify(self, codepoints: np.ndarray) -> np.ndarray:
        classes = self._classes[codepoints]
        uncached = np.unique(codepoints[classes == _UNSEEN]).tolist()
        for cp in uncached:
            self._classes[cp], self._normal_forms[cp] = self._ask_library(chr(cp))
        return self._classes[codepoints] if uncached else classes

    def _ask_library(self, char: str) -> tuple[int, int]:
        """Return a character's class and normalized code point according to ``tokenizers``."""
        normalized = char
        if self.library.normalizer:
            normalized = self.library.normalizer.normalize_str(char)
            # Marks, Hangul jamo and unassigned code points may compose with the previous character.
            may_compose = unicodedata.category(char) in ("Mn", "Mc", "Me", "Cn")
            if may_compose or "\u1100" <= char <= "\u11ff" or len(normalized) != 1:
                return _CONTEXTUAL, ord(char)
        split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        probes = {_LETTER: "a", _DIGIT: "1", _MARK: "!"}
        matches = (
            kind
            for kind, probe in probes.items()
            if len(split(probe + normalized)) == 1
        )
        return next(matches, _SPACE), ord(normalized)

    def _special_spans(self, texts: RaggedArray) -> list[tuple[int, int]]:
        data = texts.values.tobytes()
        present = sorted(
            (token for token in self.specials if token in data), key=len, reverse=True
        )
        if not present:
            return []
        pattern = re.compile(b"|".join(map(re.escape, present)))
        text_spans = zip(texts.offsets[:-1], texts.offsets[1:], strict=True)
        return [
            match.span()
            for span in text_spans
            for match in pattern.finditer(data, *span)
        ]

    def _by_library(self, texts: pa.Array) -> RaggedArray:
        strings = texts.cast(pa.large_string()).to_pylist()
        ids = [
            self.library.encode(text, add_special_tokens=False).ids for text in strings
        ]
        return RaggedArray.from_rows(ids, TOKEN_ID_DTYPE)


def append_end_id(ids: RaggedArray, eos_id: int) -> RaggedArray:
    """Append ``eos_id`` to each row of token ids."""
    return RaggedArray.from_lengths(
        np.insert(ids.values, ids.offsets[1:], eos_id), ids.lengths + 1
    )
