"""Vectorized 64-bit hashing of words and word n-grams in batches of UTF-8 text."""

import numpy as np

from chalkline.llm.ragged import RaggedArray, positions_within_rows

# SplitMix64 increment and multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Byte-to-class lookup tables. A word is a run of bytes with the same nonzero class.
NON_WHITESPACE_CLASSES = bytes(not bytes([byte]).isspace() for byte in range(256))
WORD_PUNCT_CLASSES = bytes(
    2 if byte > 127 or bytes([byte]).isalnum() else NON_WHITESPACE_CLASSES[byte]
    for byte in range(256)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def hash_words(
    texts: RaggedArray, class_table: bytes = NON_WHITESPACE_CLASSES
) -> RaggedArray:
    """Return the word hashes of each text, in order."""
    classes = translate_bytes(texts.values, class_table)
    is_boundary = np.ones(len(classes) + 1, bool)
    np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(classes[boundaries[:-1]] != 0)
    starts = boundaries[word_indices]
    hashes = _hash_spans(texts.values, starts, boundaries[word_indices + 1] - starts)
    return RaggedArray(hashes, np.searchsorted(starts, texts.offsets))


def hash_ngrams(
    words: RaggedArray, ngram_size: int, keep_short: bool = False
) -> RaggedArray:
    """Return the word n-gram hashes of each text, in order.

    With ``keep_short``, a non-empty text with fewer than ``ngram_size`` words yields one n-gram.
    """
    lengths = words.lengths
    num_words = len(words.values)
    remaining = np.repeat(words.offsets[1:], lengths) - np.arange(num_words)
    hashes = words.values.copy()
    for offset in range(1, ngram_size):
        hashes *= GOLDEN_RATIO_64
        hashes[:-offset] += words.values[offset:] * (remaining[:-offset] > offset)
    is_valid = remaining >= ngram_size
    is_valid[words.offsets[:-1][lengths > 0]] |= keep_short
    return words.with_values(mix64(hashes)).where(is_valid)


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each span by summing its mixed 8-byte blocks, salting all but the first by offset."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    block_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(block_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_spans = np.flatnonzero(lengths > 8)
    num_extra = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, num_extra)
    offsets = 8 * positions_within_rows(num_extra) + 8
    blocks = (
        block_view[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    salted = mix64(mix64(blocks) + offsets.view(np.uint64) * GOLDEN_RATIO_64)
    hashes[long_spans] += RaggedArray.from_lengths(salted, num_extra).sums()
    return mix64(hashes + lengths.view(np.uint64) * GOLDEN_RATIO_64)
