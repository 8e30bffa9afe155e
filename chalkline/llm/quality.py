"""Document quality scoring by the likelihood ratio between trusted documents and the raw corpus.

Unigrams and bigrams of words and punctuation are hashed into a fixed number of buckets. A single
scan counts the buckets in the full corpus and in its trusted subset, giving two multinomials (the
features of Xie et al. 2023, "Data Selection for Language Models via Importance Resampling"). A
document's score is its log-likelihood ratio per n-gram. Documents are filtered by a fixed threshold
rather than resampled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from chalkline.llm.corpus import (
    bounded_sample,
    chunked_udf,
    map_batches,
    iter_text_chunks,
    sanitize_text,
)
from chalkline.llm.hashing import (
    NON_WHITESPACE_CLASSES,
    GOLDEN_RATIO_64,
    WORD_PUNCT_CLASSES,
    hash_ngrams,
    hash_words,
)
from chalkline.llm.ragged import RaggedArray, positions_within_rows

_ASSESSMENT_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    fails_rules boolean, log_ratio double, kept boolean"""

_SYMBOLS = b"#*$%&|<>"
# Whitespace and UTF-8 continuation bytes.
_SPACE_AND_CONTINUATION_BYTES = bytes(
    b for b in range(256) if not NON_WHITESPACE_CLASSES[b] or b >> 6 == 2
)
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to be kept. ``min_log_ratio`` is in nats per n-gram."""

    min_words: int = 50
    max_repeated_percent: int = 50
    min_log_ratio: float = -0.25


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log-probability ratios of trusted text to raw text."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        trusted: DataFrame,
        buckets: int = 1 << 15,
        smoothing: float = 10.0,
        max_trusted: int = 500_000,
    ) -> Self:
        """Fit by comparing the rows of ``docs`` whose ``doc_id`` is in ``trusted`` with all rows.

        The raw counts cover every row. At most ``max_trusted`` trusted ids are sampled uniformly,
        which bounds the broadcast size and avoids shuffling the texts. Each trusted count is
        compared with its expected count under the raw distribution, with ``smoothing`` added to
        both to limit the effect of rare buckets. Null and duplicate trusted ids are ignored.
        Without trusted text every ratio is 1, and only the heuristic rules in
        :class:`QualityThresholds` reject documents.
        """
        trusted_ids = bounded_sample(
            trusted.select("doc_id").dropna().distinct(), "doc_id", max_trusted
        )
        flagged_docs = docs.select("doc_id", sanitize_text().alias("text")).join(
            broadcast(trusted_ids.withColumn("trusted", lit(1))), "doc_id", "left"
        )

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            counts = np.zeros(2 * buckets, np.int64)
            for chunk in iter_text_chunks(batches):
                bucket_offsets = chunk["trusted"].fill_null(0).to_numpy() * buckets
                for ngrams in _bucketize_ngrams(
                    RaggedArray.from_arrow(chunk["text"]), buckets
                ):
                    indices = ngrams.values + np.repeat(bucket_offsets, ngrams.lengths)
                    counts += np.bincount(indices, minlength=2 * buckets)
            indices = np.flatnonzero(counts)
            yield [indices, counts[indices]]

        partial_counts = map_batches(
            flagged_docs.drop("doc_id"), count_ngrams, "cell bigint, n bigint"
        )
        totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(2 * buckets)
        counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
        trusted_counts = counts[buckets:]
        raw_counts = counts[:buckets] + counts[buckets:]
        expected_counts = raw_counts * trusted_counts.sum() / max(raw_counts.sum(), 1)
        return cls(np.log((trusted_counts + smoothing) / (expected_counts + smoothing)))

    def assess(
        self,
        text: Column | str = "text",
        thresholds: QualityThresholds = QualityThresholds(),
    ) -> Column:
        """Return a struct with a text's quality metrics and its ``kept`` flag.

        Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
        the characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier
        line, and ``n_repeat_words`` the words covered by a repeated trigram. ``fails_rules`` flags
        a text that is too short or too repetitive; any other text is kept if its ``log_ratio`` is
        at least ``min_log_ratio``.

        Texts are never truncated. A null or empty text has all-zero metrics and is not kept. The
        result depends only on the text, so duplicate rows get identical results and empty input
        produces empty output.
        """

        def assess_chunk(chunk: pa.Array) -> pa.Array:
            metrics = _compute_metrics(chunk)
            num_words = metrics["n_words"]
            num_repeated = metrics["n_repeat_words"]
            is_repetitive = (
                100 * num_repeated > thresholds.max_repeated_percent * num_words
            )
            fails_rules = (num_words < thresholds.min_words) | is_repetitive
            log_ratio = self._log_ratio(RaggedArray.from_arrow(chunk))
            passes_filter = ~fails_rules & (log_ratio >= thresholds.min_log_ratio)
            metrics |= {
                "fails_rules": fails_rules,
                "log_ratio": log_ratio,
                "kept": passes_filter,
            }
            return pa.record_batch(metrics).to_struct_array()

        return chunked_udf(assess_chunk, _ASSESSMENT_SCHEMA, sanitize_text(text))

    def _log_ratio(self, texts: RaggedArray) -> np.ndarray:
        ngrams_by_order = _bucketize_ngrams(texts, len(self.log_ratios))
        total = sum(
            ngrams.with_values(self.log_ratios[ngrams.values]).sums()
            for ngrams in ngrams_by_order
        )
        return total / np.maximum(sum(ngrams.lengths for ngrams in ngrams_by_order), 1)


def _bucketize_ngrams(texts: RaggedArray, buckets: int) -> list[RaggedArray]:
    """Return the hash buckets of each text's unigrams and bigrams, as two separate arrays."""
    unigrams = hash_words(texts, WORD_PUNCT_CLASSES)
    return [
        ngrams.with_values(((ngrams.values >> 32) * buckets >> 32).view(np.int64))
        for ngrams in (unigrams, hash_ngrams(unigrams, 2))
    ]


def _compute_metrics(chunk: pa.Array) -> dict[str, np.ndarray]:
    words = hash_words(RaggedArray.from_arrow(chunk))
    texts = chunk.cast(pa.binary()).to_pylist()
    lines_by_doc = (
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    )
    return {
        "n_words": words.lengths,
        "word_chars": np.array(
            [len(text.translate(None, _SPACE_AND_CONTINUATION_BYTES)) for text in texts]
        ),
        "n_symbols": np.array(
            [len(text) - len(text.translate(None, _SYMBOLS)) for text in texts]
        ),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_by_doc]
        ),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_repeated_words(words: RaggedArray) -> np.ndarray:
    ngrams = hash_ngrams(words, _REPEAT_WINDOW)
    doc_idx = ngrams.owners()
    doc_ngram_keys = pd.Index(ngrams.values + doc_idx.view(np.uint64) * GOLDEN_RATIO_64)
    starts = words.offsets[doc_idx] + positions_within_rows(ngrams.lengths)
    is_repeated = np.zeros(len(words.values), bool)
    is_repeated[
        starts[doc_ngram_keys.duplicated(keep=False), None] + np.arange(_REPEAT_WINDOW)
    ] = True
    return words.with_values(is_repeated).sums()
