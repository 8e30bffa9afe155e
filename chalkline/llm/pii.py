"""PII detection by weak supervision, without hand-labelled spans.

High-recall patterns generate candidate spans, and regex, gazetteer and context labelers vote on
each. Spark counts the vote patterns across the corpus. Expectation-maximisation then uses labeler
agreement to estimate each labeler's reliability and each pattern's PII probability (Dawid and Skene
1979). These soft labels train a logistic classifier, which also uses span shape and context words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, inline, lit

from chalkline.llm.corpus import chunked_udf, checkpoint, hash_to_uniform, sanitize_text
from chalkline.llm.logistic import fit_logistic, sigmoid
from chalkline.llm.pii_labelers import (
    DETECTORS,
    FEATURE_BUCKETS,
    LABELERS,
    Candidate,
    find_candidates,
)
from chalkline.llm.ragged import RaggedArray
from chalkline.llm.spans import mask_spans

_EVIDENCE_TYPE = "array<struct<detector: int, votes: array<int>, features: array<int>>>"
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, certain: boolean, probability: double>>"

# Label model priors, and their strength as a pseudo-count of candidates.
_PRIOR_RELIABILITY = 0.8
_PRIOR_SHARE = 0.3
_PRIOR_WEIGHT = 20


@dataclass(frozen=True)
class LabelModel:
    """The accuracy of each labeler when it does not abstain, and the precision of each detector."""

    reliabilities: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(
        cls,
        detectors: np.ndarray,
        votes: np.ndarray,
        counts: np.ndarray,
        steps: int = 100,
    ) -> Self:
        """Fit by expectation-maximisation over the distinct vote patterns and their counts."""
        priors = np.full(len(DETECTORS), _PRIOR_SHARE)
        model = cls(np.full(votes.shape[1], _PRIOR_RELIABILITY), priors)
        num_votes = counts @ (votes != 0)
        num_candidates = np.bincount(detectors, counts, len(DETECTORS))
        for _ in range(steps):
            expected_positives = counts * sigmoid(model.log_odds(detectors, votes))
            correct_votes = expected_positives @ (votes > 0) + (
                counts - expected_positives
            ) @ (votes < 0)
            detector_positives = np.bincount(
                detectors, expected_positives, len(DETECTORS)
            )
            model = cls(
                (correct_votes + _PRIOR_WEIGHT * _PRIOR_RELIABILITY)
                / (num_votes + _PRIOR_WEIGHT),
                (detector_positives + _PRIOR_WEIGHT * _PRIOR_SHARE)
                / (num_candidates + _PRIOR_WEIGHT),
            )
        return model

    def log_odds(self, detectors: np.ndarray, votes: np.ndarray) -> np.ndarray:
        """Return the log-odds that each candidate is PII."""
        return _logit(self.shares)[detectors] + votes @ _logit(self.reliabilities)


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic classifier over detectors, votes and hashed features, trained on a label model."""

    weights: np.ndarray
    bias: float
    label_model: LabelModel

    @classmethod
    def fit(cls, docs: DataFrame, max_examples: int = 100_000) -> Self:
        """Train on the ``text`` column of ``docs``; other columns are ignored.

        The label model uses every candidate, since the number of vote patterns is bounded. The
        classifier trains on a weighted sample of at most ``max_examples`` candidates, plus
        synthetic single-vote examples scored by the label model, so it is defined for empty input.
        """

        def extract_evidence(texts: pa.Array) -> list:
            return [
                [(c.detector, c.votes, c.features) for c in candidates]
                for candidates in _generate_candidates(texts)
            ]

        evidence = docs.select(
            inline(chunked_udf(extract_evidence, _EVIDENCE_TYPE, sanitize_text()))
        )
        evidence_counts = checkpoint(evidence.groupBy(*evidence.columns).count())
        patterns = evidence_counts.groupBy("detector", "votes").agg(
            F.sum("count").alias("count")
        )
        patterns = patterns.orderBy("detector", "votes").toArrow()
        label_model = LabelModel.fit(
            *_extract_votes(patterns), patterns["count"].to_numpy()
        )

        sample = _weighted_sample(evidence_counts, max_examples).toArrow()
        examples = pa.concat_tables(
            [sample, _build_single_vote_examples(sample.schema)]
        )
        rows = zip(
            *(examples[name].to_pylist() for name in evidence.columns), strict=True
        )
        features = RaggedArray.from_rows(
            [_feature_indices(*example) for example in rows], np.int64
        )
        weights, bias = fit_logistic(
            features,
            amounts=np.ones(len(features.values)),
            targets=sigmoid(label_model.log_odds(*_extract_votes(examples))),
            example_weights=examples["count"].to_numpy(),
            penalties=np.repeat(
                [1.0, 0.01], [FEATURE_BUCKETS, len(DETECTORS) + 2 * len(LABELERS)]
            ),
        )
        return cls(weights, bias, label_model)

    def spans(self, text: Column | str = "text", threshold: float = 0.5) -> Column:
        """Return the PII spans in a text, each with ``kind``, ``certain`` and ``probability``.

        Valid e-mail addresses, IP addresses, card numbers and international phone numbers are
        ``certain`` and always reported. Any other span must score at least ``threshold`` and not
        be contained in a certain span. Spans are sorted by start, then by ``DETECTORS`` order.

        Texts are never truncated, and a null or empty text has no spans. The result depends only
        on the text, so duplicate rows get identical results and empty input produces empty output.
        """

        def filter_candidates(candidates: list[Candidate]) -> Iterator[tuple]:
            certain_end = 0
            for span in candidates:
                indices = _feature_indices(span.detector, span.votes, span.features)
                probability = float(sigmoid(self.bias + self.weights[indices].sum()))
                if span.certain or (
                    probability >= threshold and span.end > certain_end
                ):
                    yield DETECTORS[
                        span.detector
                    ].kind, span.start, span.end, span.certain, probability
                certain_end = max(certain_end, span.end * span.certain)

        def detect_spans(texts: pa.Array) -> list:
            return [
                list(filter_candidates(candidates))
                for candidates in _generate_candidates(texts)
            ]

        return chunked_udf(detect_spans, _SPANS_TYPE, sanitize_text(text))

    def redact(self, text: Column, placeholder: str = "[PII]") -> Column:
        """Replace PII spans with ``placeholder``. Nulls and texts without spans are unchanged."""
        return mask_spans(text, self.spans(text), placeholder)


def _generate_candidates(texts: pa.Array) -> list[list[Candidate]]:
    """Return each text's sorted candidates. A detector runs only on texts matching its trigger."""
    rows_by_trigger = {
        trigger: pc.indices_nonzero(
            pc.match_substring_regex(texts, trigger)
        ).to_pylist()
        for trigger in {detector.trigger for detector in DETECTORS}
    }
    candidates_by_row = [[] for _ in range(len(texts))]
    for detector_index, detector in enumerate(DETECTORS):
        for row in rows_by_trigger[detector.trigger]:
            candidates_by_row[row].extend(
                find_candidates(texts[row].as_py(), detector_index)
            )
    return [sorted(candidates) for candidates in candidates_by_row]


def _weighted_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows in proportion to ``count``, reweighting it to compensate."""
    min_weight = 2 * (df.agg(F.sum("count")).first()[0] or 0) / max_rows
    priority = hash_to_uniform(*df.drop("count").columns) / col("count")
    sample = (
        df.where(priority * min_weight < 1)
        .orderBy(priority, *df.columns)
        .limit(max_rows)
    )
    return sample.withColumn("count", greatest("count", lit(min_weight)))


def _extract_votes(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    votes = table["votes"].combine_chunks().flatten().to_numpy()
    return table["detector"].to_numpy(), votes.reshape(-1, len(LABELERS))


def _build_single_vote_examples(schema: pa.Schema) -> pa.Table:
    votes = [
        sign * row for sign in (1, -1) for row in np.eye(len(LABELERS), dtype=np.int32)
    ]
    examples = [
        {"detector": detector, "votes": vote, "features": [], "count": 1}
        for detector in range(len(DETECTORS))
        for vote in votes
    ]
    return pa.Table.from_pylist(examples, schema)


def _feature_indices(
    detector: int, votes: tuple[int, ...], features: tuple[int, ...]
) -> list[int]:
    vote_offset = FEATURE_BUCKETS + len(DETECTORS)
    vote_indices = [
        vote_offset + 2 * labeler + (vote > 0)
        for labeler, vote in enumerate(votes)
        if vote
    ]
    return [*features, FEATURE_BUCKETS + detector, *vote_indices]


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
