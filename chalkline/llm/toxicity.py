"""Toxicity scoring with a weighted lexicon learned from labelled documents.

Text is normalized to undo obfuscation such as leetspeak (``1d10t``) and Cyrillic homoglyphs.
A single Aho-Corasick pass then matches all terms and exception phrases. Matches inside an exception
phrase are ignored, and the weights of the remaining matches are summed per hundred words.
"""

import re
import unicodedata
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from typing import Self

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    least,
    lit,
    xxhash64,
)

from chalkline.llm.corpus import bounded_sample, chunked_udf, checkpoint, sanitize_text
from chalkline.llm.logistic import fit_logistic, sigmoid
from chalkline.llm.ragged import RaggedArray

# Allowlist of harmless phrases containing a word that is an insult on its own.
EXCEPTION_PHRASES = (
    "clown fish",
    "dumb luck",
    "garbage collection",
    "garbage collector",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash can",
)

# Each group is a Latin letter followed by its Cyrillic, Greek and phonetic homoglyphs.
_HOMOGLYPHS = "aаαɑ bвβ cсϲ dԁ eеε gɡ hнһ iіιı jј kкκ lӏ mмμ nη oоο pрρ qԛ sѕ tтτ uυ vν wԝω xхχ yуγ zζ"
_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, *glyphs in _HOMOGLYPHS.split() for glyph in glyphs
}

# Added to every word count so that a single match cannot dominate the score of a very short text.
_EXTRA_WORDS = 50
_STEM_LENGTHS = (5, 6, 7)
# Pseudo-count that smooths each term towards the corpus base rate, and the per-text count cap.
_PRIOR_OCCURRENCES, _MOST_PER_TEXT = 4, 3
_NON_TOXIC_BIAS = -4.0


def _build_translation_table(substitutes: bytes, letters: bytes) -> bytes:
    """Build a byte table mapping substitutes to letters, other non-alphanumeric ASCII to spaces."""
    table = bytes.maketrans(substitutes, letters)
    return bytes(
        byte if byte > 127 or bytes([byte]).isalnum() else 32 for byte in table
    )


_DIGIT_TRANSLATION = _build_translation_table(b"0134578", b"oieastb")
_SYMBOL_TRANSLATION = _build_translation_table(b"0134578@$!", b"oleastbasi")
_BEYOND_LATIN_1 = re.compile("[^\x00-\x7f\xdf-\xf6\xf8-\xff]+")
_NUMBER = re.compile(rb"[0-9](?<![a-z0-9\x80-\xff].)[0-9]*+(?![a-z\x80-\xff])")


def normalize_variants(text: str) -> list[bytes]:
    """Return the text's deobfuscated variants as lower-case, single-spaced UTF-8.

    Accents are preserved because they distinguish words. ``$``, ``@`` and ``!`` may be punctuation
    or letters, and ``1`` may be ``i`` or ``l``, so a text with any of them gets a second variant.
    """
    text = text.lower()
    if not text.isascii() and _BEYOND_LATIN_1.search(text):
        text = unicodedata.normalize("NFKC", text).lower()
        text = _BEYOND_LATIN_1.sub(
            lambda match: "".join(map(_normalize_character, match[0])), text
        )
    data = text.encode()
    if any(digit in data for digit in b"0134578"):
        # Standalone numbers are not leetspeak, so replace them with 2, which maps to no letter.
        data = _NUMBER.sub(b"2", data)
    tables = [
        _DIGIT_TRANSLATION,
        *[_SYMBOL_TRANSLATION] * any(byte in data for byte in b"1@$!"),
    ]
    return [b" ".join(data.translate(table).split()) for table in tables]


@cache
def _normalize_character(character: str) -> str:
    category = unicodedata.category(character)
    if category == "Cf" or "\u0300" <= character <= "\u036f":
        return ""
    return (
        _HOMOGLYPH_TO_LATIN.get(character, character) if category[0] in "LMN" else " "
    )


@dataclass(frozen=True)
class Lexicon:
    """Terms weighted by the log-odds that one occurrence per hundred words adds to ``bias``.

    A term is a word or a phrase. A trailing ``*`` is a wildcard for any suffix on its last word.
    """

    weights: Mapping[str, float]
    bias: float = _NON_TOXIC_BIAS
    exceptions: Sequence[str] = EXCEPTION_PHRASES

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        exceptions: Sequence[str] = EXCEPTION_PHRASES,
        max_examples: int = 20_000,
        max_terms: int = 5_000,
    ) -> Self:
        """Fit on a uniform sample of up to ``max_examples`` rows of ``labels_df`` (doc_id, toxic).

        Spark counts the words and stems in the sample and selects the ``max_terms`` candidates most
        associated with toxicity. Logistic regression then fits their weights, so words that only
        co-occur with insults get near-zero weight. Label rows with nulls are dropped, ids or texts
        with conflicting labels count as toxic, and texts are deduplicated. Unless both classes are
        present, the lexicon is empty and flags nothing as toxic.
        """
        by_doc = labels_df.select("doc_id", "toxic").dropna().groupBy("doc_id")
        sample_df = bounded_sample(
            by_doc.agg(F.max("toxic").alias("toxic")), "doc_id", max_examples
        )
        examples_df = checkpoint(
            docs_df.select("doc_id", sanitize_text().alias("text"))
            .join(broadcast(sample_df), "doc_id")
            .groupBy("text")
            .agg(F.max(col("toxic") == 1).alias("toxic"))
        )
        base_rate = examples_df.agg(avg(col("toxic").cast("int"))).first()[0] or 0.0
        toxic_rates = (
            _propose_terms(examples_df, base_rate, max_terms)
            if 0 < base_rate < 1
            else {}
        )
        if not toxic_rates:
            return cls({}, exceptions=exceptions)

        terms = tuple(toxic_rates)

        def compute_densities(texts: pa.Array) -> list:
            automaton = _build_automaton(terms, tuple(exceptions))
            return [
                _compute_term_densities(automaton, normalize_variants(text)[0])
                for text in texts.to_pylist()
            ]

        densities = chunked_udf(compute_densities, "map<int, float>", col("text"))
        table = examples_df.select(
            xxhash64("text").alias("order"), "toxic", densities.alias("found")
        )
        table = table.toArrow().sort_by("order")
        features = table["found"].combine_chunks()
        weights, bias = fit_logistic(
            RaggedArray(features.keys.to_numpy(), features.offsets.to_numpy()),
            features.items.to_numpy(),
            table["toxic"].to_numpy(),
            example_weights=np.ones(len(table)),
            penalties=0.5 * (1 - np.array(list(toxic_rates.values()))) ** 2 + 0.01,
            least_weight=0.0,
        )
        term_weights = {
            term: w for term, w in zip(terms, weights.tolist(), strict=True) if w > 0
        }
        return cls(term_weights, bias, exceptions)

    def score(self, text: Column | str = "text") -> Column:
        """Return a column with the probability, from 0 to 1, that each text is toxic.

        Texts are never truncated. Null and empty texts score the same as a text with no matches.
        The score depends only on the row's text, so duplicate rows get equal scores and an empty
        DataFrame stays empty.
        """
        terms = tuple(self.weights)
        weights = list(self.weights.values())

        def score_batch(texts: pa.Array) -> np.ndarray:
            automaton = _build_automaton(terms, tuple(self.exceptions))

            def score_variant(variant: bytes) -> float:
                return sum(
                    weights[i] * density
                    for i, density in _compute_term_densities(automaton, variant)
                )

            scores = [
                max(map(score_variant, normalize_variants(text)))
                for text in texts.to_pylist()
            ]
            return sigmoid(self.bias + np.array(scores, float))

        return chunked_udf(score_batch, "double", sanitize_text(text))


def _propose_terms(
    examples_df: DataFrame, base_rate: float, limit: int
) -> dict[str, float]:
    """Return candidate words and stems with their smoothed share of occurrences in toxic texts."""

    def count_batch_terms(texts: pa.Array) -> list[Counter]:
        return [
            _count_terms(normalize_variants(text)[0].decode().split())
            for text in texts.to_pylist()
        ]

    term_counts = chunked_udf(count_batch_terms, "map<string, int>", col("text"))
    counts_df = examples_df.select("toxic", explode(term_counts).alias("term", "times"))
    capped_count = least("times", lit(_MOST_PER_TEXT))
    toxic_count = (
        F.sum(capped_count * col("toxic").cast("int")) + _PRIOR_OCCURRENCES * base_rate
    )
    rates_df = counts_df.groupBy("term").agg(
        (toxic_count / (F.sum(capped_count) + _PRIOR_OCCURRENCES)).alias("share"),
        count_if("toxic").alias("texts"),
    )
    candidates_df = rates_df.where(
        (col("texts") > 1) & (col("share") > 0.4 + 0.6 * base_rate)
    )
    return dict(
        candidates_df.orderBy(desc("share"), "term")
        .limit(limit)
        .drop("texts")
        .collect()
    )


def _count_terms(words: list[str]) -> Counter:
    terms = Counter(words)
    for length in _STEM_LENGTHS:
        words = [word for word in words if len(word) > length]
        terms.update([f"{word[:length]}*" for word in words])
    return terms


@lru_cache(maxsize=2)
def _build_automaton(
    terms: tuple[str, ...], exceptions: tuple[str, ...]
) -> ahocorasick.Automaton:
    """Build an automaton mapping each pattern to (length, term id); exceptions have id None."""
    automaton = ahocorasick.Automaton()
    for term_id, term in [
        *enumerate(terms),
        *((None, phrase) for phrase in exceptions),
    ]:
        pattern = _pad_with_spaces(normalize_variants(term)[0])[
            : -1 if term.endswith("*") else None
        ]
        automaton.add_word(pattern, (len(pattern), term_id))
    automaton.make_automaton()
    return automaton


def _pad_with_spaces(variant: bytes) -> str:
    return f" {variant.decode('latin-1')} "


def _compute_term_densities(
    automaton: ahocorasick.Automaton, variant: bytes
) -> list[tuple[int, float]]:
    """Return (term id, occurrences per hundred words) for matches outside exception phrases."""
    matches = list(automaton.iter(_pad_with_spaces(variant))) if len(automaton) else []
    # Matches are ordered by end offset, so each position maps to its last covering exception's end.
    exception_ends = {
        i: end
        for end, (size, term_id) in matches
        if term_id is None
        for i in range(end - size, end)
    }
    counts = Counter(
        term_id
        for end, (size, term_id) in matches
        if end > exception_ends.get(end - size, -1)
    )
    word_count = variant.count(b" ") + 1 + _EXTRA_WORDS
    return [(term_id, 100 * count / word_count) for term_id, count in counts.items()]
