"""Detect credentials in text using regex rules and Shannon entropy.

Rules match assignments, access keys and long hex strings, and bypass the allow-list. In addition,
each long run of one character class is a candidate. It is scanned with a sliding window whose
symbol counts and entropy are updated incrementally. A candidate is a secret if any window reaches
its class's entropy threshold and the candidate does not match the allow-list. The scan is a single
expression of built-in functions, so it needs no shuffle.
"""

import math
import re
from collections.abc import Sequence
from string import ascii_letters, digits, hexdigits
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    concat,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from chalkline.llm.corpus import sanitize_text
from chalkline.llm.spans import find_matches, let, mask_spans


class SecretRule(NamedTuple):
    """A regex rule. Capture ``group`` must end the match and be at least ``min_length`` long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


class CharacterClass(NamedTuple):
    """An alphabet with its window size and entropy threshold in bits per symbol."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", hexdigits, window=24, min_bits=3.0),
    CharacterClass(
        "entropy_base64", f"{ascii_letters}{digits}+/_-", window=24, min_bits=4.0
    ),
)

# High-entropy candidates that contain any of these patterns are treated as false positives.
ALLOW_LIST = (
    r"^[^0-9]*$",  # words, identifiers and paths
    r"^[^A-Za-z]*$",  # numbers
    r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}",  # UUIDs
    r"(?i)example|sample|dummy|placeholder|redacted|changeme",
    r"(?i)abcdefgh|01234567",  # sequential characters
    r"^sha(1|256|384|512)-",  # integrity checksums
    r"[a-z]{3}([-_/][A-Za-z][a-z]{2,}+){3}",  # slugs and URLs made of words
)


def find_secrets(
    text: Column | str = "text",
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return a text's secrets as spans with ``kind``, ``start``, ``end`` and ``value_start``.

    ``value_start`` is the offset of the secret itself, after any prefix such as ``password =``.
    Text is never truncated, and null or empty text has no spans. Spans of different kinds may
    overlap. They are sorted by start, with ties broken by position in ``RULES`` and then
    ``char_classes``. The result depends only on the text, so duplicate rows get identical results
    and an empty table stays empty.
    """

    def find_spans(clean_text: Column) -> Column:
        spans = [
            _find_by_rule(clean_text, rule, rank) for rank, rule in enumerate(RULES)
        ]
        for rank, char_class in enumerate(char_classes, len(RULES)):
            spans.append(_find_by_entropy(clean_text, char_class, allow_list, rank))
        return transform(
            sort_array(concat(*spans)), lambda span: span.dropFields("rank")
        )

    return let(sanitize_text(text), find_spans)


def redact_secrets(text: Column, placeholder: str = "[SECRET]") -> Column:
    """Replace every secret with ``placeholder``. Nulls and text without secrets are unchanged."""
    return mask_spans(text, find_secrets(text), placeholder, start="value_start")


def peak_entropy(
    value: Column, alphabet: str, window: int, stop_bits: float = math.inf
) -> Column:
    """Return the maximum sliding-window entropy, in bits, of a string over ``alphabet``.

    With ``c`` the count of each symbol, a window's entropy is ``log2(window) - load / window``
    where ``load = sum(c * log2(c))``. Each step changes two counts, so only two terms are updated.
    Updates stop once the entropy exceeds ``stop_bits``, which keeps long random strings cheap.
    The result is null if the string is shorter than the window.
    """

    def xlog2x(count: Column) -> Column:
        return count * log2(greatest(count, lit(1)))

    def build_state(counts: Column, load: Column, min_load: Column) -> Column:
        return struct(
            counts.alias("counts"), load.alias("load"), min_load.alias("least")
        )

    def get_max_entropy(state: Column) -> Column:
        return math.log2(window) - state["least"] / window

    def slide_window(state: Column, step: Column) -> Column:
        incoming = step["enters"]
        outgoing = step["leaves"]
        n_in = state["counts"][incoming]
        n_out = get(state["counts"], outgoing)
        delta = (
            xlog2x(n_in + 1)
            - xlog2x(n_in)
            + zeroifnull(xlog2x(n_out - 1) - xlog2x(n_out))
        )
        load = state["load"] + when(incoming != outgoing, delta).otherwise(0.0)
        counts = transform(
            state["counts"],
            lambda count, i: count
            + (i == incoming).cast("int")
            - (i == outgoing).cast("int"),
        )
        next_state = build_state(
            counts, load, least(state["least"], when(step["full"], load))
        )
        return when(get_max_entropy(state) > stop_bits, state).otherwise(next_state)

    def build_steps(symbols: Column) -> Column:
        return transform(
            symbols,
            lambda symbol, i: struct(
                symbol.alias("enters"),
                coalesce(get(symbols, i - window), lit(-1)).alias("leaves"),
                (i >= window - 1).alias("full"),
            ),
        )

    symbols = transform(split(value, ""), lambda char: instr(lit(alphabet), char) - 1)
    initial = build_state(
        array_repeat(lit(0), len(alphabet)), lit(0.0), lit(None).cast("double")
    )
    return aggregate(let(symbols, build_steps), initial, slide_window, get_max_entropy)


def _find_by_rule(text: Column, rule: SecretRule, rank: int) -> Column:
    def to_span(match: Column) -> Column:
        secret = regexp_extract(match["value"], rule.pattern, rule.group)
        return _build_span(match, rule.kind, rank, match["end"] - length(secret))

    spans = transform(find_matches(text, rule.pattern), to_span)
    return F.filter(
        spans, lambda span: span["end"] - span["value_start"] >= rule.min_length
    )


def _find_by_entropy(
    text: Column, spec: CharacterClass, allow_list: Sequence[str], rank: int
) -> Column:
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"

    def is_secret(match: Column) -> Column:
        is_high_entropy = (
            peak_entropy(match["value"], spec.alphabet, spec.window, spec.min_bits)
            >= spec.min_bits
        )
        return ~match["value"].rlike(allow_pattern) & is_high_entropy

    candidates = find_matches(text, f"[{re.escape(spec.alphabet)}]{{{spec.window},}}")
    return transform(
        F.filter(candidates, is_secret),
        lambda match: _build_span(match, spec.kind, rank, match["start"]),
    )


def _build_span(match: Column, kind: str, rank: int, value_start: Column) -> Column:
    return struct(
        match["start"].alias("start"),
        lit(rank).alias("rank"),
        lit(kind).alias("kind"),
        match["end"].alias("end"),
        value_start.alias("value_start"),
    )
