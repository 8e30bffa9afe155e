"""License notice detection using a positional inverted index of rare template words.

A single scan computes the document frequency of each template word. Each template is then indexed
by its two mandatory words with the highest inverse document frequency (IDF). Lookups use only
those rare words: each occurrence yields a candidate start position for a template, the candidates
from both words are intersected, and the remaining ones are verified word by word. Because indexed
words are mandatory, the index has no false negatives. Everything runs in built-in functions, and
only the template word counts are shuffled.
"""

import json
import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_intersect,
    coalesce,
    col,
    explode,
    flatten,
    forall,
    from_json,
    get,
    lit,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from chalkline.llm.corpus import sanitize_text
from chalkline.llm.spans import let

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class TemplateSlot(NamedTuple):
    """A word in a template; ``offset`` is relative to the template's first mandatory word."""

    word: str
    offset: int
    mandatory: bool


class LicenseTemplate(NamedTuple):
    """A lowercase license notice, with its mandatory key phrases in square brackets."""

    label: str
    text: str

    def slots(self) -> list[TemplateSlot]:
        """Parse the template into one slot per word, in order."""
        parts = enumerate(re.split(r"[\[\]]", self.text))
        words = [
            (word, i % 2 == 1)
            for i, part in parts
            for word in re.findall(WORD_PATTERN, part)
        ]
        key_positions = [i for i, (_, mandatory) in enumerate(words) if mandatory]
        if not key_positions:
            raise ValueError(f"The template {self.text!r} has no key phrase.")
        return [
            TemplateSlot(word, i - key_positions[0], mandatory)
            for i, (word, mandatory) in enumerate(words)
        ]


# Notices that explicitly name one of three licenses.
CORE_TEMPLATES = (
    LicenseTemplate("mit", "released [under the mit license]"),
    LicenseTemplate("apache-2", "licensed under the [apache license, version 2].0"),
    LicenseTemplate("cc-by-nc", "licensed under [cc by-nc] 4.0"),
)

# Adds the standard wording of other notices and the opening words of license texts.
TEMPLATES = (
    *CORE_TEMPLATES,
    LicenseTemplate(
        "mit",
        "[permission is hereby granted], free of charge, [to any person obtaining]",
    ),
    LicenseTemplate("mit", "[spdx-license-identifier: mit]"),
    LicenseTemplate("apache-2", "[spdx-license-identifier: apache-2].0"),
    LicenseTemplate(
        "cc-by-nc", "[creative commons attribution-noncommercial] 4.0 international"
    ),
    LicenseTemplate("cc-by-sa", "licensed under [cc by-sa] 4.0"),
    LicenseTemplate(
        "cc-by-sa", "[creative commons attribution-sharealike] 4.0 international"
    ),
    LicenseTemplate("cc-by", "licensed under [cc by 4].0"),
    LicenseTemplate("cc0", "[cc0 1.0] universal public domain dedication"),
    LicenseTemplate(
        "gpl-2", "licensed under the [gnu general public license, version 2]"
    ),
    LicenseTemplate(
        "gpl-3", "licensed under the [gnu general public license, version 3]"
    ),
    LicenseTemplate(
        "gpl-2",
        "[gnu general public license] as published by the free software foundation; "
        "either [version 2] of the license",
    ),
    LicenseTemplate(
        "gpl-3",
        "[gnu general public license] as published by the free software foundation, "
        "either [version 3] of the license",
    ),
    LicenseTemplate(
        "lgpl", "under the terms of the [gnu lesser general public license]"
    ),
    LicenseTemplate(
        "agpl", "under the terms of the [gnu affero general public license]"
    ),
    LicenseTemplate(
        "mpl-2", "subject to the terms of the [mozilla public license], v. [2.0]"
    ),
    LicenseTemplate(
        "bsd",
        "[redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that",
    ),
    LicenseTemplate(
        "isc",
        "[permission to use, copy, modify], and/or [distribute this software] for any",
    ),
    LicenseTemplate(
        "unlicense", "[free and unencumbered software] released into the public domain"
    ),
    LicenseTemplate("all-rights-reserved", "[all rights reserved]"),
)

_TEMPLATES_TYPE = """array<struct<
    label: string, slots: array<struct<word: string, offset: int, mandatory: boolean, idf: double>>
>>"""


def tokenize_license_text(text: Column | str = "text") -> Column:
    """Split the full text into ASCII-lowercased words. Null text yields an empty array."""
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowercased = translate(sanitize_text(text), uppercase, uppercase.lower())
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


@dataclass(frozen=True)
class LicenseIndex:
    """License templates and the corpus IDF of their words."""

    templates: Sequence[LicenseTemplate]
    idf: Mapping[str, float]

    @classmethod
    def fit(
        cls, docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
    ) -> Self:
        """Compute IDF weights over all rows of ``docs``. Empty input yields uniform weights."""
        vocabulary = sorted(
            {slot.word for template in templates for slot in template.slots()}
        )
        matched_words = array_intersect(
            tokenize_license_text(), _typed_literal(vocabulary, "array<string>")
        )
        # Words are never empty, so the empty string is a safe sentinel for the total document count.
        doc_words = docs.select(explode(array_append(matched_words, "")).alias("word"))
        doc_freq = defaultdict(int, doc_words.groupBy("word").count().collect())
        idf = {
            word: 1 + math.log((1 + doc_freq[""]) / (1 + doc_freq[word]))
            for word in vocabulary
        }
        return cls(templates, idf)

    def notices(self, words: Column) -> Column:
        """Return every match of all of a template's key phrases in ``words``, ordered by position.

        Each match has ``start`` (the zero-based word position of its first key phrase), the
        ``template`` index, its ``label``, and ``score`` (the IDF-weighted fraction of words matched).
        """
        num_templates = len(self.templates)
        rarest = self._postings(0)
        second_rarest = self._postings(1)
        indexed_words = sorted({*rarest, *second_rarest})

        def get_candidates(words: Column, positions: Column, postings: dict) -> Column:
            postings_map = _typed_literal(postings, "map<string, array<bigint>>")

            def get_candidates_at(pos: Column) -> Column:
                offsets = coalesce(postings_map[words[pos]], array())
                return transform(
                    offsets, lambda offset: pos.cast("bigint") * num_templates + offset
                )

            return flatten(transform(positions, get_candidates_at))

        def find_matches(words: Column) -> Column:
            positions = transform(
                words, lambda word, i: when(word.isin(indexed_words), i)
            )
            candidates = let(
                array_compact(positions),
                lambda hits: array_intersect(
                    get_candidates(words, hits, rarest),
                    get_candidates(words, hits, second_rarest),
                ),
            )
            matches = transform(
                sort_array(candidates),
                lambda candidate: self._verified(words, candidate),
            )
            return array_compact(matches)

        return let(words, find_matches)

    def _postings(self, rank: int) -> dict[str, list[int]]:
        """Build posting lists keyed by each template's mandatory word at the given IDF rank.

        A candidate is encoded as the integer ``start * len(templates) + template``. A posting is
        the offset to add to ``position * len(templates)`` to get the candidate for a word.
        """
        postings = defaultdict(list)
        for template_id, template in enumerate(self.templates):
            mandatory_slots = [slot for slot in template.slots() if slot.mandatory]
            slot = sorted(mandatory_slots, key=lambda s: -self.idf[s.word])[: rank + 1][
                -1
            ]
            postings[slot.word].append(template_id - slot.offset * len(self.templates))
        return postings

    def _verified(self, words: Column, candidate: Column) -> Column:
        template_records = [
            {
                "label": template.label,
                "slots": [
                    slot._asdict() | {"idf": self.idf[slot.word]}
                    for slot in template.slots()
                ],
            }
            for template in self.templates
        ]
        template_id = pmod(candidate, len(template_records)).cast("int")
        start = ((candidate - template_id) / len(template_records)).cast("int")
        template = _typed_literal(template_records, _TEMPLATES_TYPE)[template_id]
        slots = template["slots"]

        def is_match(slot: Column) -> Column:
            return get(words, start + slot["offset"]).eqNullSafe(slot["word"])

        def sum_idf(slot_array: Column) -> Column:
            return aggregate(slot_array, lit(0.0), lambda acc, slot: acc + slot["idf"])

        return when(
            forall(slots, lambda slot: ~slot["mandatory"] | is_match(slot)),
            struct(
                start.alias("start"),
                template_id.alias("template"),
                template["label"].alias("label"),
                (sum_idf(F.filter(slots, is_match)) / sum_idf(slots)).alias("score"),
            ),
        )


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``notices`` (see :meth:`LicenseIndex.notices`) per row.

    Text is never truncated; null or empty text has no words and no notices. Duplicate rows and
    rows with null ids are preserved, and all templates that match at the same position are
    reported. Other columns are ignored, and empty input yields an empty DataFrame.
    """
    index = LicenseIndex.fit(docs, templates)
    return docs.select("doc_id", tokenize_license_text().alias("words")).select(
        "doc_id",
        size("words").cast("bigint").alias("n_words"),
        index.notices(col("words")).alias("notices"),
    )


def _typed_literal(value: object, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)
