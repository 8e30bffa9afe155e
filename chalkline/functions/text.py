"""String column expressions. Whitespace means space, tab, CR and LF throughout."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    btrim,
    coalesce,
    concat,
    format_string,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
    xxhash64,
)

WHITESPACE = " \t\r\n"


def trim_whitespace(text: Column) -> Column:
    """Trim leading and trailing whitespace; Spark's ``trim`` removes only spaces."""
    return btrim(text, lit(WHITESPACE))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def year_in_name(name: Column) -> Column:
    """Extract the first four consecutive digits of a file name as a year, or null if absent."""
    return null_if_empty(regexp_extract(name, "[0-9]{4}", 0)).cast("int")


def academic_year(year: Column) -> Column:
    """Format a start year as an academic year, e.g. 2008 as ``2008-09``."""
    return when(year.isNotNull(), format_string("%d-%02d", year, (year + 1) % 100))


def apply_aliases(text: Column, aliases: Mapping[str, str]) -> Column:
    """Replace exact matches with their alias, leaving other values unchanged."""
    replaced = text
    for name, alias in aliases.items():
        replaced = when(text == name, alias).otherwise(replaced)
    return replaced


def matches_ignore_case(text: Column, pattern: str) -> Column:
    """Check for a case-insensitive regex match anywhere in the text; false for null."""
    return coalesce(text.rlike(f"(?iu){pattern}"), lit(False))


def classify_by_keywords(
    text: Column, keywords_by_label: Mapping[str, Sequence[str]]
) -> Column:
    """Return an array of all labels with at least one keyword in the text."""
    matched_labels = [
        when(text.rlike("|".join(map(re.escape, keywords))), label)
        for label, keywords in keywords_by_label.items()
    ]
    return array_compact(array(*matched_labels))


def split_at_last(text: Column, separator: str) -> tuple[Column, Column]:
    """Split on the last separator into two trimmed parts; null if empty or there is no match."""
    after = substring_index(text, separator, -1)
    before = left(text, length(text) - length(after) - len(separator))
    has_separator = text.contains(separator)
    return (
        when(has_separator, null_if_empty(trim_whitespace(before))),
        when(has_separator, null_if_empty(trim_whitespace(after))),
    )


def display_label(code: Column, name: Column) -> Column:
    """Join the code and name with an em dash, or return just the code if the name is blank."""
    return when(trim_whitespace(name) != "", concat(code, lit(" — "), name)).otherwise(
        code
    )


def folder_name(text: Column) -> Column:
    """Build a short directory name that is safe on any file system.

    The hash suffix avoids collisions between values differing only in case, spacing or punctuation.
    """
    slug = left(regexp_replace(text, "[^A-Za-z0-9]+", "_"), lit(48))
    return format_string("%s-%016x", slug, xxhash64(text))
