"""Test column expressions on hand-picked values. The malformed values are synthetic."""

import math
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from chalkline.functions import numbers, text
from chalkline.operators.cleaning import parse_numeric_columns
from chalkline.sources.literals import create_small_dataframe
from tests.support import settings


def evaluate(spark, expression, values, data_type="string"):
    df = create_small_dataframe(
        spark, [[value] for value in values], f"cell {data_type}"
    )
    return [row[0] for row in df.select(expression(F.col("cell"))).collect()]


def assert_maps(spark, expression, expected, data_type="string"):
    assert evaluate(spark, expression, expected, data_type) == list(expected.values())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_parsers(spark, ansi):
    parsers = (numbers.number, numbers.unmarked_number, numbers.digit_number)
    expected = {
        "41.2": [41.2, 41.2, 41.2],
        " 41.2\r\n": [41.2, 41.2, 41.2],
        "33.": [33, 33, 33],
        "+.5": [0.5, 0.5, 0.5],
        "-1.5e3": [-1500, -1500, 1.53],
        "< 5": [None, 5, 5],
        "<5%": [None, None, 5],
        "1,234": [None, None, 1234],
        '="15.20"': [None, None, 15.2],
        "5f": [None, None, 5],
        "1e999": [None, None, 1999],
    } | dict.fromkeys(
        [None, "", ".", "1.2.3", "NaN", "Infinity", "４２", "9" * 400], [None] * 3
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_maps(
            spark, lambda _: array(*(parser("cell") for parser in parsers)), expected
        )


def test_parsing_typed_columns_nulls_only_non_finite_values(spark):
    rows = [(-1.5, "-2", 3), (math.nan, "x", None), (-math.inf, None, 0)]
    df = parse_numeric_columns(
        create_small_dataframe(spark, rows, "a double, b string, c int"),
        ["a", "b", "c"],
    )
    assert df.collect() == [(-1.5, -2.0, 3.0), (None, None, None), (None, None, 0.0)]


def test_year_in_name(spark):
    expected = {
        "r-2021.csv": 2021,
        "v12_202299": 2022,
        "r-２０２１": None,
        "r-21": None,
    }
    assert_maps(spark, text.year_in_name, expected)


def test_academic_year_has_two_digit_end_year(spark):
    expected = {2021: "2021-22", 2008: "2008-09", 1999: "1999-00", None: None}
    assert_maps(spark, text.academic_year, expected, "int")


def test_aliases_apply_once_and_only_to_exact_matches(spark):
    expected = {"a": "b", "b": "c", "ab": "ab", None: None}
    assert_maps(
        spark, lambda col: text.apply_aliases(col, {"a": "b", "b": "c"}), expected
    )


def test_pattern_matching_is_case_insensitive(spark):
    expected = {"0É1": True, "é22": True, "e1": False, None: False}
    assert_maps(spark, lambda col: text.matches_ignore_case(col, r"é\d"), expected)


def test_text_can_match_multiple_keyword_classes(spark):
    keywords = {"county": ["County"], "city": ["City", "St."]}
    expected = {
        "City-County": ["county", "city"],
        "St. Ann": ["city"],
        "State": [],
        None: [],
    }
    assert_maps(spark, lambda col: text.classify_by_keywords(col, keywords), expected)


def test_split_at_last(spark):
    expected = {
        "a: b :\tc\n": ["a: b", "c"],
        "a:": ["a", None],
        " :c": [None, "c"],
        "a：c": [None, None],
        None: [None, None],
    }
    assert_maps(spark, lambda col: array(*text.split_at_last(col, ":")), expected)


def test_display_label(spark):
    expected = {" Oak": "01 —  Oak", " \t\n": "01", "": "01", None: "01"}
    assert_maps(spark, lambda name: text.display_label(lit("01"), name), expected)


def test_folder_names_are_safe_and_distinct(spark):
    values = ["Town", "town", " Town ", "a/b", "a b", "..", "", "x" * 900, "x" * 901]
    names = evaluate(spark, text.folder_name, values)
    assert len({name.lower() for name in names}) == len(values)
    assert all(re.fullmatch("[A-Za-z0-9_-]{1,79}", name) for name in names)
