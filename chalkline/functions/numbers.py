"""Three parsers that convert string columns to numbers.

Each parser takes a column name and returns a finite double or null. None of them raises an error,
whether or not ANSI mode is enabled.

========== ========== =================== ================
input      ``number`` ``unmarked_number`` ``digit_number``
========== ========== =================== ================
``41.2``   41.2       41.2                41.2
``<5``     null       5                   5
``1,234``  null       null                1234
``-1.5e3`` -1500      -1500               1.53
``*``      null       null                null
========== ========== =================== ================
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col

_DECIMAL = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_NUMBER = rf"[ \t\r\n]*+[+-]?+{_DECIMAL}(?:[eE][+-]?+[0-9]++)?+[ \t\r\n]*+"
_CENSORING_MARK = "[<>]"


def finite_or_null(column: str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinite values with null."""
    return _finite_or_null(f"double(`{column}`)")


def number(column: str) -> Column:
    """Parse a number strictly. Unlike a cast, this rejects ``5f``, ``NaN`` and ``Infinity``."""
    return _finite_or_null(f"CASE {_cast_if_matches(f'`{column}`', _NUMBER)} END")


def unmarked_number(column: str) -> Column:
    """Parse a number after stripping the ``<`` and ``>`` that mark a censored percentage."""
    return _strip_and_parse_number(column, _CENSORING_MARK)


def digit_number(column: str) -> Column:
    """Parse a number from digits and dots only, which also drops any sign or exponent marker."""
    return _strip_and_parse_number(column, "[^0-9.]+")


def is_censored(column: str) -> Column:
    """Check whether the value is reported only as a bound, such as ``<5``."""
    return col(column).rlike(_CENSORING_MARK)


def _strip_and_parse_number(column: str, strip_pattern: str) -> Column:
    """Strip the pattern and parse. Nearly all values are plain decimals, which skip the cleanup."""
    cleaned = f"regexp_replace(`{column}`, '{strip_pattern}', '')"
    return _finite_or_null(
        f"CASE {_cast_if_matches(f'`{column}`', _DECIMAL)} {_cast_if_matches(cleaned, _NUMBER)} END"
    )


def _cast_if_matches(expr: str, pattern: str) -> str:
    return rf"WHEN {expr} RLIKE r'\A{pattern}\z' THEN try_cast({expr} AS double)"


def _finite_or_null(expr: str) -> Column:
    """Replace NaN and infinity with null. Infinity times zero is NaN, so one check covers both.

    Referencing the expression twice outside any branch also triggers subexpression elimination, so
    Spark evaluates it once in a separate method. If inlined, the generated code for several columns
    is too large for the JVM to compile.
    """
    return F.expr(f"nanvl({expr} + {expr} * 0D, NULL)")
