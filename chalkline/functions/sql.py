"""DuckDB expressions for the ``sql`` modules that accompany the jobs.

Those modules are plain SQL reference implementations of each job. They share no logic with the
Spark code, and the tests compare the two. No job imports them.
"""

from collections.abc import Iterable

_WHITESPACE = "' ' || chr(9) || chr(13) || chr(10)"


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for the template's ``@`` placeholder and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def trim_whitespace(expr: str) -> str:
    """Trim leading and trailing whitespace."""
    return f"trim({expr}, {_WHITESPACE})"


def finite_or_null(expr: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def number(expr: str) -> str:
    """Parse a string strictly as a finite double, returning null if it is invalid."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    parsed = finite_or_null(f"TRY_CAST({trim_whitespace(expr)} AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({trim_whitespace(expr)}, '{pattern}') THEN {parsed} END"


def parse_censored_number(expr: str) -> str:
    """Parse a number after stripping the ``<`` and ``>`` censoring markers."""
    return number(f"regexp_replace({expr}, '[<>]', '', 'g')")


def parse_digits(expr: str) -> str:
    """Parse a number after stripping everything except digits and dots."""
    return number(f"regexp_replace({expr}, '[^0-9.]', '', 'g')")


def pearson(x: str, y: str) -> str:
    """Return the Pearson correlation aggregate, which is null if either input is constant."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


ERROR_METRICS = """count(*) AS n, avg(residual) AS mean_residual, avg(abs(residual)) AS mae,
    sqrt(avg(residual * residual)) AS rmse"""
