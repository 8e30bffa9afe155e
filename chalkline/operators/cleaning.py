"""String column parsing and simple row filters."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr

from chalkline.functions.arrays import evaluate_once
from chalkline.functions.numbers import finite_or_null, number


def parse_numeric_columns(
    df: DataFrame, columns: Sequence[str], parser: Callable[[str], Column] = number
) -> DataFrame:
    """Convert ``columns`` to finite doubles or null, parsing strings with ``parser``.

    NaN becomes null. Each value is parsed once, even if a downstream filter uses the result.
    """
    dtypes = dict(df.dtypes)
    string_columns = [name for name in columns if dtypes[name] == "string"]
    exprs = {
        name: finite_or_null(name) for name in columns if name not in string_columns
    }
    if string_columns:
        df = df.withColumn("_numbers", array(*map(parser, string_columns)))
        df = df.withColumn("_numbers", evaluate_once(col("_numbers")))
        exprs |= {name: expr(f"_numbers[{i}]") for i, name in enumerate(string_columns)}
    return df.withColumns(exprs).drop("_numbers")


def empty_text_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    return df.withColumns(
        {name: expr(f"nullif(`{name}`, '')") for name in string_columns}
    )


def where_equal(df: DataFrame, **filters: object) -> DataFrame:
    """Keep rows whose columns equal the given values. The filters support predicate pushdown."""
    for name, value in filters.items():
        df = df.where(col(name) == value)
    return df


def where_in(df: DataFrame, **filters: Sequence | str) -> DataFrame:
    """Keep rows whose column values are in the given lists. Empty lists are ignored."""
    for name, values in filters.items():
        if values:
            df = df.where(
                col(name).isin(values if isinstance(values, str) else [*values])
            )
    return df
