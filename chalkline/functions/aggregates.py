"""Aggregate expressions. All use small buffers and are partially aggregated before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, greatest, least, sqrt


def steady_mean(column: str) -> Column:
    """Return the mean, clamped to [min, max] so that it is exact for a constant column."""
    return least(greatest(avg(column), F.min(column)), F.max(column))


def steady_deviation(column: str) -> Column:
    """Return the population standard deviation, or exactly 0 for a constant column.

    Merging partial aggregates introduces floating-point error even when all values are equal.
    """
    return expr(f"if(min(`{column}`) = max(`{column}`), 0D, stddev_pop(`{column}`))")


def error_metrics(residual_column: str = "residual") -> list[Column]:
    """Return the ``n``, ``mean_residual``, ``mae`` and ``rmse`` aggregates of a residual column."""
    residual = col(residual_column)
    return [
        count(residual).alias("n"),
        avg(residual).alias("mean_residual"),
        avg(F.abs(residual)).alias("mae"),
        sqrt(avg(residual * residual)).alias("rmse"),
    ]
