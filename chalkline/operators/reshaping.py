"""Pivot operations for comparing groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, when


def pivot_mean(
    df: DataFrame,
    index: Sequence[str],
    label_column: str,
    value_column: str,
    aliases: Mapping[str, str],
) -> DataFrame:
    """Pivot from long to wide, averaging ``value_column`` per ``index`` and label.

    ``aliases`` maps each label to its output column, which avoids a scan for distinct labels.
    Conditional aggregation reuses the input's partitioning, whereas ``pivot`` aggregates twice.
    """
    mean_exprs = [
        avg(when(col(label_column) == label, col(value_column))).alias(name)
        for label, name in aliases.items()
    ]
    return df.groupBy(*index).agg(*mean_exprs)


def compare_means(
    df: DataFrame,
    measures: Sequence[str],
    label_column: str,
    aliases: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the means with one row per group and ``measure``, and one column per label."""
    means_df = df.groupBy(*by, label_column).agg(
        *(avg(name).alias(name) for name in measures)
    )
    long_df = means_df.unpivot([*by, label_column], list(measures), "measure", "mean")
    return pivot_mean(long_df, [*by, "measure"], label_column, "mean", aliases)
