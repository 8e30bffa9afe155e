"""Residuals, error metrics and logging helpers for scoring jobs."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from chalkline.functions.aggregates import error_metrics
from chalkline.operators.cleaning import parse_numeric_columns

log = logging.getLogger(__name__)

SCORE_COLUMNS = ("actual_pct_ccr", "predicted_pct_ccr", "residual")


def with_residual(predictions_df: DataFrame) -> DataFrame:
    """Add ``residual`` (actual minus predicted) after replacing non-finite values with null."""
    parsed_df = parse_numeric_columns(
        predictions_df, ["actual_pct_ccr", "predicted_pct_ccr"]
    )
    return parsed_df.selectExpr("*", "actual_pct_ccr - predicted_pct_ccr AS residual")


def compute_error_metrics(
    predictions_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``mean_residual``, ``mae`` and ``rmse`` for each group with a residual."""
    return predictions_df.groupBy(*group_cols).agg(*error_metrics()).where("n > 0")


def log_error_metrics(predictions_df: DataFrame, title: str) -> None:
    """Log the overall error metrics."""
    if metrics := compute_error_metrics(predictions_df).collect():
        log.info(
            "%s: %d rows, mean residual %.4f, MAE %.4f, RMSE %.4f", title, *metrics[0]
        )
    else:
        log.info("%s: no rows", title)


def log_first_rows(df: DataFrame, order_by: Sequence[str], limit: int = 20) -> None:
    """Log the first ``limit`` rows, sorted by ``order_by``."""
    lines = [df.columns, *df.orderBy(*order_by).take(limit)]
    log.info("First rows:\n%s", "\n".join("\t".join(map(str, line)) for line in lines))
