"""Pearson correlations per group, for any number of column pairs in one pass.

Partial aggregation reduces each task's rows to a few running moments per group, so only those are
shuffled, regardless of group size. Streaming is supported for a small number of pairs.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    collect_list,
    count,
    inline,
    sort_array,
    struct,
)

from chalkline.functions.aggregates import steady_deviation
from chalkline.functions.arrays import constant_array

Pair = tuple[str, str]

# Whole-stage codegen handles aggregations of up to 100 fields, including keys; wider ones run
# about five times slower. These are the field budget per part and the cost per measure and pair.
_FIELDS_PER_PART = 84
_FIELDS_PER_MEASURE = 7
_FIELDS_PER_PAIR = 4

# A predictor is collinear with earlier ones if its residual variance fraction is below this.
_COLLINEARITY_TOLERANCE = 1e-13


def correlations(
    df: DataFrame, pairs: Sequence[Pair], by: Sequence[str], min_rows: int = 1
) -> DataFrame:
    """Return ``measure_x``, ``measure_y``, ``n``, ``mean_x`` and ``r`` for each group and pair.

    Rows missing any measure are dropped, as are groups left with fewer than ``min_rows`` rows.
    ``r`` is null if either measure is constant in the group.
    """
    measures = list(dict.fromkeys(name for pair in pairs for name in pair))
    covariance_pairs = sorted(
        {tuple(sorted(pair)) for pair in pairs if pair[0] != pair[1]}
    )
    moments_df = _compute_moments(
        df.dropna(subset=measures), measures, covariance_pairs, by
    )
    pair_specs = [
        {
            "measure_x": x,
            "measure_y": y,
            "_x": measures.index(x),
            "_y": measures.index(y),
            "_xy": None if x == y else covariance_pairs.index(tuple(sorted((x, y)))),
        }
        for x, y in pairs
    ]
    pair_schema = (
        "struct<measure_x: string, measure_y: string, _x: int, _y: int, _xy: int>"
    )
    groups_df = moments_df.where(f"n >= {min_rows}")
    return groups_df.select(
        "*", inline(constant_array(pair_specs, pair_schema))
    ).selectExpr(
        *by,
        "measure_x",
        "measure_y",
        "n",
        "_means[_x] AS mean_x",
        """CASE WHEN _deviations[_x] * _deviations[_y] = 0 THEN NULL
                WHEN _x = _y THEN 1D
                ELSE least(1D, greatest(-1D,
                    _covariances[_xy] / (_deviations[_x] * _deviations[_y])))
           END AS r""",
    )


def correlation_matrix(
    df: DataFrame, measures: Sequence[str], by: Sequence[str], min_rows: int = 1
) -> DataFrame:
    """Return one correlation per group and ordered pair of measures, including the diagonal."""
    return correlations(df, list(product(measures, repeat=2)), by, min_rows).drop(
        "mean_x"
    )


def as_named_pairs(
    corr_df: DataFrame, by: Sequence[str], x_column: str, y_column: str
) -> DataFrame:
    """Concatenate each correlation's two name columns into a ``pair`` label, such as ``a vs b``."""
    return corr_df.selectExpr(
        *by, f"concat({x_column}, ' vs ', {y_column}) AS pair", "n", "r"
    )


def mean_absolute_correlation(corr_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``avg_abs_correlation`` and the non-null count, ``defined_pairs``, per group."""
    return corr_df.groupBy(*by).agg(
        avg(F.abs("r")).alias("avg_abs_correlation"),
        count("r").cast("int").alias("defined_pairs"),
    )


def explained_variance(
    df: DataFrame,
    target: str,
    stages: Mapping[str, Sequence[str]],
    by: Sequence[str],
    min_rows: int = 1,
) -> DataFrame:
    """Compute ``n`` and the R-squared of nested least squares models of ``target`` per group.

    Each stage maps an output column to the predictors it adds to those of earlier stages.
    R-squared is derived from the group's correlation matrix: eliminating a predictor leaves each
    other variable's unexplained variance fraction on the diagonal. Constant and collinear
    predictors have no effect, and a constant target yields null.
    """
    variables = [
        target,
        *(name for predictors in stages.values() for name in predictors),
    ]
    size = len(variables)
    names = constant_array(variables, "string")
    entry = struct(
        *(array_position(names, col(f"measure_{axis}")) for axis in "xy"), "r"
    )
    result_df = (
        correlation_matrix(df, variables, by, min_rows)
        .groupBy(*by, "n")
        .agg(sort_array(collect_list(entry))["r"].alias("_matrix"))
    )
    for name, predictors in stages.items():
        pivots = ", ".join(str(variables.index(predictor)) for predictor in predictors)
        residual_matrix_sql = f"""
            aggregate(array({pivots}), _matrix, (m, k) -> transform(m, (r, at) ->
                CASE WHEN m[k * {size} + k] > {_COLLINEARITY_TOLERANCE}
                     THEN r - m[at - at % {size} + k] * m[k * {size} + at % {size}]
                              / m[k * {size} + k]
                     ELSE r END))"""
        result_df = result_df.withColumn("_matrix", F.expr(residual_matrix_sql))
        result_df = result_df.withColumn(
            name, F.expr("if(_matrix[0] < 0, 1D, 1 - _matrix[0])")
        )
    return result_df.drop("_matrix")


def _compute_moments(
    df: DataFrame, measures: Sequence[str], pairs: Sequence[Pair], by: Sequence[str]
) -> DataFrame:
    """Compute ``n``, measure ``_means`` and ``_deviations``, and pair ``_covariances`` per group.

    Measures and pairs are split into parts that fit the codegen field limit. Each row is
    aggregated once per part, and the per-part arrays are then concatenated.
    """
    num_fields = _FIELDS_PER_MEASURE * len(measures) + _FIELDS_PER_PAIR * len(pairs)
    num_parts = math.ceil(num_fields / _FIELDS_PER_PART)

    def build_slots(prefix: str, names: Sequence[str]) -> dict[str, str]:
        """Build CASE expressions that select the i-th chunk of ``names`` when ``_part`` is i."""
        width = math.ceil(len(names) / num_parts)
        when_clauses = (
            " ".join(
                f"WHEN {part} THEN `{name}`"
                for part, name in enumerate(names[slot::width])
            )
            for slot in range(width)
        )
        return {
            f"{prefix}{i}": f"CASE _part {clause} END"
            for i, clause in enumerate(when_clauses)
        }

    measure_slots = build_slots("_own", measures)
    left = build_slots("_left", [x for x, _ in pairs])
    right = build_slots("_right", [y for _, y in pairs])
    aggs = {
        "_means": [avg(name) for name in measure_slots],
        "_deviations": [steady_deviation(name) for name in measure_slots],
        "_covariances": [
            F.expr(f"covar_pop({x}, {y})") for x, y in zip(left, right, strict=True)
        ],
    }
    parts_df = (
        df.selectExpr("*", f"explode(sequence(0, {num_parts - 1})) AS _part")
        .selectExpr(
            *by,
            "_part",
            *(
                f"{expr} AS {name}"
                for name, expr in (measure_slots | left | right).items()
            ),
        )
        .groupBy(*by, "_part")
        .agg(
            count("*").alias("n"),
            *(array(exprs).alias(name) for name, exprs in aggs.items()),
        )
    )
    if num_parts == 1:
        return parts_df
    concat_template = "flatten(sort_array(collect_list(struct(_part, {0}))).{0}) AS {0}"
    concat_exprs = (F.expr(concat_template.format(name)) for name in aggs)
    return parts_df.groupBy(*by).agg(F.max("n").alias("n"), *concat_exprs)
