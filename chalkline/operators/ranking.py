"""Ranking, top-N and sampling without moving a whole table or group into a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from chalkline.functions.arrays import constant_array
from chalkline.operators.joins import lookup_join
from chalkline.sources.storage import checkpoint

Order = Sequence[Column | str]

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Order, places: int
) -> DataFrame:
    """Return the top ``places`` rows per group by a total ``order``, numbered from 1 in ``place``.

    Spark applies the limit in each task before the shuffle as long as ``places`` is at most
    ``spark.sql.optimizer.windowGroupLimitThreshold``. Larger limits require a full ranking.
    """
    if places > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = with_group_row_number(df, by, order)
    else:
        ranked_df = df.withColumn(
            "place", row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
    return ranked_df.where(col("place") <= places).withColumn(
        "place", col("place").cast("int")
    )


def with_row_number(
    df: DataFrame, order: Order, output_column: str = "place"
) -> DataFrame:
    """Sort the rows and add consecutive row numbers starting at 1.

    The sort is range partitioned, so a row's number is its position in its partition plus the row
    counts of all preceding partitions. Checkpointing fixes the partition boundaries, which keeps
    the numbers stable if an executor is lost.
    """
    sorted_df = checkpoint(
        df.orderBy(*order).withColumn(output_column, monotonically_increasing_id())
    )
    partition_id = shiftright(output_column, _ROW_BITS).cast("int")
    position = col(output_column).bitwiseAND((1 << _ROW_BITS) - 1)
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    return sorted_df.withColumn(
        output_column, get(constant_array(offsets, "bigint"), partition_id) + position
    )


def with_exclusive_cumsum(
    df: DataFrame, order: Order, value_column: str, output_column: str
) -> DataFrame:
    """Add the cumulative sum of ``value_column`` over all preceding rows in a total ``order``."""
    sorted_df = checkpoint(
        df.orderBy(*order).withColumn("_range", spark_partition_id())
    )
    totals = dict(sorted_df.groupBy("_range").sum(value_column).collect())
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    local_cumsum = F.sum(value_column).over(
        Window.partitionBy("_range").orderBy(*order)
    ) - col(value_column)
    global_cumsum = get(constant_array(offsets, "bigint"), "_range") + local_cumsum
    return sorted_df.withColumn(output_column, global_cumsum).drop("_range")


def with_group_row_number(
    df: DataFrame, by: Sequence[str], order: Order, output_column: str = "place"
) -> DataFrame:
    """Number the rows of each group from 1, spreading large groups across multiple tasks."""
    ranked_df = with_row_number(df, [*by, *order], output_column).withColumn(
        "_group", struct(*by)
    )
    offsets_df = ranked_df.groupBy("_group").agg(
        (F.min(output_column) - 1).alias("_earlier")
    )
    return lookup_join(ranked_df, offsets_df, ["_group"], "inner").select(
        *df.columns, (col(output_column) - col("_earlier")).alias(output_column)
    )


def deterministic_sample(
    df: DataFrame, key: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``size`` rows, based only on ``seed`` and the unique ``key``."""
    return df.orderBy(xxhash64(lit(seed), *key), *key).limit(size)
