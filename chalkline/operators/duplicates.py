"""Deduplication of rows that share a key.

Each task reduces its own rows before the shuffle, so a hot key costs no more than any other key.
"""

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, min_by, pandas_udf, struct

from chalkline.operators.joins import lookup_join


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the entire row that sorts last by the ``order`` columns."""
    return _deduplicate_by_key(df, key, order, max_by)


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the entire row that sorts first by the ``order`` columns."""
    return _deduplicate_by_key(df, key, order, min_by)


def drop_non_unique_rows(df: DataFrame, ignoring: Sequence[str] = ()) -> DataFrame:
    """Drop all copies of duplicated rows, comparing every column except those in ``ignoring``."""
    compare_columns = [name for name in df.columns if name not in ignoring]
    return (
        df.groupBy(compare_columns)
        .agg(
            count("*").alias("_copies"), *(F.min(name).alias(name) for name in ignoring)
        )
        .where("_copies = 1")
        .select(df.columns)
    )


def drop_non_unique_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Drop all rows whose ID occurs more than once. Only the ID column is aggregated."""
    duplicate_ids = df.groupBy(id_column).count().where("count > 1").select(id_column)
    return lookup_join(df, duplicate_ids, [id_column], "left_anti")


def deduplicate_stream(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream by ID, no matter how late the duplicates arrive.

    Streaming ``dropDuplicates`` shuffles every duplicate to the task that holds the ID's state,
    so duplicates within an Arrow batch are dropped before the shuffle. Only the ID column is
    sent to Python for that step.
    """

    @pandas_udf("boolean")
    def is_first_in_batch(ids: pd.Series) -> pd.Series:
        return ~ids.duplicated()

    prefiltered_df = stream_df.where(is_first_in_batch.asNondeterministic()(id_column))
    return prefiltered_df.dropDuplicates([id_column])


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in key]
    deduped_df = df.groupBy(*key).agg(
        agg_func(struct(*value_columns), struct(*order)).alias("_row")
    )
    return deduped_df.select(
        [name if name in key else f"_row.{name}" for name in df.columns]
    )
