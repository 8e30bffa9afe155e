"""Skew-safe joins between a large table and a lookup table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, expr, lit, pmod, struct, when

from chalkline.operators.sizing import estimate_size_bytes, measure_size_bytes
from chalkline.session import cached
from chalkline.sources.storage import checkpoint

# Salts per partition's worth of a hot key's rows. More than one, as some hash to the same task.
_SALTS_PER_PARTITION = 4
# Spark estimates size from compressed files; rows can be this many times larger in memory.
_EXPANSION = 16


@dataclass(frozen=True)
class LookupTable:
    """A lookup table whose size is checked once for repeated joins on the ``on`` columns."""

    table: DataFrame
    on: list[str]
    fits_broadcast: bool

    @classmethod
    def prepare(cls, lookup_df: DataFrame, on: Sequence[str]) -> Self:
        """Find out if the table is within the session's ``autoBroadcastJoinThreshold``.

        Spark overestimates a table derived from a large one by a filter or a top-k, and
        underestimates one read from compressed files. Unless the estimate is far below the limit,
        the table is therefore computed and measured.
        """
        lookup_df = lookup_df.dropna(subset=list(on))
        threshold = lookup_df.sparkSession._jconf.autoBroadcastJoinThreshold()
        if estimate_size_bytes(lookup_df) * _EXPANSION <= threshold:
            return cls(lookup_df, list(on), True)
        lookup_df = checkpoint(lookup_df)
        return cls(lookup_df, list(on), measure_size_bytes(lookup_df) <= threshold)

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Use a broadcast join if the table is small enough, otherwise a skew-safe shuffle join."""
        if self.fits_broadcast:
            return df.join(broadcast(self.table), self.on, how)
        return _skew_safe_shuffle_join(df, self.table, self.on, how)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` with a left, inner, semi or anti join. Null keys never match.

    Lookup tables grow with the data, so :class:`LookupTable` chooses the join strategy by size.
    """
    return LookupTable.prepare(lookup_df, on).join(df, how)


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    defaults: Mapping[str, object] | None = None,
    flag: str = "matched",
) -> DataFrame:
    """Left join ``lookup_df`` and add a boolean ``flag`` column that marks matched rows.

    ``defaults`` apply only to unmatched rows; nulls in the lookup table are preserved.
    """
    return fill_unmatched(
        lookup_join(df, lookup_df.withColumn(flag, lit(True)), on), defaults, flag
    )


def fill_unmatched(
    joined_df: DataFrame, defaults: Mapping[str, object] | None, flag: str
) -> DataFrame:
    """After a left join, apply ``defaults`` where ``flag`` is null and set it to match status."""
    is_matched = col(flag).isNotNull()
    fill_exprs = {
        name: when(is_matched, col(name)).otherwise(default)
        for name, default in (defaults or {}).items()
    }
    return joined_df.withColumns(fill_exprs | {flag: is_matched})


def audit_matches(
    keys_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], **counts: Column
) -> DataFrame:
    """Count the matches in ``lookup_df`` for each row of ``keys_df`` without a row-level join.

    Adds ``matches``, any extra ``counts`` aggregated over the matching rows, and a ``status`` of
    ``missing``, ``found`` or ``duplicate``.
    """
    counts = {"matches": F.count("*")} | counts
    counts_df = lookup_df.groupBy(*on).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    matches = col("matches")
    status = (
        when(matches == 0, "missing").when(matches == 1, "found").otherwise("duplicate")
    )
    return (
        lookup_join(keys_df, counts_df, on)
        .fillna(0, list(counts))
        .withColumn("status", status)
    )


def _skew_safe_shuffle_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join that spreads each hot key across multiple tasks.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle and no downstream operator relies on the join's partitioning. Joining on a struct of
    the keys ensures both, since no other operator is partitioned by that struct. When AQE is
    disabled, as in stateful streams, hot keys are salted instead.
    """
    non_key_columns = [name for name in df.columns if name not in on]
    df = df.select(*on, *non_key_columns, struct(*on).alias("_key"))
    lookup_df = lookup_df.withColumn("_key", struct(*on)).drop(*on)
    if _is_aqe_skew_join_enabled(df):
        return df.join(lookup_df, "_key", how).drop("_key")
    df, lookup_df = _with_salt_counts(df, lookup_df)
    salted_df = df.withColumn("_salt", pmod(F.hash(*df.columns), "_salts"))
    replicated_df = lookup_df.withColumn(
        "_salt", expr("explode(sequence(0, _salts - 1))")
    )
    return salted_df.join(replicated_df, ["_key", "_salt"], how).drop(
        "_key", "_salt", "_salts"
    )


def _with_salt_counts(df: DataFrame, lookup_df: DataFrame) -> list[DataFrame]:
    """Add ``_salts``, the number of salt buckets for each ``_key``, to both sides of the join.

    A key is hot if it has more rows than an average partition, so there are fewer hot keys than
    partitions and they can be broadcast. A stream's keys cannot be counted, so each is salted as
    if it held half of the rows.
    """
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if df.isStreaming:
        return [
            side.withColumn("_salts", lit(num_partitions // 2 + 1))
            for side in (df, lookup_df)
        ]
    with cached(df.groupBy("_key").count()) as counts_df:
        rows_per_partition = max(
            (counts_df.agg(F.sum("count")).first()[0] or 0) / num_partitions, 1
        )
        num_salts = ceil(col("count") * _SALTS_PER_PARTITION / rows_per_partition).cast(
            "int"
        )
        hot_keys = counts_df.where(col("count") > rows_per_partition).select(
            "_key", num_salts.alias("_salts")
        )
        hot_keys = spark.createDataFrame(hot_keys.toArrow(), hot_keys.schema)
    return [
        side.join(broadcast(hot_keys), "_key", "left").fillna({"_salts": 1})
        for side in (df, lookup_df)
    ]


def _is_aqe_skew_join_enabled(df: DataFrame) -> bool:
    settings = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    conf = df.sparkSession.conf
    return not df.isStreaming and all(
        conf.get(name).lower() == "true" for name in settings
    )
