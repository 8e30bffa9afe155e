"""Upserts into a stored table with one current row per key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from chalkline.operators.duplicates import last_per_key
from chalkline.sources import storage
from chalkline.sources.stored import StoredTable

MAX_UNMERGED_DELIVERIES = 200


@dataclass(frozen=True)
class KeyedTable:
    """A table that keeps the latest row per ``key``, as determined by the ``order`` columns.

    Precedence depends only on row values, so batches can be replayed or arrive out of order.
    Each batch is one atomic write: an interrupted upsert leaves the table unchanged and can be
    retried. The store may be partitioned by one of the key columns.
    """

    store: StoredTable
    key: Sequence[str]
    order: Sequence[str]

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert or update rows, rewriting only the partitions that change."""
        df = updates_df
        if self.store.exists():
            stored_df = self.store.read()
            df = stored_df.unionByName(updates_df)
            if self.store.partition_by:
                (partition_column,) = self.store.partition_by
                changed_partitions = self._changed_partitions(
                    stored_df, updates_df, partition_column
                )
                if not changed_partitions:
                    return
                df = df.where(col(partition_column).isin(changed_partitions))
        self.store.write(last_per_key(df, self.key, self.order))

    def upsert_small(self, updates_df: DataFrame) -> None:
        """Like :meth:`upsert`, but use merge-on-read for frequent streaming micro-batches.

        Rewriting a large table for every batch would take quadratic time. Changes are appended as
        deltas instead, and compacted once there are too many or they reach half the base size.
        """
        partition_sizes = [
            [storage.get_size_in_bytes(self.store.spark, folder) for folder in folders]
            for folders in self.store.partitions().values()
        ]
        base_bytes = sum(sizes[0] for sizes in partition_sizes)
        delta_bytes = sum(sum(sizes[1:]) for sizes in partition_sizes)
        if (
            delta_bytes < base_bytes / 2
            and max(map(len, partition_sizes)) <= MAX_UNMERGED_DELIVERIES
        ):
            self.store.append(last_per_key(updates_df, self.key, self.order))
        else:
            self.upsert(updates_df)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        df = self.store.read()
        if any(len(folders) > 1 for folders in self.store.partitions().values()):
            return last_per_key(df, self.key, self.order)
        return df

    def _changed_partitions(
        self, stored_df: DataFrame, updates_df: DataFrame, partition_column: str
    ) -> list:
        """Return the partition values for which ``updates_df`` has a new key or a newer row."""

        def collect_partition_values(df: DataFrame) -> list:
            return [row[0] for row in df.select(partition_column).distinct().collect()]

        def select_versions(df: DataFrame, is_stored: bool) -> DataFrame:
            return df.select(*self.key, *self.order, lit(is_stored).alias("is_stored"))

        affected_df = stored_df.where(
            col(partition_column).isin(collect_partition_values(updates_df))
        )
        versions_df = select_versions(affected_df, True).unionByName(
            select_versions(updates_df, False)
        )
        latest_df = last_per_key(versions_df, self.key, [*self.order, "is_stored"])
        return collect_partition_values(latest_df.where("NOT is_stored"))
