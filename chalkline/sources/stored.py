"""Versioned Parquet or CSV output tables with atomic overwrites and appends."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from chalkline.functions.text import folder_name
from chalkline.sources import storage
from chalkline.sources.literals import create_small_dataframe
from chalkline.sources.versions import (
    VERSION_PREFIX,
    list_committed_versions,
    new_version,
)

# Standard CSV that preserves strings exactly: null is an empty field and an empty string is "".
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {"csv": CSV_DIALECT}
# Spark also reads "" as null unless nullValue is set to a sentinel that never occurs in the data.
READ_OPTIONS = {
    "csv": CSV_DIALECT | {"multiLine": "true", "nullValue": "\uffffnull\uffff"}
}

# Version name suffixes for appends and full overwrites.
APPENDED, WHOLE = "-appended", "-whole"


@dataclass(frozen=True)
class StoredTable:
    """A versioned table stored under ``path``.

    :meth:`replace` overwrites the whole table, :meth:`write` overwrites only the partitions
    present in its input, and :meth:`append` leaves existing rows in place.
    """

    spark: SparkSession
    path: str
    schema: StructType
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()

    def replace(self, df: DataFrame, folder_per: str | None = None) -> None:
        """Overwrite the whole table, including partitions that have no rows in ``df``.

        ``folder_per`` also partitions by a string column, using sanitized directory names.
        """
        partition_columns = list(self.partition_by)
        if folder_per:
            partition_columns.append(f"{folder_per}_folder")
            df = df.withColumn(partition_columns[-1], folder_name(col(folder_per)))
        self._commit(df, partition_columns, WHOLE)

    def clear(self) -> None:
        """Truncate the table by committing an empty version."""
        self.replace(create_small_dataframe(self.spark, [], self.schema))

    def write(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the partitions present in ``df``.

        Writes to disjoint partitions may run concurrently if their labels differ.
        """
        self._commit(df, self.partition_by, f"-{label}" if label else "")

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        self._commit(df, self.partition_by, APPENDED)

    def read(self) -> DataFrame:
        """Read a snapshot that is unaffected by later writes; empty if nothing was written."""
        folders = [storage.escape_glob(folder) for folder in self.current_folders()]
        if not folders:
            return create_small_dataframe(self.spark, [], self.schema)
        options = READ_OPTIONS.get(self.file_format, {})
        df = self.spark.read.load(
            folders, self.file_format, self.schema, basePath=self.path, **options
        )
        return df.select(self.schema.names)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(list_committed_versions(self.spark, self.path))

    def generation(self) -> int:
        """Return the number of committed full overwrites."""
        return sum(
            version.endswith(WHOLE)
            for version in list_committed_versions(self.spark, self.path)
        )

    def partitions(self) -> dict[str, list[str]]:
        """The folders that make up each partition, by its name, such as ``school_year=2021``."""
        partition_folders: dict[str, list[str]] = {}
        versions = list_committed_versions(self.spark, self.path)
        base_version = max(
            (version for version in versions if version.endswith(WHOLE)), default=""
        )
        for folder in self._folders_of(
            [version for version in versions if version >= base_version]
        ):
            version, _, partition = folder.partition("/")
            prior_folders = (
                partition_folders.get(partition, [])
                if version.endswith(APPENDED)
                else []
            )
            partition_folders[partition] = [*prior_folders, f"{self.path}/{folder}"]
        return partition_folders

    def current_folders(self) -> list[str]:
        """Return the directories that make up the current snapshot."""
        return [folder for folders in self.partitions().values() for folder in folders]

    def superseded_folders(self) -> list[str]:
        """Return the directories used only by older snapshots, for a retention policy to remove."""
        versions = list_committed_versions(self.spark, self.path)
        committed_folders = {
            f"{self.path}/{folder}" for folder in self._folders_of(versions)
        }
        return sorted(committed_folders.difference(self.current_folders()))

    def _commit(
        self, df: DataFrame, partition_columns: Sequence[str], suffix: str = ""
    ) -> None:
        options = _WRITE_OPTIONS.get(self.file_format, {})
        with new_version(self.spark, self.path, suffix) as folder:
            df.write.save(
                folder, self.file_format, partitionBy=list(partition_columns), **options
            )

    def _folders_of(self, versions: list[str]) -> list[str]:
        if not self.partition_by:
            return versions
        pattern = "/".join(
            [f"{VERSION_PREFIX}*", *(f"{name}=*" for name in self.partition_by)]
        )
        committed_versions = set(versions)
        folders = storage.glob_paths(self.spark, self.path, pattern)
        return [
            folder
            for folder in folders
            if folder.partition("/")[0] in committed_versions
        ]


def save(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    folder_per: str | None = None,
) -> StoredTable:
    """Create or overwrite the table at ``path`` with ``df``, and return the table."""
    table = StoredTable(df.sparkSession, path, df.schema, file_format, partition_by)
    table.replace(df, folder_per)
    return table
