"""File stream sources, sinks, and helpers for running streaming queries."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from chalkline.session import cached
from chalkline.sources import storage
from chalkline.sources.stored import APPENDED, READ_OPTIONS, StoredTable
from chalkline.sources.tables import find_input_file, has_history, get_stored_table
from chalkline.sources.versions import build_future_version_globs

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"

# Keep unbounded state on disk, and use changelog checkpointing so a batch uploads only its changes.
_ROCKSDB_SETTINGS = {
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_start_lock = Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        files_per_batch: the maximum number of files per micro-batch; unlimited by default.
        poll_every: a processing-time interval, such as ``"1 minute"``, at which to poll for new
            files until stopped. By default the job processes the available files and returns.
    """

    files_per_batch: int | None = None
    poll_every: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader with ``maxFilesPerTrigger`` set, if a limit is configured."""
        if self.files_per_batch:
            return spark.readStream.option("maxFilesPerTrigger", self.files_per_batch)
        return spark.readStream

    def run(
        self, spark: SparkSession, writer: DataStreamWriter, checkpoint_location: str
    ) -> None:
        """Run a streaming query until it terminates, using the RocksDB state store by default.

        A state store provider set in the session or in an existing checkpoint takes precedence.
        """
        trigger_options = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        with _start_lock, _use_default_settings(spark, _ROCKSDB_SETTINGS):
            query = writer.trigger(**trigger_options).start(
                checkpointLocation=checkpoint_location
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()


AVAILABLE_NOW = TriggerConfig()


def get_checkpoint_location(table_path: str, generation: int = 0) -> str:
    """Return the checkpoint location of the streaming query that writes to a table.

    Each ``generation`` of the input has its own checkpoint: after a full overwrite, all input
    rows are new, so the query restarts from scratch.
    """
    return (
        f"{table_path}_progress_{generation}"
        if generation
        else f"{table_path}_progress"
    )


def read_history_stream(
    spark: SparkSession,
    data_dir: str,
    trigger: TriggerConfig,
    stand_in: Callable[[SparkSession, str], StoredTable],
) -> tuple[DataFrame, int]:
    """Return a stream of ``cohort_years`` and the source table's generation.

    Falls back to the ingestion output returned by ``stand_in`` if ``cohort_years`` is missing.
    """
    if (
        not has_history(spark, data_dir)
        and (table := stand_in(spark, data_dir)).exists()
    ):
        return read_stored_stream(table, trigger), table.generation()
    generation = get_stored_table(spark, data_dir, "cohort_years").generation()
    return read_input_stream(spark, data_dir, "cohort_years", trigger), generation


def read_input_stream(
    spark: SparkSession, data_dir: str, name: str, trigger: TriggerConfig
) -> DataFrame:
    """Stream a table's input Parquet files and stored versions with the declared schema."""
    table = get_stored_table(spark, data_dir, name)
    input_path = find_input_file(spark, data_dir, name)
    if not input_path and not table.exists():
        raise FileNotFoundError(f"There is no table {name} in {data_dir} to watch.")
    if not input_path and table.partition_by:
        return read_stored_stream(table, trigger)
    reader = trigger.reader(spark).schema(table.schema)
    if (
        input_path
        and storage.is_folder(spark, input_path)
        and storage.glob_paths(spark, input_path, "*=*")
    ):
        return reader.parquet(storage.escape_glob(input_path))
    # Read both locations as one source, since a query cannot add sources when it is resumed.
    patterns = [f"{name}.parquet"] * bool(input_path) + [
        f"{name}/{glob}" for glob in _list_source_globs(table, trigger)
    ]
    return reader.parquet(_combine_globs(data_dir, patterns), recursiveFileLookup=True)


def read_stored_stream(table: StoredTable, trigger: TriggerConfig) -> DataFrame:
    """Read a stored table as a stream, excluding uncommitted and superseded writes."""
    data_fields = [
        field for field in table.schema if field.name not in table.partition_by
    ]
    versioned_schema = StructType(data_fields).add("table_version", "string")
    schema = StructType(
        [*versioned_schema, *(table.schema[name] for name in table.partition_by)]
    )
    options = READ_OPTIONS.get(table.file_format, {}) | {"basePath": table.path}
    pattern = _combine_globs(table.path, _list_source_globs(table, trigger))
    stream_df = trigger.reader(table.spark).load(
        pattern, table.file_format, schema, **options
    )
    return stream_df.select(table.schema.names)


def append_to_parquet(
    stream_df: DataFrame, path: str, trigger: TriggerConfig
) -> DataFrame:
    """Append a stream to Parquet exactly once, through Spark's file sink, and return the table."""
    spark = stream_df.sparkSession
    trigger.run(
        spark,
        stream_df.writeStream.format("parquet").option("path", path),
        get_checkpoint_location(path),
    )
    return spark.read.schema(stream_df.schema).parquet(storage.escape_glob(path))


def get_yearly_batch_table(spark: SparkSession, path: str, schema: str) -> StoredTable:
    """Return a table partitioned by school year and micro-batch ID."""
    table_schema = StructType.fromDDL(f"{schema}, batch bigint")
    return StoredTable(spark, path, table_schema, partition_by=["school_year", "batch"])


def append_by_year(
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    table: StoredTable,
    trigger: TriggerConfig,
    after_batch: Callable[[], object] = lambda: None,
) -> DataFrame:
    """Transform each micro-batch, append it to ``table``, and return the table's rows.

    ``table`` must come from :func:`get_yearly_batch_table`. Writes are idempotent: a batch
    replayed after a restart overwrites its own partitions.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            output_df = transform(batch_df).withColumn("batch", lit(batch_id))
            table.write(output_df.select(table.schema.names))
        after_batch()

    trigger.run(
        table.spark,
        stream_df.writeStream.foreachBatch(write_batch),
        get_checkpoint_location(table.path),
    )
    return table.read().drop("batch")


def overwrite_each_batch(
    agg_df: DataFrame, path: str, trigger: TriggerConfig, generation: int = 0
) -> DataFrame:
    """Overwrite a table with a streaming aggregate after each batch; return the latest result."""
    table = StoredTable(agg_df.sparkSession, path, agg_df.schema)
    writer = agg_df.writeStream.outputMode("complete")
    writer = writer.foreachBatch(lambda batch_df, _: table.write(batch_df))
    run_stream_to_table(table, writer, trigger, generation)
    return table.read()


def run_stream_to_table(
    table: StoredTable,
    writer: DataStreamWriter,
    trigger: TriggerConfig,
    generation: int,
) -> None:
    """Run the query that writes to a table, truncating the table first if no checkpoint exists."""
    checkpoint_location = get_checkpoint_location(table.path, generation)
    if table.exists() and not storage.exists(table.spark, checkpoint_location):
        table.clear()
    trigger.run(table.spark, writer, checkpoint_location)


def _list_source_globs(table: StoredTable, trigger: TriggerConfig) -> list[str]:
    """List globs for the current directories, plus future appends if polling or there are none."""
    current_folders = [
        folder.removeprefix(f"{table.path}/") for folder in table.current_folders()
    ]
    if current_folders and not trigger.poll_every:
        return current_folders
    return current_folders + build_future_version_globs(
        table.spark, table.path, APPENDED
    )


def _combine_globs(folder: str, patterns: Iterable[str]) -> str:
    return f"{storage.escape_glob(folder)}/{{{','.join(patterns)}}}"


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already configured in the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
