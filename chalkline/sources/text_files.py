"""Read text files as line tables with ``file_name``, a 1-based ``line_no``, and ``raw_line``.

Large files are split across tasks like any other input.
"""

from pyspark.sql import DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamReader

from chalkline.operators.joins import lookup_join
from chalkline.sources.storage import checkpoint, escape_glob


def scan_text_files(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read a directory's text files, tagging each line with its file name and split offset."""
    return reader.text(escape_glob(folder), lineSep="\n").selectExpr(
        "_metadata.file_name AS file_name",
        "_metadata.file_block_start AS split_start",
        "value AS raw_line",
    )


def add_line_numbers(scanned_df: DataFrame) -> DataFrame:
    """Add line numbers to the output of :func:`scan_text_files`, without sorting the lines.

    A line's number is its position in its split plus the line count of the file's earlier splits.
    """
    lines_df = checkpoint(
        scanned_df.withColumn("serial", monotonically_increasing_id())
    )
    split_key = ["file_name", "split_start"]
    running_window = Window.partitionBy("file_name").orderBy("split_start")
    offsets_df = (
        lines_df.groupBy(split_key)
        .agg(count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(
            *split_key,
            (F.sum("lines").over(running_window) - col("last_serial")).alias("shift")
        )
    )
    # Spark percent-encodes file names but leaves "+" literal, so escape it before decoding.
    return lookup_join(lines_df, offsets_df, split_key, "inner").selectExpr(
        "url_decode(replace(file_name, '+', '%2B')) AS file_name",
        "serial + shift AS line_no",
        "raw_line",
    )
