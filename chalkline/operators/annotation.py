"""Batched row annotation using a caller-supplied model."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from chalkline.session import ship_package

Annotator = Callable[[list[str], str], Sequence[str | None]]


def annotate(
    df: DataFrame, annotator: Annotator, instruction: str, batch_size: int = 64
) -> DataFrame:
    """Add a ``reply`` column with the annotator's response to each row's ``prompt``.

    ``annotator(prompts, instruction)`` runs on the executors with at most ``batch_size`` prompts
    and must return one reply per prompt, in order. It reruns every time the result is evaluated,
    so materialise the result before reusing it.
    """

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, batch_size):
                chunk = batch.slice(start, batch_size)
                replies = annotator(chunk["prompt"].to_pylist(), instruction)
                if len(replies) != chunk.num_rows:
                    raise ValueError(
                        f"Got {len(replies)} replies to {chunk.num_rows} prompts."
                    )
                yield chunk.append_column(
                    "reply", pa.array(replies, chunk["prompt"].type)
                )

    ship_package(df.sparkSession)
    return df.mapInArrow(
        annotate_batches, StructType([*df.schema, StructField("reply", StringType())])
    )
