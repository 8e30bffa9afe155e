"""From raw documents to a packing plan: drop toxic, poor and duplicate texts, then mask secrets.

Each stage is a function of ``(spark, docs, sf_dir)``. It is fitted on and applied to the full
output of the previous stage, and reads only labels from the data directory. Every stage except the
last preserves its input columns, regardless of their names. Empty input produces empty output.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, struct, when

from chalkline.llm.corpus import read_corpus_table
from chalkline.llm.near_duplicates import drop_near_duplicates
from chalkline.llm.queries import TOXIC_SCORE, fit_quality, fit_toxicity, packing_plan
from chalkline.llm.secrets import redact_secrets
from chalkline.llm.spans import let
from chalkline.session import build_session
from chalkline.sources import storage
from chalkline.sources.versions import (
    list_committed_versions,
    get_latest_version_path,
    new_version,
)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows scoring at or above the toxicity threshold. Null and empty texts are kept."""
    return docs.where(fit_toxicity(docs, sf_dir).score() < TOXIC_SCORE)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, empty, short, repetitive or classified as low quality."""
    return docs.where(fit_quality(docs, sf_dir).assess()["kept"])


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Rows with no words or a null ID are kept."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars``. Other rows are unchanged."""
    text = col("row.text")

    def update_row(redacted_text: Column) -> Column:
        updated_row = col("row").withField("text", redacted_text)
        updated_row = updated_row.withField(
            "n_chars", length(redacted_text).cast("bigint")
        )
        return array(when(redacted_text != text, updated_row).otherwise(col("row")))

    struct_df = docs.select(struct("*").alias("row"))
    return struct_df.select(inline(let(redact_secrets(text), update_row)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences. A null text becomes a single EOS token."""
    return packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is written to ``output_dir/<stage>`` and read back as the next stage's
    input. Rerunning with the same ``output_dir`` resumes after the last completed stage.
    """
    output_dir = storage.resolve_output_folder(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        stage_path = f"{output_dir}/{stage_name}"
        if not list_committed_versions(spark, stage_path):
            with new_version(spark, stage_path) as version_path:
                stage(spark, docs, sf_dir).write.parquet(version_path)
        docs = spark.read.parquet(
            storage.escape_glob(get_latest_version_path(spark, stage_path))
        )
    return docs


def main() -> None:
    """Run the pipeline from the command line and show the first rows of the packing plan."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out_dir", help="the folder for the result of each stage")
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine, with so many cores"
    )
    args = parser.parse_args()
    run(build_session(args.local_cores), args.data_dir, args.out_dir).show()


if __name__ == "__main__":
    main()
