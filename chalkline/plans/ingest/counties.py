"""Use a language model to infer the county of schools missing from the directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, lower, struct, to_json

from chalkline.functions.text import split_at_last, trim_whitespace
from chalkline.jobs import job
from chalkline.operators.annotation import Annotator, annotate
from chalkline.operators.duplicates import last_per_key
from chalkline.plans.ingest.merging import (
    normalize_name_key,
    get_latest_directory_entries,
)
from chalkline.sources.storage import checkpoint, resolve_output_folder
from chalkline.sources.stored import save
from chalkline.sources.tables import read_table

# The prompt suffix appended to each school name, and the instruction that sets the reply format.
QUESTION = " belongs to what county in North Carolina?"
INSTRUCTION = (
    "Name the county in which the school lies. Answer only as Schoolname:County"
)


def mirror_prompts(prompts: list[str], instruction: str) -> list[str]:
    """Return each prompt reversed, as a stub annotator for dry runs without a model."""
    return [prompt[::-1] for prompt in prompts]


def parse_replies(replies: DataFrame) -> DataFrame:
    """Split each reply at its last colon into ``parsed_name`` and ``county``.

    ``name_matches`` indicates whether the parsed name matches the requested school.
    """
    name, county = split_at_last(col("reply"), ":")
    name_matches = lower("parsed_name") == lower(trim_whitespace(col("school_name")))
    return replies.select(
        "reply_id", "school_name", name.alias("parsed_name"), county.alias("county")
    ).withColumn("name_matches", coalesce(name_matches, lit(False)))


@job
def annotate_school_counties(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    annotator: Annotator = mirror_prompts,
    question: str = QUESTION,
    batch_size: int = 64,
) -> DataFrame:
    """Query ``annotator`` in batches for the county of every distinct school name.

    Inference is expensive, so replies are checkpointed and written twice, backup first. Both
    outputs are JSON Lines with one record per name, so newlines within a reply are escaped.
    """
    prompts = (
        read_table(spark, data_dir, "school_results")
        .select("school_name")
        .dropna()
        .distinct()
        .withColumn("prompt", concat("school_name", lit(question)))
        # Spark sizes partitions by bytes and would run this small but slow workload on one executor.
        .repartition(spark.sparkContext.defaultParallelism, "prompt")
    )
    replies = checkpoint(annotate(prompts, annotator, INSTRUCTION, batch_size))
    json_lines = replies.select(to_json(struct(replies.columns)))
    out_dir = resolve_output_folder(spark, out_dir)
    for output_name in ("county_answers_backup", "county_answers"):
        save(json_lines, f"{out_dir}/{output_name}", "text")
    return replies


@job
def parse_county_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the model's ``Name:County`` replies and flag school name mismatches."""
    return parse_replies(read_table(spark, data_dir, "county_replies"))


@job
def fill_counties_from_replies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map each school name to its directory county, falling back to the latest valid reply."""
    results = read_table(spark, data_dir, "school_results")
    school_names = normalize_name_key(results.select("school_name")).distinct()
    directory = read_table(spark, data_dir, "school_directory")
    latest_entries = get_latest_directory_entries(
        directory.select("entry_id", "school_name", "county_name")
    )
    valid_replies = parse_county_replies(spark, data_dir).where(
        "name_matches AND county IS NOT NULL"
    )
    latest_replies = last_per_key(
        normalize_name_key(valid_replies.select("school_name", "reply_id", "county")),
        key=["school_name"],
        order=["reply_id"],
    )
    school_counties = (
        school_names.join(latest_entries, "school_name", "left")
        .join(latest_replies, "school_name", "left")
        .selectExpr(
            "school_name",
            "coalesce(county_name, county) AS county",
            """CASE WHEN county_name IS NOT NULL THEN 'directory'
                    WHEN county IS NOT NULL THEN 'reply'
                    ELSE 'none' END AS origin""",
        )
    )
    return save(
        school_counties, f"{resolve_output_folder(spark, out_dir)}/school_counties"
    ).read()
