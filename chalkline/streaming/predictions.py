"""Streaming jobs that score incoming rows and keep the dashboard tables up to date.

Duplicates can arrive arbitrarily late, so deduplication retains every ID in state. The state is
partitioned by ID and kept on disk in Spark's RocksDB state store.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from chalkline.columns import COHORT_KEY, FEATURES, LATEST_YEAR
from chalkline.jobs import job
from chalkline.models.evaluation import (
    SCORE_COLUMNS,
    log_error_metrics,
    compute_error_metrics,
)
from chalkline.models.examples import (
    get_labelled_rows,
    latest_per_key_and_year,
    with_target,
)
from chalkline.models.registry import load_serving_model
from chalkline.operators.duplicates import last_per_key, deduplicate_stream
from chalkline.operators.upsert import KeyedTable
from chalkline.plans.dashboard.common import usable_predictions
from chalkline.plans.ingest.merging import CITY_ALIASES, ResultEnricher
from chalkline.plans.modelling.scoring import score_cohorts
from chalkline.sources.merged import LINE_IDS, build_merged_schema
from chalkline.sources.storage import resolve_output_folder
from chalkline.sources.stored import StoredTable
from chalkline.sources.tables import build_ddl, typed_years
from chalkline.streaming.arrivals import (
    AVAILABLE_NOW,
    TriggerConfig,
    append_by_year,
    append_to_parquet,
    read_history_stream,
    read_input_stream,
    run_stream_to_table,
    overwrite_each_batch,
    read_stored_stream,
    get_yearly_batch_table,
)
from chalkline.streaming.results import read_result_file_stream

_SCORED_COHORT_SCHEMA = f"{build_ddl(COHORT_KEY)}, {build_ddl(SCORE_COLUMNS, 'double')}"


@job
def stream_score_cohorts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the latest year's cohorts with the serving model as merged rows arrive.

    Each cohort keeps the score of its highest ``row_id``, regardless of arrival order.
    """
    model = load_serving_model(spark, data_dir, model_dir)
    history_df, generation = read_history_stream(
        spark, data_dir, pace, stand_in=typed_years
    )
    return _upsert_latest_per_cohort(
        get_labelled_rows(history_df, [LATEST_YEAR]),
        prepare=lambda batch_df: score_cohorts(
            latest_per_key_and_year(batch_df, COHORT_KEY), model
        ),
        newest_by="row_id bigint",
        path=f"{resolve_output_folder(spark, out_dir)}/current_scores",
        pace=pace,
        generation=generation,
    ).drop("row_id")


@job
def stream_files_to_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    model_dir: str | None = None,
    city_aliases: Mapping[str, str] = CITY_ALIASES,
) -> DataFrame:
    """Update the latest year's predictions as raw result files arrive.

    One query parses and enriches the files into a table partitioned by year. After each
    micro-batch, a second query reads that table's new rows, scores the cohorts, and logs the error
    metrics. Each query has its own checkpoint. Each cohort keeps the score of its last row by
    file name and line number, regardless of arrival order.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    model = load_serving_model(spark, data_dir, model_dir)
    enricher = ResultEnricher.from_files(spark, data_dir, city_aliases)
    merged_table = get_yearly_batch_table(
        spark, f"{out_dir}/streamed_history", build_merged_schema(LINE_IDS)
    )

    def score_batch(batch_df: DataFrame) -> DataFrame:
        return score_cohorts(
            last_per_key(batch_df, COHORT_KEY, LINE_IDS), model, LINE_IDS
        )

    def score_new_rows() -> DataFrame:
        stream_df = with_target(
            read_stored_stream(merged_table, AVAILABLE_NOW).where(
                col("school_year") == LATEST_YEAR
            )
        )
        scores_df = _upsert_latest_per_cohort(
            stream_df.select(*LINE_IDS, "school_code", *FEATURES, "target").dropna(
                subset=COHORT_KEY
            ),
            prepare=score_batch,
            newest_by=merged_table.schema[: len(LINE_IDS)].toDDL(),
            path=f"{out_dir}/scores_from_files",
            pace=AVAILABLE_NOW,
        )
        log_error_metrics(scores_df, f"Cohorts of {LATEST_YEAR}")
        return scores_df

    lines_df, parse_batch = read_result_file_stream(spark, data_dir, pace)
    append_by_year(
        lines_df,
        lambda batch_df: enricher.merge(parse_batch(batch_df)),
        merged_table,
        pace,
        score_new_rows,
    )
    return score_new_rows().drop("crime_file", "crime_line")


@job
def stream_upsert_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each cohort's most recently scored prediction, handling rescoring and late data."""
    return _upsert_latest_per_cohort(
        read_input_stream(spark, data_dir, "published_predictions", pace),
        prepare=lambda batch_df: usable_predictions(batch_df).dropna(subset=COHORT_KEY),
        newest_by="scored_at timestamp_ntz, prediction_id bigint",
        path=f"{resolve_output_folder(spark, out_dir)}/current_predictions",
        pace=pace,
    ).select(*COHORT_KEY, *SCORE_COLUMNS, "prediction_id", "scored_at")


@job
def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each request once, as submitted, imputing missing values with the model's means."""
    model = load_serving_model(spark, data_dir, model_dir)
    requests_df = read_input_stream(spark, data_dir, "score_requests", pace).drop(
        "requested_at"
    )
    predictions_df = model.score_rows(
        deduplicate_stream(requests_df, "request_id")
    ).selectExpr(
        "request_id",
        "predicted_pct_ccr",
        "imputed_cells AS imputed_fields",
        "unknown_labels",
    )
    return append_to_parquet(
        predictions_df, f"{resolve_output_folder(spark, out_dir)}/request_answers", pace
    )


@job
def stream_error_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain running error metrics per subgroup, deduplicating by ``prediction_id``."""
    predictions_df = usable_predictions(
        read_input_stream(spark, data_dir, "published_predictions", pace)
    )
    deduped_df = deduplicate_stream(
        predictions_df.select("prediction_id", "subgroup", "residual"), "prediction_id"
    )
    path = f"{resolve_output_folder(spark, out_dir)}/running_error_metrics"
    return overwrite_each_batch(
        compute_error_metrics(deduped_df, ["subgroup"]), path, pace
    )


def _upsert_latest_per_cohort(
    stream_df: DataFrame,
    prepare: Callable[[DataFrame], DataFrame],
    newest_by: str,
    path: str,
    pace: TriggerConfig,
    generation: int = 0,
) -> DataFrame:
    """Apply ``prepare`` to each micro-batch and upsert the latest row per cohort.

    ``newest_by`` is the DDL of the ordering columns that determine which row is the latest.
    """
    schema = StructType.fromDDL(f"{_SCORED_COHORT_SCHEMA}, {newest_by}")
    stored_table = StoredTable(stream_df.sparkSession, path, schema)
    keyed_table = KeyedTable(
        stored_table, COHORT_KEY, order=StructType.fromDDL(newest_by).names
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        keyed_table.upsert_small(prepare(batch_df))

    run_stream_to_table(
        stored_table, stream_df.writeStream.foreachBatch(upsert_batch), pace, generation
    )
    return keyed_table.read()
