"""Queries that run each corpus operator on the tables in a data directory and report results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from chalkline.llm.bpe import read_tokenizer
from chalkline.llm.corpus import read_corpus_table
from chalkline.llm.licenses import CORE_TEMPLATES, scan_licenses
from chalkline.llm.merges import TOKEN_ID_DTYPE
from chalkline.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from chalkline.llm.neighbours import nearest_neighbours
from chalkline.llm.packing import encode_and_split, pack_sequences
from chalkline.llm.pii import SpanClassifier
from chalkline.llm.quality import QualityModel
from chalkline.llm.secrets import RULES, find_secrets
from chalkline.llm.spans import format_spans
from chalkline.llm.token_files import read_token_files, write_token_files
from chalkline.llm.tokenizing import LexiconTokenizer
from chalkline.llm.toxicity import Lexicon
from chalkline.sources.storage import resolve_output_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
TOXIC_SCORE = 0.3


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's core licence notices, all licence labels and highest match score."""
    scanned_df = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    notices = col("notices")
    core_notices = F.filter(
        notices, lambda notice: notice["template"] < len(CORE_TEMPLATES)
    )

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return scanned_df.select(
        "doc_id",
        "n_words",
        size(core_notices).cast("bigint").alias("n_base"),
        array_min(core_notices["start"]).cast("bigint").alias("first_word"),
        array_max(core_notices["start"]).cast("bigint").alias("last_word"),
        format_labels(core_notices).alias("base_labels"),
        format_labels(notices).alias("labels"),
        coalesce(array_max(notices["score"]), lit(0.0)).alias("score"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of the rule-based matches."""
    docs = read_corpus_table(spark, data_dir, "documents")
    kinds = [rule.kind for rule in RULES]
    spans_df = docs.select("doc_id", find_secrets().alias("spans"))
    return _build_span_report(
        spans_df, F.filter("spans", lambda span: span["kind"].isin(kinds)), kinds
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the quality filter."""
    docs = read_corpus_table(spark, data_dir, "documents")
    assessed_df = docs.select(
        "doc_id", fit_quality(docs, data_dir).assess().alias("found")
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return assessed_df.select("doc_id", "found.*").select(
        "doc_id",
        *metric_cols,
        col("fails_rules").alias("base_failed"),
        "kept",
        "log_ratio",
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the placement of each segment."""
    return packing_plan(read_corpus_table(spark, data_dir, "documents"), tokenizer_dir)


def neighbour_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours in the full table for every 50th ``vec_id``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(col("vec_id") % 50 == 0), k=5)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates using four-word shingles and flag each group's representative."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups_df = group_near_duplicates(docs, SimilarityConfig(shingle_words=4))
    return groups_df.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    score = fit_toxicity(docs, data_dir).score()
    scored_df = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= TOXIC_SCORE).cast("int"))


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of those marked ``certain``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    spans_df = docs.select("doc_id", SpanClassifier.fit(docs).spans().alias("spans"))
    certain_spans = F.filter("spans", lambda span: span["certain"])
    return _build_span_report(spans_df, certain_spans, ["email", "ip", "card", "phone"])


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read them back to build a per-document index."""
    docs = read_corpus_table(spark, data_dir, "documents")
    folder = f"{resolve_output_folder(spark, out_dir)}/tokens"
    write_token_files(
        docs, read_tokenizer(spark, WORD_TOKENIZER, tokenizer_dir), folder, end_id=1
    )
    tokens_df = read_token_files(spark, folder)
    return tokens_df.select(
        "doc_id", "start", _token_count(), crc32("ids").alias("ids_crc32")
    )


def encoding_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tokenizer = LexiconTokenizer.compile(
        docs, read_tokenizer(spark, BYTE_TOKENIZER, tokenizer_dir)
    )
    return tokenizer.round_trip(docs).select(
        "doc_id",
        _token_count(),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def fit_toxicity(docs: DataFrame, data_dir: str) -> Lexicon:
    """Fit a toxicity lexicon on ``docs`` using the labels in ``data_dir``, with a 25% holdout."""
    labels_df = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return Lexicon.fit(docs, labels_df.where(~_is_held_out()))


def fit_quality(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit a quality model, using the documents labelled good in ``data_dir`` as the reference."""
    labels_df = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return QualityModel.fit(docs, labels_df.where(col("quality") == 1))


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document segment's placement, with a checksum instead of its token ids."""
    definition = read_tokenizer(docs.sparkSession, BYTE_TOKENIZER, tokenizer_dir)
    segments_df = encode_and_split(docs, definition, end_id=0)
    return pack_sequences(segments_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _token_count() -> Column:
    return (
        (octet_length("ids") / TOKEN_ID_DTYPE.itemsize).cast("bigint").alias("n_tokens")
    )


def _build_span_report(
    spans_df: DataFrame, base_spans: Column, kinds: list[str]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    return spans_df.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
