"""Test the generic operators, including their query plans on large or skewed tables."""

import itertools
import random

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, nullif, spark_partition_id

from chalkline.operators import correlation, duplicates, ranking
from chalkline.operators.annotation import annotate
from chalkline.operators.joins import LookupTable, lookup, lookup_join
from chalkline.sources.literals import create_small_dataframe
from tests.support import NO_BROADCAST, assert_same_rows, get_executed_plan, settings

MANY_SMALL_TASKS = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture
def skewed(spark):
    """Return a 60,000-row DataFrame in which a third of the rows have the hot key 0."""
    return spark.range(60_000, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 5000) AS key", "md5(string(id)) AS text"
    )


def get_largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "conf",
    [{}, NO_BROADCAST, NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}],
    ids=["broadcast", "adaptive", "salted"],
)
def test_lookup_join_matches_plain_join(spark, how, conf):
    keys = list(itertools.product(["a", "", None], [1, 2, None]))
    df = create_small_dataframe(
        spark, [(7, *key) for key in keys * 2], "n int, name string, year int"
    )
    lookup_rows = [(*key, i) for i, key in enumerate(keys[1:] + keys[1:2])]
    lookup_df = create_small_dataframe(
        spark, lookup_rows, "name string, year int, value int"
    )
    expected_df = df.join(lookup_df, ["name", "year"], how)
    with settings(spark, conf):
        joined_df = lookup_join(df, lookup_df, ["name", "year"], how)
        assert joined_df.columns == expected_df.columns
        assert_same_rows(joined_df, expected_df.collect())


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_lookup_join_spreads_hot_key_across_partitions(spark, skewed, adaptive):
    lookup_df = skewed.groupBy("key").count()
    conf = NO_BROADCAST | MANY_SMALL_TASKS | {"spark.sql.adaptive.enabled": adaptive}
    with settings(spark, conf):
        assert (
            get_largest_partition_fraction(
                skewed.join(lookup_df, "key").where("text != count || ''")
            )
            > 1 / 3
        )
        joined_df = lookup_join(skewed, lookup_df, ["key"], "inner").where(
            "text != count || ''"
        )
        assert get_largest_partition_fraction(joined_df) < 0.1


def test_skew_join_applies_with_downstream_group_by_on_join_key(spark, skewed):
    with settings(spark, NO_BROADCAST | MANY_SMALL_TASKS):
        joined_df = lookup_join(skewed, skewed.groupBy("key").count(), ["key"], "inner")
        assert "skew=true" in get_executed_plan(
            joined_df.groupBy("key").agg(F.max("text"))
        )


def test_lookup_join_broadcasts_by_measured_size(spark, skewed):
    counts_df = skewed.groupBy("key").count()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        small_table_plan = get_executed_plan(
            lookup_join(skewed, counts_df.where("count > 100"), ["key"], "inner")
        )
        large_table_plan = get_executed_plan(
            lookup_join(skewed, counts_df, ["key"], "left_anti")
        )
    assert (
        "BroadcastHashJoin" in small_table_plan
        and "hashpartitioning" not in small_table_plan
    )
    assert "Broadcast" not in large_table_plan


def test_lookup_defaults_do_not_replace_nulls_in_matched_rows(spark):
    df = create_small_dataframe(spark, [["known"], ["unknown"], [None]], "name string")
    lookup_df = create_small_dataframe(
        spark, [("known", None), (None, "x")], "name string, city string"
    )
    result_df = lookup(df, lookup_df, ["name"], defaults={"city": "?"})
    assert_same_rows(
        result_df, [("known", None, True), ("unknown", "?", False), (None, "?", False)]
    )


def test_highly_compressed_table_is_measured_before_broadcast(spark, skewed, tmp_path):
    wide_df = spark.range(300).selectExpr("id AS key", "repeat('x', 500) AS wide")
    wide_df.write.parquet(f"{tmp_path}/t")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "40k"}):
        assert not LookupTable.prepare(
            spark.read.parquet(f"{tmp_path}/t"), ["key"]
        ).fits_broadcast


def test_duplicate_ids_are_dropped_without_shuffling_full_rows(spark, skewed):
    df = skewed.where("id < 9000")
    unique_df = duplicates.drop_non_unique_ids(df, "key")
    node_pairs = itertools.pairwise(get_executed_plan(unique_df).splitlines())
    assert not any(
        "text" in child for node, child in node_pairs if "hashpartitioning" in node
    )
    assert unique_df.count() == df.groupBy("key").count().where("count = 1").count() > 0


def test_exclusive_cumsum_is_correct_across_partitions(spark, skewed):
    with settings(spark, MANY_SMALL_TASKS):
        cumsum_df = ranking.with_exclusive_cumsum(skewed, ["id"], "id", "earlier")
        assert cumsum_df.where("earlier = id * (id - 1) / 2").count() == 60_000


def test_deduplication_by_key_preserves_whole_rows(spark):
    rows = [("a", 1, "old"), ("a", 2, None), (None, 3, "x"), (None, 4, "y")]
    df = create_small_dataframe(spark, rows, "key string, id int, value string")
    assert_same_rows(duplicates.last_per_key(df, ["key"], ["id"]), rows[1::2])
    assert_same_rows(duplicates.first_per_key(df, ["key"], ["id"]), rows[::2])


def test_drop_non_unique_rows_removes_all_occurrences(spark):
    rows = [(1, None), (2, None), (3, ""), (4, "a"), (4, "a")]
    df = create_small_dataframe(spark, rows, "id int, value string")
    assert_same_rows(duplicates.drop_non_unique_rows(df), rows[:3])
    assert_same_rows(duplicates.drop_non_unique_rows(df, ignoring=["id"]), [(3, "")])


def test_group_row_numbers_are_consecutive_across_partitions(spark, skewed):
    df = skewed.withColumn("key", nullif("key", lit(1)))
    with settings(spark, MANY_SMALL_TASKS):
        ranked_df = ranking.with_group_row_number(df, ["key"], [desc("text")])
        assert get_largest_partition_fraction(ranked_df) < 0.1
        ranked_df = ranked_df.toPandas().sort_values("text", ascending=False)
    assert list(ranked_df.place) == list(
        ranked_df.groupby("key", dropna=False).cumcount() + 1
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, skewed):
    plan = get_executed_plan(
        ranking.top_n_per_group(skewed, ["key"], ["text"], places=2)
    )
    assert plan.index("Exchange") < plan.index("Partial")


def test_top_n_with_large_limit(spark, skewed):
    top_df = ranking.top_n_per_group(skewed, ["key"], ["id"], places=1500).where(
        "key = 0"
    )
    assert_same_rows(
        top_df.select("id", "place"), [(3 * i, i + 1) for i in range(1500)]
    )


def test_correlation_handles_large_offsets_and_constant_columns(spark):
    random_values = np.random.default_rng(0).normal(size=(2, 301))
    x, y = random_values[0], random_values.sum(axis=0)
    rows = [(1e7 + a, b, 0.1) for a, b in zip(x, y, strict=True)] + [(None, 1.0, 5.0)]
    df = create_small_dataframe(
        spark, rows, "x double, y double, flat double"
    ).repartition(7)
    matrix = correlation.correlation_matrix(df, ["x", "y", "flat"], by=[])
    r = {(row.measure_x, row.measure_y): row.r for row in matrix.collect()}
    assert (
        r["x", "y"] == r["y", "x"] == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-8)
    )
    assert r["x", "x"] == 1
    assert r["x", "flat"] is r["flat", "flat"] is None


def test_collinear_predictors_add_no_explained_variance(spark):
    rows = [
        (y, x, 3 * x + 0.1, 7.0)
        for x, y in [(1.0, 2.0), (2.0, 1.0), (3.5, 5.0), (4.0, 4.0)]
    ]
    df = create_small_dataframe(
        spark, rows, "y double, x double, triple double, flat double"
    )
    stages = {"none": ["flat"], "some": ["x"], "same": ["triple"]}
    r_squared = np.corrcoef(np.array(rows)[:, :2].T)[0, 1] ** 2
    result_df = correlation.explained_variance(df, "y", stages, by=[])
    assert_same_rows(result_df, [(4, 0.0, r_squared, r_squared)])


def parse_csv_line(line):
    """Parse a CSV line character by character, returning None if it is malformed."""
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif char != '"' and state == "closed":
            return None
        else:
            fields[-1] += char
            state = "quoted" if state in ("quoted", "closed") else "plain"
    return None if state == "quoted" else fields


def test_annotator_receives_bounded_batches_and_instruction(spark):
    prompts = [[str(number)] for number in random.Random(0).sample(range(1000), 300)]
    df = create_small_dataframe(spark, prompts, "prompt string").repartition(2)
    annotated_df = annotate(
        df,
        lambda batch, instruction: [f"{p} {instruction} {len(batch)}" for p in batch],
        "go",
    )
    replies = {row.prompt: row.reply.split() for row in annotated_df.collect()}
    assert len(replies) == 300
    assert all(reply[:2] == [prompt, "go"] for prompt, reply in replies.items())
    assert max(int(reply[2]) for reply in replies.values()) == 64


def test_annotate_raises_on_reply_count_mismatch(spark):
    df = create_small_dataframe(spark, [["a"]], "prompt string")
    with pytest.raises(PythonException, match="0 replies to 1 prompts"):
        annotate(df, lambda batch, instruction: [], "").collect()
