"""Exact candidate pruning for set similarity joins, without pairwise comparisons.

Each set's elements are ranked by descending frequency. If the rarest element shared by two sets has
rank ``r`` in one of them, their overlap is at most ``r``. Only high-rank elements can therefore
link similar sets, which usually excludes those from boilerplate passages. These are the prefix and
positional filters of Xiao et al. 2008, "Efficient Similarity Joins for Near Duplicate Detection".
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, row_number, struct

from chalkline.llm.corpus import checkpoint
from chalkline.llm.linking import skew_join


def find_candidate_edges(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return edges (``node``, ``parent``) connecting all sets that meet the Jaccard threshold.

    ``sets`` has ``node`` and an array of distinct ``elements``. The edges may include false
    positives. Each points to the smallest set containing an element, so the edge count is linear.
    """
    entries = checkpoint(sets).select(
        "node",
        F.hash("elements").alias("variant"),
        F.size("elements").cast("bigint").alias("size"),
        explode("elements").alias("element"),
    )
    shared_elements = entries.groupBy("element").count().where("count > 1")
    frequency_window = Window.partitionBy("node", "variant").orderBy(
        desc("count"), "element"
    )
    rank, size = col("rank"), col("size")
    prefix_entries = checkpoint(
        skew_join(entries, shared_elements, "element")
        .withColumn("rank", row_number().over(frequency_window).cast("bigint"))
        .where(100 * rank >= min_percent * size)
        .drop("variant", "count")
    )
    smallest_sets = prefix_entries.groupBy("element").agg(
        F.min(struct("size", "node")).alias("smallest")
    )
    positional_filter = (100 + min_percent) * rank >= min_percent * (
        size + col("smallest.size")
    )
    candidates = skew_join(prefix_entries, smallest_sets, "element").where(
        positional_filter
    )
    return candidates.select("node", col("smallest.node").alias("parent"))
