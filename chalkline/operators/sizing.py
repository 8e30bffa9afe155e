"""DataFrame size estimation."""

from pyspark.sql import DataFrame


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the query planner's size estimate, based on the input files. No data is read."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def measure_size_bytes(df: DataFrame) -> int:
    """Scan the DataFrame to approximate its in-memory size."""
    row_size_sql = " + ".join(
        f"8 + coalesce(octet_length(CAST(`{name}` AS string)), 0)"
        for name in df.columns
    )
    return df.selectExpr(f"coalesce(sum({row_size_sql}), 0)").first()[0]
