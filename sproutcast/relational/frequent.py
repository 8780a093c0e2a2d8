"""Table-wide sketches computed with two-stage aggregation.

Each task produces a sketch of up to a few hundred kilobytes. With hundreds of thousands of tasks, a plain global
aggregate would shuffle them all to a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

# Number of partitions whose sketches are merged into each first-stage group.
FAN_IN = 500


def group_by_partition(rows: DataFrame, keys: Sequence[str] = ()) -> GroupedData:
    """Group rows for the first aggregation stage. Only valid for partial aggregates that are merged afterwards."""
    return rows.withColumn(
        "_tasks", F.expr(f"spark_partition_id() div {FAN_IN}")
    ).groupBy("_tasks", *keys)


def frequent_values(
    rows: DataFrame, columns: Sequence[Column], count: int, tracked: int
) -> tuple[int, list[dict[object, int]]]:
    """Return the row count and, per column, up to ``count`` of its most frequent values with approximate counts.

    The error of each count is at most ``3.5 * n_rows / tracked``. Values indistinguishable from that noise are omitted.
    """
    names = [f"_value_{i}" for i in range(len(columns))]
    sketches = (
        F.expr(f"approx_top_k_accumulate({name}, {tracked}) AS {name}")
        for name in names
    )
    estimates = (
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine({name}, {tracked}), {count})"
        )
        for name in names
    )
    partial_df = group_by_partition(rows.select(*columns).toDF(*names)).agg(
        F.count("*").alias("n_rows"), *sketches
    )
    # Merging zero sketches fails, so group by a constant to get no result row for empty input.
    merged = partial_df.groupBy(F.lit(None)).agg(F.sum("n_rows"), *estimates).collect()
    if not merged:
        return 0, [{} for _ in columns]
    _, n_rows, *top_values = merged[0]
    return n_rows, [dict(value_counts) for value_counts in top_values]
