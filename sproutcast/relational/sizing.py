"""Partition sizing based on row count.

Spark sizes partitions by compressed bytes, up to the session's shuffle partition count. Narrow rows compress so well
that a task can receive many millions of them, all of which its sorts and aggregations hold in memory.
"""

import math

from pyspark.sql import SparkSession

FEWEST_ROWS = 20_000
MOST_ROWS = 1_000_000

# Partition ID column for ``repartitionById``. Grouping by keys that include it needs no additional shuffle.
TASK = "_task"


def choose_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return enough partitions to keep the cluster busy and limit each to about ``MOST_ROWS`` rows."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / FEWEST_ROWS)
    )
    return max(parallelism, math.ceil(n_rows / MOST_ROWS), 2)
