"""Partitioning and caching for MLlib, which runs a job over all partitions for every iteration or tree level."""

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from statistics import median_low

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from sproutcast.runtime.scratch import checkpoint
from sproutcast.schema import ID

# Partitions should be neither tiny nor too large to cache.
MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 500_000

# A running fit caches a bin index per row and feature, plus a few small objects per row.
_BYTES_PER_FEATURE, _BYTES_PER_ROW = 4, 220

# A cached vector takes at most one double per feature, plus its id, labels and fold assignments.
_VECTOR_BYTES_PER_FEATURE = 8
_VECTOR_BYTES_PER_ROW = 100

# The rest of Spark's memory is reserved for the concurrent jobs that score and write completed folds.
_CACHE_SHARE = 0.7


def compute_num_partitions(spark: SparkSession, n_rows: int) -> int:
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / MIN_ROWS_PER_TASK)
    )
    return max(parallelism, math.ceil(n_rows / MAX_ROWS_PER_TASK), 1)


def cache_capacity(spark: SparkSession) -> int:
    """Return the total executor storage memory in bytes.

    Assumes identical executors and excludes the driver, which Spark also lists on a cluster.
    """
    executor_infos = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    storage_bytes = [info.totalOnHeapStorageMemory() for info in executor_infos]
    return median_low(storage_bytes or [0]) * max(len(storage_bytes) - 1, 1)


def fits_in_memory(spark: SparkSession, n_rows: int, n_features: int) -> int:
    """Estimate how many concurrent fits can cache their training data in memory (at least one).

    Data evicted from the cache is read back from disk at every level of every tree.
    """
    bytes_per_fit = max(n_rows, 1) * (_BYTES_PER_FEATURE * n_features + _BYTES_PER_ROW)
    return max(int(_CACHE_SHARE * cache_capacity(spark) / bytes_per_fit), 1)


def vector_bytes(n_rows: int, n_features: int) -> int:
    return n_rows * (_VECTOR_BYTES_PER_FEATURE * n_features + _VECTOR_BYTES_PER_ROW)


@contextmanager
def kept_on_executors(
    tables: Sequence[DataFrame], size: int, spare_share: float
) -> Iterator[None]:
    """Persist materialized tables that many fits each read three times. Partitioning and row order are preserved.

    Uses memory if their ``size`` fits within the ``spare_share`` of the training cache budget, otherwise local disk.
    """
    available_bytes = (
        spare_share * _CACHE_SHARE * cache_capacity(tables[0].sparkSession)
    )
    storage_level = (
        StorageLevel.MEMORY_AND_DISK_DESER
        if size <= available_bytes
        else StorageLevel.DISK_ONLY
    )
    with ExitStack() as stack:
        # Cache one table at a time so each is evenly distributed: a fit's tasks run where its rows are cached.
        for table in tables:
            stack.callback(table.unpersist)
            table.persist(storage_level).count()
        yield


def repartition_for_training(vectors: DataFrame, n_rows: int) -> DataFrame:
    """Repartition evenly by id, sort by id and checkpoint, so that the same seed produces the same trees.

    Each fit reads the rows a few times and then works on its own binned copy; see ``kept_on_executors``.
    """
    return checkpoint(
        vectors.repartition(
            compute_num_partitions(vectors.sparkSession, n_rows), ID
        ).sortWithinPartitions(ID)
    )
