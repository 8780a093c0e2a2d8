"""Materialize intermediate tables for jobs whose shuffles are as large as the corpus."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sproutcast.runtime.scratch import stage

_MATERIALIZE_CONF = {
    # The shuffle files are never read again, but would otherwise fill executor disks until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each text batch has several off-heap copies, in the executor and in its Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# Each session's original values for these settings, with one entry per active writer.
_saved_session_confs: dict[SparkSession, list[dict[str, str]]] = {}
_lock = Lock()


@contextmanager
def frugal_settings(spark: SparkSession) -> Iterator[None]:
    """Apply settings that reduce executor disk and memory use. The last thread to exit restores the session config."""
    with _lock:
        conf_stack = _saved_session_confs.setdefault(spark, [])
        conf_stack.append(
            conf_stack[0]
            if conf_stack
            else {key: spark.conf.get(key) for key in _MATERIALIZE_CONF}
        )
    try:
        for key, value in _MATERIALIZE_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        with _lock:
            original_conf = conf_stack.pop()
            if not conf_stack:
                del _saved_session_confs[spark]
                for key, value in original_conf.items():
                    spark.conf.set(key, value)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory under ``frugal_settings``."""
    with frugal_settings(df.sparkSession):
        return stage(df, label)


def collect_as_arrow(df: DataFrame) -> pa.Table:
    """Collect a bounded-size result as an Arrow table, scanning the source texts under ``frugal_settings``."""
    with frugal_settings(df.sparkSession):
        return df.toArrow()


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
