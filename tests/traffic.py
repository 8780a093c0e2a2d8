"""Helpers for measuring an action's shuffle and scan I/O using Spark and Hadoop metrics."""

from collections.abc import Callable
from itertools import takewhile

from pyspark.sql import SparkSession


def measure_shuffle_write_bytes(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Run `action` and return the shuffle bytes written, including by jobs on other threads."""
    scala_sc = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        scala_sc.listenerBus().waitUntilEmpty()
        return scala_sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def measure_file_bytes_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the bytes read from tables and shared storage, excluding executor cache reads."""

    def get_total_bytes_read() -> int:
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    bytes_before = get_total_bytes_read()
    action()
    return get_total_bytes_read() - bytes_before


def measure_rows_scanned(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of table rows scanned, counting each row once per scan."""
    scala_sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm

    def iter_stages():
        scala_sc.listenerBus().waitUntilEmpty()
        empty_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
        stages_newest_first = scala_sc.statusStore().stageList(
            None, False, False, empty_quantiles, jvm.java.util.ArrayList()
        )
        return iter(
            jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages_newest_first)
        )

    last_stage_id = next((stage.stageId() for stage in iter_stages()), -1)
    action()
    return sum(
        stage.inputRecords()
        for stage in takewhile(
            lambda stage: stage.stageId() > last_stage_id, iter_stages()
        )
    )
