"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from sproutcast.runtime import files

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = f"{tempfile.gettempdir()}/sproutcast-{uuid.uuid4().hex}"
        files.make_temporary_folder(spark, checkpoint_dir)
    if current_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    folder = f"{get_checkpoint_dir(spark)}/sproutcast-{label}-{uuid.uuid4().hex}"
    files.make_temporary_folder(spark, folder)
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage. Best for narrow tables that are read in full."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, label: str, partition_col: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet. Best for wide tables that benefit from column pruning or predicate pushdown.

    ``partition_col`` names a boolean column to partition the files by, so that filters on it use partition pruning.
    """
    path = f"{scratch_folder(df.sparkSession, label)}/rows"
    if partition_col is None:
        df.write.parquet(path)
    else:
        _write_partitioned(df, path, partition_col)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _write_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Write partitioned Parquet. Allowing more concurrent writers than partition values avoids a per-task sort."""
    conf = df.sparkSession.conf
    is_unset = conf.get(_MAX_WRITERS_CONF, None) is None
    if is_unset:
        conf.set(_MAX_WRITERS_CONF, 4)
    try:
        df.write.parquet(path, partitionBy=partition_col)
    finally:
        if is_unset:
            conf.unset(_MAX_WRITERS_CONF)
