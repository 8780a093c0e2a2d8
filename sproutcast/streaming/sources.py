"""Streaming file sources: a directory of incoming Parquet files, or a static table replayed as a backfill."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sproutcast.runtime import files
from sproutcast.sources.outputs import write_folder

# A replayed batch with more rows than this is split across multiple files, and therefore multiple tasks.
MIN_ROWS_PER_FILE = 25_000


def stream_folder(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files in ``input_dir``, reading only the columns in ``schema``."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(input_dir)


def replay_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    landing_dir: str,
    n_batches: int = 3,
) -> DataFrame:
    """Replay all rows of a Parquet table as a stream of several micro-batches.

    A table with enough files is streamed in place. Otherwise it is first rewritten as more files in
    ``landing_dir``. This happens only once, so a restarted stream sees the same files.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < n_batches:
        if not files.is_write_complete(spark, landing_dir):
            rows_per_batch = max(math.ceil(df.count() / n_batches), 1)
            n_tasks = min(
                math.ceil(rows_per_batch / MIN_ROWS_PER_FILE),
                spark.sparkContext.defaultParallelism,
            )
            write_folder(
                df,
                landing_dir,
                "parquet",
                maxRecordsPerFile=math.ceil(rows_per_batch / n_tasks),
            )
        path = landing_dir
        df = spark.read.schema(schema).parquet(landing_dir)
    return stream_folder(
        spark, path, schema, math.ceil(len(df.inputFiles()) / n_batches)
    )
