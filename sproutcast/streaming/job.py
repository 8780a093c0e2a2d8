"""A streaming job and the output table it maintains.

Each job owns one directory containing its table and its checkpoint. Restarting with the same directory resumes
the job, and a micro-batch that Spark replays is recognized by its batch id and not applied twice.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sproutcast.sources.stored import BatchLog


@dataclass(frozen=True)
class StreamJob:
    """A resumable streaming job. ``result`` reads the current state of its output table."""

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the job. Keyword arguments are passed to ``DataStreamWriter.trigger``."""
        writer = self.writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the output table."""
        return self.keep_running(availableNow=True)

    def keep_running(self, **trigger) -> DataFrame:
        """Start the job, block until it terminates, and return the output table."""
        query = self.start(**trigger)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()


def create_append_job(
    stream_df: DataFrame, transform: Callable[[DataFrame], DataFrame], job_dir: str
) -> StreamJob:
    """Build a job that transforms each micro-batch and appends it exactly once to the log at ``JOB_DIR/table``."""
    spark = stream_df.sparkSession
    log = BatchLog(spark, f"{job_dir}/table")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        log.append(str(batch_id), transform(batch_df))

    def read_result() -> DataFrame:
        return (
            log.read()
            if log.folders()
            else transform(spark.read.schema(stream_df.schema).parquet())
        )

    return StreamJob(
        spark, job_dir, stream_df.writeStream.foreachBatch(append_batch), read_result
    )
