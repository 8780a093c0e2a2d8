"""Streaming jobs that maintain tables from history records, including duplicates, corrections and out-of-order data.

None of these jobs sets a watermark, because late records must never be dropped.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sproutcast.functions.dates import parse_iso_date, to_utc_date
from sproutcast.operators.history import (
    ENTITY_KEY,
    aggregate_entity_counts,
    label_count_aggs,
    rates_from_counts,
)
from sproutcast.relational.versions import add_up, latest
from sproutcast.schema import (
    ID,
    LABELS,
    NAME_COLUMNS,
    SESSION_SCHEMA,
    TRAINING_DAY,
    UPDATED_AT,
    select_session_schema,
)
from sproutcast.sources.stored import BatchLog, KeyedTable
from sproutcast.streaming.job import StreamJob

# Input schema for each job. Spark does not prune a stream's columns, so sources declare only these.
SESSION_UPSERT_INPUT_SCHEMA = SESSION_SCHEMA
ENTITY_RATES_INPUT_SCHEMA = select_session_schema(
    ID, *NAME_COLUMNS, *LABELS, UPDATED_AT
)
MONTHLY_ADOPTION_INPUT_SCHEMA = select_session_schema(
    TRAINING_DAY, "county", *LABELS, UPDATED_AT
)


def session_upsert(records_df: DataFrame, job_dir: str) -> StreamJob:
    """Build a job that upserts the latest record per id. Records with a null id go to ``JOB_DIR/quarantine``.

    Versions are stored in the table rather than in the state store, which would have to hold the entire history.
    """
    spark = records_df.sparkSession
    get_latest_records = partial(latest, keys=[ID], precedence=[UPDATED_AT])
    sessions_table = KeyedTable(
        spark, f"{job_dir}/table", [ID], get_latest_records, combine_changes=False
    )
    quarantine_log = BatchLog(spark, f"{job_dir}/quarantine")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_log.append(str(batch_id), batch_df.where(F.col(ID).isNull()))
        sessions_table.merge(str(batch_id), batch_df.where(F.col(ID).isNotNull()))

    return StreamJob(
        spark,
        job_dir,
        records_df.writeStream.foreachBatch(upsert_batch),
        sessions_table.read,
    )


def entity_rates(records_df: DataFrame, job_dir: str) -> StreamJob:
    """Build a job that maintains the count, adoption rates and ``last_update`` per farmer, trainer and group."""
    spark = records_df.sparkSession
    combine = partial(add_up, keys=ENTITY_KEY, maxima=["last_update"])
    counts_table = KeyedTable(spark, f"{job_dir}/table", ENTITY_KEY, combine)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_table.merge(
            str(batch_id),
            aggregate_entity_counts(
                batch_df, also=[F.max(UPDATED_AT).alias("last_update")]
            ),
        )

    def read_rates() -> DataFrame:
        return counts_table.read().select(
            *ENTITY_KEY, "prior_count", *rates_from_counts(), "last_update"
        )

    return StreamJob(
        spark, job_dir, records_df.writeStream.foreachBatch(merge_batch), read_rates
    )


def monthly_adoption(records_df: DataFrame, job_dir: str) -> StreamJob:
    """Build a job that maintains session counts, late arrivals and adoption rates per county and session month.

    Each micro-batch's counts are added to the table. The query is stateless, so it can resume on a cluster of any size.
    """
    spark = records_df.sparkSession
    keys = ["month_start", "county"]
    day = F.col("day")
    counts_table = KeyedTable(
        spark, f"{job_dir}/table", keys, partial(add_up, keys=keys)
    )
    valid_df = records_df.withColumn("day", parse_iso_date(F.col(TRAINING_DAY))).where(
        day.isNotNull()
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        monthly_counts_df = batch_df.groupBy(
            F.trunc(day, "month").alias("month_start"), "county"
        ).agg(
            F.count("*").alias("sessions"),
            F.count_if(to_utc_date(F.col(UPDATED_AT)) > F.last_day(day)).alias(
                "late_sessions"
            ),
            *label_count_aggs(),
        )
        counts_table.merge(str(batch_id), monthly_counts_df)

    def read_rates() -> DataFrame:
        return counts_table.read().select(
            *keys, "sessions", "late_sessions", *rates_from_counts()
        )

    return StreamJob(
        spark, job_dir, valid_df.writeStream.foreachBatch(merge_batch), read_rates
    )
