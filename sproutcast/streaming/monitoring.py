"""Monitor model performance by joining delivered scores to their outcomes as they arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutcast.functions.dates import to_utc_date
from sproutcast.operators.metrics import row_log_loss, unpivot_horizons
from sproutcast.relational.reshape import union_all
from sproutcast.relational.versions import add_up
from sproutcast.runtime.scratch import checkpoint
from sproutcast.schema import (
    HORIZON_SCORE_SCHEMA,
    HORIZONS,
    ID,
    LABELS,
    select_session_schema,
)
from sproutcast.sources.stored import KeyedTable
from sproutcast.streaming.job import StreamJob

SCORES_INPUT_SCHEMA = HORIZON_SCORE_SCHEMA
OUTCOMES_INPUT_SCHEMA = select_session_schema(ID, *LABELS)

_MATCHED_CONDITION = "scored IS NOT NULL AND labelled IS NOT NULL"


def _merge_scores_and_labels(df: DataFrame) -> DataFrame:
    """Return one row per id with the scores and labels received so far."""
    return add_up(df, [ID], maxima=df.columns)


def get_pending_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    """Return the table of unmatched scores and outcomes. An id is removed once both sides have arrived."""
    return KeyedTable(
        spark,
        f"{job_dir}/waiting",
        [ID],
        lambda df: _merge_scores_and_labels(df).where(f"NOT ({_MATCHED_CONDITION})"),
    )


def loss_monitor(
    scores_df: DataFrame, outcomes_df: DataFrame, job_dir: str
) -> StreamJob:
    """Build a job that tracks match count, positives, mean score and log loss per horizon and UTC scoring month.

    Each id appears at most once per stream, in either order and with unbounded delay. Only unmatched rows are
    buffered, in a table rather than in the state store, so the job can resume on a cluster of any size.
    """
    spark = scores_df.sparkSession
    keys = ["month_start", "horizon"]
    month = F.trunc(to_utc_date(F.col("scored_at")), "month").alias("month_start")
    streams = [
        scores_df.select(
            ID, F.lit(True).alias("scored"), month, *(h.score for h in HORIZONS)
        ),
        outcomes_df.select(ID, F.lit(True).alias("labelled"), *LABELS),
    ]
    totals_table = KeyedTable(
        spark, f"{job_dir}/table", keys, partial(add_up, keys=keys)
    )
    pending_table = get_pending_table(spark, job_dir)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = checkpoint(batch_df.where(F.col(ID).isNotNull()))
        matched_df = _merge_scores_and_labels(
            new_df.unionByName(pending_table.rows_like(new_df))
        ).where(_MATCHED_CONDITION)
        batch_totals_df = (
            unpivot_horizons(matched_df, ["month_start"])
            .groupBy(*keys)
            .agg(
                F.count("*").alias("n_rows"),
                F.sum("label").alias("positives"),
                F.sum("score").alias("score"),
                F.sum(row_log_loss()).alias("loss"),
            )
        )
        # Commit the totals first, so a replayed batch either still finds its pending matches or was already counted.
        totals_table.merge(str(batch_id), batch_totals_df)
        pending_table.merge(str(batch_id), new_df)

    def read_metrics() -> DataFrame:
        means = {
            "mean_score": F.col("score") / F.col("n_rows"),
            "log_loss": F.col("loss") / F.col("n_rows"),
        }
        return totals_table.read().withColumns(means).drop("score", "loss")

    return StreamJob(
        spark,
        job_dir,
        union_all(streams).writeStream.foreachBatch(merge_batch),
        read_metrics,
    )
