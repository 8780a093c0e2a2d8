"""Streaming jobs for unscored sessions: feature enrichment, scoring and cold-start detection.

A micro-batch is small relative to the history, so the history is filtered by the batch's entities and never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sproutcast.models.baseline import BaselineModel
from sproutcast.operators.columns import require_topic_column
from sproutcast.operators.entities import PERSON_ENTITIES, get_distinct_entities
from sproutcast.operators.features import (
    TOPIC_COUNT,
    WEEKDAY,
    add_weekday_and_topic_count,
)
from sproutcast.operators.history import ENTITY_KEY, TrackRecords
from sproutcast.relational.lookups import semi_join
from sproutcast.runtime.scratch import checkpoint
from sproutcast.schema import (
    BASELINE_ATTRIBUTES,
    ID,
    NAME_COLUMNS,
    TRAINING_DAY,
    Entity,
    select_session_schema,
)
from sproutcast.sources.stored import BatchLog, KeyedTable
from sproutcast.streaming.job import StreamJob, create_append_job

# Input schema for each job.
SESSION_FEATURES_INPUT_SCHEMA = select_session_schema(
    ID, *NAME_COLUMNS, TRAINING_DAY, "topics_list"
)
BASELINE_SCORING_INPUT_SCHEMA = select_session_schema(ID, *BASELINE_ATTRIBUTES)
COLD_STARTS_INPUT_SCHEMA = select_session_schema(
    *(entity.column for entity in PERSON_ENTITIES)
)


def session_features(
    sessions_df: DataFrame, history_df: DataFrame, job_dir: str
) -> StreamJob:
    """Build a job that appends each session's historical rates, weekday and topic count.

    The history is aggregated once per job start.
    """
    history_stats = TrackRecords.fit(history_df)

    def enrich_batch(batch_df: DataFrame) -> DataFrame:
        enriched_df = history_stats.attach(
            add_weekday_and_topic_count(
                batch_df, TRAINING_DAY, require_topic_column(batch_df)
            ),
            few=True,
        )
        return enriched_df.select(
            ID, *history_stats.columns.names, WEEKDAY, TOPIC_COUNT
        )

    return create_append_job(sessions_df, enrich_batch, job_dir)


def baseline_scoring(sessions_df: DataFrame, model_dir: str, job_dir: str) -> StreamJob:
    """Build a job that appends each session's id and ``probability`` from the baseline model in ``model_dir``."""
    model = BaselineModel.load(sessions_df.sparkSession, model_dir)
    return create_append_job(
        sessions_df,
        lambda df: model.score(df, few=True).select(ID, "probability"),
        job_dir,
    )


def cold_starts(
    sessions_df: DataFrame,
    history_dfs: Sequence[DataFrame],
    job_dir: str,
    entities: Sequence[Entity] = PERSON_ENTITIES,
) -> StreamJob:
    """Build a job that emits each non-null entity absent from ``history_dfs`` once, in the batch where it first appears."""
    spark = sessions_df.sparkSession
    known_log = BatchLog(spark, f"{job_dir}/known")
    known_log.append("past", get_distinct_entities(history_dfs, entities))
    known_df = known_log.read()
    cold_starts_table = KeyedTable(
        spark, f"{job_dir}/table", ENTITY_KEY, DataFrame.distinct
    )

    def merge_new_entities(batch_df: DataFrame, batch_id: int) -> None:
        entities_df = checkpoint(
            get_distinct_entities([batch_df], entities).where(
                F.col("entity").isNotNull()
            )
        )
        seen_df = semi_join(known_df, entities_df).unionByName(
            cold_starts_table.rows_like(entities_df)
        )
        cold_starts_table.merge(
            str(batch_id), entities_df.join(seen_df, list(ENTITY_KEY), "left_anti")
        )

    stream_df = sessions_df.select(*(entity.column for entity in entities))
    return StreamJob(
        spark,
        job_dir,
        stream_df.writeStream.foreachBatch(merge_new_entities),
        cold_starts_table.read,
    )
