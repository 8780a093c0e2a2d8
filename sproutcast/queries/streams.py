"""Streaming jobs run as backfills: each query replays its input in micro-batches and returns the stored result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sproutcast.plans.baseline import ensure_saved_baseline
from sproutcast.queries import sql_parts as sql
from sproutcast.queries.ingestion import GREATEST_SESSION_FIRST_SQL
from sproutcast.queries.profiling import COLD_START_ENTITIES_SQL
from sproutcast.runtime.scratch import scratch_folder
from sproutcast.sources.tables import load_table, load_tables, table_paths
from sproutcast.streaming import history, monitoring, scoring
from sproutcast.streaming.sources import replay_table


def _replay_as_stream(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    (path,) = table_paths(data_dir, name)
    return replay_table(spark, path, schema, scratch_folder(spark, "landing"))


def stream_session_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each session from a stream with duplicate, corrected and out-of-order records."""
    records = _replay_as_stream(
        spark, data_dir, "prior_sessions", history.SESSION_UPSERT_INPUT_SCHEMA
    )
    return history.session_upsert(
        records, scratch_folder(spark, "session-upsert")
    ).catch_up()


STREAM_SESSION_UPSERT_SQL = f"""
SELECT * FROM prior_sessions WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, {GREATEST_SESSION_FIRST_SQL}) = 1
"""


def stream_entity_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update farmer, trainer and group adoption rates from a stream of history records."""
    records = _replay_as_stream(
        spark, data_dir, "prior_sessions", history.ENTITY_RATES_INPUT_SCHEMA
    )
    return history.entity_rates(
        records, scratch_folder(spark, "entity-rates")
    ).catch_up()


STREAM_ENTITY_RATES_SQL = f"""
SELECT entity_kind, entity, count(id) AS prior_count, {sql.RATES}, max(updated_at) AS last_update
FROM {sql.unpivot_entities_sql("prior_sessions")} WHERE entity IS NOT NULL GROUP BY ALL
"""


def stream_monthly_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate session counts and adoption rates by county and event-time month, including all late data."""
    records = _replay_as_stream(
        spark, data_dir, "prior_sessions", history.MONTHLY_ADOPTION_INPUT_SCHEMA
    )
    return history.monthly_adoption(
        records, scratch_folder(spark, "monthly-adoption")
    ).catch_up()


STREAM_MONTHLY_ADOPTION_SQL = f"""
SELECT date_trunc('month', day)::DATE AS month_start, county, count(*) AS sessions,
    count(*) FILTER (epoch_us(updated_at) >= epoch_us(last_day(day) + 1)) AS late_sessions, {sql.RATES}
FROM (SELECT *, {sql.DAY} AS day FROM prior_sessions) WHERE day IS NOT NULL GROUP BY ALL
"""


def stream_cold_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect farmers and trainers with no history in the session stream and emit each one once."""
    history_dfs = load_tables(spark, data_dir, "prior_sessions", "train_sessions")
    sessions = _replay_as_stream(
        spark, data_dir, "test_sessions", scoring.COLD_STARTS_INPUT_SCHEMA
    )
    return scoring.cold_starts(
        sessions, history_dfs, scratch_folder(spark, "cold-starts")
    ).catch_up()


STREAM_COLD_STARTS_SQL = f"SELECT entity_kind, entity FROM ({COLD_START_ENTITIES_SQL}) WHERE entity IS NOT NULL"


def stream_session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the session stream with historical rates, weekday and topic count."""
    prior = load_table(spark, data_dir, "prior_sessions")
    sessions = _replay_as_stream(
        spark, data_dir, "test_sessions", scoring.SESSION_FEATURES_INPUT_SCHEMA
    )
    return scoring.session_features(
        sessions, prior, scratch_folder(spark, "session-features")
    ).catch_up()


STREAM_SESSION_FEATURES_SQL = f"""
SELECT id, farmer_prior_count, COLUMNS('_rate$'), {sql.WEEKDAY} AS training_day_of_week,
    {sql.TOPIC_COUNT} AS topic_count
FROM {sql.join_history_sql("test_sessions")}
"""


def stream_baseline_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the session stream with the saved baseline model."""
    work_dir = scratch_folder(spark, "baseline-scoring")
    ensure_saved_baseline(
        load_table(spark, data_dir, "train_sessions"), f"{work_dir}/model"
    )
    sessions = _replay_as_stream(
        spark, data_dir, "test_sessions", scoring.BASELINE_SCORING_INPUT_SCHEMA
    )
    return scoring.baseline_scoring(sessions, f"{work_dir}/model", work_dir).catch_up()


def stream_loss_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the score and outcome streams and compute log loss per horizon and scoring month."""
    scores = _replay_as_stream(
        spark, data_dir, "horizon_scores", monitoring.SCORES_INPUT_SCHEMA
    )
    outcomes = _replay_as_stream(
        spark, data_dir, "train_sessions", monitoring.OUTCOMES_INPUT_SCHEMA
    )
    return monitoring.loss_monitor(
        scores, outcomes, scratch_folder(spark, "loss-monitor")
    ).catch_up()


STREAM_LOSS_MONITOR_SQL = f"""
SELECT date_trunc('month', make_timestamp(epoch_us(scored_at)))::DATE AS month_start, horizon, count(*) AS n_rows,
    sum(label)::BIGINT AS positives, avg(score) AS mean_score, avg({sql.log_loss_sql()}) AS log_loss
FROM {sql.OUTCOMES} GROUP BY ALL
"""
