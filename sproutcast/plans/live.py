"""File-based streaming jobs. Each watches a ``source`` folder of Parquet files and updates ``output``.

``files_per_batch`` limits the micro-batch size, which matters when a job is catching up on a backlog.
"""

from pyspark.sql import SparkSession

from sproutcast.plans.baseline import ensure_saved_baseline
from sproutcast.sources.tables import read_input, read_inputs
from sproutcast.streaming import history as history_streams
from sproutcast.streaming import monitoring, scoring
from sproutcast.streaming.job import StreamJob
from sproutcast.streaming.sources import stream_folder


def watch_session_versions(
    spark: SparkSession, source: str, output: str, files_per_batch: int
) -> StreamJob:
    """Upsert incoming history records, keeping the latest version of each session."""
    records = stream_folder(
        spark, source, history_streams.SESSION_UPSERT_INPUT_SCHEMA, files_per_batch
    )
    return history_streams.session_upsert(records, output)


def watch_entity_rates(
    spark: SparkSession, source: str, output: str, files_per_batch: int
) -> StreamJob:
    """Update farmer, trainer and group adoption rates as history records arrive."""
    records = stream_folder(
        spark, source, history_streams.ENTITY_RATES_INPUT_SCHEMA, files_per_batch
    )
    return history_streams.entity_rates(records, output)


def watch_monthly_adoption(
    spark: SparkSession, source: str, output: str, files_per_batch: int
) -> StreamJob:
    """Aggregate session volume and adoption by county and month as history records arrive."""
    records = stream_folder(
        spark, source, history_streams.MONTHLY_ADOPTION_INPUT_SCHEMA, files_per_batch
    )
    return history_streams.monthly_adoption(records, output)


def watch_cold_starts(
    spark: SparkSession,
    source: str,
    history: str,
    train: str,
    output: str,
    files_per_batch: int,
) -> StreamJob:
    """Emit farmers and trainers with no prior records as their sessions arrive."""
    sessions = stream_folder(
        spark, source, scoring.COLD_STARTS_INPUT_SCHEMA, files_per_batch
    )
    return scoring.cold_starts(sessions, read_inputs(spark, history, train), output)


def watch_session_features(
    spark: SparkSession, source: str, history: str, output: str, files_per_batch: int
) -> StreamJob:
    """Enrich sessions with history rates, weekday and topic count as they arrive."""
    sessions = stream_folder(
        spark, source, scoring.SESSION_FEATURES_INPUT_SCHEMA, files_per_batch
    )
    return scoring.session_features(sessions, read_input(spark, history), output)


def watch_baseline_scores(
    spark: SparkSession, source: str, train: str, output: str, files_per_batch: int
) -> StreamJob:
    """Score incoming sessions with a baseline model that is fitted and saved on the first run."""
    ensure_saved_baseline(read_input(spark, train), f"{output}/model")
    sessions = stream_folder(
        spark, source, scoring.BASELINE_SCORING_INPUT_SCHEMA, files_per_batch
    )
    return scoring.baseline_scoring(sessions, f"{output}/model", output)


def watch_loss(
    spark: SparkSession, source: str, outcomes: str, output: str, files_per_batch: int
) -> StreamJob:
    """Track log loss per scoring month as scores and their outcomes arrive."""
    scores = stream_folder(
        spark, source, monitoring.SCORES_INPUT_SCHEMA, files_per_batch
    )
    labels = stream_folder(
        spark, outcomes, monitoring.OUTCOMES_INPUT_SCHEMA, files_per_batch
    )
    return monitoring.loss_monitor(scores, labels, output)
