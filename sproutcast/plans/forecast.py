"""The main job: predict adoption probabilities at every horizon from history, training and test sessions."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sproutcast.functions.dates import ISO_DATE_FORMAT
from sproutcast.models.ensemble import (
    CrossValidationResult,
    EnsembleConfig,
    cross_validate,
)
from sproutcast.operators.blending import fold_report
from sproutcast.operators.columns import cast_labels
from sproutcast.operators.delivery import (
    post_process,
    to_delivery_layout,
    pivot_horizons,
)
from sproutcast.operators.features import build_features
from sproutcast.operators.folds import split_by_date
from sproutcast.operators.metrics import BY_HORIZON, ranking_metrics, unpivot_horizons
from sproutcast.plans.deliver import export_scores
from sproutcast.plans.reporting import report_settings, report_table
from sproutcast.runtime.concurrency import run_concurrently
from sproutcast.runtime.scratch import checkpoint
from sproutcast.schema import LEAKAGE_COLUMNS, HORIZONS, ID, LABELS, Horizon
from sproutcast.sources.outputs import write_table
from sproutcast.sources.tables import read_inputs, read_sessions


def run_features(
    spark: SparkSession,
    history: str,
    train: str,
    test: str,
    output: str,
    day_formats: Sequence[str] = (ISO_DATE_FORMAT,),
) -> DataFrame:
    """Write the feature table of the training and test sessions, for use with other models."""
    return write_table(
        build_features(*read_sessions(spark, [history, train, test], day_formats)),
        output,
    )


def train_ensemble(
    history: DataFrame,
    train: DataFrame,
    test: DataFrame,
    work_dir: str,
    settings: EnsembleConfig = EnsembleConfig(),
    horizons: Sequence[Horizon] = HORIZONS,
) -> CrossValidationResult:
    """Cross-validate each horizon and write the fold report to ``work_dir``. A rerun skips completed folds."""
    run = cross_validate(history, train, test, f"{work_dir}/scores", settings, horizons)
    report_training(run, work_dir)
    return run


def report_training(run: CrossValidationResult, folder: str) -> None:
    """Write the settings and per-fold metrics. The metrics are optimistic; use ``backtest`` for unbiased ones."""
    report_settings(run.held_out_log.sparkSession, folder, run.settings)
    report_table(fold_report(run.out_of_fold), folder, "fold_report")


def forecast(
    history: DataFrame,
    train: DataFrame,
    test: DataFrame,
    work_dir: str,
    settings: EnsembleConfig = EnsembleConfig(),
) -> DataFrame:
    """Return each test session's final ``pred_NN`` scores. Completed folds and reports are saved in ``work_dir``."""
    run = cross_validate(history, train, test, f"{work_dir}/scores", settings)

    def compute_final_scores() -> DataFrame:
        return post_process(checkpoint(pivot_horizons(run.test_probabilities)))

    scores, _ = run_concurrently(
        train.sparkSession,
        [compute_final_scores, partial(report_training, run, work_dir)],
    )
    return scores


def run_forecast(
    spark: SparkSession,
    history: str,
    train: str,
    test: str,
    output: str,
    settings: EnsembleConfig = EnsembleConfig(),
    work_dir: str | None = None,
    single_file: bool = False,
    day_formats: Sequence[str] = (ISO_DATE_FORMAT,),
) -> DataFrame:
    """Export each test session's 7, 90 and 120-day probabilities as CSV with a header.

    ``work_dir`` defaults to ``OUTPUT.work``, so rerunning the same command resumes an interrupted run.
    """
    work_dir = work_dir or f"{output.rstrip('/')}.work"
    scores = forecast(
        *read_sessions(spark, [history, train, test], day_formats), work_dir, settings
    )
    return export_scores(to_delivery_layout(scores), output, single_file)


def backtest(
    history: DataFrame,
    train: DataFrame,
    cutoff: date,
    output: str,
    settings: EnsembleConfig,
) -> DataFrame:
    """Forecast the training sessions on or after ``cutoff``, training only on earlier data.

    Returns their labels joined with their final ``pred_NN`` scores, and reports each horizon's metrics.
    """
    earlier_history, _ = split_by_date(history, cutoff)
    train_split, held_out = split_by_date(train, cutoff)
    scores = forecast(
        earlier_history,
        train_split,
        held_out.drop(*LABELS, *LEAKAGE_COLUMNS),
        output,
        settings,
    )
    labelled_scores = write_table(
        cast_labels(held_out).select(ID, *LABELS).join(scores, ID), f"{output}/held_out"
    )
    report_table(
        ranking_metrics(unpivot_horizons(labelled_scores), BY_HORIZON),
        output,
        "held_out_report",
    )
    return labelled_scores


def run_backtest(
    spark: SparkSession,
    history: str,
    train: str,
    cutoff: date,
    output: str,
    settings: EnsembleConfig = EnsembleConfig(),
) -> DataFrame:
    """Evaluate the full forecast pipeline on an out-of-time holdout set."""
    return backtest(*read_inputs(spark, history, train), cutoff, output, settings)
