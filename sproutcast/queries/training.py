"""Model training queries: fold assignment, boosted trees and the cross-validated ensemble.

These queries take their training ``settings`` as an argument, log them and save them with their reports. They
default to the ``QUICK`` preset, whereas the jobs in ``sproutcast.plans`` default to the full training configuration.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutcast.models.ensemble import QUICK, EnsembleConfig
from sproutcast.operators import folds, weights
from sproutcast.plans.forecast import run_backtest, run_forecast, train_ensemble
from sproutcast.plans.saved_scoring import run_scoring, run_training
from sproutcast.plans.selection import SelectionConfig, run_selection
from sproutcast.plans.single_learner import (
    FittedTrial,
    TrialConfig,
    fit_trial,
    run_learning_curve,
)
from sproutcast.queries import sql_parts as sql
from sproutcast.relational.reshape import explode_variants, union_with_tag
from sproutcast.runtime.concurrency import run_concurrently
from sproutcast.runtime.scratch import scratch_folder
from sproutcast.schema import DAYS_120, FARMER_NAME, HORIZONS, ID, ORIGIN
from sproutcast.sources.tables import (
    PERIOD_TABLES,
    load_periods,
    load_table,
    read_input,
    table_paths,
)

# Cutoff for time-based validation: training sessions on or after this date are held out.
HOLD_OUT_FROM = date(2024, 10, 1)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training session's class imbalance weights for the boosted trees and the baseline model."""
    return weights.class_weights(load_table(spark, data_dir, "train_sessions"))


CLASS_WEIGHTS_SQL = f"""
SELECT id, horizon, {sql.LABEL} AS label, if(label = 1, 15, 1)::DOUBLE AS boosted_weight,
    count(*) OVER (PARTITION BY horizon) / (2 * count(*) OVER (PARTITION BY horizon, label)) AS balanced_weight
FROM train_sessions, {sql.HORIZONS}
"""


def stratified_group_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training session to one of 15 folds per horizon, stratified by label and grouped by farmer."""
    with_folds = folds.assign_folds(load_table(spark, data_dir, "train_sessions"))
    variants = (
        {
            "horizon": h.days,
            "label": F.col(h.label),
            "fold": F.col(folds.fold_column(h)),
        }
        for h in HORIZONS
    )
    return with_folds.select(ID, FARMER_NAME, explode_variants(variants)).select(
        ID, "horizon", FARMER_NAME, "label", "fold"
    )


def fold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each training session is held out in the first fold of the 120-day horizon."""
    with_folds = folds.assign_folds(
        load_table(spark, data_dir, "train_sessions"), [DAYS_120]
    )
    return with_folds.select(
        ID,
        FARMER_NAME,
        DAYS_120.label,
        folds.is_held_out(DAYS_120, fold=0).alias("held_out"),
    )


def _build_trial_config(settings: EnsembleConfig, learner: int) -> TrialConfig:
    return TrialConfig(
        settings.learners[learner], settings.boosting, seed=settings.seeds[0]
    )


def _fit_single_learner(
    spark: SparkSession, data_dir: str, settings: EnsembleConfig, learner: int
) -> FittedTrial:
    config = _build_trial_config(settings, learner)
    report_dir = scratch_folder(spark, "trial")
    return fit_trial(*load_periods(spark, data_dir), HOLD_OUT_FROM, config, report_dir)


def boosted_trees_a(
    spark: SparkSession, data_dir: str, settings: EnsembleConfig = QUICK
) -> DataFrame:
    """Return the first learner's uncalibrated 120-day scores for training, holdout and test sessions."""
    return _fit_single_learner(spark, data_dir, settings, learner=0).scores()


def boosted_trees_b(
    spark: SparkSession, data_dir: str, settings: EnsembleConfig = QUICK
) -> DataFrame:
    """Return the second, deeper learner's uncalibrated 120-day scores for training, holdout and test sessions."""
    return _fit_single_learner(spark, data_dir, settings, learner=1).scores()


def feature_importance(
    spark: SparkSession, data_dir: str, settings: EnsembleConfig = QUICK
) -> DataFrame:
    """Return the second learner's feature importances, to check that history rates do not dominate topic features."""
    return _fit_single_learner(
        spark, data_dir, settings, learner=1
    ).feature_importance()


def learning_curve(
    spark: SparkSession, data_dir: str, settings: EnsembleConfig = QUICK
) -> DataFrame:
    """Return the second learner's training and holdout loss per boosting round, for tuning the number of rounds."""
    input_paths = table_paths(data_dir, *PERIOD_TABLES)
    output_dir = scratch_folder(spark, "curve")
    return run_learning_curve(
        spark,
        *input_paths,
        HOLD_OUT_FROM,
        output_dir,
        _build_trial_config(settings, learner=1),
    )


def cross_validated_ensemble(
    spark: SparkSession, data_dir: str, settings: EnsembleConfig = QUICK
) -> DataFrame:
    """Return calibrated 120-day ensemble scores: out-of-fold for train sessions, fold-averaged for test sessions."""
    run = train_ensemble(
        *load_periods(spark, data_dir),
        scratch_folder(spark, "ensemble"),
        settings,
        [DAYS_120],
    )
    scores = union_with_tag({"train": run.out_of_fold, "test": run.test_probabilities})
    return scores.select(ORIGIN, ID, "fold", "probability")


def horizon_matched_ensemble(
    spark: SparkSession, data_dir: str, settings: EnsembleConfig = QUICK
) -> DataFrame:
    """Return out-of-fold ensemble scores, with each learner's history rate features limited to its own horizon."""
    settings = replace(settings, match_horizons=True)
    run = train_ensemble(
        *load_periods(spark, data_dir), scratch_folder(spark, "ensemble"), settings
    )
    return run.out_of_fold.select(ID, "horizon", "label", "fold", "probability")


def multi_horizon_scores(
    spark: SparkSession, data_dir: str, settings: EnsembleConfig = QUICK
) -> DataFrame:
    """Run the full forecast and return the exported 7, 90 and 120-day probabilities for each test session."""
    output_path = f"{scratch_folder(spark, 'forecast')}/delivery"
    return run_forecast(
        spark, *table_paths(data_dir, *PERIOD_TABLES), output_path, settings
    )


def temporal_backtest(
    spark: SparkSession, data_dir: str, settings: EnsembleConfig = QUICK
) -> DataFrame:
    """Hold out the latest training sessions and return their predictions with the actual outcomes."""
    input_paths = table_paths(data_dir, "prior_sessions", "train_sessions")
    results = run_backtest(
        spark, *input_paths, HOLD_OUT_FROM, scratch_folder(spark, "backtest"), settings
    )
    return results.withColumnsRenamed(
        {horizon.score: f"p{horizon.tag}" for horizon in HORIZONS}
    )


def saved_ensemble_scoring(
    spark: SparkSession, data_dir: str, settings: EnsembleConfig = QUICK
) -> DataFrame:
    """Return 120-day test scores from a saved and reloaded ensemble, joined with the in-memory model's scores."""
    history_path, train_path, test_path = table_paths(data_dir, *PERIOD_TABLES)
    work_dir = scratch_folder(spark, "saved-ensemble")
    model = run_training(
        spark, history_path, train_path, f"{work_dir}/model", settings, [DAYS_120]
    )
    scoring_jobs = {
        "probability": lambda: run_scoring(
            spark, f"{work_dir}/model", test_path, f"{work_dir}/scores"
        ),
        "probability_before_save": lambda: model.score(read_input(spark, test_path)),
    }
    scores = run_concurrently(spark, scoring_jobs.values())
    reloaded, in_memory = (
        df.withColumnRenamed(DAYS_120.score, name)
        for name, df in zip(scoring_jobs, scores)
    )
    return reloaded.join(in_memory, ID)


def learner_selection(
    spark: SparkSession, data_dir: str, settings: EnsembleConfig = QUICK
) -> DataFrame:
    """Return out-of-fold 120-day scores for four candidate learners on the same folds, flagging the best ranker."""
    config = SelectionConfig(
        folds=settings.folds, boosting=settings.boosting, seed=settings.seeds[0]
    )
    return run_selection(
        spark,
        *table_paths(data_dir, *PERIOD_TABLES),
        scratch_folder(spark, "selection"),
        config,
    )
