"""Queries for the logistic regression baseline on the 7-day label, which is the benchmark for the ensemble."""

from pyspark.sql import DataFrame, SparkSession

from sproutcast.plans.baseline import (
    evaluate_baseline,
    fit_baseline,
    run_baseline,
    with_predicted_label,
)
from sproutcast.queries.training import HOLD_OUT_FROM
from sproutcast.runtime.scratch import scratch_folder
from sproutcast.schema import DAYS_7, ID
from sproutcast.sources.tables import load_table, load_tables, table_paths


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adoption odds ratio for each attribute value, plus a row for the intercept."""
    return fit_baseline(load_table(spark, data_dir, "train_sessions")).odds_ratios()


def predict_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and in-sample baseline probability for each training session."""
    train = load_table(spark, data_dir, "train_sessions")
    return fit_baseline(train).score(train).select(ID, DAYS_7.label, "probability")


def baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability and predicted label for each test session."""
    train, test = load_tables(spark, data_dir, "train_sessions", "test_sessions")
    return with_predicted_label(fit_baseline(train).score(test))


def baseline_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the baseline end to end and return the submission template filled with test probabilities."""
    input_paths = table_paths(
        data_dir, "train_sessions", "test_sessions", "submission_template"
    )
    return run_baseline(spark, *input_paths, scratch_folder(spark, "delivery"))


def baseline_pilot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the baseline on the pilot data, whose schema differs, and return test probabilities and predicted labels."""
    input_paths = table_paths(data_dir, "pilot_train_sessions", "pilot_test_sessions")
    submission = run_baseline(
        spark, *input_paths, template=None, output=scratch_folder(spark, "delivery")
    )
    return with_predicted_label(
        submission.withColumnRenamed("target_logloss", "probability")
    )


def baseline_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline's ranking and loss metrics on a time-based holdout set."""
    return evaluate_baseline(
        load_table(spark, data_dir, "train_sessions"), HOLD_OUT_FROM
    )


def baseline_pilot_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``baseline_evaluation`` metrics for the pilot data, split on the first training date."""
    pilot_sessions = load_table(spark, data_dir, "pilot_train_sessions")
    return evaluate_baseline(pilot_sessions, HOLD_OUT_FROM, day="first_training_date")
