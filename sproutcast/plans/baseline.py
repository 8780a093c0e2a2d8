"""Jobs for the baseline model, which the ensemble is benchmarked against."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutcast.functions.probability import hard_label
from sproutcast.models.baseline import BaselineModel
from sproutcast.operators.columns import cast_labels, parse_date_columns
from sproutcast.operators.delivery import fill_template
from sproutcast.operators.folds import split_by_date
from sproutcast.operators.metrics import evaluate, unpivot_metrics
from sproutcast.plans.deliver import export_scores
from sproutcast.plans.reporting import log
from sproutcast.schema import DAYS_7, ID, TRAINING_DAY
from sproutcast.sources.outputs import write_table
from sproutcast.sources.tables import read_input, read_inputs


def fit_baseline(
    train: DataFrame, label: str = DAYS_7.label, allow_one_class: bool = False
) -> BaselineModel:
    """Fit the baseline and log the class balance of the training data."""
    model = BaselineModel.fit(train, label, allow_one_class=allow_one_class)
    rate = model.positives / model.n_rows if model.n_rows else None
    log.info(
        "baseline for %s: %d rows, %d positives, positive rate %s",
        label,
        model.n_rows,
        model.positives,
        rate,
    )
    if not model.converged:
        log.warning(
            "baseline for %s: the fit used up its iterations before it converged", label
        )
    return model


def ensure_saved_baseline(train: DataFrame, model_dir: str) -> None:
    """Fit and save the baseline unless ``model_dir`` already has one, so a restarted stream reuses its model."""
    if not BaselineModel.is_saved(train.sparkSession, model_dir):
        fit_baseline(train).save(model_dir)


def with_predicted_label(scored: DataFrame) -> DataFrame:
    """Return each session's id, ``probability`` and ``predicted`` class label."""
    return scored.select(
        ID, "probability", hard_label(F.col("probability")).alias("predicted")
    )


def run_baseline(
    spark: SparkSession,
    train: str,
    test: str,
    template: str | None,
    output: str,
    single_file: bool = False,
) -> DataFrame:
    """Export the baseline's 7-day probabilities for the template's ids, or all test sessions if there is none."""
    train_df, test_df = map(parse_date_columns, read_inputs(spark, train, test))
    scored = fit_baseline(train_df).score(test_df)
    template_df = read_input(spark, template) if template else None
    return export_scores(
        fill_template(template_df, scored, "probability"), output, single_file
    )


def evaluate_baseline(
    train: DataFrame, cutoff: date, label: str = DAYS_7.label, day: str = TRAINING_DAY
) -> DataFrame:
    """Fit on the sessions before ``cutoff`` and compute ranking and loss metrics for those on or after it."""
    train_split, held_out = split_by_date(cast_labels(train, [label]), cutoff, day)
    model = fit_baseline(train_split, label, allow_one_class=True)
    metrics = evaluate(
        model.score(held_out).withColumnsRenamed(
            {"probability": "score", label: "label"}
        )
    )
    if not model.n_rows:
        # An empty training split produces no scores, so only the class counts are meaningful.
        undefined_cols = set(metrics.columns) - {"n_rows", "positives", "negatives"}
        metrics = metrics.withColumns(
            dict.fromkeys(undefined_cols, F.lit(None).cast("double"))
        )
    return unpivot_metrics(metrics, loss=True)


def run_baseline_evaluation(
    spark: SparkSession, train: str, cutoff: date, output: str
) -> DataFrame:
    """Write the baseline's metrics for the held-out training sessions on or after the cutoff date."""
    return write_table(evaluate_baseline(read_input(spark, train), cutoff), output)
