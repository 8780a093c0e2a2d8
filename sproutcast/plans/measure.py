"""Evaluate a file of exported scores against a file of labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutcast.functions.names import build_named_expressions, named
from sproutcast.functions.probability import cross_entropy
from sproutcast.operators.columns import cast_labels, require_columns
from sproutcast.operators.delivery import METRIC_HEADERS
from sproutcast.operators.metrics import (
    BY_HORIZON,
    TOP_PERCENTS,
    evaluate,
    fill_missing_horizons,
)
from sproutcast.relational.reshape import explode_variants
from sproutcast.runtime.scratch import checkpoint
from sproutcast.schema import DAYS_7, HORIZONS, ID, Horizon
from sproutcast.sources.outputs import write_table
from sproutcast.sources.tables import read_inputs


def _get_column_prefixes(delivered: DataFrame) -> dict[Horizon, str]:
    """Map each exported horizon to the prefix of its two score columns. The baseline's untagged columns mean 7 days."""
    columns = {name.lower() for name in delivered.columns}
    candidates = [
        (DAYS_7, "target"),
        *((horizon, f"target_{horizon.tag}") for horizon in HORIZONS),
    ]
    prefixes = {
        horizon: prefix
        for horizon, prefix in candidates
        if {f"{prefix}_{metric}" for metric in METRIC_HEADERS} <= columns
    }
    if not prefixes:
        raise ValueError("the delivered file has no pair of AUC and LogLoss columns")
    return prefixes


def _validate_probability(col_name: str) -> Column:
    score = F.nanvl(named(col_name).cast("double"), F.lit(None))
    return F.when(
        ~score.between(0, 1), F.raise_error(F.lit(f"{col_name} must lie in [0, 1]"))
    ).otherwise(score)


def _validate_rows(df: DataFrame, description: str) -> DataFrame:
    """Checkpoint and return the DataFrame, forcing its validation expressions to run. Raises on duplicate ids."""
    df = checkpoint(df)
    if (
        duplicate := df.dropna(subset=[ID])
        .groupBy(ID)
        .count()
        .where("count > 1")
        .first()
    ):
        raise ValueError(f"{description} repeat the id {duplicate[ID]}")
    return df


def evaluate_exported_scores(delivered: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute id match counts, ranking metrics (AUC column) and log loss (LogLoss column) per exported horizon.

    The job fails on a duplicate id, a score outside [0, 1] or a label other than 0 or 1.
    """
    prefixes = _get_column_prefixes(delivered)
    label_cols = [horizon.label for horizon in prefixes]
    require_columns(labels, [ID, *label_cols], "the labels")
    require_columns(delivered, [ID], "the delivered scores")
    score_cols = [
        f"{prefix}_{metric}"
        for prefix in prefixes.values()
        for metric in METRIC_HEADERS
    ]
    scores = _validate_rows(
        delivered.select(
            ID, *(_validate_probability(name).alias(name) for name in score_cols)
        ),
        "the delivered scores",
    )
    labels = _validate_rows(
        cast_labels(labels, label_cols).select(ID, *label_cols), "the labels"
    )

    horizon_rows = (
        {
            "horizon": h.days,
            "score": F.col(f"{prefix}_auc"),
            "chance": F.col(f"{prefix}_logloss"),
            "label": F.col(h.label),
        }
        for h, prefix in prefixes.items()
    )
    outcomes = scores.join(labels, ID, "full").select(
        ID, explode_variants(horizon_rows)
    )
    outcomes = checkpoint(
        outcomes.withColumn(
            "scored", F.expr("score IS NOT NULL AND chance IS NOT NULL")
        )
    )
    count_exprs = {
        "n_rows": "count_if(scored AND label IS NOT NULL)",
        "positives": "count_if(scored AND label = 1)",
        "n_unscored": "count_if(NOT scored AND label IS NOT NULL)",
        "n_unlabelled": "count_if(scored AND label IS NULL)",
    }
    is_matched = F.col("scored") & F.col("label").isNotNull()
    log_loss = F.avg(
        F.when(is_matched, cross_entropy(F.col("chance"), F.col("label")))
    ).alias("log_loss")
    horizon_stats = outcomes.groupBy("horizon").agg(
        *build_named_expressions(**count_exprs), log_loss
    )
    ranking_metrics = evaluate(outcomes.where(is_matched), BY_HORIZON).select(
        *("horizon", "auc", "average_precision"),
        *(
            F.try_divide(f"found_{percent}", "positives").alias(f"recall_{percent:02d}")
            for percent in TOP_PERCENTS
        ),
        F.try_divide("positives", "n_rows").alias("prevalence"),
    )
    report = horizon_stats.join(ranking_metrics, "horizon", "left").select(
        "horizon", *count_exprs, *ranking_metrics.columns[1:], "log_loss"
    )
    return fill_missing_horizons(report, list(count_exprs), list(prefixes))


def run_evaluation(
    spark: SparkSession, delivered: str, labels: str, output: str
) -> DataFrame:
    """Evaluate a file of exported scores against a file of labels, and write one row per horizon."""
    return write_table(
        evaluate_exported_scores(*read_inputs(spark, delivered, labels)), output
    )
