"""Post-process scores for delivery: monotonicity across horizons, dampening, output layout and validation."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sproutcast.functions.probability import dampen, cumulative_max, nan_to_null
from sproutcast.operators.metrics import ranking_metrics
from sproutcast.relational.reshape import create_literal_df, explode_variants
from sproutcast.schema import HORIZONS, ID, Horizon

# Scores are evaluated on two metrics, and the delivery file has a column for each. Both hold the same value.
METRIC_HEADERS = {"auc": "AUC", "logloss": "LogLoss"}


def pivot_horizons(
    probabilities: DataFrame, horizons: Sequence[Horizon] = HORIZONS
) -> DataFrame:
    """Pivot one ``probability`` per id and horizon into one row per id with a ``pred_NN`` column per horizon."""
    scores = (
        F.max(F.when(F.col("horizon") == h.days, F.col("probability"))).alias(h.score)
        for h in horizons
    )
    return probabilities.groupBy(ID).agg(*scores)


def enforce_monotonicity(
    scores: DataFrame, horizons: Sequence[Horizon] = HORIZONS
) -> DataFrame:
    """Take the cumulative max across horizons, since adoption within a short horizon implies it within longer ones."""
    score_cols = [
        horizon.score for horizon in sorted(horizons, key=lambda horizon: horizon.days)
    ]
    return scores.withColumns(
        dict(zip(score_cols, cumulative_max([F.col(name) for name in score_cols])))
    )


def dampen_scores(
    scores: DataFrame, horizons: Sequence[Horizon] = HORIZONS
) -> DataFrame:
    return scores.withColumns(
        {
            horizon.score: dampen(nan_to_null(F.col(horizon.score)))
            for horizon in horizons
        }
    )


def to_delivery_layout(
    scores: DataFrame, horizons: Sequence[Horizon] = HORIZONS
) -> DataFrame:
    """Select the delivery columns: id, then each horizon's score once per metric."""
    target_cols = (
        F.col(h.score).alias(f"target_{h.tag}_{metric}")
        for h in horizons
        for metric in METRIC_HEADERS
    )
    return scores.select(ID, *target_cols)


def post_process(
    scores: DataFrame, horizons: Sequence[Horizon] = HORIZONS
) -> DataFrame:
    """Make the ``pred_NN`` scores monotonic, then dampen them. A missing score nulls that and all later horizons."""
    return dampen_scores(enforce_monotonicity(scores, horizons), horizons)


def finalize(scores: DataFrame, horizons: Sequence[Horizon] = HORIZONS) -> DataFrame:
    """Apply ``post_process`` and convert the result to the delivery layout."""
    return to_delivery_layout(post_process(scores, horizons), horizons)


def fill_template(
    template: DataFrame | None, scores: DataFrame, score_col: str
) -> DataFrame:
    """Return every template id with its score in both target columns, or null if it has no score.

    Without a template, return every scored id.
    """
    filled = scores.select(ID, nan_to_null(F.col(score_col)).alias("target_logloss"))
    if template is not None:
        filled = template.select(ID).join(filled, ID, "left")
    return filled.withColumn("target_auc", F.col("target_logloss"))


def with_delivery_headers(df: DataFrame) -> DataFrame:
    """Rename columns to the headers the recipient expects, e.g. ``ID``, ``Target_07_AUC``, ``Target_LogLoss``."""
    token_map = {ID: "ID", "target": "Target", **METRIC_HEADERS}
    return df.toDF(
        *(
            "_".join(token_map.get(token, token) for token in name.split("_"))
            for name in df.columns
        )
    )


def find_delivery_errors(
    template: DataFrame,
    sessions: DataFrame,
    scores: DataFrame,
    horizons: Sequence[Horizon] = HORIZONS,
) -> DataFrame:
    """Return one row per id and failed delivery check, named in ``problem``. Valid ids are omitted."""

    def any_of(conditions) -> Column:
        return F.array_contains(F.array(F.lit(False), *conditions), True)

    values = [nan_to_null(F.col(horizon.score)) for horizon in horizons]
    in_template, is_session, is_scored = (
        F.col(flag).isNotNull() for flag in ("wanted", "is_session", "scored")
    )
    error_conditions = {
        "not_in_template": is_session & ~in_template,
        "not_in_test": in_template & ~is_session,
        "no_scores": in_template & ~is_scored,
        "missing_score": is_scored & any_of(value.isNull() for value in values),
        "certain": any_of((value <= 0) | (value >= 1) for value in values),
        "not_monotone": any_of(
            shorter > longer for shorter, longer in combinations(values, 2)
        ),
    }
    errors = F.array(
        *(F.when(condition, name) for name, condition in error_conditions.items())
    )
    return (
        template.select(ID, F.lit(True).alias("wanted"))
        .join(scores.withColumn("scored", F.lit(True)), ID, "left")
        .join(sessions.select(ID, F.lit(True).alias("is_session")), ID, "full")
        .select(ID, F.explode(errors).alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def post_processing_effect(
    scores: DataFrame, sessions: DataFrame, horizons: Sequence[Horizon] = HORIZONS
) -> DataFrame:
    """Compute ROC AUC and log loss per horizon for raw, monotonic and dampened scores of fully scored sessions."""
    raw_cols = [F.col(horizon.score) for horizon in horizons]
    monotone_cols = {
        f"monotone_{h.tag}": score
        for h, score in zip(horizons, cumulative_max(raw_cols))
    }
    joined = (
        scores.dropna(subset=[h.score for h in horizons])
        .join(sessions, ID)
        .withColumns(monotone_cols)
    )

    variants = []
    for horizon, raw_score, monotone_score in zip(
        horizons, raw_cols, map(F.col, monotone_cols)
    ):
        for stage, score in {
            "raw": raw_score,
            "monotone": monotone_score,
            "dampened": dampen(monotone_score),
        }.items():
            is_raised = F.lit(False) if stage == "raw" else monotone_score > raw_score
            group_key = {"horizon": horizon.days, "stage": stage}
            variants.append(
                group_key
                | {
                    "score": score,
                    "label": F.col(horizon.label),
                    "raised": is_raised.cast("int"),
                }
            )

    keys = ["horizon", "stage"]
    metrics = ranking_metrics(
        joined.select(explode_variants(variants)), keys, totals=["raised"]
    )
    expected_keys = create_literal_df(
        scores.sparkSession,
        ({key: variant[key] for key in keys} for variant in variants),
    )
    report = expected_keys.join(metrics, keys, "left").fillna(0, ["n_rows", "raised"])
    return report.select(*keys, "n_rows", "raised", "auc", "log_loss")
