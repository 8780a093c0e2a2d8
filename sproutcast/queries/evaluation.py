"""Exact ranking and loss metrics for the external model's scores, evaluated against the training labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutcast.functions.probability import hard_label
from sproutcast.operators import delivery, metrics
from sproutcast.operators.comparison import compare_scores
from sproutcast.operators.entities import PERSON_ENTITIES
from sproutcast.operators.history import flag_cold_starts
from sproutcast.operators.metrics import BY_HORIZON, fill_missing_horizons
from sproutcast.plans.deliver import export_scores
from sproutcast.plans.measure import run_evaluation
from sproutcast.queries import sql_parts as sql
from sproutcast.queries.calibration import (
    CROSS_FITTED_CALIBRATION_SQL,
    cross_fitted_calibration,
)
from sproutcast.runtime.scratch import scratch_folder
from sproutcast.schema import FARMER_NAME, ID, TRAINER
from sproutcast.sources.tables import load_table, load_tables, table_paths

_BY_HORIZON = f"{sql.HORIZONS} LEFT JOIN {sql.metrics_sql(sql.OUTCOMES, 'horizon')} USING (horizon)"
_EVERY_HORIZON = f"{sql.HORIZONS} LEFT JOIN {sql.OUTCOMES} USING (horizon)"


def load_scored(
    spark: SparkSession, data_dir: str, table: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Load one row per scored session and horizon for ``table``, including the label if the table has labels."""
    scores, sessions = load_tables(spark, data_dir, "horizon_scores", table)
    return metrics.unpivot_horizons(scores.join(sessions, ID), keep)


def _outcomes(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    return load_scored(spark, data_dir, "train_sessions", keep)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC per horizon, with half credit for tied scores."""
    horizon_metrics = metrics.ranking_metrics(_outcomes(spark, data_dir), BY_HORIZON)
    count_columns = ["positives", "negatives"]
    return fill_missing_horizons(
        horizon_metrics.select("horizon", *count_columns, "auc"), count_columns
    )


ROC_AUC_SQL = f"""
SELECT horizon, coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives, auc FROM {_BY_HORIZON}
"""


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the step-wise area under the precision-recall curve per horizon."""
    horizon_metrics = metrics.ranking_metrics(_outcomes(spark, data_dir), BY_HORIZON)
    return fill_missing_horizons(horizon_metrics.select("horizon", "average_precision"))


AVERAGE_PRECISION_SQL = f"SELECT horizon, average_precision FROM {_BY_HORIZON}"


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss per horizon for the model and for a baseline that always predicts the base rate."""
    losses = metrics.loss_metrics(_outcomes(spark, data_dir), BY_HORIZON)
    return fill_missing_horizons(losses.drop("prevalence"), ["n_rows"])


LOG_LOSS_SQL = f"""
SELECT horizon, count(id) AS n_rows, avg({sql.log_loss_sql()}) AS log_loss,
    {sql.log_loss_sql("avg(label)", "avg(label)")} AS constant_log_loss
FROM {_EVERY_HORIZON} GROUP BY horizon
"""


def prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive rate of scored sessions per horizon, the no-skill baseline for average precision."""
    losses = metrics.loss_metrics(_outcomes(spark, data_dir), BY_HORIZON)
    return fill_missing_horizons(
        losses.select("horizon", "n_rows", "prevalence"), ["n_rows"]
    )


PREVALENCE_SQL = f"SELECT horizon, count(id) AS n_rows, avg(label) AS prevalence FROM {_EVERY_HORIZON} GROUP BY horizon"


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and false-positive rate at every threshold, for choosing a follow-up cutoff."""
    return metrics.threshold_curve(_outcomes(spark, data_dir), BY_HORIZON)


PRECISION_RECALL_CURVE_SQL = f"""
SELECT DISTINCT horizon, score AS threshold,
    (sum(label) OVER falling)::BIGINT AS true_positives, (sum(1 - label) OVER falling)::BIGINT AS false_positives,
    avg(label) OVER falling AS precision_value,
    true_positives / nullif(sum(label) OVER whole, 0) AS recall,
    false_positives / nullif(sum(1 - label) OVER whole, 0) AS false_positive_rate
FROM {sql.OUTCOMES}
WINDOW whole AS (PARTITION BY horizon), falling AS (PARTITION BY horizon ORDER BY score DESC)
"""


def _evaluate_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_missing_horizons(
        metrics.evaluate(_outcomes(spark, data_dir), BY_HORIZON)
    )


def recall_at_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall within the top 5%, 10% and 20% of sessions by score."""
    return metrics.unpivot_recall(_evaluate_by_horizon(spark, data_dir), BY_HORIZON)


RECALL_AT_FRACTION_SQL = f"""
SELECT horizon, top_percent, (count(id) * top_percent + 99) // 100 AS k,
    count(*) FILTER (label = 1 AND place <= (n * top_percent + 99) // 100) AS found,
    count(*) FILTER (label = 1) AS positives, found / nullif(positives, 0) AS recall
FROM (
    SELECT *, row_number() OVER (PARTITION BY horizon ORDER BY score DESC, id) AS place,
        count(id) OVER (PARTITION BY horizon) AS n
    FROM {_EVERY_HORIZON}
), (VALUES (5), (10), (20)) AS percents(top_percent)
GROUP BY horizon, top_percent
"""


def metric_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six rows per horizon: average precision, ROC AUC, recall at three cutoffs and the no-skill baseline."""
    return metrics.unpivot_metrics(_evaluate_by_horizon(spark, data_dir), BY_HORIZON)


METRIC_REPORT_SQL = f"""
SELECT horizon, unnest(['PR AUC (Average Precision)', 'ROC AUC', 'Naive PR AUC (prevalence)']) AS metric,
    unnest([average_precision, auc, positives / n_rows]) AS metric_value
FROM {_BY_HORIZON}
UNION ALL SELECT horizon, 'Recall@' || top_percent || '%', recall FROM ({RECALL_AT_FRACTION_SQL})
"""


def top_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top 10% of test sessions by adoption score per horizon for follow-up."""
    scored = load_scored(spark, data_dir, "test_sessions", [FARMER_NAME])
    return metrics.top_fraction(scored, BY_HORIZON).select(
        "horizon", ID, "rank_no", FARMER_NAME, "score"
    )


TOP_FRACTION_SQL = f"""
SELECT horizon, id, row_number() OVER (PARTITION BY horizon ORDER BY {sql.SCORE} DESC, id) AS rank_no,
    farmer_name, {sql.SCORE} AS score
FROM test_sessions JOIN horizon_scores USING (id), {sql.HORIZONS}
WHERE NOT isnan({sql.SCORE})
QUALIFY rank_no <= (count(*) OVER (PARTITION BY horizon) + 9) // 10
"""


def predict_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a predicted label for each score: 1 if the score exceeds 0.5, otherwise 0."""
    scores = metrics.unpivot_horizons(load_table(spark, data_dir, "horizon_scores"))
    return scores.withColumn("predicted", hard_label(F.col("score")))


PREDICT_LABEL_SQL = f"""
SELECT id, horizon, {sql.SCORE} AS score, (score > 0.5)::INT AS predicted
FROM horizon_scores, {sql.HORIZONS} WHERE NOT isnan(score)
"""


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix per horizon, treating scores above 0.5 as predicted adoption."""
    confusion_matrix = metrics.confusion_counts(_outcomes(spark, data_dir), BY_HORIZON)
    return fill_missing_horizons(
        confusion_matrix, confusion_matrix.drop(*BY_HORIZON).columns
    )


CONFUSION_COUNTS_SQL = f"""
SELECT horizon,
    count(*) FILTER (score > 0.5 AND label = 1) AS true_positives,
    count(*) FILTER (score > 0.5 AND label = 0) AS false_positives,
    count(*) FILTER (score <= 0.5 AND label = 1) AS false_negatives,
    count(*) FILTER (score <= 0.5 AND label = 0) AS true_negatives
FROM {_EVERY_HORIZON} GROUP BY horizon
"""


def trainer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking and loss metrics per trainer to identify where the model underperforms."""
    outcomes = _outcomes(spark, data_dir, [TRAINER.column])
    return metrics.ranking_metrics(outcomes, [*BY_HORIZON, TRAINER.column]).drop(
        "negatives"
    )


TRAINER_METRICS_SQL = f"SELECT * EXCLUDE (negatives) FROM {sql.metrics_sql(sql.OUTCOMES, 'horizon, trainer')}"


def cold_start_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics grouped by whether the farmer and trainer are cold starts (have no prior sessions)."""
    scores, train, prior = load_tables(
        spark, data_dir, "horizon_scores", "train_sessions", "prior_sessions"
    )
    flag_columns = [entity.cold for entity in PERSON_ENTITIES]
    outcomes = metrics.unpivot_horizons(
        scores.join(flag_cold_starts(train, prior, PERSON_ENTITIES), ID), flag_columns
    )
    return metrics.ranking_metrics(outcomes, [*BY_HORIZON, *flag_columns]).drop(
        "negatives", "average_precision"
    )


_FLAGGED = f"""(
    SELECT *,
        NOT EXISTS (FROM prior_sessions AS past WHERE past.farmer_name = scored.farmer_name) AS cold_farmer,
        NOT EXISTS (FROM prior_sessions AS past WHERE past.trainer = scored.trainer) AS cold_trainer
    FROM {sql.OUTCOMES} AS scored
)"""
COLD_START_METRICS_SQL = f"""
SELECT * EXCLUDE (negatives, average_precision) FROM {sql.metrics_sql(_FLAGGED, "horizon, cold_farmer, cold_trainer")}
"""


def reliability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check calibration by comparing the mean score with the observed adoption rate in each score decile."""
    return metrics.reliability_curve(_outcomes(spark, data_dir), BY_HORIZON)


RELIABILITY_TABLE_SQL = f"""
SELECT horizon, (10 * place // n + 1)::INT AS decile, count(*) AS n_rows,
    min(score) AS lowest, max(score) AS highest, avg(score) AS mean_score, avg(label) AS observed_rate
FROM (
    SELECT *, row_number() OVER (PARTITION BY horizon ORDER BY score, id) - 1 AS place,
        count(*) OVER (PARTITION BY horizon) AS n
    FROM {sql.OUTCOMES}
)
GROUP BY ALL
"""


def post_processing_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how enforcing monotonicity and dampening each affect ROC AUC and log loss."""
    return delivery.post_processing_effect(
        *load_tables(spark, data_dir, "horizon_scores", "train_sessions")
    )


_STAGED = f"""(
    SELECT horizon, label, unnest(['raw', 'monotone', 'dampened']) AS stage,
        unnest([raw, monotone, 0.999 * monotone + 0.0005]) AS score, monotone > raw AS was_raised
    FROM (
        SELECT horizon, {sql.LABEL} AS label, {sql.SCORE} AS raw,
            max({sql.SCORE}) OVER (PARTITION BY id ORDER BY horizon) AS monotone
        FROM horizon_scores JOIN train_sessions USING (id), {sql.HORIZONS}
        WHERE NOT isnan(pred_07 + pred_90 + pred_120)
    )
)"""
POST_PROCESSING_EFFECT_SQL = f"""
SELECT horizon, stage, coalesce(n_rows, 0) AS n_rows, coalesce(raised, 0) AS raised, auc, log_loss
FROM {sql.HORIZONS} CROSS JOIN (VALUES ('raw'), ('monotone'), ('dampened')) AS stages(stage)
LEFT JOIN {sql.metrics_sql(_STAGED, "horizon, stage")} USING (horizon, stage)
LEFT JOIN (SELECT horizon, stage, count(*) AS raised FROM {_STAGED} WHERE was_raised AND stage <> 'raw' GROUP BY ALL)
    USING (horizon, stage)
"""


def evaluate_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the finalized scores to a single CSV file, read it back and evaluate it against the labels."""
    folder = scratch_folder(spark, "submission")
    export_scores(
        delivery.finalize(load_table(spark, data_dir, "horizon_scores")),
        f"{folder}/scores.csv",
    )
    return run_evaluation(
        spark,
        f"{folder}/scores.csv",
        *table_paths(data_dir, "train_sessions"),
        f"{folder}/report",
    )


EVALUATE_SUBMISSION_SQL = f"""
WITH delivered AS (
    SELECT id, horizon, 0.999::DOUBLE * list_max(so_far) + 0.0005::DOUBLE AS score
    FROM (
        SELECT *, [pred_07, pred_90, pred_120][:list_position([7, 90, 120], horizon)] AS so_far
        FROM horizon_scores, {sql.HORIZONS}
    )
    WHERE len([score FOR score IN so_far IF NOT isnan(score)]) = len(so_far)
),
lines AS (
    FROM delivered
    FULL JOIN (SELECT id, horizon, {sql.LABEL} AS label FROM train_sessions, {sql.HORIZONS}) USING (id, horizon)
),
matched AS (
    SELECT *, 100 * (row_number() OVER (PARTITION BY horizon ORDER BY score DESC, id) - 1) AS ahead,
        count(*) OVER (PARTITION BY horizon) AS n
    FROM lines WHERE score + label IS NOT NULL
)
SELECT horizon, coalesce(n_rows, 0) AS n_rows, coalesce(positives, 0) AS positives,
    (SELECT count(*) FROM lines WHERE lines.horizon = horizons.horizon AND score IS NULL) AS n_unscored,
    (SELECT count(*) FROM lines WHERE lines.horizon = horizons.horizon AND label IS NULL) AS n_unlabelled,
    auc, average_precision, recall_05, recall_10, recall_20, prevalence, log_loss
FROM {sql.HORIZONS} LEFT JOIN {sql.metrics_sql("matched", "horizon")} USING (horizon)
LEFT JOIN (
    SELECT horizon, avg(label) AS prevalence,
        {sql.expand_template("avg((ahead < @ * n)::INT) FILTER (label = 1) AS recall_@", ["05", "10", "20"])}
    FROM matched GROUP BY horizon
) USING (horizon)
"""


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logged run, after cross-fitted calibration, with the current model.

    Report ROC AUC and log loss for both, along with the standard error of each difference.
    """
    new_scores = (
        cross_fitted_calibration(spark, data_dir)
        .groupBy(ID, "horizon")
        .agg(F.avg("probability").alias("new"))
    )
    pairs = (
        _outcomes(spark, data_dir)
        .withColumnRenamed("score", "old")
        .join(new_scores.dropna(), [ID, "horizon"])
    )
    return fill_missing_horizons(
        compare_scores(pairs, BY_HORIZON), ["n_rows", "positives"]
    )


_PLACEMENT = """
    if(label = 1,
        (sum(1 - label) OVER (PARTITION BY horizon ORDER BY @) - sum(1 - label) OVER (PARTITION BY horizon, @) / 2)
            / nullif(sum(1 - label) OVER (PARTITION BY horizon), 0),
        (sum(label) OVER (PARTITION BY horizon ORDER BY @ DESC) - sum(label) OVER (PARTITION BY horizon, @) / 2)
            / nullif(sum(label) OVER (PARTITION BY horizon), 0))
"""
_GAP_VARIANCE = "var_samp(new_placement - old_placement) FILTER (label = @) / count(*) FILTER (label = @)"
COMPARE_RUNS_SQL = f"""
SELECT horizon, count(label) AS n_rows, count(*) FILTER (label = 1) AS positives,
    avg(old_placement) FILTER (label = 1) AS auc_old, avg(new_placement) FILTER (label = 1) AS auc_new,
    sqrt({sql.expand_template(_GAP_VARIANCE, [0, 1], " + ")}) AS auc_gap_error,
    avg(old_loss) AS log_loss_old, avg(new_loss) AS log_loss_new,
    stddev_samp(new_loss - old_loss) / sqrt(count(label)) AS loss_gap_error
FROM {sql.HORIZONS} LEFT JOIN (
    SELECT horizon, label, {sql.log_loss_sql("score")} AS old_loss, {sql.log_loss_sql("calibrated")} AS new_loss,
        {sql.expand_template(_PLACEMENT, ["score"])} AS old_placement,
        {sql.expand_template(_PLACEMENT, ["round(calibrated, 9)"])} AS new_placement
    FROM {sql.OUTCOMES}
    JOIN (SELECT id, horizon, avg(probability) AS calibrated FROM ({CROSS_FITTED_CALIBRATION_SQL}) GROUP BY ALL)
        USING (id, horizon)
    WHERE calibrated IS NOT NULL
) USING (horizon)
GROUP BY horizon
"""
