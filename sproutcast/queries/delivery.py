"""Queries that build the delivery file from existing scores and validate it before delivery."""

from pyspark.sql import DataFrame, SparkSession

from sproutcast.operators import delivery
from sproutcast.plans.deliver import (
    run_fill_template,
    run_finalize,
    run_from_logs,
    join_session_scores,
)
from sproutcast.queries import sql_parts as sql
from sproutcast.queries.calibration import calibrated_sql
from sproutcast.runtime.scratch import scratch_folder
from sproutcast.schema import ID
from sproutcast.sources.tables import load_table, load_tables, table_paths

PREVIEW_ROWS = 5

_PRESENT = f"""(
    SELECT id, {sql.expand_template("CASE WHEN NOT isnan(pred_@) THEN pred_@ END AS pred_@", sql.TAGS)} FROM horizon_scores
)"""
_MONOTONE = """
    id, pred_07,
    CASE WHEN pred_07 + pred_90 IS NOT NULL THEN greatest(pred_07, pred_90) END AS pred_90,
    CASE WHEN pred_07 + pred_90 + pred_120 IS NOT NULL THEN greatest(pred_07, pred_90, pred_120) END AS pred_120
"""
_DAMPENED = "id, " + sql.expand_template("0.999 * pred_@ + 0.0005 AS pred_@", sql.TAGS)
_TARGETS = "id, " + sql.expand_template(
    "pred_@ AS target_@_auc, pred_@ AS target_@_logloss", sql.TAGS
)


def _finalize_scores_sql(scores: str) -> str:
    return f"SELECT {_TARGETS} FROM (SELECT {_DAMPENED} FROM (SELECT {_MONOTONE} FROM {scores}))"


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "horizon_scores").drop("scored_at")


def monotone_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make the external model's scores non-decreasing across horizons by taking the cumulative maximum."""
    return delivery.enforce_monotonicity(_load_scores(spark, data_dir))


MONOTONE_HORIZONS_SQL = f"SELECT {_MONOTONE} FROM {_PRESENT}"


def dampen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale the external model's scores to [0.0005, 0.9995] to bound the log loss of overconfident predictions."""
    return delivery.dampen_scores(_load_scores(spark, data_dir))


DAMPEN_SQL = f"SELECT {_DAMPENED} FROM {_PRESENT}"


def score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the external model's unmodified scores in the delivery layout (two columns per horizon)."""
    return delivery.to_delivery_layout(_load_scores(spark, data_dir))


SCORE_TABLE_SQL = f"SELECT {_TARGETS} FROM horizon_scores"


def finalize_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the test sessions' delivery file, with scores monotonic across horizons and bounded away from 0 and 1."""
    input_paths = table_paths(data_dir, "test_sessions", "horizon_scores")
    return run_finalize(spark, *input_paths, scratch_folder(spark, "delivery"))


FINALIZE_SCORES_SQL = _finalize_scores_sql(
    f"test_sessions LEFT JOIN {_PRESENT} USING (id)"
)


def preview_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ``PREVIEW_ROWS`` rows of ``finalize_scores`` by id."""
    test, scores = load_tables(spark, data_dir, "test_sessions", "horizon_scores")
    preview_ids = test.select(ID).orderBy(ID).limit(PREVIEW_ROWS)
    # An outer join cannot broadcast its preserved side, so first filter the scores to the preview ids with a semi join.
    return delivery.finalize(
        join_session_scores(preview_ids, scores.join(preview_ids, ID, "left_semi"))
    )


PREVIEW_SCORES_SQL = f"{FINALIZE_SCORES_SQL} ORDER BY id LIMIT 5"


def submission_from_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the delivery file from a run's logged scores without retraining."""
    input_paths = table_paths(
        data_dir, "validation_scores", "fold_scores", "train_sessions"
    )
    return run_from_logs(spark, *input_paths, scratch_folder(spark, "delivery"))


SUBMISSION_FROM_FOLD_SCORES_SQL = _finalize_scores_sql(f"""(
    SELECT id, {sql.expand_template("avg(blend) FILTER (horizon = @) AS pred_@", sql.TAGS)}
    FROM (SELECT id, horizon, fold, avg({sql.hybrid()}) AS blend FROM {calibrated_sql("fold_scores")} GROUP BY ALL)
    GROUP BY id
)""")


def fill_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill both target columns of the delivery template with the external model's 7-day score."""
    input_paths = table_paths(data_dir, "submission_template", "horizon_scores")
    return run_fill_template(spark, *input_paths, scratch_folder(spark, "delivery"))


FILL_TEMPLATE_SQL = f"""
SELECT id, pred_07 AS target_logloss, pred_07 AS target_auc FROM submission_template LEFT JOIN {_PRESENT} USING (id)
"""


def submission_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report template/test id mismatches and scores that are missing, outside (0, 1) or non-monotonic."""
    tables = load_tables(
        spark, data_dir, "submission_template", "test_sessions", "horizon_scores"
    )
    return delivery.find_delivery_errors(*tables)


SUBMISSION_CHECK_SQL = f"""
WITH scored AS (FROM submission_template JOIN {_PRESENT} USING (id))
SELECT id, 'not_in_template' AS problem FROM test_sessions ANTI JOIN submission_template USING (id)
UNION ALL SELECT id, 'not_in_test' FROM submission_template ANTI JOIN test_sessions USING (id)
UNION ALL SELECT id, 'no_scores' FROM submission_template ANTI JOIN horizon_scores USING (id)
UNION ALL SELECT id, 'missing_score' FROM scored WHERE pred_07 + pred_90 + pred_120 IS NULL
UNION ALL SELECT id, 'certain' FROM scored
    WHERE least(pred_07, pred_90, pred_120) <= 0 OR greatest(pred_07, pred_90, pred_120) >= 1
UNION ALL SELECT id, 'not_monotone' FROM scored WHERE pred_07 > pred_90 OR pred_07 > pred_120 OR pred_90 > pred_120
"""
