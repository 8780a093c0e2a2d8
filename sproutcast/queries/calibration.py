"""Queries that calibrate, blend and average the raw learner scores logged by a training run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutcast.operators import blending
from sproutcast.operators.blending import FIT_KEY, Calibrators
from sproutcast.operators.folds import audit_folds
from sproutcast.queries import sql_parts as sql
from sproutcast.runtime.scratch import checkpoint
from sproutcast.schema import ID
from sproutcast.sources.tables import load_table, load_tables

_LOG_KEY = (ID, "horizon", "random_state", "fold")

_CURVE = "horizon, fold, random_state, learner"
_HELD_OUT = f"""(
    SELECT id, horizon, fold, random_state, score_a, score_b, {sql.LABEL} AS label
    FROM validation_scores JOIN train_sessions USING (id)
)"""
_OTHER_FOLDS = f"""(
    SELECT other.* REPLACE (own.fold AS fold)
    FROM {_HELD_OUT} AS other JOIN (SELECT DISTINCT fold FROM validation_scores) AS own ON own.fold <> other.fold
)"""


def _unpivot_learners_sql(score_log: str) -> str:
    return f"(SELECT *, unnest(['a', 'b']) AS learner, unnest([score_a, score_b]) AS score FROM {score_log})"


def _isotonic_fit_sql(fit_scores: str) -> str:
    """Build SQL for isotonic regression using the min-max formula.

    Consecutive scores are grouped into runs in which only the first score has positive labels.
    """
    return f"""(
    WITH points AS (
        SELECT *, count(*) FILTER (positives > 0) OVER (PARTITION BY {_CURVE} ORDER BY score) AS run
        FROM (
            SELECT {_CURVE}, score, count(*) AS n_rows, sum(label)::BIGINT AS positives
            FROM {_unpivot_learners_sql(fit_scores)} GROUP BY ALL
        )
    ),
    runs AS (SELECT {_CURVE}, run, sum(n_rows) AS n_rows, sum(positives) AS positives FROM points GROUP BY ALL),
    spans AS (
        SELECT {_CURVE}, first_run, run, sum(positives) OVER so_far / sum(n_rows) OVER so_far AS rate
        FROM runs JOIN (SELECT {_CURVE}, run AS first_run FROM runs) USING ({_CURVE})
        WHERE first_run <= run
        WINDOW so_far AS (PARTITION BY {_CURVE}, first_run ORDER BY run)
    ),
    levels AS (
        SELECT {_CURVE}, run, max(lowest) AS fitted
        FROM (SELECT *, min(rate) OVER (PARTITION BY {_CURVE}, first_run ORDER BY run DESC) AS lowest FROM spans)
        GROUP BY ALL
    )
    SELECT {_CURVE}, score, n_rows, positives, fitted FROM points JOIN levels USING ({_CURVE}, run)
)"""


def calibrated_sql(score_log: str, fit_scores: str = _HELD_OUT) -> str:
    """Build SQL that adds the calibrated, clipped scores ``a`` and ``b`` to ``score_log``."""
    interpolated = "coalesce(low + (high - low) * (score - low_score) / nullif(high_score - low_score, 0), low, high)"
    return f"""(
    WITH fit AS MATERIALIZED {_isotonic_fit_sql(fit_scores)},
    levels AS (
        SELECT id, {_CURVE}, {sql.clip_sql(interpolated)} AS level
        FROM {_unpivot_learners_sql(score_log)}
        ASOF LEFT JOIN (SELECT {_CURVE}, score, score AS low_score, fitted AS low FROM fit) USING ({_CURVE}, score)
        ASOF LEFT JOIN (SELECT ({_CURVE}) AS curve, score AS high_score, fitted AS high FROM fit)
            ON curve = ({_CURVE}) AND score <= high_score
    )
    SELECT * FROM {score_log} JOIN (
        SELECT id, horizon, fold, random_state,
            max(level) FILTER (learner = 'a') AS a, max(level) FILTER (learner = 'b') AS b
        FROM levels GROUP BY ALL
    ) USING (id, horizon, fold, random_state)
)"""


def _load_held_out(spark: SparkSession, data_dir: str) -> DataFrame:
    return blending.join_labels(
        *load_tables(spark, data_dir, "validation_scores", "train_sessions")
    )


def _blend_held_out(spark: SparkSession, data_dir: str) -> DataFrame:
    # Checkpoint so that fitting and applying the calibrators do not each recompute the label join.
    held_out = checkpoint(_load_held_out(spark, data_dir))
    return Calibrators.fit(held_out).blended(held_out)


def isotonic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic regression from raw score to observed adoption rate per horizon, fold, seed and learner."""
    return blending.fit_calibration_points(_load_held_out(spark, data_dir))


ISOTONIC_FIT_SQL = f"SELECT * FROM {_isotonic_fit_sql(_HELD_OUT)}"


def isotonic_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the test scores with the calibrators fitted on the matching fold's held-out sessions."""
    calibrated = Calibrators.fit(_load_held_out(spark, data_dir)).apply(
        load_table(spark, data_dir, "fold_scores")
    )
    return calibrated.select(ID, *FIT_KEY, "calibrated_a", "calibrated_b")


ISOTONIC_APPLY_SQL = f"""
SELECT id, horizon, fold, random_state, a AS calibrated_a, b AS calibrated_b FROM {calibrated_sql("fold_scores")}
"""


def clip_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the logged scores to a small positive minimum so that the geometric blend cannot collapse to 0."""
    clipped = blending.clip_scores(load_table(spark, data_dir, "validation_scores"))
    return clipped.select(*_LOG_KEY, "score_a", "score_b")


CLIP_PROBABILITY_SQL = f"""
SELECT id, horizon, random_state, fold, {sql.clip_sql("score_a")} AS score_a, {sql.clip_sql("score_b")} AS score_b
FROM validation_scores
"""


def blend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the arithmetic, geometric and 70/30 hybrid blends of the two learners' logged scores."""
    blends = blending.add_uncalibrated_blends(
        load_table(spark, data_dir, "validation_scores")
    )
    return blends.select(*_LOG_KEY, "arithmetic", "geometric", "hybrid")


BLEND_SCORES_SQL = f"""
SELECT id, horizon, random_state, fold, 0.4 * score_a + 0.6 * score_b AS arithmetic,
    pow(score_a, 0.4) * pow(score_b, 0.6) AS geometric, {sql.hybrid("score_a", "score_b")} AS hybrid
FROM ({CLIP_PROBABILITY_SQL})
"""


def blend_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arithmetic blend, which has the best ranking performance."""
    return blend_scores(spark, data_dir).select(*_LOG_KEY, "arithmetic")


BLEND_ARITHMETIC_SQL = f"SELECT * EXCLUDE (geometric, hybrid) FROM ({BLEND_SCORES_SQL})"


def blend_geometric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geometric blend, which is high only when both learners' scores are high."""
    return blend_scores(spark, data_dir).select(*_LOG_KEY, "geometric")


BLEND_GEOMETRIC_SQL = f"SELECT * EXCLUDE (arithmetic, hybrid) FROM ({BLEND_SCORES_SQL})"


def blend_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hybrid blend used by the ensemble."""
    return blend_scores(spark, data_dir).select(*_LOG_KEY, "hybrid")


BLEND_HYBRID_SQL = f"SELECT * EXCLUDE (arithmetic, geometric) FROM ({BLEND_SCORES_SQL})"


def _blend_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return blending.add_uncalibrated_blends(
        load_table(spark, data_dir, "fold_scores")
    ).withColumn("blend", F.col("hybrid"))


def seed_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the blended test scores across seeds for each session, horizon and fold."""
    return blending.average_seeds(_blend_test_scores(spark, data_dir))


SEED_AVERAGE_SQL = f"""
SELECT id, horizon, fold, count(*)::INT AS n_states,
    avg({sql.hybrid(sql.clip_sql("score_a"), sql.clip_sql("score_b"))}) AS probability
FROM fold_scores GROUP BY ALL
"""


def fold_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the blended test scores across seeds and folds, and report the range across folds."""
    return blending.average_folds(_blend_test_scores(spark, data_dir))


FOLD_AVERAGE_SQL = f"""
SELECT id, horizon, count(*)::INT AS n_folds,
    avg(probability) AS probability, min(probability) AS lowest, max(probability) AS highest
FROM ({SEED_AVERAGE_SQL}) GROUP BY id, horizon
"""


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training session's calibrated, blended and seed-averaged out-of-fold score."""
    return blending.out_of_fold(_blend_held_out(spark, data_dir))


_MEAN_BLEND = sql.clip_sql(f"avg({sql.hybrid()})", high="1 - 1e-15")
OUT_OF_FOLD_SCORES_SQL = f"""
SELECT id, horizon, fold, label, count(*)::INT AS n_states, {_MEAN_BLEND} AS probability
FROM {calibrated_sql(_HELD_OUT)} GROUP BY ALL
"""


def cross_fitted_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate out-of-fold scores with calibrators fitted on the other folds to avoid label leakage."""
    held_out = _load_held_out(spark, data_dir)
    n_rows = load_table(spark, data_dir, "validation_scores").count()
    return blending.out_of_fold(
        Calibrators.cross_fit(held_out).blended(held_out), n_rows
    ).drop("n_states")


CROSS_FITTED_CALIBRATION_SQL = f"""
SELECT id, horizon, fold, label, {_MEAN_BLEND} AS probability
FROM {calibrated_sql(_HELD_OUT, _OTHER_FOLDS)} WHERE a IS NOT NULL GROUP BY ALL
"""


def fold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cross-validation ROC AUC and log loss per fold, with their unweighted means as fold -1."""
    return blending.fold_report(out_of_fold_scores(spark, data_dir))


_OUT_OF_FOLD = f"(SELECT *, probability AS score FROM ({OUT_OF_FOLD_SCORES_SQL}))"
FOLD_REPORT_SQL = f"""
SELECT horizon, coalesce(fold, -1) AS fold, sum(n_rows)::BIGINT AS n_rows,
    avg(auc) AS auc, avg(round(log_loss, 12)) AS log_loss
FROM {sql.metrics_sql(_OUT_OF_FOLD, "horizon, fold", "round(score, 9)")} AS folds
GROUP BY horizon, ROLLUP (folds.fold)
"""


def blend_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare out-of-fold AUC and log loss of arithmetic, geometric and hybrid blends across learner weights."""
    return blending.compare_blends(_blend_held_out(spark, data_dir))


_CANDIDATE = sql.clip_sql(
    "avg(g * pow(a, w) * pow(b, 1 - w) + (1 - g) * (w * a + (1 - w) * b))",
    high="1 - 1e-15",
)
_CANDIDATES = f"""(
    SELECT id, horizon, fold, label, a_percent, geometric_percent, {_CANDIDATE} AS score
    FROM {calibrated_sql(_HELD_OUT)},
        (SELECT *, a_percent / 100 AS w FROM (VALUES (20), (40), (60), (80)) AS weights(a_percent)),
        (SELECT *, geometric_percent / 100 AS g FROM (VALUES (0), (70), (100)) AS shares(geometric_percent))
    GROUP BY ALL
)"""
BLEND_WEIGHT_SEARCH_SQL = f"""
SELECT horizon, a_percent, geometric_percent, auc, log_loss
FROM {sql.metrics_sql(_CANDIDATES, "horizon, a_percent, geometric_percent", "round(score, 9)")}
"""


def calibration_plateaus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the score ties introduced by calibration and how much blending and averaging reduce them."""
    return blending.summarize_score_ties(_blend_held_out(spark, data_dir))


CALIBRATION_PLATEAUS_SQL = f"""
WITH blended AS (SELECT *, {sql.hybrid()} AS blend FROM {calibrated_sql(_HELD_OUT)}),
scores AS (
    SELECT horizon, unnest(['raw', 'calibrated', 'blended']) AS stage, unnest([score_b, b, blend]) AS score FROM blended
    UNION ALL SELECT horizon, 'averaged', avg(blend) FROM blended GROUP BY id, horizon, fold
)
SELECT horizon, stage, sum(n)::BIGINT AS n_scores, sum(n * (n - 1)) / nullif(sum(n) * (sum(n) - 1), 0) AS tied_share,
    max(n) / sum(n) AS largest_plateau_share
FROM (SELECT horizon, stage, count(*) AS n FROM scores GROUP BY horizon, stage, round(score, 9))
GROUP BY horizon, stage
"""


def fold_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the logged run's folds for class balance and group leakage (farmers on both sides of a split)."""
    return audit_folds(
        *load_tables(spark, data_dir, "validation_scores", "train_sessions")
    )


FOLD_AUDIT_SQL = f"""
WITH held AS (
    SELECT horizon, fold, [farmer_name] AS farmer, {sql.LABEL} AS label,
        count(DISTINCT fold) OVER (PARTITION BY horizon, farmer_name) > 1 AS is_split
    FROM (SELECT DISTINCT id, horizon, fold FROM validation_scores) JOIN train_sessions USING (id)
)
SELECT horizon, fold, count(*) AS held_out_rows, sum(label)::BIGINT AS held_out_positives,
    (sum(count(*)) OVER whole - count(*))::BIGINT AS fitting_rows,
    (sum(sum(label)) OVER whole - sum(label))::BIGINT AS fitting_positives,
    count(DISTINCT farmer) AS farmers, count(DISTINCT farmer) FILTER (is_split) AS split_farmers
FROM held GROUP BY horizon, fold WINDOW whole AS (PARTITION BY horizon)
"""
