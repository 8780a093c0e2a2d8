"""Model selection for the ensemble: cross-validate candidate learners on the same folds."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutcast.models.boosting import (
    FOREST,
    LEARNER_A,
    BoostingConfig,
    LearnerConfig,
    fit_scorer,
)
from sproutcast.models.ensemble import EnsembleConfig, prepare_training_data
from sproutcast.operators.features import FeatureSpec
from sproutcast.operators.folds import FOLDS, is_held_out
from sproutcast.operators.metrics import ranking_metrics
from sproutcast.plans.reporting import report_settings, report_table
from sproutcast.relational.reshape import explode_variants, union_all
from sproutcast.runtime import files
from sproutcast.runtime.concurrency import run_concurrently
from sproutcast.runtime.scratch import checkpoint
from sproutcast.schema import DAYS_120, ID, Horizon
from sproutcast.sources.outputs import write_table
from sproutcast.sources.tables import read_inputs

_FINE = replace(LEARNER_A, bins=255)
CANDIDATES = {
    "boosted": _FINE,
    "coarse": replace(_FINE, bins=32),
    "row_sampled": replace(_FINE, row_share=0.85),
    "forest": replace(_FINE, classifier=FOREST),
}


@dataclass(frozen=True)
class SelectionConfig:
    """Named candidate learners and their shared settings: label horizon, fold count, boosting config and seed."""

    candidates: Mapping[str, LearnerConfig] = field(default_factory=CANDIDATES.copy)
    horizon: Horizon = DAYS_120
    folds: int = FOLDS
    boosting: BoostingConfig = BoostingConfig()
    seed: int = 42


def score_candidates(
    history: DataFrame, train: DataFrame, test: DataFrame, contest: SelectionConfig
) -> DataFrame:
    """Return the label, fold and out-of-fold ``probability`` for each candidate and training session."""
    horizon = contest.horizon
    settings = EnsembleConfig(contest.folds)
    data = prepare_training_data(
        history, train, test, settings, [horizon], FeatureSpec(), score_test=False
    )
    spark = train.sparkSession
    candidates = contest.candidates
    score_cols = {name: f"_probability_{i}" for i, name in enumerate(candidates)}

    def score_fold(fold: int, positive_rate: float) -> DataFrame:
        """Fit the candidates on the other folds and score this fold in one pass, with one column per candidate."""
        is_holdout = is_held_out(horizon, fold)
        fit = partial(
            fit_scorer, data.train.where(~is_holdout), horizon.label, positive_rate
        )
        fit_tasks = [
            partial(fit, learner, contest.boosting, contest.seed + fold)
            for learner in candidates.values()
        ]
        holdout_df = data.train.where(is_holdout)
        for scorer, score_col in zip(
            run_concurrently(spark, fit_tasks, data.fits_at_once), score_cols.values()
        ):
            holdout_df = scorer.score(holdout_df, score_col)
        return checkpoint(
            holdout_df.selectExpr(
                ID, f"{horizon.label} AS label", f"{fold} AS fold", *score_cols.values()
            )
        )

    with data.cached(len(candidates)):
        positive_rates = data.fitting_rates([horizon])
        fold_tasks = [
            partial(score_fold, fold, positive_rates[horizon.days, fold])
            for fold in range(contest.folds)
        ]
        scores = union_all(
            run_concurrently(spark, fold_tasks, data.folds_at_once(len(candidates)))
        )
    candidate_rows = explode_variants(
        {"candidate": name, "probability": F.col(score_col)}
        for name, score_col in score_cols.items()
    )
    return scores.select("*", candidate_rows).select(
        "candidate", ID, "label", "fold", "probability"
    )


def run_selection(
    spark: SparkSession,
    history: str,
    train: str,
    test: str,
    output: str,
    contest: SelectionConfig = SelectionConfig(),
) -> DataFrame:
    """Cross-validate candidate learners, and write the best to ``OUTPUT/learner.json`` for the ensemble's training.

    The best has the highest mean ROC AUC over the folds with both classes; ties go to the smallest name. The report
    lists the means as fold -1. Returns the candidates' scores, with the best one's marked ``chosen``.
    """
    report_settings(spark, output, contest)
    scores = write_table(
        score_candidates(*read_inputs(spark, history, train, test), contest),
        f"{output}/scores",
    )
    metrics = ranking_metrics(
        scores.withColumnRenamed("probability", "score"), ["candidate", "fold"]
    )
    fold_metrics = checkpoint(metrics.select("candidate", "fold", "auc", "log_loss"))
    mean_metrics = fold_metrics.groupBy("candidate").agg(
        F.lit(-1), F.avg("auc").alias("auc"), F.avg("log_loss")
    )
    report_table(fold_metrics.union(mean_metrics), output, "candidate_report")
    best_candidate = (
        mean_metrics.orderBy(F.desc_nulls_last("auc"), "candidate").first().candidate
    )
    files.write_json(
        spark, f"{output}/learner.json", asdict(contest.candidates[best_candidate])
    )
    return scores.withColumn("chosen", F.col("candidate") == best_candidate)
