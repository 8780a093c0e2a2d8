"""Fit a single boosted learner on a time-based split, to analyse it and tune the number of boosting rounds."""

from dataclasses import dataclass
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutcast.models.boosting import (
    LEARNER_B,
    BoostingConfig,
    LearnerConfig,
    TreeScorer,
    fit_trees,
)
from sproutcast.models.layout import repartition_for_training
from sproutcast.operators.columns import cast_labels
from sproutcast.operators.features import FeatureModel
from sproutcast.operators.folds import is_on_or_after
from sproutcast.plans.reporting import report_settings
from sproutcast.relational.reshape import union_with_tag, union_all, filter_by_tag
from sproutcast.runtime.concurrency import run_concurrently
from sproutcast.schema import DAYS_120, ID, ORIGIN, Horizon
from sproutcast.sources.csv_files import write_csv
from sproutcast.sources.tables import read_inputs


@dataclass(frozen=True)
class TrialConfig:
    """Settings for one trial: learner, boosting config, label horizon and seed."""

    learner: LearnerConfig = LEARNER_B
    boosting: BoostingConfig = BoostingConfig()
    horizon: Horizon = DAYS_120
    seed: int = 42


@dataclass(frozen=True)
class FittedTrial:
    """A trial's fitted tree model and the feature vectors of its ``fitting``, ``held_out`` and ``test`` splits."""

    trial: TrialConfig
    trees: TreeScorer
    feature_names: list[str]
    vectors: DataFrame
    sizes: dict[str, int]

    def scores(self) -> DataFrame:
        """Return each session's origin, id and uncalibrated ``probability``."""
        return self.trees.score(self.vectors, "probability").select(
            ORIGIN, ID, "probability"
        )

    def feature_importance(self) -> DataFrame:
        """Return each feature's importance as a fraction of the total split gain across all trees."""
        importances = pa.table(
            {
                "feature": self.feature_names,
                "importance": self.trees.model.featureImportances.toArray(),
            }
        )
        return self.vectors.sparkSession.createDataFrame(importances)

    def learning_curve(self) -> DataFrame:
        """Return the weighted training and holdout log loss after each boosting round, or null for an empty split."""
        trial = self.trial
        spark = self.vectors.sparkSession

        def compute_losses(origin: str) -> pa.Array:
            if origin not in self.sizes:
                return pa.nulls(trial.boosting.rounds, pa.float64())
            split_vectors = filter_by_tag(self.vectors, origin)
            return pa.array(
                self.trees.losses(
                    split_vectors, trial.horizon.label, trial.learner.positive_weight
                )
            )

        train_losses, holdout_losses = run_concurrently(
            spark,
            [partial(compute_losses, "fitting"), partial(compute_losses, "held_out")],
        )
        round_numbers = pa.array(range(len(train_losses)), pa.int32())
        curve = pa.table(
            {
                "round_no": round_numbers,
                "fitting_loss": train_losses,
                "held_out_loss": holdout_losses,
            }
        )
        return spark.createDataFrame(curve)


def fit_trial(
    history: DataFrame,
    train: DataFrame,
    test: DataFrame,
    cutoff: date,
    trial: TrialConfig,
    report_dir: str,
) -> FittedTrial:
    """Fit a learner, holding out training sessions on or after ``cutoff``. Features are fitted on train and test."""
    label = trial.horizon.label
    origin = F.when(is_on_or_after(cutoff), "held_out").otherwise("fitting")
    sessions = union_all(
        [
            cast_labels(train, [label]).withColumn(ORIGIN, origin),
            union_with_tag({"test": test}),
        ]
    )
    tasks = [
        partial(FeatureModel.fit, history, sessions),
        lambda: dict(sessions.groupBy(ORIGIN).count().collect()),
    ]
    feature_model, split_sizes = run_concurrently(train.sparkSession, tasks)
    if "fitting" not in split_sizes:
        raise ValueError(f"no training session lies before {cutoff}")

    report_settings(
        train.sparkSession,
        report_dir,
        trial,
        cutoff=cutoff.isoformat(),
        sessions=split_sizes,
    )

    def build_vectors(*origins: str) -> DataFrame:
        split_vectors = feature_model.vectors(
            sessions.where(F.col(ORIGIN).isin(*origins)), keep=[ORIGIN, label]
        )
        return repartition_for_training(
            split_vectors, sum(split_sizes.get(name, 0) for name in origins)
        )

    def fit_model() -> tuple[DataFrame, TreeScorer]:
        train_vectors = build_vectors("fitting")
        return train_vectors, fit_trees(
            train_vectors, label, trial.learner, trial.boosting, trial.seed
        )

    (train_vectors, scorer), eval_vectors = run_concurrently(
        train.sparkSession, [fit_model, partial(build_vectors, "held_out", "test")]
    )
    return FittedTrial(
        trial,
        scorer,
        feature_model.names,
        train_vectors.union(eval_vectors),
        split_sizes,
    )


def run_learning_curve(
    spark: SparkSession,
    history: str,
    train: str,
    test: str,
    cutoff: date,
    output: str,
    trial: TrialConfig = TrialConfig(),
) -> DataFrame:
    """Write a learner's losses per boosting round to ``OUTPUT/losses``, tab-separated."""
    curve = fit_trial(
        *read_inputs(spark, history, train, test), cutoff, trial, output
    ).learning_curve()
    write_csv(curve, f"{output}/losses", single_file=True, separator="\t")
    return curve
