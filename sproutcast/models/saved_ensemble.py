"""A persistable ensemble that scores new sessions without the history table or retraining."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sproutcast.functions.probability import Blend
from sproutcast.models.boosting import (
    BoostingConfig,
    LearnerConfig,
    TreeScorer,
    load_scorer,
)
from sproutcast.models.ensemble import (
    CrossValidationResult,
    FoldModels,
    EnsembleConfig,
    cross_validate,
)
from sproutcast.operators.blending import LEARNERS, Calibrators, average_folds
from sproutcast.operators.delivery import pivot_horizons
from sproutcast.operators.features import FeatureModel, FeatureSpec
from sproutcast.relational.lookups import LookupTable
from sproutcast.relational.reshape import union_all
from sproutcast.runtime import files
from sproutcast.runtime.concurrency import run_concurrently
from sproutcast.runtime.scratch import checkpoint, scratch_folder
from sproutcast.schema import Horizon


@dataclass(frozen=True)
class Ensemble:
    """The artifacts needed for scoring: feature tables, per-fold learners, calibrators and settings."""

    settings: EnsembleConfig
    features: FeatureModel
    folds: list[FoldModels]
    calibrators: Calibrators

    @classmethod
    def fit(
        cls,
        history: DataFrame,
        train: DataFrame,
        horizons: Sequence[Horizon],
        settings: EnsembleConfig,
        spec: FeatureSpec = FeatureSpec(),
    ) -> tuple["Ensemble", CrossValidationResult]:
        """Return the fitted ensemble and its cross-validation result. Vocabulary and encodings use only ``train``."""
        log_dir = scratch_folder(train.sparkSession, "scores")
        cv_result = cross_validate(
            history, train, None, log_dir, settings, horizons, spec, keep_models=True
        )
        return (
            cls(settings, cv_result.features, cv_result.models, cv_result.calibrators),
            cv_result,
        )

    @property
    def horizons(self) -> list[Horizon]:
        return list(dict.fromkeys(fold.horizon for fold in self.folds))

    def score(self, sessions: DataFrame) -> DataFrame:
        """Return each session's id and fold-averaged ``pred_NN`` per horizon. Sessions are scored independently."""
        vectors = checkpoint(self.features.vectors(sessions))

        # Score each fold separately so that a task only has to hold that fold's learners.
        def score_fold(fold: FoldModels) -> DataFrame:
            return checkpoint(fold.score(vectors))

        score_logs = run_concurrently(
            sessions.sparkSession, [partial(score_fold, fold) for fold in self.folds]
        )
        averaged = average_folds(
            self.calibrators.blended(union_all(score_logs), self.settings.blend)
        )
        return pivot_horizons(averaged, self.horizons)

    def save(self, model_dir: str) -> None:
        """Save to a directory with no existing ensemble. ``ensemble.json`` is written last as the completion marker."""
        curves = self.calibrators.pieces.rows
        spark = curves.sparkSession
        write_tasks = [
            partial(self.features.save, model_dir),
            partial(curves.write.parquet, f"{model_dir}/curves"),
        ]
        write_tasks += [
            partial(
                scorer.save,
                spark,
                _learner_path(model_dir, fold.horizon, fold.fold, *key),
            )
            for fold in self.folds
            for key, scorer in fold.scorers.items()
        ]
        run_concurrently(spark, write_tasks)
        names = self.features.names
        features_by_horizon = {
            fold.horizon.days: [
                names[index] for index in fold.places or range(len(names))
            ]
            for fold in self.folds
        }
        files.write_json(
            spark,
            f"{model_dir}/ensemble.json",
            {"features": features_by_horizon, "settings": asdict(self.settings)},
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Ensemble":
        """Load a saved ensemble. Raise ``ValueError`` if learners do not match their horizon's feature list."""
        metadata = files.read_json(spark, f"{model_dir}/ensemble.json")
        settings = _deserialize_settings(metadata["settings"])
        features = FeatureModel.load(spark, model_dir)

        def load_fold(horizon: Horizon, names: list[str], fold: int) -> FoldModels:
            keys = [(seed, learner) for seed in settings.seeds for learner in LEARNERS]
            scorers = {
                key: load_scorer(spark, _learner_path(model_dir, horizon, fold, *key))
                for key in keys
            }
            feature_counts = {
                scorer.model.numFeatures
                for scorer in scorers.values()
                if isinstance(scorer, TreeScorer)
            }
            if feature_counts - {len(names)} or not set(names) <= set(features.names):
                raise ValueError(
                    f"the {horizon.days}-day learners in {model_dir} were fitted on other features"
                )
            feature_indices = (
                None
                if names == features.names
                else [features.names.index(name) for name in names]
            )
            return FoldModels(horizon, fold, feature_indices, scorers)

        load_tasks = [
            lambda: Calibrators(
                LookupTable.stored(spark.read.parquet(f"{model_dir}/curves"))
            )
        ]
        for days, names in metadata["features"].items():
            load_tasks += [
                partial(load_fold, Horizon(int(days)), names, fold)
                for fold in range(settings.folds)
            ]
        calibrators, *folds = run_concurrently(spark, load_tasks)
        return cls(settings, features, folds, calibrators)


def _learner_path(
    model_dir: str, horizon: Horizon, fold: int, seed: int, learner: str
) -> str:
    return f"{model_dir}/learners/days{horizon.tag}_fold{fold}_seed{seed}_{learner}"


def _deserialize_settings(raw_settings: dict) -> EnsembleConfig:
    nested = {
        "seeds": tuple(raw_settings["seeds"]),
        "boosting": BoostingConfig(**raw_settings["boosting"]),
        "learners": tuple(
            LearnerConfig(**learner) for learner in raw_settings["learners"]
        ),
        "blend": Blend(**raw_settings["blend"]),
    }
    return EnsembleConfig(**(raw_settings | nested))
