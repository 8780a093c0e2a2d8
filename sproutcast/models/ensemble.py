"""Cross-validated ensemble: fit two learners per horizon, fold and seed, and log their scores.

Calibration and blending then run on that score log, exactly as they do on the log of an external run.
"""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field, replace
from functools import cached_property, partial

from pyspark.ml.feature import VectorSlicer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sproutcast.functions.probability import Blend
from sproutcast.models.boosting import (
    LEARNER_A,
    LEARNER_B,
    BoostingConfig,
    LearnerConfig,
    Scorer,
    fit_scorer,
)
from sproutcast.models.layout import (
    fits_in_memory,
    kept_on_executors,
    repartition_for_training,
    compute_num_partitions,
    vector_bytes,
)
from sproutcast.operators import blending
from sproutcast.operators.blending import LEARNERS, Calibrators
from sproutcast.operators.columns import cast_labels, require_columns
from sproutcast.operators.features import FEATURES_COL, FeatureModel, FeatureSpec
from sproutcast.operators.folds import (
    FOLD_SEED,
    FOLDS,
    fold_column,
    fold_lookup,
    is_held_out,
)
from sproutcast.relational.fingerprints import fingerprint
from sproutcast.relational.reshape import (
    explode_variants,
    union_with_tag,
    filter_by_tag,
)
from sproutcast.runtime.concurrency import run_concurrently
from sproutcast.runtime.scratch import checkpoint
from sproutcast.schema import HORIZONS, ID, Horizon
from sproutcast.sources.stored import BatchLog

_TASK_WAVES = 5


@dataclass(frozen=True)
class EnsembleConfig:
    """Ensemble training configuration. The defaults train the full ensemble: 90 fits of 1,500 trees per horizon.

    With ``match_horizons``, a horizon's learners use only that horizon's history rates. ``fits_at_once`` limits
    concurrency and does not affect the scores. Every running fit caches a binned copy of its rows, so concurrency is
    reduced when a single fit saturates the cluster.
    """

    folds: int = FOLDS
    seeds: tuple[int, ...] = (42, 2024, 888)
    boosting: BoostingConfig = BoostingConfig()
    learners: tuple[LearnerConfig, LearnerConfig] = (LEARNER_A, LEARNER_B)
    blend: Blend = Blend()
    fold_seed: int = FOLD_SEED
    match_horizons: bool = False
    fits_at_once: int = field(default=18, repr=False)

    def __post_init__(self) -> None:
        if self.folds < 2 or not self.seeds or len(set(self.seeds)) < len(self.seeds):
            raise ValueError(
                "an ensemble needs at least two folds and one or more distinct seeds"
            )


# Preset for quick experiments: the same method with six fits of ten trees per horizon.
QUICK = EnsembleConfig(
    folds=3, seeds=(42,), boosting=BoostingConfig(rounds=10, rate=0.2)
)


@dataclass(frozen=True)
class FoldModels:
    """The models trained with one fold held out, keyed by seed and learner name.

    ``places`` lists the feature vector indices they use; None means all features.
    """

    horizon: Horizon
    fold: int
    places: list[int] | None
    scorers: dict[tuple[int, str], Scorer]

    def score(self, rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Score ``rows`` with every model in a single pass and return the score log."""
        rows = _slice_features(rows, self.places)
        for (seed, learner), scorer in self.scorers.items():
            rows = scorer.score(rows, f"_{learner}_{seed}")
        seed_variants = (
            {"horizon": self.horizon.days, "fold": self.fold, "random_state": seed}
            | {f"score_{learner}": F.col(f"_{learner}_{seed}") for learner in LEARNERS}
            for seed in dict.fromkeys(seed for seed, _ in self.scorers)
        )
        return rows.select(ID, explode_variants(seed_variants), *keep)


@dataclass(frozen=True)
class CrossValidationResult:
    """The result of a training run: the feature model, the held-out and test score logs, and their calibrators."""

    settings: EnsembleConfig
    features: FeatureModel
    held_out_log: DataFrame
    test_log: DataFrame
    calibrators: Calibrators
    models: list[FoldModels]

    @cached_property
    def out_of_fold(self) -> DataFrame:
        """Each training session's out-of-fold probability per horizon."""
        return checkpoint(
            blending.out_of_fold(
                self.calibrators.blended(self.held_out_log, self.settings.blend)
            )
        )

    @cached_property
    def test_probabilities(self) -> DataFrame:
        """Each test session's probability per horizon, averaged over the folds."""
        return blending.average_folds(
            self.calibrators.blended(self.test_log, self.settings.blend)
        )


def cross_validate(
    history: DataFrame,
    train: DataFrame,
    test: DataFrame | None,
    log_dir: str,
    settings: EnsembleConfig = EnsembleConfig(),
    horizons: Sequence[Horizon] = HORIZONS,
    spec: FeatureSpec = FeatureSpec(),
    keep_models: bool = False,
) -> CrossValidationResult:
    """Build the features once, then fit every fold of every horizon and score the held-out and test sessions.

    Each completed fold's scores are stored under ``log_dir``, keyed by a fingerprint of the features and settings.
    A rerun on the same input therefore resumes, and a run on different input never reuses stale scores.
    ``keep_models`` also returns the fitted models, which requires fitting all of them in this run.
    """
    spark = train.sparkSession
    data = prepare_training_data(history, train, test, settings, horizons, spec)
    features, settings = data.features, replace(
        settings, fits_at_once=data.fits_at_once
    )
    fits_per_fold = len(LEARNERS) * len(settings.seeds)

    def run_fold(name: str, horizon: Horizon, fold: int) -> FoldModels | None:
        excluded = (
            spec.history.rates_of_other_horizons(horizon)
            if settings.match_horizons
            else None
        )
        held_out = is_held_out(horizon, fold)
        feature_indices = _select_feature_indices(features.names, excluded)
        rate = positive_rates[horizon.days, fold]
        models = _fit_fold(
            data.train.where(~held_out), horizon, fold, feature_indices, rate, settings
        )
        scoring_df = (
            data.train.where(held_out)
            .union(data.test)
            .withColumnRenamed(horizon.label, "label")
        )
        score_log.append(name, models.score(scoring_df, ["label"]))
        return models if keep_models else None

    with data.cached(fits_per_fold):
        digest, positive_rates = run_concurrently(
            spark,
            [
                partial(fingerprint, data.train.union(data.test), settings),
                partial(data.fitting_rates, horizons),
            ],
        )
        score_log = BatchLog(spark, f"{log_dir}/run-{digest}")
        completed = {} if keep_models else score_log.folders()
        planned = {
            f"days{h.tag}_fold{fold}": (h, fold)
            for h in horizons
            for fold in range(settings.folds)
        }
        pending = [
            partial(run_fold, name, *fold_args)
            for name, fold_args in planned.items()
            if name not in completed
        ]
        models = [
            fitted
            for fitted in run_concurrently(
                spark, pending, data.folds_at_once(fits_per_fold)
            )
            if fitted
        ]

    scores = score_log.read()
    held_out_log = scores.where("label IS NOT NULL")
    test_log = scores.where("label IS NULL").drop("label")
    return CrossValidationResult(
        settings,
        features,
        held_out_log,
        test_log,
        Calibrators.fit(held_out_log),
        models,
    )


@dataclass(frozen=True)
class PreparedData:
    """The fitted feature model, and each session's feature vector, labels and fold assignments.

    Training and test sessions are partitioned separately, so that a small training set never forces a large test set
    into a single scoring task.
    """

    features: FeatureModel
    train: DataFrame
    test: DataFrame
    fits_at_once: int
    fits_in_memory: int
    vector_bytes: int = 0

    def folds_at_once(self, fits_per_fold: int) -> int:
        """Return the number of concurrent folds needed to reach ``fits_at_once``, capped by available memory."""
        return max(
            min(
                math.ceil(self.fits_at_once / fits_per_fold),
                self.fits_in_memory // fits_per_fold,
            ),
            1,
        )

    def cached(self, fits_per_fold: int) -> AbstractContextManager[None]:
        """Persist the vectors on the executors, in memory only if the concurrent fits leave enough capacity."""
        concurrent_fits = self.folds_at_once(fits_per_fold) * min(
            fits_per_fold, self.fits_at_once
        )
        return kept_on_executors(
            [self.train, self.test],
            self.vector_bytes,
            1 - concurrent_fits / self.fits_in_memory,
        )

    def fitting_rates(
        self, horizons: Sequence[Horizon]
    ) -> dict[tuple[int, int], float]:
        """Return the positive rate of the training sessions outside each fold, keyed by horizon days and fold."""
        variants = (
            {"days": h.days, "fold": F.col(fold_column(h)), "label": F.col(h.label)}
            for h in horizons
        )
        counts_df = (
            self.train.select(explode_variants(variants))
            .rollup("days", "fold")
            .agg(F.count("*"), F.sum("label"))
        )
        counts = {
            (days, fold): (n_rows, positives)
            for days, fold, n_rows, positives in counts_df.collect()
        }
        return {
            (days, fold): (counts[days, None][1] - positives)
            / (counts[days, None][0] - n_rows)
            for (days, fold), (n_rows, positives) in counts.items()
            if fold is not None
        }


def prepare_training_data(
    history: DataFrame,
    train: DataFrame,
    test: DataFrame | None,
    settings: EnsembleConfig,
    horizons: Sequence[Horizon],
    spec: FeatureSpec,
    score_test: bool = True,
) -> PreparedData:
    """Fit the features and assign folds. Without ``score_test``, test sessions are only used to fit the features."""
    spark = train.sparkSession
    label_cols = [horizon.label for horizon in horizons]
    group_col = spec.rules.fold_group
    key_cols = [ID, *(entity.column for entity in spec.history.entities)]
    require_columns(train, [*key_cols, group_col, *label_cols], "the training sessions")
    splits = {"train": cast_labels(train, label_cols)}
    if test is not None:
        require_columns(test, key_cols, "the test sessions")
        splits["test"] = test.drop(*label_cols)

    sessions = union_with_tag(splits)
    jobs = [
        partial(FeatureModel.fit, history, sessions, spec),
        partial(
            fold_lookup,
            splits["train"],
            horizons,
            settings.folds,
            settings.fold_seed,
            group_col,
        ),
        *(df.count for df in splits.values()),
    ]
    features, folds, *row_counts = run_concurrently(spark, jobs)

    def vectorize(tag: str, n_rows: int) -> DataFrame:
        return repartition_for_training(
            features.vectors(
                filter_by_tag(sessions, tag), [*label_cols, *folds.values], [folds]
            ),
            n_rows,
        )

    vector_jobs = [
        partial(vectorize, *args)
        for args in zip(splits, row_counts)
        if score_test or args[0] == "train"
    ]
    train_df, *test_dfs = run_concurrently(spark, vector_jobs)
    # A few waves of tasks saturate the cluster; more concurrent fits would only consume memory.
    parallelism_limit = math.ceil(
        _TASK_WAVES
        * spark.sparkContext.defaultParallelism
        / compute_num_partitions(spark, row_counts[0])
    )
    memory_limit = fits_in_memory(
        spark, row_counts[0] - row_counts[0] // settings.folds, len(features.names)
    )
    test_df = test_dfs[0] if test_dfs else train_df.limit(0)
    size_bytes = vector_bytes(sum(row_counts[: len(vector_jobs)]), len(features.names))
    return PreparedData(
        features,
        train_df,
        test_df,
        min(settings.fits_at_once, parallelism_limit, memory_limit),
        memory_limit,
        size_bytes,
    )


def _select_feature_indices(
    feature_names: Sequence[str], excluded: Sequence[str] | None
) -> list[int] | None:
    return (
        [index for index, name in enumerate(feature_names) if name not in excluded]
        if excluded
        else None
    )


def _slice_features(rows: DataFrame, places: list[int] | None) -> DataFrame:
    if places is None:
        return rows
    slicer = VectorSlicer(
        inputCol="_all_features", outputCol=FEATURES_COL, indices=places
    )
    return slicer.transform(rows.withColumnRenamed(FEATURES_COL, "_all_features"))


def _fit_fold(
    fitting: DataFrame,
    horizon: Horizon,
    fold: int,
    places: list[int] | None,
    rate: float,
    settings: EnsembleConfig,
) -> FoldModels:
    fit = partial(fit_scorer, _slice_features(fitting, places), horizon.label, rate)
    fit_jobs = {
        (seed, name): partial(fit, learner, settings.boosting, seed + fold)
        for seed in settings.seeds
        for name, learner in zip(LEARNERS, settings.learners)
    }
    scorers = run_concurrently(
        fitting.sparkSession, fit_jobs.values(), settings.fits_at_once
    )
    return FoldModels(horizon, fold, places, dict(zip(fit_jobs, scorers)))
