"""Tests for tree models and ensembles: accuracy on a synthetic signal, leakage prevention and resuming runs."""

import json
import math
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sproutcast.models import ensemble
from sproutcast.models.boosting import FOREST, BoostingConfig, LearnerConfig
from sproutcast.models.ensemble import (
    QUICK,
    EnsembleConfig,
    cross_validate,
    prepare_training_data,
)
from sproutcast.models.saved_ensemble import Ensemble
from sproutcast.operators.features import FeatureSpec
from sproutcast.plans.forecast import forecast, train_ensemble
from sproutcast.plans.saved_scoring import run_scoring, run_training
from sproutcast.queries import features, training
from sproutcast.schema import DAYS_7, DAYS_120, GROUP, HORIZONS, LABELS
from sproutcast.sources.tables import PERIOD_TABLES, load_periods, table_paths
from tests import made_up
from tests.support import (
    assert_same_rows,
    read_pandas_table,
    mean_log_loss,
    pairwise_auc,
    collect_sorted_rows,
)

FAST_SETTINGS = EnsembleConfig(
    folds=2, seeds=(1,), boosting=BoostingConfig(rounds=2, rate=0.2)
)
LABEL = DAYS_120.label


@pytest.fixture(scope="module")
def periods(spark, signal_dir):
    return load_periods(spark, signal_dir)


@pytest.fixture(scope="module")
def train(signal_dir):
    return read_pandas_table(signal_dir, "train_sessions")


@pytest.fixture(scope="module")
def test_outcomes():
    """Return the test sessions with their ground-truth labels, which the test table omits."""
    return made_up.sessions_table(
        made_up.make_sessions_with_signal("S", 400, 2025, seed=3)
    ).to_pandas()


@pytest.fixture(scope="module")
def altered_dir(tmp_path_factory) -> str:
    """Write the signal tables with the leakage column and the held-out labels flipped, and return the directory."""
    tables = made_up.make_tables_with_signal()
    rows = tables["train_sessions"].to_pylist()
    for row in rows:
        columns_to_flip = [
            "has_second_training",
            *(LABELS if row["training_day"] >= "2024-10-01" else ()),
        ]
        row.update({name: 1 - row[name] for name in columns_to_flip})
    altered_tables = tables | {"train_sessions": made_up.sessions_table(rows)}
    return made_up.write_tables(tmp_path_factory.mktemp("altered"), altered_tables)


def assert_ranks_well(sessions: pd.DataFrame, label_col: str, score_col: str) -> None:
    """Assert that the scores achieve most of the true probabilities' AUC lift, since label noise limits the AUC."""
    oracle_auc = pairwise_auc(
        sessions[label_col], sessions.apply(made_up.true_chance, axis=1)
    )
    assert pairwise_auc(sessions[label_col], sessions[score_col]) - 0.5 > 0.75 * (
        oracle_auc - 0.5
    )


def assert_beats_baseline(
    sessions: pd.DataFrame, label_col: str, score_col: str
) -> None:
    assert_ranks_well(sessions, label_col, score_col)
    labels = sessions[label_col]
    assert mean_log_loss(labels, sessions[score_col]) < mean_log_loss(
        labels, np.full(len(labels), labels.mean())
    )


@pytest.mark.parametrize("query", [training.boosted_trees_a, training.boosted_trees_b])
def test_learner_recovers_signal_without_label_leakage(
    spark, signal_dir, altered_dir, train, query
):
    scores = query(spark, signal_dir)
    held_out = scores.where("origin = 'held_out'").toPandas().merge(train, on="id")
    assert scores.where("probability BETWEEN 0 AND 1").count() == 1900
    assert set(held_out.id) == set(train.id[train.training_day >= "2024-10-01"])
    assert_ranks_well(held_out, LABEL, "probability")
    assert_same_rows(query(spark, altered_dir), scores, tolerance=0)


def test_signal_features_have_highest_importance(spark, signal_dir):
    importance = dict(
        collect_sorted_rows(training.feature_importance(spark, signal_dir))
    )
    term_indices = dict(
        collect_sorted_rows(
            features.tfidf_vocabulary(spark, signal_dir).select("term", "term_index")
        )
    )
    # A dairy lesson replaces one of a session's two "care" lessons, so that term also carries the signal.
    dairy_features = [
        f"tfidf_{term_indices[term]}" for term in ("dairy", "feed", "care")
    ]
    signal_groups = [[GROUP.rate(horizon) for horizon in HORIZONS], dairy_features]
    assert len(importance) == 71 and sum(importance.values()) == pytest.approx(1)
    group_importances = [sum(map(importance.pop, names)) for names in signal_groups]
    assert min(group_importances) > max(importance.values())


def test_learning_curve_ends_at_final_model_loss(spark, signal_dir, train):
    curve = (
        training.learning_curve(spark, signal_dir)
        .toPandas()
        .set_index("round_no")
        .sort_index()
    )
    scored = (
        training.boosted_trees_b(spark, signal_dir).toPandas().merge(train, on="id")
    )
    assert list(curve.index) == list(range(QUICK.boosting.rounds))
    assert curve.fitting_loss.iloc[-1] < min(curve.fitting_loss.iloc[0], math.log(2))
    for origin, rows in scored.groupby("origin"):
        assert curve[f"{origin}_loss"].iloc[-1] == pytest.approx(
            mean_log_loss(rows[LABEL], rows.probability, 15)
        )


def test_ensemble_scores_held_out_and_test_sessions(
    spark, signal_dir, train, test_outcomes
):
    scores = training.cross_validated_ensemble(spark, signal_dir).toPandas()
    held_out = scores.merge(train, on="id")
    test = scores.merge(test_outcomes, on="id")
    assert (len(held_out), len(test)) == (1500, 400) and test.fold.isna().all()
    assert held_out.groupby("farmer_name", dropna=False).fold.nunique().max() == 1
    assert scores.probability.between(0, 1, inclusive="right").all()
    assert_beats_baseline(held_out, LABEL, "probability")
    assert_beats_baseline(test, LABEL, "probability")


def test_fifteen_folds_and_three_seeds_log_every_score_once(
    periods, train, test_outcomes, tmp_path
):
    run = cross_validate(
        *periods,
        str(tmp_path),
        EnsembleConfig(boosting=BoostingConfig(rounds=1)),
        [DAYS_120],
    )
    held_out = run.held_out_log.toPandas()
    test = run.test_log.toPandas()
    assert (
        len(held_out)
        == len(held_out.drop_duplicates(["id", "random_state"]))
        == 1500 * 3
    )
    assert (
        len(test)
        == len(test.drop_duplicates(["id", "fold", "random_state"]))
        == 400 * 15 * 3
    )
    assert set(held_out.fold) == set(range(15)) and set(held_out.random_state) == {
        42,
        2024,
        888,
    }
    assert (
        held_out.merge(train, on="id")
        .groupby("farmer_name", dropna=False)
        .fold.nunique()
        .max()
        == 1
    )
    assert test.groupby(["fold", "random_state"]).score_b.mean().nunique() == 15 * 3
    assert_beats_baseline(
        run.test_probabilities.toPandas().merge(test_outcomes, on="id"),
        LABEL,
        "probability",
    )


def test_forecast_is_monotonic_bounded_and_beats_baseline(
    spark, signal_dir, test_outcomes
):
    predictions = (
        training.multi_horizon_scores(spark, signal_dir)
        .toPandas()
        .merge(test_outcomes, on="id")
    )
    scores = predictions.filter(regex="_auc$").to_numpy()
    assert (
        scores.shape == (400, 3)
        and (scores == predictions.filter(regex="_logloss$").to_numpy()).all()
    )
    assert (
        0.0005 <= scores.min()
        and scores.max() <= 0.9995
        and (np.diff(scores) >= 0).all()
    )
    for horizon in HORIZONS:
        assert_beats_baseline(predictions, horizon.label, f"target_{horizon.tag}_auc")


def test_backtest_does_not_leak_evaluation_labels(
    spark, signal_dir, altered_dir, train
):
    backtest_df = training.temporal_backtest(spark, signal_dir)
    rows = backtest_df.toPandas().merge(train, on=["id", *LABELS])
    assert len(rows) == (train.training_day >= "2024-10-01").sum()
    for horizon in HORIZONS:
        assert_beats_baseline(rows, horizon.label, f"p{horizon.tag}")
    assert_same_rows(
        training.temporal_backtest(spark, altered_dir).drop(*LABELS),
        backtest_df.drop(*LABELS),
    )


def test_horizon_matched_ensemble_ignores_other_horizon_labels(
    spark, signal_dir, periods, train, tmp_path
):
    matched_df = training.horizon_matched_ensemble(spark, signal_dir)
    for _, rows in matched_df.toPandas().merge(train, on="id").groupby("horizon"):
        assert_beats_baseline(rows, "label", "probability")

    *labelled_dfs, test = periods
    flipped_dfs = [
        sessions.withColumns({label: 1 - F.col(label) for label in LABELS[1:]})
        for sessions in labelled_dfs
    ]
    run = cross_validate(
        *flipped_dfs, test, str(tmp_path), replace(QUICK, match_horizons=True), [DAYS_7]
    )
    assert_same_rows(
        run.out_of_fold.select(*matched_df.columns), matched_df.where("horizon = 7")
    )


def test_interrupted_run_resumes_without_refitting_completed_folds(
    spark, periods, tmp_path, monkeypatch
):
    original_fit_fold = ensemble._fit_fold
    attempted_folds = []

    def fail_on_second_fit(data, horizon, fold, *args):
        attempted_folds.append(fold)
        if len(attempted_folds) == 2:
            raise ConnectionError("made-up loss of the cluster")
        return original_fit_fold(data, horizon, fold, *args)

    def run(
        work_dir: Path,
        settings: EnsembleConfig = replace(FAST_SETTINGS, fits_at_once=1),
    ):
        return train_ensemble(
            *periods, str(work_dir), settings, [DAYS_120]
        ).test_probabilities

    monkeypatch.setattr(ensemble, "_fit_fold", fail_on_second_fit)
    with pytest.raises(ConnectionError):
        run(tmp_path / "stopped")
    resumed_df = run(tmp_path / "stopped")
    assert attempted_folds == [0, 1, 1]
    assert_same_rows(resumed_df, run(tmp_path / "unbroken"))

    assert collect_sorted_rows(
        run(tmp_path / "stopped", replace(FAST_SETTINGS, seeds=(1, 2)))
    ) != collect_sorted_rows(resumed_df)
    assert json.loads((tmp_path / "stopped/settings.json").read_text())["seeds"] == [
        1,
        2,
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/stopped/fold_report").select("fold")
    ) == [(-1,), (0,), (1,)]


def test_single_class_training_data_predicts_constant_rate(spark, periods, tmp_path):
    history, train, test = periods
    single_positive_df = train.withColumn(LABEL, F.expr("int(id = 'T0')"))
    model, run = Ensemble.fit(history, single_positive_df, [DAYS_120], FAST_SETTINGS)
    assert collect_sorted_rows(
        run.held_out_log.where("id = 'T0'").select("score_a", "score_b")
    ) == [(0.0, 0.0)]
    model.save(str(tmp_path))
    assert_same_rows(Ensemble.load(spark, str(tmp_path)).score(test), model.score(test))


def test_ensemble_save_and_load_preserves_scores(spark, signal_dir, test_outcomes):
    scores = (
        training.saved_ensemble_scoring(spark, signal_dir)
        .toPandas()
        .merge(test_outcomes, on="id")
    )
    assert (
        len(scores) == 400
        and (scores.probability - scores.probability_before_save).abs().max() < 1e-12
    )
    assert_beats_baseline(scores, LABEL, "probability")


def test_fitted_ensemble_scores_sessions_independently(periods):
    history, train, test = periods
    model, _ = Ensemble.fit(history, train, [DAYS_120], FAST_SETTINGS)
    assert_same_rows(
        model.score(test.where("id = 'S7'")), model.score(test).where("id = 'S7'")
    )
    with pytest.raises(ValueError, match="lack required columns: ward"):
        model.score(test.drop("ward"))


@pytest.mark.parametrize("emptied, n_scored", [("history", 60), ("test", 0)])
def test_cross_validate_handles_empty_history_or_test_table(
    spark, untidy_dir, tmp_path, emptied, n_scored
):
    tables = dict(zip(["history", "train", "test"], load_periods(spark, untidy_dir)))
    tables[emptied] = tables[emptied].limit(0)
    run = cross_validate(
        **tables, log_dir=str(tmp_path), settings=FAST_SETTINGS, horizons=[DAYS_120]
    )
    assert run.test_probabilities.where("probability > 0").count() == n_scored


def test_forecast_rejects_invalid_input(periods, tmp_path):
    history, train, test = periods
    with pytest.raises(
        ValueError, match="test sessions lack required columns: trainer"
    ):
        forecast(history, train, test.drop("trainer"), str(tmp_path), FAST_SETTINGS)
    with pytest.raises(PySparkException, match=f"{LABEL} must be 0 or 1"):
        forecast(
            history,
            train.withColumn(LABEL, F.expr(f"if(id = 'T9', NULL, {LABEL})")),
            test,
            str(tmp_path),
            FAST_SETTINGS,
        )


@pytest.mark.parametrize("change", [{"folds": 1}, {"seeds": ()}, {"seeds": (1, 1)}])
def test_ensemble_config_rejects_invalid_settings(change):
    with pytest.raises(ValueError):
        EnsembleConfig(**change)


def test_save_and_load_preserves_scores_with_matched_horizons_and_mixed_classifiers(
    spark, signal_dir, periods, tmp_path
):
    history_path, train_path, test_path = table_paths(signal_dir, *PERIOD_TABLES)
    settings = replace(
        FAST_SETTINGS,
        match_horizons=True,
        learners=(LearnerConfig(3, row_share=0.8), LearnerConfig(3, classifier=FOREST)),
    )
    model = run_training(spark, history_path, train_path, f"{tmp_path}/model", settings)
    reloaded_scores = run_scoring(
        spark, f"{tmp_path}/model", test_path, f"{tmp_path}/scores"
    )
    assert len(reloaded_scores.columns) == 4
    assert_same_rows(reloaded_scores, model.score(periods[2]), tolerance=1e-12)


def test_large_test_set_is_evenly_partitioned_with_small_training_set(spark, periods):
    history, train, test = periods
    replicated_df = test.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(375))))
    large_test_df = replicated_df.withColumn("id", F.concat_ws("-", "id", "copy")).drop(
        "copy"
    )
    data = prepare_training_data(
        history, train, large_test_df, FAST_SETTINGS, [DAYS_120], FeatureSpec()
    )
    partition_sizes = [
        n_rows
        for _, n_rows in data.test.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 150_000 and max(
        partition_sizes
    ) < 1.1 * 150_000 / min(spark.sparkContext.defaultParallelism, 8)


def test_learner_selection_chooses_candidate_with_highest_mean_auc(spark, large_dir):
    train = read_pandas_table(large_dir, "train_sessions")
    mean_aucs = {}
    scores = (
        training.learner_selection(spark, large_dir)
        .toArrow()
        .to_pandas()
        .merge(train, on="id")
    )
    assert scores.groupby("farmer_name", dropna=False).fold.nunique().max() == 1
    for name, rows in scores.groupby("candidate"):
        mean_aucs[name] = np.mean(
            [
                pairwise_auc(fold.label, fold.probability)
                for _, fold in rows.groupby("fold")
            ]
        )
        assert len(rows) == len(train) and mean_aucs[name] >= 0.72
    assert len(set(mean_aucs.values())) == 4 and set(
        scores.candidate[scores.chosen]
    ) == {max(mean_aucs, key=mean_aucs.get)}


def test_learner_meets_auc_thresholds_on_sample_data(spark, large_dir):
    scores = (
        training.boosted_trees_b(spark, large_dir)
        .toPandas()
        .merge(read_pandas_table(large_dir, "train_sessions"), on="id")
    )
    auc_by_origin = {
        origin: pairwise_auc(rows[LABEL], rows.probability)
        for origin, rows in scores.groupby("origin")
    }
    assert auc_by_origin["fitting"] >= 0.75 and auc_by_origin["held_out"] >= 0.72
