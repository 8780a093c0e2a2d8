"""Test the baseline model against a dense Newton solver for the same objective."""

import math
from dataclasses import dataclass
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sproutcast.models import logistic
from sproutcast.models.baseline import BaselineModel
from sproutcast.plans.baseline import evaluate_baseline
from sproutcast.queries import baseline, streams
from sproutcast.schema import BASELINE_ATTRIBUTES, DAYS_7
from sproutcast.sources.tables import load_table
from tests.support import (
    assert_same_rows,
    read_pandas_table,
    mean_log_loss,
    pairwise_auc,
    collect_sorted_rows,
)

LABEL = DAYS_7.label


@dataclass
class DenseReferenceModel:
    train: pd.DataFrame

    def __post_init__(self) -> None:
        self.modes = {
            name: min(self.train[name].mode()) for name in BASELINE_ATTRIBUTES
        }
        self.indicators = [
            (name, value)
            for name in self.modes
            for value in self.train[name].dropna().unique()
        ]
        x = self.design(self.train)
        y = self.train[LABEL].to_numpy(float)
        weight = len(y) / (2 * np.where(y == 1, y.sum(), len(y) - y.sum()))
        penalty, self.solution = np.diag(
            [1.0] * len(self.indicators) + [0.0]
        ), np.zeros(x.shape[1])
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ self.solution))
            gradient = x.T @ (weight * (p - y)) + penalty @ self.solution
            self.solution -= np.linalg.solve(
                (x.T * (weight * p * (1 - p))) @ x + penalty, gradient
            )

    def design(self, sessions: pd.DataFrame) -> np.ndarray:
        imputed = {
            name: np.where(sessions[name].isna(), mode, sessions[name])
            for name, mode in self.modes.items()
        }
        return np.column_stack(
            [
                *(imputed[name] == value for name, value in self.indicators),
                np.ones(len(sessions)),
            ]
        )

    def scores(self, sessions: pd.DataFrame) -> dict[str, float]:
        log_odds = [math.fsum(row * self.solution) for row in self.design(sessions)]
        return {
            key: 1 / (1 + math.exp(-value)) for key, value in zip(sessions.id, log_odds)
        }

    def odds_ratios(self) -> list[tuple]:
        terms = zip(
            [*self.indicators, ("intercept", "")],
            self.design(self.train).sum(axis=0),
            self.solution,
        )
        return [
            (name, str(value), int(n_rows), math.exp(coefficient))
            for (name, value), n_rows, coefficient in terms
        ]


@pytest.fixture(scope="module")
def dense(untidy_dir) -> DenseReferenceModel:
    return DenseReferenceModel(read_pandas_table(untidy_dir, "train_sessions"))


@pytest.fixture
def train(spark, untidy_dir):
    return load_table(spark, untidy_dir, "train_sessions")


@pytest.mark.parametrize("tables", ["medium_dir", "untidy_dir"])
def test_odds_ratios_match_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        baseline.logistic_fit(spark, data_dir),
        DenseReferenceModel(
            read_pandas_table(data_dir, "train_sessions")
        ).odds_ratios(),
    )


def test_high_cardinality_fit_converges_to_zero_gradient(spark):
    columns = [
        "string(id) AS id",
        "string(id % 50000) AS trainer",
        "string(id % 40) AS county",
    ]
    sessions = spark.range(60_000).selectExpr(
        *columns, f"int(pmod(hash(id), 100) < 5 + id % 40) AS {LABEL}"
    )
    model = BaselineModel.fit(sessions, attributes=["trainer", "county"])
    scored = model.score(sessions).toArrow().to_pandas()
    odds = model.odds_ratios().toArrow().to_pandas()
    gradients = (
        (scored.probability - scored[LABEL])
        * len(scored)
        / (2 * scored.groupby(LABEL).id.transform("size"))
    )
    assert model.converged and len(odds) == 50_041
    for name in ("trainer", "county"):
        coefficients = np.log(
            odds[odds.column_name == name].set_index("category").odds_ratio
        )
        assert (gradients.groupby(scored[name]).sum() + coefficients).abs().max() < 1e-6


def test_hessian_sketch_size_does_not_affect_result(train, monkeypatch):
    expected = BaselineModel.fit(
        train, attributes=["gender", "belong_to_cooperative"]
    ).odds_ratios()
    monkeypatch.setattr(logistic, "SKETCHED_PAIRS", 3)
    assert_same_rows(
        BaselineModel.fit(
            train, attributes=["gender", "belong_to_cooperative"]
        ).odds_ratios(),
        expected,
    )


def test_fit_reports_class_balance_and_non_convergence(train, dense):
    model = BaselineModel.fit(train, max_iterations=3)
    assert (model.n_rows, model.positives, model.converged) == (
        len(dense.train),
        dense.train[LABEL].sum(),
        False,
    )


def test_submission_fills_template(spark, untidy_dir, dense):
    scores = dense.scores(read_pandas_table(untidy_dir, "test_sessions"))
    expected = [
        (key, scores.get(key), scores.get(key))
        for key in read_pandas_table(untidy_dir, "submission_template").id
    ]
    assert_same_rows(baseline.baseline_submission(spark, untidy_dir), expected)


@pytest.mark.parametrize(
    "query, prefix",
    [(baseline.baseline_scores, ""), (baseline.baseline_pilot_scores, "pilot_")],
)
def test_scores_and_predicted_labels_match_reference(spark, untidy_dir, query, prefix):
    scores = DenseReferenceModel(
        read_pandas_table(untidy_dir, f"{prefix}train_sessions")
    ).scores(read_pandas_table(untidy_dir, f"{prefix}test_sessions"))
    assert_same_rows(
        query(spark, untidy_dir),
        [(key, score, int(score > 0.5)) for key, score in scores.items()],
    )


def test_training_scores_match_reference(spark, untidy_dir, dense):
    assert_same_rows(
        baseline.predict_probability(spark, untidy_dir).drop(LABEL),
        dense.scores(dense.train).items(),
    )


def test_streaming_scores_from_saved_model_match_reference(spark, untidy_dir, dense):
    expected = dense.scores(read_pandas_table(untidy_dir, "test_sessions"))
    assert_same_rows(
        streams.stream_baseline_scoring(spark, untidy_dir), expected.items()
    )


@pytest.mark.parametrize(
    "query, name, day",
    [
        (baseline.baseline_evaluation, "train_sessions", "training_day"),
        (
            baseline.baseline_pilot_evaluation,
            "pilot_train_sessions",
            "first_training_date",
        ),
    ],
)
def test_temporal_holdout_metrics_match_reference(spark, medium_dir, query, name, day):
    sessions = read_pandas_table(medium_dir, name)
    is_holdout = (
        pd.to_datetime(sessions[day], format="%Y-%m-%d", errors="coerce")
        >= "2024-10-01"
    )
    holdout = sessions[is_holdout].assign(
        score=DenseReferenceModel(sessions[~is_holdout])
        .scores(sessions[is_holdout])
        .values()
    )
    holdout = holdout.sort_values(["score", "id"], ascending=[False, True])
    labels, scores = holdout[LABEL], holdout.score
    expected = {
        "PR AUC (Average Precision)": np.mean(
            [labels[scores >= score].mean() for score in scores[labels == 1]]
        ),
        "ROC AUC": pairwise_auc(labels, scores),
        **{
            f"Recall@{p}%": labels.head(math.ceil(len(holdout) * p / 100)).sum()
            / labels.sum()
            for p in (5, 10, 20)
        },
        "Naive PR AUC (prevalence)": labels.mean(),
        "LogLoss": mean_log_loss(labels, scores),
    }
    assert dict(collect_sorted_rows(query(spark, medium_dir))) == pytest.approx(
        expected
    )


def test_fit_rejects_null_label(train):
    with pytest.raises(PySparkException, match="must be 0 or 1"):
        BaselineModel.fit(
            train.withColumn(LABEL, F.expr(f"if(id = 'T5', NULL, {LABEL})"))
        )


def test_fit_rejects_single_class(train):
    with pytest.raises(ValueError, match="needs both classes"):
        BaselineModel.fit(train.withColumn(LABEL, F.lit(0)))


def test_evaluation_predicts_constant_rate_for_single_class_training_set(train):
    late_adopters_only = train.withColumn(
        LABEL, F.expr("int(training_day <=> '2024-10-17')")
    )
    report = dict(
        collect_sorted_rows(evaluate_baseline(late_adopters_only, date(2024, 10, 1)))
    )
    assert report["ROC AUC"] == 0.5
    assert report["LogLoss"] == pytest.approx(
        report["Naive PR AUC (prevalence)"] * 52 * math.log(2)
    )


@pytest.mark.parametrize(
    "year, defined", [(2030, set()), (2020, {"Naive PR AUC (prevalence)"})]
)
def test_evaluation_handles_empty_training_or_holdout_split(
    spark, signal_dir, year, defined
):
    report = collect_sorted_rows(
        evaluate_baseline(
            load_table(spark, signal_dir, "train_sessions"), date(year, 1, 1)
        )
    )
    assert (
        len(report) == 7
        and {metric for metric, value in report if value is not None} == defined
    )


def test_all_null_attribute_gets_no_indicator(train):
    model = BaselineModel.fit(
        train.withColumn("ward", F.lit(None).cast("string")),
        attributes=["ward", "gender"],
    )
    assert {row.column_name for row in model.odds_ratios().collect()} == {
        "gender",
        "intercept",
    }
    assert model.score(train).where("probability IS NULL").isEmpty()


def test_intercept_only_model_weights_classes_equally(train):
    model = BaselineModel.fit(
        train.withColumn("ward", F.lit(None).cast("string")), attributes=["ward"]
    )
    assert_same_rows(model.score(train).select("probability").distinct(), [(0.5,)])
