"""Tests for evaluation metrics on small, hand-computed examples."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from sproutcast.operators import metrics
from tests.support import collect_sorted_rows, table


def make_predictions_df(spark, scores, labels):
    rows = (
        (f"{n:03d}", score, label)
        for n, (score, label) in enumerate(zip(scores, labels))
    )
    return table(spark, "id string, score double, label int", rows)


def test_metrics_match_expected_values(spark):
    predictions = make_predictions_df(spark, [0.1, 0.4, 0.35, 0.8], [0, 0, 1, 1])
    percents = (5, 50, 75)
    report = dict(
        collect_sorted_rows(
            metrics.unpivot_metrics(
                metrics.evaluate(predictions, [], percents), [], percents, loss=True
            )
        )
    )
    expected = {
        "ROC AUC": 0.75,
        "LogLoss": 0.472288,
        "PR AUC (Average Precision)": 0.833333,
    }
    expected |= {
        "Recall@5%": 0.5,
        "Recall@50%": 0.5,
        "Recall@75%": 1.0,
        "Naive PR AUC (prevalence)": 0.5,
    }
    assert report == pytest.approx(expected, abs=1e-6)


def test_auc_is_one_half_when_all_scores_are_tied(spark):
    assert (
        metrics.ranking_metrics(make_predictions_df(spark, [0.3] * 5, [1, 0, 0, 1, 0]))
        .first()
        .auc
        == 0.5
    )


def test_only_log_loss_is_defined_without_positives(spark):
    result = metrics.ranking_metrics(
        make_predictions_df(spark, [0.5, 0.5], [0, 0])
    ).first()
    assert (result.auc, result.average_precision, result.log_loss) == (
        None,
        None,
        pytest.approx(0.693147),
    )


def test_rounding_treats_nearly_equal_scores_as_ties(spark):
    nearly_tied_df = make_predictions_df(spark, [0.1 + 0.2, 0.3], [1, 0])
    assert [
        metrics.ranking_metrics(nearly_tied_df, decimals=decimals).first().auc
        for decimals in (None, 9)
    ] == [1, 0.5]


def test_top_fraction_is_exact_and_breaks_ties_by_id(spark):
    # In floating point, 100 * 0.07 is slightly above 7 and would round up to 8.
    top_df = metrics.top_fraction(
        make_predictions_df(spark, [0.5] * 100, [0] * 100), percent=7
    )
    assert collect_sorted_rows(top_df.select("id", "rank_no")) == [
        (f"{n:03d}", n + 1) for n in range(7)
    ]


def test_auc_matches_unbinned_mllib_auc(spark):
    predictions = (
        spark.range(5000)
        .selectExpr("round(rand(1), 2) AS score")
        .selectExpr("*", "int(rand(2) < score) AS label")
    )
    expected = BinaryClassificationEvaluator(
        rawPredictionCol="score", numBins=0
    ).evaluate(predictions)
    assert metrics.ranking_metrics(predictions).first().auc == pytest.approx(
        expected, abs=1e-12
    )
