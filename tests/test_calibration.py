"""Test isotonic calibration against its definition and against MLlib."""

import random

import numpy as np
import pytest
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import functions as F

from sproutcast.operators.blending import (
    Calibrators,
    average_folds,
    join_labels,
    out_of_fold,
)
from sproutcast.relational import sizing
from sproutcast.schema import DAYS_7
from tests.support import assert_same_rows, collect_sorted_rows, table

SCORE_LOG_SCHEMA = "id string, horizon int, fold int, random_state int, score_a double, score_b double, label int"


def make_score_log_df(spark, outcomes, folds: int = 1):
    rows = (
        (str(n), 7, n % folds, 42, score, 1 - score, label)
        for n, (score, label) in enumerate(outcomes)
    )
    return table(spark, SCORE_LOG_SCHEMA, rows)


def generate_noisy_outcomes(count: int) -> list[tuple[float, int]]:
    rng = random.Random(count)
    scores = [
        rng.choice([0.2, rng.random(), round(rng.random(), 2)]) for _ in range(count)
    ]
    return [(score, int(rng.random() < score)) for score in scores]


def test_calibration_pools_ties_interpolates_and_clips_out_of_range_scores(spark):
    train_df = make_score_log_df(
        spark, [(0.1, 0), (0.2, 1), (0.2, 0), (0.3, 0), (0.4, 1), (0.5, 1)]
    )
    expected = [(0.0, 1e-15), (0.15, 1 / 6), (0.25, 1 / 3), (0.35, 2 / 3), (0.9, 1.0)]
    calibrated_df = Calibrators.fit(train_df).apply(
        make_score_log_df(spark, [(score, None) for score, _ in expected])
    )
    assert_same_rows(calibrated_df.select("score_a", "calibrated_a"), expected)


@pytest.mark.parametrize("tasks, batch_rows", [(1, 10_000), (5, 17)])
def test_fit_matches_mllib_across_partition_counts_and_batch_sizes(
    spark, configure, tasks, batch_rows
):
    configure("spark.sql.shuffle.partitions", tasks)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    log_df = make_score_log_df(spark, generate_noisy_outcomes(1500))
    test_df = make_score_log_df(
        spark, [(float(score), None) for score in np.linspace(0, 1, 301)]
    )
    calibrated_df = Calibrators.fit(log_df).apply(test_df)
    for learner in "ab":
        model = IsotonicRegression(featuresCol=f"score_{learner}").fit(log_df)
        expected = model.transform(test_df).select(
            "id", F.greatest("prediction", F.lit(1e-15))
        )
        assert_same_rows(calibrated_df.select("id", f"calibrated_{learner}"), expected)


def test_cross_fit_ignores_held_out_fold_labels(spark):
    log_df = make_score_log_df(spark, generate_noisy_outcomes(300), folds=3)
    flipped_df = log_df.withColumn("label", F.expr("if(fold = 0, 1 - label, label)"))
    before, after = (
        Calibrators.cross_fit(train_df).apply(log_df)
        for train_df in (log_df, flipped_df)
    )
    assert_same_rows(after.where("fold = 0"), before.where("fold = 0"))
    assert collect_sorted_rows(after.where("fold = 1")) != collect_sorted_rows(
        before.where("fold = 1")
    )


def test_folds_are_weighted_equally_regardless_of_repeat_count(spark):
    blends = [
        ("x", 7, 0, 0.1),
        ("x", 7, 0, 0.2),
        ("x", 7, 0, 0.3),
        ("x", 7, 1, 0.8),
        ("x", 7, 2, None),
    ]
    averaged_df = average_folds(
        table(spark, "id string, horizon int, fold int, blend double", blends)
    )
    assert_same_rows(averaged_df, [("x", 7, 2, 0.5, 0.2, 0.8)])


def test_label_join_and_out_of_fold_average_bound_partition_size(spark, monkeypatch):
    monkeypatch.setattr(sizing, "MOST_ROWS", 100)
    ids_df = spark.range(1000, numPartitions=1).selectExpr("string(id) AS id")
    log_df = ids_df.selectExpr("id", "7 AS horizon", "0 AS fold", "0.5D AS blend")
    labelled_df = join_labels(
        log_df, ids_df.withColumn(DAYS_7.label, F.lit(1)), [DAYS_7]
    )
    for df in (
        labelled_df,
        out_of_fold(log_df.withColumn("label", F.lit(1)), n_rows=1000),
    ):
        partition_sizes = [
            size
            for _, size in collect_sorted_rows(
                df.groupBy(F.spark_partition_id()).count()
            )
        ]
        assert sum(partition_sizes) == 1000 and max(partition_sizes) < 150
