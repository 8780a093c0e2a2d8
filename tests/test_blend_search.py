"""Test that the blend search bounds partition sizes and computes exact metrics."""

import random

import pytest
from pyspark.sql import functions as F

from sproutcast.operators import blending
from sproutcast.operators.metrics import RANKING_DECIMALS, ranking_metrics
from sproutcast.queries import calibration
from sproutcast.relational import sizing
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_pandas_table,
    mean_log_loss,
    pairwise_auc,
    table,
)
from tests.traffic import measure_rows_scanned, measure_shuffle_write_bytes


def test_pre_aggregating_negatives_preserves_metrics(spark):
    rng = random.Random(1)
    rows = [
        (n % 5, rng.choice(["a", None]), rng.randrange(200) / 1e7, int(n % 9 == 0))
        for n in range(600)
    ]
    outcomes = table(
        spark, f"{sizing.TASK} int, key string, score double, label int", rows
    )
    partitioned_metrics = ranking_metrics(
        outcomes.repartitionById(5, sizing.TASK), ["key"], RANKING_DECIMALS, tasks=5
    )
    assert_same_rows(
        partitioned_metrics, ranking_metrics(outcomes, ["key"], RANKING_DECIMALS)
    )


def test_blend_ranking_bounds_partition_size(spark, monkeypatch):
    monkeypatch.setattr(sizing, "MOST_ROWS", 600)
    partition_sizes = []

    def ranking_metrics_spy(outcomes, *args, **kwargs):
        partition_sizes.extend(
            size
            for _, size in outcomes.groupBy(F.spark_partition_id()).count().collect()
        )
        return ranking_metrics(outcomes, *args, **kwargs)

    monkeypatch.setattr(blending, "ranking_metrics", ranking_metrics_spy)
    labels = [int(n % 7 == 0) for n in range(500)]
    scores = [(n % 90 + 1) / 100 for n in range(500)]
    rows = [
        (str(n), 7, n % 3, label, score, score)
        for n, (label, score) in enumerate(zip(labels, scores))
    ]
    log_df = table(
        spark,
        "id string, horizon int, fold int, label int, calibrated_a double, calibrated_b double",
        rows,
    )
    report = blending.compare_blends(log_df).collect()

    assert sum(partition_sizes) == 500 * 12 and max(partition_sizes) < 1000
    assert [row.auc for row in report] == pytest.approx(
        [pairwise_auc(labels, scores)] * 12, rel=1e-12
    )
    assert [row.log_loss for row in report] == pytest.approx(
        [mean_log_loss(labels, scores)] * 12, rel=1e-12
    )


def test_score_log_is_joined_to_labels_once(spark, configure, untidy_dir):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    n_scores, n_sessions = (
        len(read_pandas_table(untidy_dir, name))
        for name in ("validation_scores", "train_sessions")
    )
    reports = []
    rows_scanned = measure_rows_scanned(
        spark,
        lambda: reports.append(
            calibration.blend_weight_search(spark, untidy_dir).toArrow()
        ),
    )

    # Four scans: the score log is counted and labelled, and its calibrated copy is counted and averaged.
    assert 0 < rows_scanned <= 4 * n_scores + n_sessions
    assert_matches_sql(*reports, calibration.BLEND_WEIGHT_SEARCH_SQL, untidy_dir)


def test_partitioning_preserves_metrics_with_missing_scores_or_labels(spark):
    outcomes = [
        (score, label)
        for score in (None, float("nan"), 0.0, 0.25, 1.0)
        for label in (None, 0, 0, 1)
    ]
    rows = [(n % 3, "mixed", *outcome, n) for n, outcome in enumerate(outcomes)] + [
        (0, None, None, None, None)
    ] * 2
    outcomes = table(
        spark,
        f"{sizing.TASK} int, key string, score double, label int, visits int",
        rows,
    )
    partitioned_metrics = ranking_metrics(
        outcomes.repartitionById(3, sizing.TASK),
        ["key"],
        RANKING_DECIMALS,
        ["visits"],
        tasks=3,
    )
    assert_same_rows(
        partitioned_metrics,
        ranking_metrics(outcomes, ["key"], RANKING_DECIMALS, ["visits"]),
    )


def test_tied_scores_within_fold_are_aggregated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(sizing, "MOST_ROWS", 24_000)
    monkeypatch.setattr(sizing, "FEWEST_ROWS", 24_000)
    # Each of the ten folds has its own 200 distinct scores, with ten sessions tied on each.
    n_rows = 20_000
    score_expr = "(id % 2000 + 1) / 2001"
    scores = f"{score_expr} AS calibrated_a", f"sqrt({score_expr}) AS calibrated_b"
    log_df = spark.range(n_rows).selectExpr(
        "id", "7 AS horizon", "id % 10 AS fold", "int(id % 997 = 0) AS label", *scores
    )
    assert (
        0
        < measure_shuffle_write_bytes(
            spark, lambda: blending.compare_blends(log_df).collect()
        )
        < n_rows * 12 * 8
    )
