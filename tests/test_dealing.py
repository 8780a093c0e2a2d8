"""Test that partitioning by group balances partitions and shuffles rows only once for all lookup joins."""

import pytest
from pyspark.sql import functions as F

from sproutcast.operators.blending import Calibrators
from sproutcast.relational import dealing, sizing
from sproutcast.relational.dealing import Groups
from sproutcast.relational.sizing import TASK
from tests.support import assert_same_rows, collect_sorted_rows, table
from tests.test_calibration import (
    SCORE_LOG_SCHEMA,
    generate_noisy_outcomes,
    make_score_log_df,
)


def test_skewed_group_is_split_and_lookup_rows_are_replicated(spark):
    df = spark.range(20_000).selectExpr("id", "if(id % 2 = 0, NULL, id % 80) AS key")
    groups = Groups.measure(df, ["key"])
    partitioned_df = groups.deal(df, 10, F.xxhash64("id"))
    replicated_df = groups.copy(df.select("key").distinct(), 10)

    assert (
        max(
            size
            for _, size in collect_sorted_rows(
                partitioned_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 2200
    )
    assert partitioned_df.select("key", TASK).subtract(replicated_df).isEmpty()
    assert replicated_df.count() < 41 + 10


def test_calibrating_both_learners_shuffles_score_log_once(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    log_df = make_score_log_df(spark, generate_noisy_outcomes(300), folds=3)
    Calibrators.fit(log_df).apply(log_df).explain()
    plan = capsys.readouterr().out
    # One exchange for the score log, and one for each learner's calibration curves.
    assert (
        plan.count("Exchange") == 3 and "Broadcast" not in plan and "Sort" not in plan
    )


@pytest.mark.parametrize(
    "listed, fold_type", [(1000, "int"), (1, "int"), (1000, "bigint")]
)
def test_shuffle_and_broadcast_calibration_match_on_edge_cases(
    spark, configure, monkeypatch, listed, fold_type
):
    monkeypatch.setattr(dealing, "MAX_GROUPS", listed)
    monkeypatch.setattr(sizing, "MOST_ROWS", 40)
    log_df = make_score_log_df(spark, generate_noisy_outcomes(300), folds=3)
    null_keys_df = table(
        spark,
        SCORE_LOG_SCHEMA,
        [(None, 7, None, 42, 0.3, 0.4, 1), ("x", None, 0, None, 0.0, 1.0, 0)] * 2,
    )
    no_curve_df = table(
        spark,
        SCORE_LOG_SCHEMA,
        [("y", 90, 9, 42, 0.5, 0.5, 0), ("z", 7, 0, 42, None, float("nan"), None)],
    )
    calibrators = Calibrators.fit(log_df.union(null_keys_df))
    test_df = (
        log_df.union(null_keys_df)
        .union(no_curve_df)
        .withColumn("fold", F.col("fold").cast(fold_type))
    )
    expected = collect_sorted_rows(calibrators.apply(test_df))

    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_same_rows(calibrators.apply(test_df), expected, tolerance=0)
    assert calibrators.apply(test_df.limit(0)).isEmpty()
