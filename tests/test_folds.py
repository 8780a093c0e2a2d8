"""Tests that folds are grouped by farmer, balanced in positive and row counts, and independent of row order."""

import random
from datetime import date

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sproutcast.operators.folds import assign_folds, fold_column, split_by_date
from sproutcast.queries import training
from sproutcast.schema import DAYS_7
from sproutcast.sources.tables import load_table
from tests.support import read_pandas_table, collect_sorted_rows, table

SESSIONS_SCHEMA = f"id string, farmer_name string, {DAYS_7.label} int"


def assert_valid_folds(assignments: pd.DataFrame, folds: int) -> None:
    farmers = assignments.groupby("farmer_name", dropna=False)
    assert farmers.fold.nunique().max() == 1
    assert set(assignments.fold) == set(range(folds))
    for agg_func in ("sum", "size"):
        per_fold = assignments.groupby("fold").label.agg(agg_func)
        assert per_fold.max() - per_fold.min() <= farmers.label.agg(agg_func).max()


@pytest.mark.parametrize("tables", ["medium_dir", "untidy_dir"])
def test_folds_are_valid_for_every_horizon(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    train = read_pandas_table(data_dir, "train_sessions").set_index("id")
    assignments = training.stratified_group_folds(spark, data_dir).toPandas()
    assert len(assignments) == 3 * len(train)
    for horizon, rows in assignments.groupby("horizon"):
        assert (
            rows.set_index("id").label.to_dict()
            == train[f"adopted_within_{horizon:02d}_days"].to_dict()
        )
        assert_valid_folds(rows, folds=15)


def test_folds_stay_balanced_with_one_large_group_per_stratum(spark):
    rng, rows = random.Random(1), []
    for n_positives in range(12):
        for farmer_index in range(8):
            group_size = n_positives + (
                60 if farmer_index == 0 else rng.randrange(1, 4)
            )
            rows += [
                (f"{n_positives}-{farmer_index}", int(n < n_positives))
                for n in range(group_size)
            ]
    sessions = table(
        spark, SESSIONS_SCHEMA, ((str(n), *row) for n, row in enumerate(rows))
    )
    assert_valid_folds(
        assign_folds(sessions, [DAYS_7], folds=4)
        .toDF("id", "farmer_name", "label", "fold")
        .toPandas(),
        4,
    )


def test_folds_depend_on_seed_but_not_row_order_or_join_strategy(
    spark, configure, small_dir
):
    def collect_folds(sessions, seed: int) -> list[tuple]:
        return collect_sorted_rows(
            assign_folds(sessions, [DAYS_7], seed=seed).select(
                "id", fold_column(DAYS_7)
            )
        )

    train = load_table(spark, small_dir, "train_sessions")
    baseline_folds = collect_folds(train, 42)
    other_seed_folds = collect_folds(train, 43)
    configure("spark.sql.shuffle.partitions", 5)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert (
        collect_folds(train.orderBy(F.xxhash64("id")), 42)
        == baseline_folds
        != other_seed_folds
    )


def test_rejects_more_folds_than_farmers(spark):
    sessions = table(
        spark, SESSIONS_SCHEMA, [("1", "a", 0), ("2", None, 1), ("3", None, 0)]
    )
    with pytest.raises(ValueError, match="3 folds from 2 values"):
        assign_folds(sessions, [DAYS_7], folds=3)


def test_fold_split_has_no_farmer_overlap(spark, small_dir):
    split = training.fold_split(spark, small_dir).toPandas()
    assert split.groupby("farmer_name", dropna=False).held_out.nunique().max() == 1
    assert split.held_out.mean() == pytest.approx(1 / 15, abs=0.02)


def test_split_by_date_holds_out_only_valid_dates_on_or_after_cutoff(spark):
    # The malformed dates are synthetic test data.
    held_out_rows = [("2024-10-01",), ("2025-01-31",)]
    train_rows = [
        ("2024-09-30",),
        ("2025-02-30",),
        ("2025-1-1",),
        ("31/12/2024",),
        ("2024-10-01 ",),
        ("",),
        (None,),
    ]
    train, held_out = split_by_date(
        table(spark, "training_day string", held_out_rows + train_rows),
        date(2024, 10, 1),
    )
    assert collect_sorted_rows(held_out) == held_out_rows and collect_sorted_rows(
        train
    ) == collect_sorted_rows(train_rows)
