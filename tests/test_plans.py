"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from sproutcast.queries.catalog import all_queries


@pytest.fixture
def plans_of(spark, small_dir, monkeypatch, capsys):
    """Return a function that captures the physical plans of a query and all its checkpoints as one string."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )

    def explain(name: str) -> str:
        all_queries()[name](spark, small_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "build_features",
        "point_in_time_history",
        "one_hot_encode",
        "metric_report",
        "fold_report",
        "fold_split",
    ],
)
def test_plan_has_no_cross_join_python_udf_or_single_partition(plans_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython|SinglePartition",
        plans_of(name),
    )


@pytest.mark.parametrize(
    "name", ["roc_auc", "top_fraction", "reliability_table", "label_encode"]
)
def test_ranking_windows_are_partitioned_by_slice(plans_of, name):
    windows = [line for line in plans_of(name).splitlines() if "- Window " in line]
    assert windows and all("_slice" in window for window in windows)


def test_entity_rates_use_one_pruned_scan_and_one_shuffle(plans_of):
    plan = plans_of("entity_rates")
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "partial_count" in plan and "topics_list" not in plan


def test_header_filter_is_pushed_down_to_scan(plans_of):
    assert "EqualTo(line_no,1)" in plans_of("normalize_headers")


def test_tfidf_features_require_no_shuffle(plans_of):
    assert "Exchange" not in plans_of("tfidf_features")


def test_rate_and_category_code_joins_on_same_key_share_one_shuffle(
    spark, small_dir, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 16)
    all_queries()["build_features"](spark, small_dir).explain()
    plan = capsys.readouterr().out
    session_shuffles = [
        line for line in plan.splitlines() if "Exchange" in line and "_key_" not in line
    ]
    assert (plan.count("SortMergeJoin"), len(session_shuffles)) == (11, 9)
    assert "_salt" in plan and "updated_at" not in plan
