"""Tests that approximate queries stay within their error bounds relative to exact results."""

import math
import re
from collections import Counter

import pytest

from sproutcast.operators import metrics, sketches
from sproutcast.queries import estimates, evaluation
from sproutcast.schema import ENTITIES
from tests.support import read_pandas_table, run_sql


@pytest.fixture(params=["medium_dir", "untidy_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_entity_overlap_within_error_bound(spark, data_dir):
    tables = [
        read_pandas_table(data_dir, f"{period}_sessions")
        for period in ("prior", "train", "test")
    ]
    actual = {
        row.entity_kind: row
        for row in estimates.approx_entity_overlap(spark, data_dir).collect()
    }
    assert len(actual) == len(ENTITIES)
    for entity in ENTITIES:
        prior, train, test = (
            set(sessions[entity.column].dropna()) for sessions in tables
        )
        row, exact = actual[entity.kind], [
            len(prior | train),
            len(test),
            len(prior | train | test),
        ]
        assert [row.n_known, row.n_test, row.n_all] == pytest.approx(exact, rel=0.03)
        assert row.n_cold == max(row.n_all - row.n_known, 0)
        assert row.n_shared == max(row.n_known + row.n_test - row.n_all, 0)


def test_approx_auc_within_error_bound(spark, data_dir):
    exact = {
        row["horizon"]: row
        for row in run_sql(evaluation.ROC_AUC_SQL, data_dir).to_pylist()
    }
    actual = {
        row.horizon: row.asDict()
        for row in estimates.approx_roc_auc(spark, data_dir).collect()
    }
    assert actual == {
        horizon: pytest.approx(row, abs=0.001) for horizon, row in exact.items()
    }


def test_approx_auc_handles_skewed_and_tied_scores(spark):
    samples = spark.range(200_000).selectExpr(
        "if(id % 3 = 0, 0.6, rand(1)) AS skill", "rand(2) AS luck"
    )
    predictions = samples.selectExpr(
        "7 AS horizon",
        "pow(skill, 30) AS score",
        "int(luck < skill * skill / 5) AS label",
    )
    exact = metrics.ranking_metrics(predictions).first().auc
    assert sketches.approx_auc(predictions, ["horizon"]).first().auc == pytest.approx(
        exact, abs=0.001
    )


def test_approx_score_cutoffs_within_error_bound(spark, data_dir):
    scored = read_pandas_table(data_dir, "horizon_scores").merge(
        read_pandas_table(data_dir, "test_sessions"), on="id"
    )
    cutoff_rows = sorted(estimates.approx_score_cutoffs(spark, data_dir).collect())
    assert len(cutoff_rows) == 9
    for horizon, percent, n_rows, cutoff in cutoff_rows:
        scores = scored[f"pred_{horizon:02d}"].dropna()
        assert n_rows == len(scores) and (cutoff is None) == scores.empty
        if n_rows:
            target_rank = math.ceil(n_rows * percent / 100)
            tolerance = 0.001 * n_rows + 1
            assert cutoff in scores.values
            assert (scores > cutoff).sum() < target_rank + tolerance and (
                scores >= cutoff
            ).sum() >= target_rank - tolerance


def test_approx_vocabulary_within_error_bound(spark, data_dir):
    texts = read_pandas_table(data_dir, "prior_sessions").topics_list.fillna("unknown")
    exact = Counter(term for text in texts for term in re.findall(r"\w+", text.lower()))
    actual = dict(estimates.approx_vocabulary(spark, data_dir).collect())
    tolerance = 0.0005 * exact.total()
    assert len(actual) == min(50, len(exact))
    assert all(
        term in exact and abs(count - exact[term]) <= tolerance
        for term, count in actual.items()
    )
    min_selected_count = min((exact[term] for term in actual), default=0)
    assert all(
        count <= min_selected_count + 2 * tolerance
        for term, count in exact.items()
        if term not in actual
    )


def test_approx_vocabulary_has_full_size_with_uniform_term_frequencies(spark):
    sessions = spark.range(60_000).selectExpr("'term' || id AS topics_list")
    assert sketches.approx_frequent_terms(sessions).count() == 50
