"""Tests that candidate models share the scans of each fold. Uses synthetic sessions."""

from sproutcast.models.boosting import ConstantScorer, LearnerConfig
from sproutcast.plans import selection
from sproutcast.runtime.scratch import checkpoint
from sproutcast.sources.tables import load_periods
from tests.support import collect_sorted_rows


def test_each_session_is_checkpointed_once_with_all_candidate_scores(
    spark, signal_dir, monkeypatch
):
    checkpoint_row_counts = []

    def checkpoint_spy(df):
        checkpoint_row_counts.append(df.count())
        return checkpoint(df)

    def fake_fit_scorer(train_df, label, rate, learner, boosting, seed):
        return ConstantScorer(learner.depth / 4 + seed / 8)

    monkeypatch.setattr(selection, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(selection, "fit_scorer", fake_fit_scorer)
    settings = selection.SelectionConfig(
        {"depth 1.0": LearnerConfig(1), "label": LearnerConfig(2)}, folds=2, seed=0
    )
    scores = selection.score_candidates(*load_periods(spark, signal_dir), settings)
    assert scores.columns == ["candidate", "id", "label", "fold", "probability"]
    assert (
        scores.count()
        == scores.select("candidate", "id").distinct().count()
        == 2 * 1500
    )
    actual = set(
        collect_sorted_rows(
            scores.select("candidate", "fold", "probability").distinct()
        )
    )
    assert actual == {
        ("depth 1.0", 0, 0.25),
        ("depth 1.0", 1, 0.375),
        ("label", 0, 0.5),
        ("label", 1, 0.625),
    }
    assert sum(checkpoint_row_counts) == 1500
