"""Tests that fit concurrency is limited so cached training data stays in memory. Uses synthetic sessions."""

import threading
import time
from types import SimpleNamespace

import pytest

from sproutcast.models import ensemble, layout
from sproutcast.models.boosting import ConstantScorer
from sproutcast.models.ensemble import QUICK
from sproutcast.plans import saved_scoring, selection
from sproutcast.schema import DAYS_120
from sproutcast.sources.tables import load_periods, table_paths


@pytest.fixture
def overlaps(monkeypatch) -> list[int]:
    """Record the number of active fits as each one starts, with too little cache capacity for two."""
    active_threads, concurrency_counts = set(), []

    def slow_fit(*_):
        active_threads.add(threading.get_ident())
        concurrency_counts.append(len(active_threads))
        time.sleep(0.2)
        active_threads.remove(threading.get_ident())
        return ConstantScorer(0.5)

    monkeypatch.setattr(layout, "cache_capacity", lambda spark: 1)
    for module in (ensemble, selection):
        monkeypatch.setattr(module, "fit_scorer", slow_fit)
    return concurrency_counts


@pytest.mark.parametrize(
    ("n_rows", "fits", "folds"),
    [(250_000, 55, 3), (2_500_000, 5, 2), (16_000_000, 1, 1)],
)
def test_fit_concurrency_decreases_as_row_count_grows(
    spark, monkeypatch, n_rows, fits, folds
):
    monkeypatch.setattr(layout, "cache_capacity", lambda spark: 10**10)
    assert layout.fits_in_memory(spark, n_rows, n_features=71) == fits
    assert (
        ensemble.PreparedData(None, None, None, min(fits, 5), fits).folds_at_once(
            fits_per_fold=2
        )
        == folds
    )


def test_small_fits_are_not_throttled(spark):
    assert layout.fits_in_memory(spark, 10_000, n_features=71) >= QUICK.fits_at_once


def test_ensemble_fits_run_sequentially_when_memory_is_limited(
    spark, signal_dir, tmp_path, overlaps
):
    ensemble.cross_validate(
        *load_periods(spark, signal_dir), str(tmp_path), QUICK, [DAYS_120]
    )
    assert overlaps == [1] * 6


def test_candidate_fits_run_sequentially_when_memory_is_limited(
    spark, signal_dir, overlaps
):
    selection.score_candidates(
        *load_periods(spark, signal_dir), selection.SelectionConfig(folds=2)
    )
    assert overlaps == [1] * 8


def test_ensemble_save_and_training_report_run_concurrently(
    spark, signal_dir, tmp_path, monkeypatch
):
    barrier = threading.Barrier(2, timeout=10)
    arrival_indices = []

    def wait_at_barrier(*_):
        arrival_indices.append(barrier.wait())

    monkeypatch.setattr(
        saved_scoring.Ensemble,
        "fit",
        lambda *_: (SimpleNamespace(save=wait_at_barrier), None),
    )
    monkeypatch.setattr(saved_scoring, "report_training", wait_at_barrier)
    saved_scoring.run_training(
        spark,
        *table_paths(signal_dir, "prior_sessions", "train_sessions"),
        str(tmp_path),
    )
    assert sorted(arrival_indices) == [0, 1]
