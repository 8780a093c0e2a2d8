"""Tests that model fits read from the executor cache and that it is released afterwards. Uses synthetic sessions."""

from dataclasses import replace

import pytest
from pyspark import StorageLevel

from sproutcast.models import ensemble, layout
from sproutcast.models.boosting import ConstantScorer
from sproutcast.models.ensemble import QUICK
from sproutcast.schema import DAYS_120
from sproutcast.sources.tables import load_periods
from tests.traffic import measure_file_bytes_read


def test_ensemble_fits_do_not_read_from_shared_storage(
    spark, signal_dir, tmp_path, monkeypatch
):
    bytes_read = []

    def fake_fit_scorer(train_df, *_):
        bytes_read.append(measure_file_bytes_read(spark, train_df.count))
        return ConstantScorer(0.5)

    monkeypatch.setattr(ensemble, "fit_scorer", fake_fit_scorer)
    settings = replace(QUICK, fits_at_once=1)
    ensemble.cross_validate(
        *load_periods(spark, signal_dir), str(tmp_path), settings, [DAYS_120]
    )
    assert bytes_read == [0] * 6


@pytest.mark.parametrize(
    ("fits_in_memory", "in_memory"), [(10, True), (2, False), (1, False)]
)
def test_vector_cache_respects_memory_budget_and_unpersists_on_error(
    spark, monkeypatch, fits_in_memory, in_memory
):
    monkeypatch.setattr(layout, "cache_capacity", lambda spark: 1000)
    data = ensemble.PreparedData(
        None,
        spark.range(7),
        spark.range(3),
        min(fits_in_memory, 2),
        fits_in_memory,
        100,
    )
    with pytest.raises(ConnectionError), data.cached(fits_per_fold=2):
        storage_levels = [data.train.storageLevel, data.test.storageLevel]
        raise ConnectionError("made-up loss of the cluster")
    assert [(level.useMemory, level.useDisk) for level in storage_levels] == [
        (in_memory, True)
    ] * 2
    assert data.train.storageLevel == data.test.storageLevel == StorageLevel.NONE
