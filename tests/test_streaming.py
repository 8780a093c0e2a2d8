"""Tests that each streaming job matches the batch result after restarting from an uncommitted micro-batch."""

from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sproutcast.models.baseline import BaselineModel
from sproutcast.operators.history import TrackRecords
from sproutcast.plans import live
from sproutcast.queries import streams
from sproutcast.relational.lookups import LookupTable, join_lookups, semi_join
from sproutcast.schema import SESSION_SCHEMA
from sproutcast.sources import stored
from sproutcast.sources.tables import load_table
from sproutcast.streaming.history import (
    MONTHLY_ADOPTION_INPUT_SCHEMA,
    monthly_adoption,
    session_upsert,
)
from sproutcast.streaming.job import StreamJob
from sproutcast.streaming.monitoring import get_pending_table
from sproutcast.streaming.scoring import SESSION_FEATURES_INPUT_SCHEMA, session_features
from sproutcast.streaming.sources import replay_table
from tests.made_up import make_timestamp, sessions_table
from tests.support import assert_matches_sql, assert_same_rows, read_pandas_table
from tests.test_versions import TOPIC_BYTES, make_wide_sessions_df
from tests.traffic import measure_rows_scanned, measure_shuffle_write_bytes

PRIOR = "prior_sessions"
TRAIN = "train_sessions"
TEST = "test_sessions"
SCORES = "horizon_scores"


def run_with_restart(
    spark,
    data_dir: str,
    work_dir: Path,
    create_job: Callable[..., StreamJob],
    stream_tables,
    static_tables,
):
    """Stream each table in three micro-batches, simulating a crash between the second one's write and its commit."""

    def write_input_parts(*parts: int) -> None:
        for table_index, name in enumerate(stream_tables):
            arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
            (work_dir / name).mkdir(exist_ok=True)
            for part in parts:
                row_indices = list(range((part + table_index) % 3, len(arrow_table), 3))
                pq.write_table(
                    arrow_table.take(row_indices), work_dir / name / f"{part}.parquet"
                )

    def run_job():
        paths = [
            *(str(work_dir / name) for name in stream_tables),
            *(f"{data_dir}/{name}.parquet" for name in static_tables),
        ]
        return create_job(
            spark, *paths, str(work_dir / "job"), files_per_batch=1
        ).catch_up()

    write_input_parts(2, 0)
    assert not run_job().isEmpty()
    commits_dir = work_dir / "job/checkpoint/commits"
    for commit_file in (commits_dir / "1", commits_dir / ".1.crc"):
        commit_file.unlink()
    write_input_parts(1)
    return run_job()


@pytest.mark.parametrize(
    "watch, streamed, fixed, statement",
    [
        pytest.param(
            live.watch_session_versions,
            [PRIOR],
            [],
            streams.STREAM_SESSION_UPSERT_SQL,
            id="versions",
        ),
        pytest.param(
            live.watch_entity_rates,
            [PRIOR],
            [],
            streams.STREAM_ENTITY_RATES_SQL,
            id="rates",
        ),
        pytest.param(
            live.watch_monthly_adoption,
            [PRIOR],
            [],
            streams.STREAM_MONTHLY_ADOPTION_SQL,
            id="months",
        ),
        pytest.param(
            live.watch_cold_starts,
            [TEST],
            [PRIOR, TRAIN],
            streams.STREAM_COLD_STARTS_SQL,
            id="newcomers",
        ),
        pytest.param(
            live.watch_session_features,
            [TEST],
            [PRIOR],
            streams.STREAM_SESSION_FEATURES_SQL,
            id="features",
        ),
        pytest.param(
            live.watch_loss,
            [SCORES, TRAIN],
            [],
            streams.STREAM_LOSS_MONITOR_SQL,
            id="loss",
        ),
    ],
)
def test_restart_processes_records_exactly_once(
    spark, untidy_dir, tmp_path, watch, streamed, fixed, statement
):
    result_df = run_with_restart(spark, untidy_dir, tmp_path, watch, streamed, fixed)
    assert_matches_sql(result_df.toArrow(), statement, untidy_dir)


def test_scoring_reuses_saved_model_after_restart(spark, untidy_dir, tmp_path):
    result_df = run_with_restart(
        spark, untidy_dir, tmp_path, live.watch_baseline_scores, [TEST], [TRAIN]
    )
    expected_df = BaselineModel.load(spark, f"{tmp_path}/job/model").score(
        load_table(spark, untidy_dir, TEST)
    )
    assert_same_rows(result_df, expected_df.select("id", "probability"), tolerance=0)


def test_uses_salted_join_when_history_is_too_large_to_broadcast(
    spark, configure, untidy_dir, tmp_path, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    history_df = load_table(spark, untidy_dir, PRIOR)
    TrackRecords.fit(history_df).attach(
        load_table(spark, untidy_dir, TEST), few=True
    ).explain()
    assert "_salt" in capsys.readouterr().out
    stream_df = replay_table(
        spark,
        f"{untidy_dir}/{TEST}.parquet",
        SESSION_FEATURES_INPUT_SCHEMA,
        f"{tmp_path}/landing",
    )
    result_df = session_features(stream_df, history_df, str(tmp_path)).catch_up()
    assert_matches_sql(
        result_df.toArrow(), streams.STREAM_SESSION_FEATURES_SQL, untidy_dir
    )


def test_small_batch_join_does_not_shuffle_large_history(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", 1000)
    history_table = LookupTable.build(
        spark.range(10_000).selectExpr("id", "-id AS rate")
    )
    batch_df = spark.range(3)
    enriched_df = join_lookups(
        batch_df,
        [history_table.lookup({"id": F.col("id")}, {"rate": "rate"})],
        few=True,
    )
    for df in (semi_join(history_table.rows, batch_df), enriched_df):
        df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert_same_rows(enriched_df, [(0, 0), (1, -1), (2, -2)])


def test_loss_monitor_keeps_only_unmatched_ids_pending(spark, untidy_dir, tmp_path):
    run_with_restart(spark, untidy_dir, tmp_path, live.watch_loss, [SCORES, TRAIN], [])
    unmatched_ids = set(read_pandas_table(untidy_dir, SCORES).id) ^ set(
        read_pandas_table(untidy_dir, TRAIN).id
    )
    assert_same_rows(
        get_pending_table(spark, f"{tmp_path}/job").read().select("id"),
        zip(unmatched_ids),
    )


def test_monthly_adoption_has_no_state_that_pins_shuffle_partition_count(
    spark, untidy_dir, tmp_path
):
    stream_df = replay_table(
        spark,
        f"{untidy_dir}/{PRIOR}.parquet",
        MONTHLY_ADOPTION_INPUT_SCHEMA,
        f"{tmp_path}/landing",
    )
    query = monthly_adoption(stream_df, str(tmp_path)).start(availableNow=True)
    query.awaitTermination()
    assert [progress.stateOperators for progress in query.recentProgress] == [
        [],
        [],
        [],
    ]


def test_replay_table_emits_all_rows_across_micro_batches(spark, untidy_dir, tmp_path):
    stream_df = replay_table(
        spark, f"{untidy_dir}/{TRAIN}.parquet", SESSION_SCHEMA, f"{tmp_path}/landing"
    )
    batch_sizes = []
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    StreamJob(spark, str(tmp_path), writer, result=lambda: None).catch_up()
    assert batch_sizes == [40, 40, 40]


def test_session_upsert_shuffles_only_duplicate_keys(spark, tmp_path):
    num_rows = 330_000
    source_dir = str(tmp_path / "source")
    output_dir = str(tmp_path / "result")
    # The last row updates the first session and arrives in a different micro-batch.
    is_last = F.col("id") == str(num_rows - 1)
    update_cols = {
        "id": F.when(is_last, "0").otherwise(F.col("id")),
        "updated_at": F.timestamp_seconds(F.col("late")),
    }
    sessions_df = (
        make_wide_sessions_df(spark, num_rows)
        .withColumn("late", is_last.cast("int"))
        .withColumns(update_cols)
    )
    sessions_df.drop("late").write.parquet(source_dir)
    job = session_upsert(
        replay_table(spark, source_dir, SESSION_SCHEMA, str(tmp_path / "landing")),
        str(tmp_path / "job"),
    )

    assert (
        0
        < measure_shuffle_write_bytes(
            spark, lambda: job.catch_up().write.parquet(output_dir)
        )
        < num_rows * TOPIC_BYTES / 2
    )
    assert_same_rows(
        spark.read.parquet(output_dir).groupBy(F.unix_seconds("updated_at")).count(),
        [(0, num_rows - 2), (1, 1)],
    )


def test_change_batch_is_scanned_once_each_for_table_and_quarantine(spark, tmp_path):
    num_rows = 110_000
    source_dir = str(tmp_path / "source")
    make_wide_sessions_df(spark, 10).write.parquet(source_dir)
    job = live.watch_session_versions(
        spark, source_dir, str(tmp_path / "job"), files_per_batch=3
    )
    job.catch_up()
    make_wide_sessions_df(spark, num_rows).write.parquet(source_dir, mode="append")

    assert (
        measure_rows_scanned(
            spark, lambda: job.start(availableNow=True).awaitTermination()
        )
        == 2 * num_rows
    )
    assert job.result().count() == num_rows


@pytest.mark.parametrize("few_changes_share", [0, 100])
def test_session_upsert_deduplicates_within_each_batch(
    spark, monkeypatch, tmp_path, few_changes_share
):
    monkeypatch.setattr(stored, "FEW_CHANGES_SHARE", few_changes_share)
    monkeypatch.setattr(stored, "MAX_LIVE_FOLDERS", 3)
    # Synthetic session versions as (id, hour, county). The fourth batch compacts all earlier ones into a new snapshot.
    batches = [
        [("a", 1, "x"), ("a", 2, None), (None, 1, "x")],
        [
            ("a", 0, "z"),
            ("b", 1, None),
            ("b", 1, "x"),
            ("b", 1, "x"),
            (None, 1, "x"),
            (None, 1, "x"),
        ],
        [],
        [("", 1, "x"), ("", 1, "y"), ("b", 3, None)],
        [("c", 1, "x"), ("c", 1, "x"), ("a", 2, "x")],
    ]
    source_dir = tmp_path / f"{PRIOR}.parquet"
    source_dir.mkdir()
    job = live.watch_session_versions(
        spark, str(source_dir), str(tmp_path / "job"), files_per_batch=1
    )
    for batch_id, versions in enumerate(batches):
        rows = [
            {"id": key, "updated_at": make_timestamp(hour), "county": county}
            for key, hour, county in versions
        ]
        pq.write_table(sessions_table(rows), source_dir / f"{batch_id}.parquet")
        assert_matches_sql(
            job.catch_up().toArrow(), streams.STREAM_SESSION_UPSERT_SQL, str(tmp_path)
        )
    assert stored.BatchLog(spark, f"{tmp_path}/job/quarantine").read().count() == 3
