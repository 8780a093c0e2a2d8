"""Tests for deduplicating to the latest version per key without shuffling unique keys. Sessions are synthetic."""

import pytest
from pyspark.sql import functions as F

from sproutcast.plans.ingest import HistoryStore
from sproutcast.relational import key_filter, versions
from sproutcast.schema import SESSION_SCHEMA
from tests.made_up import make_timestamp
from tests.support import assert_same_rows, collect_sorted_rows, table
from tests.traffic import measure_rows_scanned, measure_shuffle_write_bytes

TOPIC_BYTES = 128
LINES_SCHEMA = "file_name string, line_no long, line_text string, uploaded_at timestamp"


def make_wide_sessions_df(spark, num_rows: int):
    """Build sessions with unique IDs and topic strings that compress poorly."""
    null_cols = {
        field.name: F.lit(None).cast(field.dataType)
        for field in SESSION_SCHEMA
        if field.name != "id"
    }
    value_cols = {
        "topics_list": F.sha2("id", 512),
        "updated_at": F.timestamp_seconds(F.lit(0)),
    }
    return (
        spark.range(num_rows, numPartitions=3)
        .selectExpr("string(id) AS id")
        .withColumns(null_cols | value_cols)
    )


@pytest.mark.parametrize("words", [1, 1000])
def test_keeps_latest_version_regardless_of_key_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(versions, "FEW_ROWS", 0)
    monkeypatch.setattr(key_filter, "MAX_WORDS", words)
    expected = [
        (2, None, None),
        (1, "tie", "b"),
        (1, "copy", "a"),
        *((1, str(n), "new") for n in range(300)),
    ]
    superseded = [
        (1, None, "z"),
        (1, "tie", None),
        (1, "copy", "a"),
        *((None, str(n), "old") for n in range(20)),
    ]
    df = table(spark, "time int, key string, text string", expected + superseded)
    assert_same_rows(versions.latest(df, ["key"], ["time"]), expected)


def test_size_check_avoids_full_scan_of_large_table(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(versions, "FEW_ROWS", 100)
    num_rows = 60_000
    source_dir = str(tmp_path / "source")
    output_dir = str(tmp_path / "result")
    make_wide_sessions_df(spark, num_rows).union(
        make_wide_sessions_df(spark, 5)
    ).write.parquet(source_dir)

    def write_latest_versions() -> None:
        versions.latest(
            spark.read.parquet(source_dir), ["id"], ["updated_at"]
        ).write.parquet(output_dir)

    assert 0 < measure_rows_scanned(spark, write_latest_versions) < 3.2 * num_rows
    assert spark.read.parquet(output_dir).count() == num_rows


@pytest.mark.parametrize("count", [0, 3, 4])
def test_keeps_latest_version_around_size_threshold(spark, monkeypatch, count):
    monkeypatch.setattr(versions, "FEW_ROWS", 3)
    rows = [(time, None) for time in range(count)]
    assert_same_rows(
        versions.latest(table(spark, "time int, key string", rows), ["key"], ["time"]),
        rows[-1:],
    )


def test_upload_merge_does_not_shuffle_history(spark, configure, tmp_path):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    num_rows = 120_000
    store = HistoryStore(spark, str(tmp_path / "store"))
    lines = [
        ("a.csv", line_no, text, make_timestamp(1))
        for line_no, text in enumerate(["ID,topics", "7,hay", "x,bees"], start=1)
    ]

    def run_merge() -> None:
        store.start_from(make_wide_sessions_df(spark, num_rows))
        store.merge_uploads(table(spark, LINES_SCHEMA, lines))
        store.sessions().write.parquet(str(tmp_path / "result"))

    assert (
        0 < measure_shuffle_write_bytes(spark, run_merge) < num_rows * TOPIC_BYTES / 4
    )
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert result_df.count() == num_rows + 1
    assert collect_sorted_rows(
        result_df.where("origin = 'upload'").select("id", "topics_list")
    ) == [("7", "hay"), ("x", "bees")]
