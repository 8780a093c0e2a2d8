"""Tests for stored tables under reruns, out-of-order batches and failures. Upload lines are synthetic."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from sproutcast.plans.ingest import (
    HistoryStore,
    RateStore,
    UploadStore,
    run_ingest,
    run_rates_merge,
)
from sproutcast.queries import history, ingestion
from sproutcast.relational.versions import add_up
from sproutcast.schema import SESSION_SCHEMA
from sproutcast.sources.stored import MAX_LIVE_FOLDERS, KeyedTable
from sproutcast.sources.tables import load_tables
from sproutcast.sources.uploads import read_lines
from tests.made_up import make_timestamp
from tests.support import assert_matches_sql, collect_sorted_rows, table


@pytest.fixture
def totals(spark, tmp_path) -> KeyedTable:
    return KeyedTable(spark, str(tmp_path), ["key"], partial(add_up, keys=["key"]))


def make_amounts_df(spark, *rows):
    return table(spark, "key string, amount long", rows)


def test_merge_is_idempotent_for_any_batch_name(spark, totals):
    for batch_name in ["a/b *.x", "a", "a/b *.x", "a-1"]:
        totals.merge(batch_name, make_amounts_df(spark, ("x", 1), (None, 2)))
    assert totals.applied() == ["a/b *.x", "a", "a-1"]
    assert collect_sorted_rows(totals.read()) == [("x", 3), (None, 6)]


def test_failed_merge_leaves_table_unchanged(spark, totals):
    totals.merge("first", make_amounts_df(spark, ("x", 1)))
    failing_df = spark.range(4).selectExpr(
        "string(id) AS key", "if(id = 3, raise_error('made-up stop'), id) AS amount"
    )
    with pytest.raises(Exception, match="made-up stop"):
        KeyedTable(spark, totals.path, totals.keys, lambda df: df).merge(
            "second", failing_df
        )
    assert collect_sorted_rows(totals.read()) == [("x", 1)]
    totals.merge("second", make_amounts_df(spark, ("x", 5)))
    assert collect_sorted_rows(totals.read()) == [("x", 6)]


def test_small_delta_to_large_table_is_merged_on_read(spark, totals):
    totals.merge(
        "large",
        spark.range(20_000).selectExpr(
            "nullif(string(id), '0') AS key", "id AS amount"
        ),
    )
    totals.merge("small", make_amounts_df(spark, ("7", -8), (None, -2), ("new", -3)))
    assert totals.read().count() == 20_001
    assert collect_sorted_rows(totals.read().where("amount < 0")) == [
        ("7", -1),
        ("new", -3),
        (None, -2),
    ]


def test_many_deltas_are_compacted_into_new_snapshot(spark, totals):
    for batch_id in range(10):
        totals.merge(str(batch_id), make_amounts_df(spark, ("x", 1)))
    assert len(totals.live_folders()) == 2 and collect_sorted_rows(totals.read()) == [
        ("x", 10)
    ]


def test_unaggregated_batches_are_read_into_separate_partitions(
    spark, request, tmp_path
):
    spark.conf.set("spark.sql.files.minPartitionNum", 1)
    request.addfinalizer(partial(spark.conf.unset, "spark.sql.files.minPartitionNum"))
    partition_sizes = []

    def combine(df):
        partition_sizes.extend(
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return add_up(df, ["key"])

    totals = KeyedTable(spark, str(tmp_path), ["key"], combine, combine_changes=False)
    for batch_id in range(4):
        totals.merge(
            str(batch_id), make_amounts_df(spark, *[("hot", 1)] * 10).coalesce(1)
        )
    assert (
        collect_sorted_rows(totals.read()) == [("hot", 40)]
        and max(partition_sizes) == 10
    )


def test_line_numbers_are_continuous_across_file_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 500)
    files = {
        "a b+c%.csv": [f"line {n}" if n % 7 else "" for n in range(1, 400)],
        "short.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    expected = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    assert collect_sorted_rows(
        read_lines(spark, str(tmp_path)).drop("uploaded_at")
    ) == collect_sorted_rows(expected)


def test_incremental_ingest_does_not_create_duplicates(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "store")
    input_dir.mkdir()
    (input_dir / "1.csv").write_text('ID , topics\na,"hay, bees"\nb,"open\n')
    run_ingest(spark, str(input_dir), output_dir)
    run_ingest(spark, str(input_dir), output_dir)
    assert collect_sorted_rows(
        UploadStore(spark, output_dir).quarantine().select("line_no", "reason")
    ) == [(3, "bad_quotes")]

    (input_dir / "notes.txt").write_text("not\nan upload\n")
    (input_dir / "2.CSV").write_text("belong_to_cooperative,ID\n1.0,c\n")
    sessions_df = run_ingest(spark, str(input_dir), output_dir).select(
        "id", "topics_list", "belong_to_cooperative"
    )
    assert collect_sorted_rows(sessions_df) == [
        ("a", "hay, bees", None),
        ("c", None, 1),
    ]


def test_corrected_line_is_removed_from_quarantine(spark, tmp_path):
    upload_path = tmp_path / "1.csv"
    output_dir = str(tmp_path / "store")
    for text in ('ID\n"open\n', "ID\nmended\n"):
        upload_path.write_text(text)
        sessions_df = run_ingest(spark, str(upload_path), output_dir)
    assert (
        collect_sorted_rows(sessions_df.select("id")) == [("mended",)]
        and UploadStore(spark, output_dir).quarantine().isEmpty()
    )


def test_upload_merge_is_idempotent_and_order_independent(spark, untidy_dir, tmp_path):
    prior_df, lines_df = load_tables(
        spark, untidy_dir, "prior_sessions", "upload_lines"
    )
    store = HistoryStore(spark, str(tmp_path))
    is_full_csv = F.col("file_name") == "full.csv"
    store.start_from(prior_df)
    for batch_df in (
        lines_df.where(~is_full_csv),
        lines_df.where(is_full_csv),
        lines_df,
    ):
        store.merge_uploads(batch_df)
    assert_matches_sql(
        store.sessions().toArrow(), ingestion.HISTORY_UPSERT_SQL, untidy_dir
    )
    assert store.sessions_without_id().count() == prior_df.where("id IS NULL").count()
    reasons = {row.reason for row in store.quarantined_lines().collect()}
    assert reasons == {"bad_quotes", "field_count", "bad_flag", "no_id"}


def test_rate_merge_is_idempotent_and_independent_of_batching_and_order(
    spark, untidy_dir, tmp_path
):
    prior_df, train_df = load_tables(
        spark, untidy_dir, "prior_sessions", "train_sessions"
    )
    batches = {
        "late": train_df.where("id >= 'T5'"),
        "history": prior_df,
        "early": train_df.where("id < 'T5'"),
    }
    RateStore(spark, str(tmp_path)).merge({"late": batches["late"]})
    reopened_store = RateStore(spark, str(tmp_path))
    reopened_store.merge(batches)
    assert_matches_sql(
        reopened_store.rates().toArrow(), history.ENTITY_RATES_MERGE_SQL, untidy_dir
    )


def make_upload_df(
    spark, file_name: str, ids: list[str], hour: int = 0, copies: int = 1
):
    lines = [
        (file_name, line_no, text, make_timestamp(hour))
        for line_no, text in enumerate(["ID", *ids], start=1)
    ]
    return table(
        spark,
        "file_name string, line_no long, line_text string, uploaded_at timestamp",
        lines * copies,
    )


def test_equal_length_files_delivered_twice_are_both_loaded(spark, tmp_path):
    upload_store = UploadStore(spark, f"{tmp_path}/uploads")
    history_store = HistoryStore(spark, f"{tmp_path}/history")
    history_store.start_from(table(spark, SESSION_SCHEMA, []))
    for name in "ab":
        upload_store.load(make_upload_df(spark, name, [name], copies=2))
        history_store.merge_uploads(make_upload_df(spark, name, [name], copies=2))
    assert (
        collect_sorted_rows(upload_store.sessions().select("id"))
        == collect_sorted_rows(history_store.sessions().select("id"))
        == [("a",), ("b",)]
    )


def test_shorter_reupload_replaces_all_previous_lines(spark, tmp_path):
    store = UploadStore(spark, str(tmp_path))
    for hour, ids in [
        (1, ["a", "b", "c", '"open']),
        (2, ["b", "c"]),
        (0, list("stale")),
    ]:
        store.load(make_upload_df(spark, "1.csv", ids, hour))
    assert (
        collect_sorted_rows(store.sessions().select("id")) == [("b",), ("c",)]
        and store.quarantine().isEmpty()
    )


def test_small_batches_are_compacted_without_rewriting_large_snapshot(spark, totals):
    totals.merge(
        "large", spark.range(20_000).selectExpr("string(id) AS key", "id AS amount")
    )
    (snapshot_dir,), delta_df = totals.live_folders(), make_amounts_df(
        spark, ("x", -1)
    ).coalesce(1)
    for batch_id in range(50):
        totals.merge(str(batch_id), delta_df)
    assert (
        totals.live_folders()[0] == snapshot_dir
        and len(totals.live_folders()) <= MAX_LIVE_FOLDERS
    )
    assert (
        collect_sorted_rows(totals.rows_like(delta_df))
        == collect_sorted_rows(totals.read().where("amount < 0"))
        == [("x", -50)]
    )


def test_rate_merge_rejects_source_changed_after_merge(spark, untidy_dir, tmp_path):
    prior_df, train_df = load_tables(
        spark, untidy_dir, "prior_sessions", "train_sessions"
    )
    prior_df.createOrReplaceTempView("made_up_batch")
    run_rates_merge(spark, ["table:made_up_batch"], str(tmp_path))
    train_df.createOrReplaceTempView("made_up_batch")
    with pytest.raises(ValueError, match="has changed since it was merged"):
        run_rates_merge(spark, ["table:made_up_batch"], str(tmp_path))
