"""Tests for the training day repair job's outputs and the number of rows it scans."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from sproutcast.functions.dates import ISO_DATE_FORMAT
from sproutcast.plans.repair import run_day_repair
from sproutcast.queries.ingestion import REPAIR_TRAINING_DAYS_SQL
from sproutcast.sources.tables import PERIOD_TABLES, table_paths
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, table
from tests.traffic import measure_rows_scanned

OUTPUT_COLUMNS = ["origin", "id", "raw_day", "day_format", "training_day"]


def get_expected_days(data_dir: str) -> list[tuple]:
    return collect_sorted_rows(
        run_sql(REPAIR_TRAINING_DAYS_SQL, data_dir).select(OUTPUT_COLUMNS)
    )


@pytest.mark.parametrize("tables", ["untidy_dir", "empty_dir"])
def test_writes_repaired_tables_unparseable_dates_and_format_report(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    expected_days = get_expected_days(data_dir)
    result_df = run_day_repair(
        spark, *table_paths(data_dir, *PERIOD_TABLES), str(tmp_path)
    )
    assert result_df.columns == OUTPUT_COLUMNS
    assert_same_rows(result_df, expected_days)

    unparseable_df, report_df = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("unreadable_days", "day_formats")
    )
    assert_same_rows(
        unparseable_df,
        [
            (origin, key, raw)
            for origin, key, raw, name, _ in expected_days
            if name == "unreadable"
        ],
    )
    format_counts = Counter((origin, name) for origin, _, _, name, _ in expected_days)
    assert report_df.dtypes == [
        ("origin", "string"),
        ("day_format", "string"),
        ("n_rows", "bigint"),
    ]
    assert_same_rows(
        report_df, [(*group, n_rows) for group, n_rows in format_counts.items()]
    )

    raw_to_repaired = {raw: day for _, _, raw, _, day in expected_days}
    for name in PERIOD_TABLES:
        sessions = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        expected = [
            (row | {"training_day": raw_to_repaired[row["training_day"]]}).values()
            for row in sessions
        ]
        assert_same_rows(spark.read.parquet(f"{tmp_path}/{name}.parquet"), expected)


def test_format_report_and_unparseable_dates_avoid_full_scan(
    spark, untidy_dir, tmp_path
):
    paths = table_paths(untidy_dir, *PERIOD_TABLES)
    expected_days = get_expected_days(untidy_dir)
    rows_scanned = measure_rows_scanned(
        spark, lambda: run_day_repair(spark, *paths, str(tmp_path)).collect()
    )

    # Allow three reads per session: to list, rewrite and return it. The report is built from a single row.
    assert (
        0
        < rows_scanned
        <= 3 * len(expected_days)
        + sum(name == "unreadable" for *_, name, _ in expected_days)
        + 1
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_tables_can_be_repaired_in_place(spark, untidy_dir, tmp_path):
    paths = table_paths(str(tmp_path), *PERIOD_TABLES)
    for source, path in zip(table_paths(untidy_dir, *PERIOD_TABLES), paths):
        spark.read.parquet(source).write.parquet(path)
    assert_same_rows(
        run_day_repair(spark, *paths, str(tmp_path)), get_expected_days(untidy_dir)
    )


@pytest.mark.parametrize("count", [0, 2])
def test_duplicate_date_formats_are_counted_once(spark, tmp_path, count):
    table(
        spark, "id int, training_day string", [(None, "2024-03-05")] * count
    ).createOrReplaceTempView("to_repair")
    run_day_repair(
        spark,
        *["table:to_repair"] * 3,
        str(tmp_path),
        [ISO_DATE_FORMAT, ISO_DATE_FORMAT],
    )
    expected = [
        (origin, ISO_DATE_FORMAT, count)
        for origin in ("prior", "train", "test")
        if count
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/day_formats"), expected)
