"""Test CSV reading and writing. The edge-case and malformed text is synthetic."""

import csv
from datetime import datetime, timezone
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sproutcast.functions.csv_fields import MISSING_TOKENS, is_well_quoted, split_fields
from sproutcast.plans.deliver import export_scores
from sproutcast.sources.csv_files import read_csv_with_schema, write_csv
from sproutcast.sources.tables import read_input
from tests.made_up import csv_line
from tests.support import (
    assert_same_rows,
    eval_column_function,
    collect_sorted_rows,
    table,
)

SPECIAL_CHAR_TEXT = st.text(alphabet=',"\\ \t\r\n#a\x00é🐄\ufeff\u2028', max_size=6)


def read_output_rows(directory: Path) -> list[dict]:
    return [
        row
        for part in sorted(directory.glob("*.csv"))
        for row in csv.DictReader(part.read_text().splitlines())
    ]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(SPECIAL_CHAR_TEXT, SPECIAL_CHAR_TEXT | st.none()),
        min_size=100,
        max_size=150,
    )
)
def test_round_trip_changes_only_missing_tokens(spark, tmp_path_factory, pairs):
    timestamp = datetime(2024, 11, 3, 8, 30, 0, 123456, tzinfo=timezone.utc)
    rows = [
        (first, timestamp, last)
        for first, last in [*pairs, ("NA", "x" * 100_000), (" NA", "")]
    ]
    source_df = table(spark, "first string, at timestamp, last string", rows)
    output_dir = str(tmp_path_factory.mktemp("csv"))
    write_csv(source_df, output_dir)
    expected = [
        [None if value in MISSING_TOKENS else value for value in row] for row in rows
    ]
    assert_same_rows(
        read_csv_with_schema(spark, output_dir, source_df.schema), expected
    )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(SPECIAL_CHAR_TEXT, min_size=2, max_size=4), min_size=60, max_size=80
    )
)
def test_split_fields_parses_python_csv_writer_output(spark, records):
    lines = [csv_line(record) for record in records]
    assert all(eval_column_function(spark, is_well_quoted, "string", lines))
    assert eval_column_function(spark, split_fields, "string", lines) == records


def test_malformed_quotes_are_detected_regardless_of_line_length(spark):
    long_field = '"' + 'a""' * 100_000
    lines = [
        'a,"b',
        'a,"b"c',
        'a,b"c',
        'a, "b"',
        long_field,
        long_field + '"',
        "a," * 100_000,
    ]
    assert (
        eval_column_function(spark, is_well_quoted, "string", lines)
        == [False] * 5 + [True] * 2
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_input_normalizes_column_names_and_infers_types_from_all_rows(
    spark, tmp_path, line_end
):
    lines = [
        '" ID ",herd ,acres,day,empty',
        "007,NA,1,2024-01-01,",
        '2,3,2.5,"x, ""y""",null',
    ]
    (tmp_path / "in.csv").write_bytes(line_end.join(lines).encode())
    sessions = read_input(spark, str(tmp_path))
    assert dict(sessions.dtypes) == dict(
        id="string", herd="bigint", acres="double", day="string", empty="double"
    )
    assert collect_sorted_rows(sessions) == [
        ("007", None, 1.0, "2024-01-01", None),
        ("2", 3, 2.5, 'x, "y"', None),
    ]


@pytest.mark.parametrize(
    "topic, splittable", [("hay, bees", True), ("hay,\nbees", False)]
)
def test_large_file_is_split_unless_records_are_multiline(
    spark, configure, tmp_path, topic, splittable
):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    (tmp_path / "in.csv").write_text(
        "ID,topics\n" + "".join(f'{n},"{topic}"\n' for n in range(500))
    )
    sessions = read_input(spark, str(tmp_path / "in.csv"))
    assert collect_sorted_rows(sessions) == collect_sorted_rows(
        (str(n), topic) for n in range(500)
    )
    assert (len(sessions.inputFiles()) > 1) == splittable


def test_read_input_accepts_catalog_table(spark):
    table(spark, "` ID` string", [("a",)]).createOrReplaceTempView("made_up_sessions")
    assert read_input(spark, "table:made_up_sessions").columns == ["id"]


def test_rerun_overwrites_export_and_archives_previous_output(spark, tmp_path):
    schema = "id string, target_07_auc double, target_07_logloss double"
    export_scores(table(spark, schema, [("old", 0.1, 0.1)]), str(tmp_path))
    export_scores(
        table(spark, schema, [("b", 0.5, 0.5), ("a", None, None)]),
        str(tmp_path),
        single_file=True,
    )
    assert read_output_rows(tmp_path) == [
        {"ID": "a", "Target_07_AUC": "", "Target_07_LogLoss": ""},
        {"ID": "b", "Target_07_AUC": "0.5", "Target_07_LogLoss": "0.5"},
    ]
    assert read_input(spark, str(tmp_path)).count() == 2
    (archive_dir,) = (tmp_path / "_replaced").iterdir()
    assert [row["ID"] for row in read_output_rows(archive_dir)] == ["old"]


def test_write_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


@pytest.mark.parametrize("name", ["folder", "file.csv"])
def test_failed_rerun_preserves_previous_output(spark, tmp_path, name):
    write_csv(spark.range(2), str(tmp_path / name))
    with pytest.raises(Exception, match="made-up stop"):
        write_csv(
            spark.range(4).selectExpr(
                "if(id = 3, raise_error('made-up stop'), id) AS id"
            ),
            str(tmp_path / name),
        )
    assert collect_sorted_rows(read_input(spark, str(tmp_path / name))) == [
        ("0",),
        ("1",),
    ]


def test_large_partition_is_read_back_as_multiple_partitions(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", "1MB")
    source_df = spark.range(450_000, numPartitions=1).withColumn(
        "text", F.lit("two\nlines")
    )
    write_csv(source_df, str(tmp_path / "folder"))
    loaded_df = read_csv_with_schema(
        spark, str(tmp_path / "folder"), source_df.schema
    ).where(F.col("text") == "two\nlines")
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            loaded_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 450_000 and max(partition_sizes) <= 200_000

    write_csv(source_df, str(tmp_path / "single"), single_file=True)
    assert len(list((tmp_path / "single").glob("*.csv"))) == 1
