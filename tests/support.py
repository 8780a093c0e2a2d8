"""Shared test helpers: small DataFrames, order-independent comparisons and brute-force metrics."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def table(spark: SparkSession, schema: str | StructType, rows) -> DataFrame:
    """Create a small DataFrame from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def read_pandas_table(data_dir: str, name: str) -> pd.DataFrame:
    """Read a Parquet table into pandas without casting nullable integers to floats."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pandas(
        integer_object_nulls=True
    )


def eval_column_function(
    spark: SparkSession, function, data_type: str, values: list
) -> list:
    """Apply a column function to each value and return the results in input order."""
    input_df = table(spark, f"place int, value {data_type}", enumerate(values))
    results = dict(
        collect_sorted_rows(input_df.select("place", function(input_df.value)))
    )
    return [results[index] for index in range(len(values))]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def collect_sorted_rows(result) -> list[tuple]:
    """Collect a DataFrame, Arrow table or list as tuples, sorted by non-float columns and then by float columns."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    rows = [tuple(map(_normalize_value, row)) for row in result]
    float_indices = {
        index
        for row in rows
        for index, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for index, value in enumerate(row) if index not in float_indices
        ]
        return exact_values, [
            "" if row[index] is None else f"{row[index]:.8e}"
            for index in sorted(float_indices)
        ]

    return sorted(rows, key=sort_key)


def _values_match(left, right, tolerance: float) -> bool:
    if (
        left is None
        or right is None
        or not (isinstance(left, float) or isinstance(right, float))
    ):
        return left == right
    return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-18) or (
        math.isnan(left) and math.isnan(right)
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, comparing floats within a relative tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} instead of {expected_row}"


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with each table in the data directory registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(statement).arrow())


def assert_matches_sql(actual: pa.Table, statement: str, data_dir: str) -> None:
    """Assert that the column names, column types and rows match the SQL statement's result."""

    def get_column_types(arrow_table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition("[")[0])
            for field in arrow_table.schema
        ]

    expected = run_sql(statement, data_dir)
    assert get_column_types(actual) == get_column_types(
        expected
    ), f"{get_column_types(actual)} instead of {get_column_types(expected)}"
    assert_same_rows(actual, expected)


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


def mean_log_loss(labels, scores, positive_weight: float = 1) -> float:
    labels = np.asarray(labels)
    scores = np.clip(scores, 2.0**-52, 1 - 2.0**-52)
    losses = -np.where(labels == 1, np.log(scores), np.log1p(-scores))
    return float(np.average(losses, weights=np.where(labels == 1, positive_weight, 1)))
