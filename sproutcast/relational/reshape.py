"""Union and unpivot helpers that let a single job process multiple tables or horizons."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutcast.functions.names import named
from sproutcast.schema import ORIGIN


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name.

    Missing columns are filled with null. A column that is a string in any input is cast to string in all of them;
    otherwise Spark would try to coerce the strings to numbers.
    """
    dfs = list(dfs)
    str_cols = {name for df in dfs for name, dtype in df.dtypes if dtype == "string"}

    def align_types(df: DataFrame) -> DataFrame:
        casts = {
            name: named(name).cast("string")
            for name, dtype in df.dtypes
            if name in str_cols and dtype != "string"
        }
        return df.withColumns(casts) if casts else df

    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        map(align_types, dfs),
    )


def union_with_tag(dfs: Mapping[str, DataFrame], tag_col: str = ORIGIN) -> DataFrame:
    """Union the named DataFrames, prepending a ``tag_col`` column with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def filter_by_tag(tagged_df: DataFrame, name: str, tag_col: str = ORIGIN) -> DataFrame:
    """Return the rows that ``union_with_tag`` tagged with ``name``, dropping the tag column."""
    return tagged_df.where(F.col(tag_col) == name).drop(tag_col)


def explode_variants(variants: Iterable[Mapping[str, Any]]) -> Column:
    """Build a generator for ``select`` that emits one row per variant. Each maps the same column names to values."""
    variants = list(variants)
    names = {name: F.lit(name) for name in variants[0]}
    struct_args = (
        [arg for name in names for arg in (names[name], F.lit(variant[name]))]
        for variant in variants
    )
    return F.inline(F.array(*(F.named_struct(*args) for args in struct_args)))


def pushdown_barrier(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator so that predicate pushdown does not duplicate its computation."""
    return F.explode(F.array(expr))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a small DataFrame from literal rows, built in the JVM."""
    return spark.range(1, numPartitions=1).select(explode_variants(rows))


def fill_missing_keys(
    df: DataFrame, key: str, values: Iterable[Any], count_cols: Sequence[str] = ()
) -> DataFrame:
    """Add rows to a small report for missing ``values`` of ``key``, with 0 in ``count_cols`` and null elsewhere."""
    expected_keys_df = create_literal_df(
        df.sparkSession, ({key: value} for value in values)
    )
    joined_df = expected_keys_df.join(df, key, "left")
    return joined_df.fillna(0, list(count_cols)) if count_cols else joined_df
