"""Readers for input tables stored as Parquet, as CSV with a header row, or in the catalog."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutcast.functions.dates import ISO_DATE_FORMAT, normalize_date
from sproutcast.relational.reshape import union_with_tag
from sproutcast.runtime import files
from sproutcast.runtime.concurrency import run_concurrently
from sproutcast.schema import ENTITIES, ID, TOPIC_COLUMNS, TRAINING_DAY
from sproutcast.sources.csv_files import read_csv, strip_column_names

PERIOD_TABLES = ("prior_sessions", "train_sessions", "test_sessions")

CATALOG_PREFIX = "table:"

# Matches both compressed and uncompressed CSV files.
CSV_GLOB = "*.[cC][sS][vV]*"

# Name of the id column in CSV headers.
CSV_ID = "ID"

# Columns read as strings even if a file contains only digits in them, so that join keys match across files.
_TEXT_COLUMNS = (
    ID,
    CSV_ID,
    TRAINING_DAY,
    *TOPIC_COLUMNS,
    *(entity.column for entity in ENTITIES),
)


def table_paths(data_dir: str, *names: str) -> list[str]:
    """Return the Parquet paths of the named tables in ``data_dir``."""
    return [f"{data_dir}/{name}.parquet" for name in names]


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one table from ``data_dir``."""
    return spark.read.parquet(*table_paths(data_dir, name))


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Load several tables from ``data_dir``, listing their files concurrently."""
    return run_concurrently(
        spark, [partial(load_table, spark, data_dir, name) for name in names]
    )


def load_periods(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load the historical, training and test sessions from ``data_dir``."""
    return load_tables(spark, data_dir, *PERIOD_TABLES)


def load_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and union the training and test sessions, with ``origin`` set to ``train`` or ``test``."""
    train_df, test_df = load_tables(spark, data_dir, "train_sessions", "test_sessions")
    return union_with_tag({"train": train_df, "test": test_df})


def read_inputs(spark: SparkSession, *sources: str) -> list[DataFrame]:
    """Read several sources concurrently with ``read_input``."""
    return run_concurrently(
        spark, [partial(read_input, spark, source) for source in sources]
    )


def read_sessions(
    spark: SparkSession, sources: Sequence[str], date_formats: Sequence[str]
) -> list[DataFrame]:
    """Read the sources and normalize training days from ``date_formats`` to ``yyyy-MM-dd``, which operators expect."""
    dfs = read_inputs(spark, *sources)
    iso_date = normalize_date(F.col(TRAINING_DAY), date_formats)
    if list(date_formats) == [ISO_DATE_FORMAT]:
        return dfs
    return [
        (
            df.withColumn(TRAINING_DAY, iso_date)
            if (TRAINING_DAY, "string") in df.dtypes
            else df
        )
        for df in dfs
    ]


def read_input(spark: SparkSession, source: str) -> DataFrame:
    """Read a job's input, stripping whitespace from column names and renaming ``ID`` to ``id``.

    ``source`` is ``table:NAME`` for a catalog table, a ``.csv`` file or a folder of them, or a Parquet path.
    """
    if source.startswith(CATALOG_PREFIX):
        df = spark.table(source.removeprefix(CATALOG_PREFIX))
    elif is_csv(spark, source):
        df = read_csv(spark, source, keep_as_text=_TEXT_COLUMNS)
    else:
        df = spark.read.parquet(source)
    return strip_column_names(df).withColumnRenamed(CSV_ID, ID)


def is_csv(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a ``.csv`` file, optionally compressed, or a folder containing such files."""
    if path.startswith(CATALOG_PREFIX):
        return False
    if files.is_folder(spark, path):
        return files.count_glob_matches(spark, f"{path}/{CSV_GLOB}") > 0
    return ".csv" in path.rpartition("/")[2].lower()
