"""Read and write CSV files with headers, the format used for session input and score output."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sproutcast.functions.csv_fields import FIELD_TYPES, null_if_missing, type_rank
from sproutcast.functions.names import named
from sproutcast.runtime.scratch import stage
from sproutcast.sources.outputs import write_file, write_folder

# Spark's defaults would escape quotes with a backslash, trim whitespace and truncate timestamps to milliseconds.
DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}

# Files that may contain quoted line breaks are not splittable, so one task has to read each file in full.
MAX_ROWS_PER_FILE = 200_000

_SPARK_TYPES = {
    "empty": "double",
    "integer": "bigint",
    "double": "double",
    "string": "string",
}


def write_csv(
    df: DataFrame, path: str, single_file: bool = False, separator: str = ","
) -> None:
    """Write a folder of CSV files with headers and no index column, replacing any previous output.

    A ``path`` ending in ``.csv`` is written as a single file with that exact name, while ``single_file`` writes a
    folder with one part file. Both move the result to a single partition, so use them only for small outputs.
    Otherwise each file is limited to ``MAX_ROWS_PER_FILE`` rows.
    """
    is_file = path.lower().endswith(".csv")
    single_partition = single_file or is_file
    df = (
        df.repartition(1).sortWithinPartitions(named(df.columns[0]))
        if single_partition
        else df
    )
    options = DIALECT | {
        "sep": separator,
        "maxRecordsPerFile": 0 if single_partition else MAX_ROWS_PER_FILE,
    }
    (write_file if is_file else write_folder)(df, path, "csv", **options)


def read_csv_with_schema(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the output of ``write_csv``. Values round-trip unchanged, except that missing-value tokens become null."""
    return _nullify_missing_tokens(
        spark.read.options(**DIALECT, multiLine=True, lineSep="\n").csv(path, schema)
    )


def read_csv(
    spark: SparkSession, path: str, keep_as_text: Collection[str] = ()
) -> DataFrame:
    """Read CSV files with the same header, trimming column names and inferring types from all values.

    Spark's schema inference would treat a numeric column as a string because of a single ``NA``. The files are parsed
    once, however often the result is read, and are read in splits unless they contain quoted line breaks.
    """
    raw_df = spark.read.options(
        **DIALECT, multiLine=_has_quoted_line_break(spark, path), enforceSchema=False
    ).csv(path)
    staged_df = stage(_nullify_missing_tokens(strip_column_names(raw_df)), "csv")
    dtypes = infer_types(staged_df.drop(*keep_as_text))
    return staged_df.withColumns(
        {name: named(name).cast(dtype) for name, dtype in dtypes.items()}
    )


def _has_quoted_line_break(spark: SparkSession, path: str) -> bool:
    """Return whether any line has an odd number of quotes, meaning that a field spans multiple lines."""
    n_quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"')))
    return not spark.read.text(path).where(n_quotes.bitwiseAND(1) == 1).isEmpty()


def strip_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.strip() for name in df.columns))


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest Spark type that fits every value of each string column, in a single scan."""
    if not df.columns:
        return {}
    field = F.col("field")
    rank = type_rank(field)
    overflows = (rank == FIELD_TYPES.index("integer")) & field.try_cast(
        "bigint"
    ).isNull()
    max_rank = F.max(F.when(overflows, FIELD_TYPES.index("string")).otherwise(rank))
    ranks = dict(
        df.unpivot([], None, "name", "field").groupBy("name").agg(max_rank).collect()
    )
    return {name: _SPARK_TYPES[FIELD_TYPES[ranks.get(name, 0)]] for name in df.columns}


def _nullify_missing_tokens(df: DataFrame) -> DataFrame:
    str_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns({name: null_if_missing(named(name)) for name in str_cols})
