"""Parse uploaded CSV files with differing headers line by line, so a malformed line does not affect the others.

The operators take a DataFrame of lines: ``file_name``, 1-based ``line_no``, ``line_text`` and ``uploaded_at``.
Line 1 is the header and there are no multiline records. The input may contain duplicate lines.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sproutcast.functions.csv_fields import (
    FIELD_TYPES,
    is_well_quoted,
    null_if_missing,
    parse_flag,
    split_fields,
    type_rank,
)
from sproutcast.functions.names import build_named_expressions
from sproutcast.functions.text import strip
from sproutcast.relational.lookups import LookupTable, join_lookups
from sproutcast.relational.reshape import pushdown_barrier, union_all
from sproutcast.runtime.scratch import stage
from sproutcast.schema import (
    FLAG_COLUMNS,
    ID,
    SESSION_SCHEMA,
    TOPIC_COLUMNS,
    UPDATED_AT,
)
from sproutcast.sources.tables import CSV_GLOB, CSV_ID

LINE_KEY = ("file_name", "line_no")
RECORD_COLUMNS = tuple(name for name in SESSION_SCHEMA.names if name != UPDATED_AT)

# Accepted header names per session column, in priority order. Other columns are matched by their own name.
_HEADER_ALIASES = {ID: (CSV_ID, ID), TOPIC_COLUMNS[0]: TOPIC_COLUMNS}


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a folder of CSV files as one row per line. ``uploaded_at`` is the file's modification time.

    Large files are read in splits. Lines are numbered within each split, and only the per-split line counts
    are shuffled to compute their offsets within the file.
    """
    raw_df = spark.read.text(input_dir, pathGlobFilter=CSV_GLOB).select(
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line_text"),
        F.col("_metadata.file_modification_time").alias("uploaded_at"),
    )
    raw_df = stage(raw_df, "lines")
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets_df = (
        raw_df.groupBy("file_name", "split")
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(
            "file_name",
            "split",
            (cumulative_lines - F.col("last_serial")).alias("shift"),
        )
    )
    lookup = LookupTable.build(offsets_df).lookup(
        {key: F.col(key) for key in ("file_name", "split")}, {"shift": "shift"}
    )
    joined_df = join_lookups(raw_df, [lookup], spread_by=["serial"])
    return joined_df.selectExpr(
        "file_name", "serial + shift AS line_no", "line_text", "uploaded_at"
    )


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with its header's ``raw_names`` and whitespace-stripped ``names``."""
    return (
        lines_df.where(F.col("line_no") == 1)
        .select("file_name", "line_text")
        .distinct()
        .select("file_name", split_fields(F.col("line_text")).alias("raw_names"))
        .withColumn("names", F.transform("raw_names", strip))
    )


def _header_position(column: str) -> Column:
    """Return the 1-based position of a session column in a file's header, or null if it is absent."""
    positions = (
        F.nullifzero(F.array_position("names", name))
        for name in _HEADER_ALIASES.get(column, [column])
    )
    return F.coalesce(*positions).cast("int")


def _split_data_lines(lines_df: DataFrame, headers: LookupTable) -> DataFrame:
    """Join non-empty data lines to ``headers`` by file and split them into ``fields`` (null if quoting is invalid)."""
    text = F.col("line_text")
    header_cols = {name: name for name in headers.rows.columns if name != "file_name"}
    header_lookup = headers.lookup({"file_name": F.col("file_name")}, header_cols)
    data_df = lines_df.where("line_no > 1 AND line_text <> ''")
    fields = F.when(is_well_quoted(text), split_fields(text))
    return join_lookups(data_df, [header_lookup], spread_by=["line_no"]).withColumn(
        "fields", fields
    )


def header_columns(lines_df: DataFrame) -> DataFrame:
    """Return one row per file and header field with its position, raw and cleaned names, and topic text flag."""
    column_no = F.col("place") + 1
    return (
        _parse_headers(lines_df)
        .withColumn("topic_no", _header_position(TOPIC_COLUMNS[0]))
        .select("*", F.posexplode("names").alias("place", "column_name"))
        .select(
            "file_name",
            column_no.alias("column_no"),
            F.element_at("raw_names", column_no).alias("raw_name"),
            "column_name",
            column_no.eqNullSafe(F.col("topic_no")).alias("is_topic_text"),
        )
    )


def column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type and count present and missing values for each file and column.

    Lines with invalid quoting or a different field count than their header are ignored.
    """
    headers = LookupTable.build(_parse_headers(lines_df).select("file_name", "names"))
    # Deduplicate only after reducing each line to its field types, to keep the shuffle small.
    type_ranks_df = (
        _split_data_lines(lines_df, headers)
        .withColumn(
            "usable",
            pushdown_barrier(F.expr("if(size(fields) = size(names), fields, NULL)")),
        )
        .select(
            *LINE_KEY,
            F.transform("usable", type_rank).cast("array<tinyint>").alias("ranks"),
        )
        .distinct()
        .select("file_name", F.posexplode("ranks").alias("place", "rank"))
    )
    columns_df = headers.rows.select(
        "file_name", F.posexplode("names").alias("place", "column_name")
    )
    empty_rank = FIELD_TYPES.index("empty")
    agg_exprs = build_named_expressions(
        column_name="max(column_name)",
        inferred_type=f"array{FIELD_TYPES}[coalesce(max(rank), {empty_rank})]",
        n_present=f"sum(if(rank <> {empty_rank}, count, 0))",
        n_missing=f"sum(if(rank = {empty_rank}, count, 0))",
    )
    type_counts_df = type_ranks_df.groupBy("file_name", "place", "rank").count()
    return (
        union_all([columns_df, type_counts_df])
        .groupBy("file_name", "place")
        .agg(*agg_exprs)
        .drop("place")
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each non-empty data line into typed session columns, with a rejection ``reason`` if it is invalid.

    Columns are matched by name per file: missing ones are null and extra ones are ignored. The reason is
    the first that applies of ``bad_quotes``, ``field_count`` and ``bad_flag``. Duplicate lines are kept, because
    the target tables deduplicate by key.
    """
    layouts_df = _parse_headers(lines_df).select(
        "file_name",
        F.size("names").alias("width"),
        F.array(*map(_header_position, RECORD_COLUMNS)).alias("places"),
    )
    raw_values = F.transform(
        "places", lambda position: null_if_missing(F.try_element_at("fields", position))
    )
    has_bad_flag = F.exists(
        F.array(*FLAG_COLUMNS),
        lambda text: text.isNotNull() & parse_flag(text).isNull(),
    )
    reason = (
        F.when(F.isnull("fields"), "bad_quotes")
        .when(~F.equal_null(F.size("fields"), "width"), "field_count")
        .when(has_bad_flag, "bad_flag")
    )
    return (
        _split_data_lines(lines_df, LookupTable.build(layouts_df))
        .withColumn("texts", raw_values)
        .selectExpr(
            "*", *(f"texts[{i}] AS {name}" for i, name in enumerate(RECORD_COLUMNS))
        )
        .withColumn("reason", pushdown_barrier(reason))
        .withColumns({name: parse_flag(F.col(name)) for name in FLAG_COLUMNS})
        .select(*LINE_KEY, *RECORD_COLUMNS, "uploaded_at", "reason", "line_text")
    )


def get_valid_sessions(parsed_df: DataFrame) -> DataFrame:
    """Return the valid, typed sessions from the output of ``parse_lines``."""
    return parsed_df.where("reason IS NULL").select(
        *LINE_KEY, *RECORD_COLUMNS, "uploaded_at"
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the distinct lines rejected by ``parse_lines``, which must be resubmitted."""
    return (
        parsed_df.where("reason IS NOT NULL")
        .select(*LINE_KEY, "reason", "line_text", "uploaded_at")
        .distinct()
    )
