"""Session ingestion and export queries: raw upload parsing, CSV round trips and history upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutcast.functions.dates import day_of_week, parse_iso_date
from sproutcast.operators.columns import find_date_columns, parse_date_columns
from sproutcast.plans.ingest import run_history_upsert, run_ingest
from sproutcast.plans.repair import run_day_repair
from sproutcast.queries import sql_parts as sql
from sproutcast.relational.reshape import union_with_tag
from sproutcast.runtime.scratch import scratch_folder
from sproutcast.schema import (
    HORIZON_SCORE_SCHEMA,
    ID,
    ORIGIN,
    SESSION_SCHEMA,
    TRAINING_DAY,
)
from sproutcast.sources import uploads
from sproutcast.sources.csv_files import read_csv_with_schema, write_csv
from sproutcast.sources.tables import (
    PERIOD_TABLES,
    load_table,
    load_tables,
    table_paths,
)

# CSV field values that are treated as null.
MISSING_TOKENS_SQL = """(
    '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
)"""

_FLAGS = (
    "belong_to_cooperative",
    "has_second_training",
    sql.ADOPTED_07,
    sql.ADOPTED_90,
    sql.ADOPTED_120,
)
_FIELD = '"(?:[^"]|"")*"|[^",]*'
_LINES = f"""
lines AS (
    SELECT *, CASE WHEN regexp_full_match(',' || line_text, '(?:,(?:{_FIELD}))+') THEN [
        CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(',' || line_text, ',({_FIELD})', 1)
    ] END AS fields
    FROM (SELECT DISTINCT * FROM upload_lines)
),
headers AS (
    SELECT file_name, fields AS raw_names, [{sql.strip_sql("field")} FOR field IN fields] AS names
    FROM lines WHERE line_no = 1
),
records AS (
    SELECT *, [CASE WHEN field NOT IN {MISSING_TOKENS_SQL} THEN field END FOR field IN fields] AS texts
    FROM lines JOIN headers USING (file_name) WHERE line_no > 1 AND line_text <> ''
),
judged AS (
    SELECT *, CASE
        WHEN fields IS NULL THEN 'bad_quotes'
        WHEN len(fields) <> len(names) THEN 'field_count'
        WHEN {sql.expand_template("texts[list_position(names, '@')] NOT IN ('0', '1', '0.0', '1.0')", _FLAGS, " OR ")}
        THEN 'bad_flag'
    END AS reason
    FROM records
)"""


def _typed_field_sql(column: str) -> str:
    aliases = {"id": ("ID", "id"), "topics_list": ("topics_list", "topics")}.get(
        column, [column]
    )
    positions_sql = sql.expand_template("list_position(names, '@')", aliases)
    return f"texts[coalesce({positions_sql})]{'::DOUBLE::INT' if column in _FLAGS else ''} AS {column}"


_RECORD = ", ".join(map(_typed_field_sql, uploads.RECORD_COLUMNS))


def ingest_session_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploaded files into one typed table, excluding rejected lines, and return the stored rows."""
    (lines_path,) = table_paths(data_dir, "upload_lines")
    return run_ingest(spark, lines_path, scratch_folder(spark, "ingest")).drop(
        "uploaded_at"
    )


INGEST_SESSION_FILES_SQL = f"WITH {_LINES} SELECT file_name, line_no, {_RECORD} FROM judged WHERE reason IS NULL"


def rejected_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected upload lines with the rejection reason, so that field teams can resubmit them."""
    return uploads.get_rejected_lines(
        uploads.parse_lines(load_table(spark, data_dir, "upload_lines"))
    ).drop("uploaded_at")


REJECTED_UPLOAD_LINES_SQL = f"""
WITH {_LINES} SELECT file_name, line_no, reason, line_text FROM judged WHERE reason IS NOT NULL
"""


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uploaded file's raw and normalized column names, flagging the topic text column."""
    return uploads.header_columns(load_table(spark, data_dir, "upload_lines"))


NORMALIZE_HEADERS_SQL = f"""
WITH {_LINES}
SELECT file_name, column_no::INT AS column_no, raw_names[column_no] AS raw_name, names[column_no] AS column_name,
    names[column_no] = if(list_contains(names, 'topics_list'), 'topics_list', 'topics') AS is_topic_text
FROM (SELECT *, generate_subscripts(names, 1) AS column_no FROM headers)
"""


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each uploaded column's type from all non-missing values, so an ``NA`` does not force a string type."""
    return uploads.column_types(load_table(spark, data_dir, "upload_lines"))


INFER_COLUMN_TYPES_SQL = rf"""
WITH {_LINES}
SELECT file_name, column_name,
    CASE
        WHEN count(text) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(text, '[+-]?[0-9]+')) THEN 'integer'
        WHEN bool_and(regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(text) AS n_present, count(line_no) - count(text) AS n_missing
FROM (SELECT file_name, unnest(names) AS column_name FROM headers)
LEFT JOIN (
    SELECT file_name, line_no, unnest(names) AS column_name, unnest(texts) AS text
    FROM records WHERE len(fields) = len(names)
) USING (file_name, column_name)
GROUP BY ALL
"""


def history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected sessions from the uploads into the stored history, keeping one row per id."""
    prior_path, lines_path = table_paths(data_dir, "prior_sessions", "upload_lines")
    return run_history_upsert(
        spark, prior_path, lines_path, scratch_folder(spark, "history")
    )


GREATEST_SESSION_FIRST_SQL = sql.expand_template(
    "@ DESC NULLS LAST", SESSION_SCHEMA.names
)
HISTORY_UPSERT_SQL = f"""
WITH {_LINES}
SELECT * EXCLUDE (file_name, line_no) FROM (
    SELECT *, 'stored' AS origin FROM prior_sessions
    UNION ALL BY NAME
    SELECT {_RECORD}, uploaded_at AS updated_at, 'upload' AS origin, file_name, line_no
    FROM judged WHERE reason IS NULL
)
WHERE id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY id ORDER BY updated_at DESC, origin DESC, file_name DESC, line_no DESC, {GREATEST_SESSION_FIRST_SQL}
)
"""


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history to CSV and read it back. Missing-value tokens become null; other values are unchanged."""
    export_dir = scratch_folder(spark, "export")
    write_csv(
        load_table(spark, data_dir, "prior_sessions").select(*SESSION_SCHEMA.names),
        export_dir,
    )
    return read_csv_with_schema(spark, export_dir, SESSION_SCHEMA)


_TEXTS = [name for name in uploads.RECORD_COLUMNS if name not in _FLAGS]
CSV_ROUND_TRIP_SQL = f"""
SELECT * REPLACE ({sql.expand_template(f"CASE WHEN @ NOT IN {MISSING_TOKENS_SQL} THEN @ END AS @", _TEXTS)}) FROM prior_sessions
"""


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the external model's scores to CSV with a header and read them back without loss of precision."""
    export_dir = scratch_folder(spark, "export")
    write_csv(
        load_table(spark, data_dir, "horizon_scores").select(
            *HORIZON_SCORE_SCHEMA.names
        ),
        export_dir,
    )
    return read_csv_with_schema(spark, export_dir, HORIZON_SCORE_SCHEMA)


CSV_SINK_SQL = "SELECT id, pred_07, pred_90, pred_120, scored_at FROM horizon_scores"


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the pilot sessions' date columns as UTC timestamps. Values in unsupported formats become null."""
    train, test = load_tables(
        spark, data_dir, "pilot_train_sessions", "pilot_test_sessions"
    )
    sessions = union_with_tag({"train": train, "test": test})
    return parse_date_columns(sessions).select(ORIGIN, ID, *find_date_columns(sessions))


_PARSED = ", ".join(
    f"CASE WHEN strftime(try_strptime(@, '{fmt}'), '{fmt}') = @ AND year(try_strptime(@, '{fmt}')) > 0 "
    f"THEN try_strptime(@, '{fmt}') END"
    for fmt in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%d/%m/%Y")
)
PARSE_DATES_SQL = f"""
SELECT origin, id, {sql.expand_template(f"coalesce({_PARSED}) AS @", ["first_training_date", "registration_date"])}
FROM (
    SELECT 'train' AS origin, * FROM pilot_train_sessions
    UNION ALL BY NAME SELECT 'test' AS origin, * FROM pilot_test_sessions
)
"""


def repair_training_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each training day to ``yyyy-MM-dd`` and return it with its raw value, format, weekday and month."""
    repaired = run_day_repair(
        spark, *table_paths(data_dir, *PERIOD_TABLES), scratch_folder(spark, "repair")
    )
    day = parse_iso_date(F.col(TRAINING_DAY))
    return repaired.withColumns(
        {"training_day_of_week": day_of_week(day), "month_no": F.month(day)}
    )


REPAIR_TRAINING_DAYS_SQL = f"""
SELECT origin, id, raw_day,
    CASE
        WHEN readings[1] IS NOT NULL THEN 'yyyy-MM-dd'
        WHEN readings[2] IS NOT NULL THEN 'yyyy-MM-dd HH:mm:ss'
        WHEN readings[3] IS NOT NULL THEN 'dd/MM/yyyy'
        WHEN raw_day <> '' THEN 'unreadable'
        ELSE 'missing'
    END AS day_format,
    strftime(day, '%Y-%m-%d') AS training_day, coalesce(isodow(day) - 1, -1)::INT AS training_day_of_week,
    month(day)::INT AS month_no
FROM (
    SELECT origin, id, training_day AS raw_day, [{sql.expand_template(_PARSED, ["training_day"])}] AS readings,
        coalesce(readings[1], readings[2], readings[3]) AS day
    FROM (SELECT 'prior' AS origin, * FROM prior_sessions UNION ALL BY NAME FROM {sql.SESSIONS})
)
"""
