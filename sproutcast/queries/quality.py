"""Data quality checks to run on the labelled tables before training."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from sproutcast.operators import validation
from sproutcast.operators.columns import cast_labels
from sproutcast.queries import sql_parts as sql
from sproutcast.relational.reshape import union_with_tag
from sproutcast.schema import ID, LABELS
from sproutcast.sources.tables import load_table, load_tables

TRAINING_TABLES = ("train_sessions", "pilot_train_sessions")
LABELLED_TABLES = ("prior_sessions", *TRAINING_TABLES)


def _run_check_per_table(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    check: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    return union_with_tag(
        dict(zip(names, map(check, load_tables(spark, data_dir, *names)))), "table_name"
    )


def label_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid ids and labels in each labelled table and report whether it is usable for training."""
    return _run_check_per_table(
        spark, data_dir, LABELLED_TABLES, validation.check_labels
    )


LABEL_VALIDATION_SQL = sql.expand_template(
    f"""
    SELECT *, null_ids + surplus_ids + bad_labels = 0 AS trainable FROM (
        WITH labelled AS (SELECT id, {sql.ADOPTED_07} AS x, {sql.ADOPTED_90} AS y, {sql.ADOPTED_120} AS z FROM @)
        SELECT '@' AS table_name, count(*) AS n_rows, count(*) - count(id) AS null_ids,
            count(id) - count(DISTINCT id) AS surplus_ids,
            count(*) - count(*) FILTER (x IN (0, 1) AND y IN (0, 1) AND z IN (0, 1)) AS bad_labels,
            count(*) FILTER (x = 1 AND y = 0 OR x = 1 AND z = 0 OR y = 1 AND z = 0) AS not_cumulative,
            (SELECT count(id) FROM (SELECT id FROM (SELECT DISTINCT * FROM labelled) GROUP BY id HAVING count(*) > 1))
                AS conflicting_ids
        FROM labelled
    )
    """,
    LABELLED_TABLES,
    "UNION ALL",
)


def cast_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the labels of both training tables to integers. Evaluation fails if a label is not 0 or 1."""
    return _run_check_per_table(
        spark, data_dir, TRAINING_TABLES, lambda df: cast_labels(df).select(ID, *LABELS)
    )


CAST_LABEL_SQL = sql.expand_template(
    " SELECT '@' AS table_name, id, COLUMNS('^adopted_') FROM @ ",
    TRAINING_TABLES,
    "UNION ALL",
)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance of every labelled table at each horizon."""
    return _run_check_per_table(
        spark, data_dir, LABELLED_TABLES, validation.class_balance
    )


SPLIT_SUMMARY_SQL = sql.expand_template(
    f"""
    SELECT '@' AS table_name, horizon, count(is_row) AS n_rows, count({sql.LABEL}) AS labelled,
        count(*) FILTER ({sql.LABEL} = 1) AS positives,
        avg({sql.LABEL}) AS pos_rate, 100 * avg({sql.LABEL}) AS adoption_percent
    FROM {sql.HORIZONS} LEFT JOIN (SELECT *, true AS is_row FROM @) ON true GROUP BY horizon
    """,
    LABELLED_TABLES,
    "UNION ALL",
)


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training column's role in feature engineering, with its null and distinct counts."""
    return _run_check_per_table(
        spark, data_dir, TRAINING_TABLES, validation.describe_columns
    )


COLUMN_ROLES_SQL = sql.expand_template(
    r"""
    SELECT '@' AS table_name, column_name,
        CASE
            WHEN column_name = 'id' THEN 'id'
            WHEN column_name = 'farmer_name' THEN 'fold_group'
            WHEN column_name LIKE 'adopted_within_%' THEN 'label'
            WHEN column_name IN ('topics_list', 'topics') THEN 'text'
            WHEN column_name = 'has_second_training' OR regexp_matches(column_name, 'day|date', 'i') THEN 'dropped'
            WHEN column_type = 'VARCHAR' THEN 'categorical'
            ELSE 'numeric'
        END AS column_role,
        n_null, n_distinct
    FROM (
        SELECT column_name, unnest(about) FROM (
            SELECT {
                column_type: typeof(any_value(COLUMNS(*))),
                n_null: count(*) - count(COLUMNS(*)),
                n_distinct: count(DISTINCT COLUMNS(*))
            } AS "\0"
            FROM @
        ) UNPIVOT (about FOR column_name IN (*))
    )
    """,
    TRAINING_TABLES,
    "UNION ALL",
)


def leakage_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate AUC of each numeric pilot column. A strength near 1 indicates target leakage."""
    return validation.screen_for_leakage(
        load_table(spark, data_dir, "pilot_train_sessions")
    )


_NUMBERS = [
    "belong_to_cooperative",
    "herd_size",
    "subsidy_candidate",
    "days_to_second_training",
    "has_second_training",
]
_COLUMNS_AS_SCORES = sql.expand_template(
    f"""
    SELECT '@' AS column_name, horizon, coalesce(@, -999)::DOUBLE AS score, {sql.LABEL} AS label
    FROM pilot_train_sessions, {sql.HORIZONS}
    """,
    _NUMBERS,
    "UNION ALL",
)
LEAKAGE_SCREEN_SQL = f"""
SELECT column_name, horizon, auc, greatest(auc, 1 - auc) AS strength
FROM (SELECT unnest({_NUMBERS}) AS column_name) CROSS JOIN {sql.HORIZONS}
LEFT JOIN {sql.metrics_sql(f"({_COLUMNS_AS_SCORES})", "column_name, horizon")} USING (column_name, horizon)
"""
