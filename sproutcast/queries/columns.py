"""Individual column preprocessing steps, for inspecting which columns are used as model features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutcast.operators.columns import ColumnRoleRules, fill_missing
from sproutcast.operators.features import (
    TOPIC_COUNT,
    WEEKDAY,
    InputLayout,
    add_weekday_and_topic_count,
)
from sproutcast.queries import sql_parts as sql
from sproutcast.queries.quality import TRAINING_TABLES
from sproutcast.relational.reshape import union_with_tag
from sproutcast.schema import ID
from sproutcast.sources.tables import load_sessions, load_table, load_tables


def _select_pilot_columns(spark: SparkSession, data_dir: str, *roles: str) -> DataFrame:
    return ColumnRoleRules().select(
        load_table(spark, data_dir, "pilot_train_sessions"), "id", *roles
    )


def stack_with_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the train and test sessions, tagged by ``origin``. Labels are null for test sessions."""
    return load_sessions(spark, data_dir)


STACK_WITH_ORIGIN_SQL = f"SELECT * FROM {sql.SESSIONS}"


def select_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the id, fold group, label and attribute columns of the training sessions."""
    train = load_table(spark, data_dir, "train_sessions")
    return ColumnRoleRules().select(
        train, "id", "fold_group", "label", "categorical", "numeric"
    )


SELECT_ROLES_SQL = "SELECT * EXCLUDE (training_day, topics_list, has_second_training, updated_at) FROM train_sessions"


def resolve_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the topic and day columns in both input layouts and derive the topic count and weekday.

    The weekday is null if the table has no day column.
    """

    def add_derived_columns(sessions: DataFrame) -> DataFrame:
        layout = InputLayout.of(sessions)
        return add_weekday_and_topic_count(
            sessions, layout.day, layout.text
        ).withColumn("topic_column", F.lit(layout.text))

    tables = dict(
        zip(
            TRAINING_TABLES,
            map(add_derived_columns, load_tables(spark, data_dir, *TRAINING_TABLES)),
        )
    )
    return union_with_tag(tables, "table_name").select(
        "table_name", ID, "topic_column", TOPIC_COUNT, WEEKDAY
    )


RESOLVE_COLUMNS_SQL = f"""
SELECT 'train_sessions' AS table_name, id, 'topics_list' AS topic_column, {sql.TOPIC_COUNT} AS topic_count,
    {sql.WEEKDAY} AS training_day_of_week
FROM train_sessions
UNION ALL SELECT 'pilot_train_sessions', id, 'topics', {sql.TOPIC_COUNT}, NULL
FROM (SELECT id, topics AS topics_list FROM pilot_train_sessions)
"""


def select_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the pilot sessions' id and the categorical columns to be label-encoded."""
    return _select_pilot_columns(spark, data_dir, "categorical")


SELECT_CATEGORICALS_SQL = """
SELECT id, gender, registration, age, group_name, county, subcounty, ward, trainer, value_chain
FROM pilot_train_sessions
"""


def drop_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the pilot sessions' farmer, label, raw text and date columns, and any unavailable at prediction time."""
    return _select_pilot_columns(spark, data_dir, "categorical", "numeric")


DROP_LEAKAGE_SQL = """
SELECT id, gender, registration, age, group_name, belong_to_cooperative, county, subcounty, ward, trainer,
    value_chain, herd_size
FROM pilot_train_sessions
"""


def fill_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pilot sessions' numeric attributes with missing values replaced by the sentinel -999."""
    numeric_features = _select_pilot_columns(spark, data_dir, "numeric")
    return fill_missing(numeric_features, numeric_features.drop(ID).columns)


FILL_SENTINEL_SQL = f"""
SELECT id, {sql.expand_template("coalesce(@, -999) AS @", ["belong_to_cooperative", "herd_size"])} FROM pilot_train_sessions
"""
