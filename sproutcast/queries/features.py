"""Feature queries: weekday and topic count, label encoding, one-hot encoding, TF-IDF and the full feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutcast.functions.text import normalize_topics
from sproutcast.operators import drift, features
from sproutcast.operators.columns import require_topic_column
from sproutcast.operators.encoders import ValueCounts, fit_category_codes, one_hot
from sproutcast.operators.features import (
    TOPIC_COUNT,
    WEEKDAY,
    FeatureModel,
    InputLayout,
)
from sproutcast.operators.tfidf import Vocabulary
from sproutcast.queries import sql_parts as sql
from sproutcast.relational.lookups import LookupTable
from sproutcast.relational.reshape import filter_by_tag
from sproutcast.runtime.scratch import scratch_folder
from sproutcast.schema import BASELINE_ATTRIBUTES, ID, LABELS, ORIGIN, TRAINING_DAY
from sproutcast.sources.tables import (
    load_periods,
    load_sessions,
    load_table,
    load_tables,
)

_CATEGORICAL = (
    "gender",
    "registration",
    "age",
    "group_name",
    "county",
    "subcounty",
    "ward",
    "trainer",
)


def weekday_and_topic_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's weekday (-1 for a missing or invalid date), lowercased topic text and topic count."""
    sessions = load_sessions(spark, data_dir)
    topic_column = require_topic_column(sessions)
    enriched = features.add_weekday_and_topic_count(
        sessions, TRAINING_DAY, topic_column
    )
    return enriched.select(
        ORIGIN,
        ID,
        WEEKDAY,
        normalize_topics(F.col(topic_column)).alias("topic_text"),
        TOPIC_COUNT,
    )


WEEKDAY_AND_TOPIC_COUNT_SQL = f"""
SELECT origin, id, {sql.WEEKDAY} AS training_day_of_week, {sql.TOPIC_TEXT} AS topic_text,
    {sql.TOPIC_COUNT} AS topic_count
FROM {sql.SESSIONS}
"""


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's weekday, the only date-derived feature the models use."""
    return weekday_and_topic_count(spark, data_dir).select(ORIGIN, ID, WEEKDAY)


DAY_OF_WEEK_SQL = (
    f"SELECT origin, id, training_day_of_week FROM ({WEEKDAY_AND_TOPIC_COUNT_SQL})"
)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's normalized topic text, as passed to the tokenizer."""
    return weekday_and_topic_count(spark, data_dir).select(ORIGIN, ID, "topic_text")


NORMALIZE_TEXT_SQL = (
    f"SELECT origin, id, topic_text FROM ({WEEKDAY_AND_TOPIC_COUNT_SQL})"
)


def topic_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of topics in each session."""
    return weekday_and_topic_count(spark, data_dir).select(ORIGIN, ID, TOPIC_COUNT)


TOPIC_COUNT_SQL = f"SELECT origin, id, topic_count FROM ({WEEKDAY_AND_TOPIC_COUNT_SQL})"


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the category-to-integer mapping for each categorical feature on train and test combined."""
    sessions = load_sessions(spark, data_dir)
    return fit_category_codes(sessions, InputLayout.of(sessions).categorical)


LABEL_ENCODE_SQL = sql.expand_template(
    f"""
    SELECT '@' AS column_name, coalesce(@, 'nan') AS category,
        (row_number() OVER (ORDER BY category) - 1)::INT AS code, count(*) AS n_rows
    FROM {sql.SESSIONS} GROUP BY category
    """,
    _CATEGORICAL,
    "UNION ALL",
)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's baseline attributes with nulls imputed using the training set mode."""
    sessions = load_sessions(spark, data_dir).select(ORIGIN, ID, *BASELINE_ATTRIBUTES)
    return (
        ValueCounts.of(filter_by_tag(sessions, "train"), BASELINE_ATTRIBUTES)
        .imputer()
        .transform(sessions)
    )


_MODE = "SELECT @ FROM train_sessions WHERE @ IS NOT NULL GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1"
IMPUTE_MODE_SQL = f"""
SELECT origin, id, {sql.expand_template(f"coalesce(@, ({_MODE})) AS @", BASELINE_ATTRIBUTES)} FROM {sql.SESSIONS}
"""


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's active one-hot features, indexed by the categories seen in training."""
    sessions = load_sessions(spark, data_dir)
    counts = ValueCounts.of(filter_by_tag(sessions, "train"), BASELINE_ATTRIBUTES)
    imputer = counts.imputer()
    return one_hot(
        sessions,
        imputer,
        LookupTable.build(counts.indicators(imputer), "column_name"),
        [ORIGIN, ID],
    )


_SETTINGS = " UNION ALL ".join(
    f"""SELECT origin, id, '{name}' AS column_name, {name}::VARCHAR AS category,
        ({index}, dense_rank() OVER (ORDER BY {name})) AS place FROM filled WHERE {name} IS NOT NULL"""
    for index, name in enumerate(BASELINE_ATTRIBUTES)
)
ONE_HOT_ENCODE_SQL = f"""
WITH filled AS ({IMPUTE_MODE_SQL}), settings AS ({_SETTINGS})
SELECT origin, id, column_name, category, (dense_rank() OVER (ORDER BY place) - 1)::INT AS feature_index
FROM settings SEMI JOIN (FROM settings WHERE origin = 'train') USING (column_name, category)
"""


def _vocabulary_sql(documents: str) -> str:
    return f"""
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, occurrences, n_documents,
        ln((1 + (SELECT count(*) FROM {documents})) / (1 + n_documents)) + 1 AS idf
    FROM (
        SELECT term, count(*) AS occurrences, count(DISTINCT (origin, id)) AS n_documents
        FROM (SELECT origin, id, unnest({sql.TERMS}) AS term FROM {documents})
        GROUP BY term ORDER BY occurrences DESC, term LIMIT 50
    )"""


def _weights(documents: str) -> str:
    return f"""
    SELECT origin, id, term_index, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY origin, id)) AS weight
    FROM (
        SELECT origin, id, term_index, term, count(*) * any_value(idf) AS raw
        FROM (SELECT origin, id, unnest({sql.TERMS}) AS term FROM {sql.SESSIONS})
        JOIN ({_vocabulary_sql(documents)}) USING (term) GROUP BY ALL
    )"""


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent topic terms across train and test, with their inverse document frequencies."""
    sessions = load_sessions(spark, data_dir)
    return Vocabulary.fit(sessions, require_topic_column(sessions)).as_table(spark)


TFIDF_VOCABULARY_SQL = _vocabulary_sql(sql.SESSIONS)


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF weights in sparse form, with one row per session and term it contains."""
    sessions = load_sessions(spark, data_dir)
    topic_column = require_topic_column(sessions)
    return Vocabulary.fit(sessions, topic_column).sparse_weights(
        sessions, topic_column, [ORIGIN, ID]
    )


TFIDF_FEATURES_SQL = _weights(sql.SESSIONS)


def tfidf_saved_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a vocabulary on train only, save and reload it, then compute TF-IDF weights for the test sessions."""
    train, test = load_tables(spark, data_dir, "train_sessions", "test_sessions")
    path = f"{scratch_folder(spark, 'vocabulary')}/vocabulary.json"
    Vocabulary.fit(train, require_topic_column(train)).save(spark, path)
    return Vocabulary.load(spark, path).sparse_weights(
        test, require_topic_column(test), [ID]
    )


_TRAIN = "(SELECT 'train' AS origin, * FROM train_sessions)"
TFIDF_SAVED_TRANSFORM_SQL = (
    f"SELECT * EXCLUDE (origin) FROM ({_weights(_TRAIN)}) WHERE origin = 'test'"
)


def attach_feature_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``tfidf_features`` as 50 dense, zero-filled columns for the tree models."""
    sessions = load_sessions(spark, data_dir)
    topic_column = require_topic_column(sessions)
    return Vocabulary.fit(sessions, topic_column).dense_weights(
        sessions, topic_column, [ORIGIN, ID]
    )


ATTACH_FEATURE_BLOCK_SQL = f"""
SELECT origin, id, {sql.expand_template("coalesce(max(weight) FILTER (term_index = @), 0) AS tfidf_@", range(50))}
FROM {sql.SESSIONS} LEFT JOIN ({TFIDF_FEATURES_SQL}) USING (origin, id) GROUP BY origin, id
"""


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the numeric feature table for the tree models, with each session's origin, id, farmer and labels."""
    return features.build_features(*load_periods(spark, data_dir))


_CODE = (
    "SELECT code FROM codes WHERE column_name = '@' AND category = coalesce(@, 'nan')"
)
BUILD_FEATURES_SQL = f"""
WITH codes AS ({LABEL_ENCODE_SQL})
SELECT origin, id, farmer_name, COLUMNS('^adopted_'), gender, registration, age, group_name,
    coalesce(belong_to_cooperative, -999)::DOUBLE AS belong_to_cooperative, county, subcounty, ward, trainer,
    farmer_prior_count, coalesce(COLUMNS('_rate$'), -999),
    {sql.WEEKDAY} AS training_day_of_week, {sql.TOPIC_COUNT} AS topic_count, COLUMNS('^tfidf_')
FROM (SELECT * REPLACE ({sql.expand_template(f"({_CODE}) AS @", _CATEGORICAL)}) FROM {sql.join_history_sql(sql.SESSIONS)})
JOIN ({ATTACH_FEATURE_BLOCK_SQL}) USING (origin, id)
"""


def split_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test rows of ``build_features``, which the fitted tree models score."""
    return filter_by_tag(build_features(spark, data_dir), "test").drop(*LABELS)


SPLIT_BY_ORIGIN_SQL = f"""
SELECT * EXCLUDE (origin, {sql.ADOPTED_07}, {sql.ADOPTED_90}, {sql.ADOPTED_120})
FROM ({BUILD_FEATURES_SQL}) WHERE origin = 'test'
"""


def pilot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table for the pilot data, which has additional attributes and no day column."""
    tables = load_tables(
        spark, data_dir, "prior_sessions", "pilot_train_sessions", "pilot_test_sessions"
    )
    return features.build_features(*tables)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift as each feature's AUC for separating test from train. Drifted features may not generalize."""
    sessions = load_sessions(spark, data_dir)
    model = FeatureModel.fit(load_table(spark, data_dir, "prior_sessions"), sessions)
    return drift.feature_drift(model.transform(sessions), model.names)


FEATURE_DRIFT_SQL = f"""
WITH features AS (
    SELECT (origin = 'test')::INT AS label,
        COLUMNS(* EXCLUDE (origin, id, farmer_name, {sql.ADOPTED_07}, {sql.ADOPTED_90}, {sql.ADOPTED_120}))::DOUBLE
    FROM ({BUILD_FEATURES_SQL})
),
cells AS MATERIALIZED (UNPIVOT features ON * EXCLUDE (label) INTO NAME feature VALUE score)
SELECT feature, avg(score) FILTER (label = 0) AS train_mean, avg(score) FILTER (label = 1) AS test_mean, auc
FROM cells JOIN {sql.metrics_sql("cells", "feature", "round(score, 9)")} USING (feature) GROUP BY feature, auc
"""
