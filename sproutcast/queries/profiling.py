"""Profiling queries that compare the test period with earlier data: seasonality, entity overlap and feature drift."""

from pyspark.sql import DataFrame, SparkSession

from sproutcast.operators import drift, entities
from sproutcast.operators.validation import class_balance
from sproutcast.plans.profile import run_profile
from sproutcast.queries import sql_parts as sql
from sproutcast.queries.topics import TOPIC_STATS_SQL
from sproutcast.relational.reshape import union_with_tag
from sproutcast.runtime.scratch import scratch_folder
from sproutcast.schema import BASELINE_ATTRIBUTES, GROUP, ID, ORIGIN, TRAINING_DAY
from sproutcast.sources.tables import (
    PERIOD_TABLES,
    load_periods,
    load_sessions,
    load_table,
    load_tables,
    table_paths,
)

DRIFT_COLUMNS = (*BASELINE_ATTRIBUTES, GROUP.column)

_PEOPLE = ("farmer", "trainer")
_PAST_NAMES = sql.unpivot_entities_sql(
    "(FROM prior_sessions UNION ALL BY NAME FROM train_sessions)", _PEOPLE
)
_APPEARANCES = f"""(
    SELECT entity_kind, entity, bool_or(is_past) AS known, count(*) FILTER (NOT is_past) AS sessions
    FROM (
        SELECT entity_kind, entity, true AS is_past FROM {_PAST_NAMES}
        UNION ALL SELECT entity_kind, entity, false FROM {sql.unpivot_entities_sql("test_sessions", _PEOPLE)}
    )
    GROUP BY ALL
)"""


def month_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month of each train and test session, or null if its date is missing or invalid."""
    return drift.with_month(load_sessions(spark, data_dir)).select(
        ORIGIN, ID, "month_no"
    )


MONTH_OF_YEAR_SQL = (
    f"SELECT origin, id, month({sql.DAY})::INT AS month_no FROM {sql.SESSIONS}"
)


def drop_unparsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and test sessions with a valid date, which are the input to the seasonal profiles."""
    return drift.filter_dated_sessions(load_sessions(spark, data_dir)).select(
        ORIGIN, ID, TRAINING_DAY
    )


DROP_UNPARSED_DATES_SQL = (
    f"SELECT origin, id, training_day FROM {sql.SESSIONS} WHERE {sql.DAY} IS NOT NULL"
)


def month_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of session months in train and test to show seasonal drift."""
    return drift.month_density(load_sessions(spark, data_dir))


MONTH_DENSITY_SQL = f"""
WITH months AS (FROM ({MONTH_OF_YEAR_SQL}) WHERE month_no IS NOT NULL),
spans AS (
    SELECT origin, 1.5 * stddev_samp(month_no) * pow(count(*), -0.2) AS bandwidth,
        min(month_no) - 3 * bandwidth AS low, max(month_no) + 3 * bandwidth AS high
    FROM months GROUP BY origin HAVING count(DISTINCT month_no) > 1
)
SELECT origin, point_no::INT AS point_no, x, bandwidth,
    avg(exp(-pow((x - month_no) / bandwidth, 2) / 2)) / (bandwidth * sqrt(2 * pi())) AS density
FROM (SELECT *, low + (high - low) * point_no / 199 AS x FROM spans, range(200) AS points(point_no))
JOIN months USING (origin)
GROUP BY origin, point_no, x, bandwidth
"""


def month_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's share of train and test sessions, along with its training adoption rate."""
    return drift.month_shift(
        *load_tables(spark, data_dir, "train_sessions", "test_sessions")
    )


MONTH_SHIFT_SQL = f"""
SELECT month_no::INT AS month_no, n_train, n_test,
    n_train / nullif(sum(n_train) OVER (), 0) AS train_share, n_test / nullif(sum(n_test) OVER (), 0) AS test_share,
    train_rate_07
FROM (
    SELECT month_no, count(*) FILTER (origin = 'train') AS n_train, count(*) FILTER (origin = 'test') AS n_test,
        avg({sql.ADOPTED_07}) AS train_rate_07
    FROM range(1, 13) AS months(month_no) LEFT JOIN {sql.SESSIONS} ON month({sql.DAY}) = month_no
    GROUP BY month_no
)
"""


def horizon_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of training sessions that led to adoption within each horizon."""
    return class_balance(load_table(spark, data_dir, "train_sessions")).select(
        "horizon", "adoption_percent"
    )


HORIZON_RATES_SQL = f"""
SELECT horizon, 100 * avg({sql.LABEL}) AS adoption_percent
FROM {sql.HORIZONS} LEFT JOIN train_sessions ON true GROUP BY horizon
"""


def distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct farmers and trainers in each session table."""
    entity_dfs = (
        entities.get_distinct_entities([df]) for df in load_periods(spark, data_dir)
    )
    return union_with_tag(dict(zip(PERIOD_TABLES, entity_dfs)), "table_name")


DISTINCT_ENTITIES_SQL = sql.expand_template(
    f" SELECT DISTINCT '@' AS table_name, entity_kind, entity FROM {sql.unpivot_entities_sql('@', _PEOPLE)} ",
    PERIOD_TABLES,
    "UNION ALL",
)


def known_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct farmers and trainers that appear in prior or training sessions."""
    return entities.get_distinct_entities(
        load_tables(spark, data_dir, "prior_sessions", "train_sessions")
    )


KNOWN_ENTITIES_SQL = f"SELECT DISTINCT entity_kind, entity FROM {_PAST_NAMES}"


def entity_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the farmers and trainers that appear only in prior or training data, only in test data, or in both."""
    *history_dfs, test = load_periods(spark, data_dir)
    return entities.compute_entity_overlap(history_dfs, test)


ENTITY_OVERLAP_SQL = f"""
SELECT entity_kind, count(*) FILTER (known AND sessions = 0) AS history_only,
    count(*) FILTER (known AND sessions > 0) AS shared, count(*) FILTER (NOT known) AS test_only,
    count(*) FILTER (known) AS n_known, count(*) FILTER (sessions > 0) AS n_test
FROM (VALUES ('farmer'), ('trainer')) AS kinds(entity_kind) LEFT JOIN {_APPEARANCES} USING (entity_kind)
GROUP BY entity_kind
"""


def cold_start_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the farmers and trainers in the test period that have no prior or training sessions."""
    *history_dfs, test = load_periods(spark, data_dir)
    return entities.find_cold_starts(history_dfs, test)


COLD_START_ENTITIES_SQL = (
    f"SELECT entity_kind, entity, sessions FROM {_APPEARANCES} WHERE NOT known"
)


def attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distribution drift of each categorical feature between train and test."""
    train, test = load_tables(spark, data_dir, "train_sessions", "test_sessions")
    return drift.attribute_drift(train, test, DRIFT_COLUMNS)


ATTRIBUTE_DRIFT_SQL = sql.expand_template(
    f"""
    SELECT '@' AS column_name, count(*) FILTER (in_train > 0) AS train_values,
        count(*) FILTER (in_test > 0) AS test_values,
        sum(abs(in_train - in_test)) / 2 AS distance, sum((in_train = 0)::INT * in_test) AS unseen_share
    FROM (
        SELECT count(*) FILTER (origin = 'train') / nullif((SELECT count(*) FROM train_sessions), 0) AS in_train,
            count(*) FILTER (origin = 'test') / nullif((SELECT count(*) FROM test_sessions), 0) AS in_test
        FROM {sql.SESSIONS} GROUP BY @
    )
    """,
    DRIFT_COLUMNS,
    "UNION ALL",
)


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a long-format profiling report covering months, entity overlap, horizons, topics and the global rate."""
    return run_profile(
        spark, *table_paths(data_dir, *PERIOD_TABLES), scratch_folder(spark, "profile")
    )


PROFILE_REPORT_SQL = f"""
SELECT 'months' AS section, unnest(['train', 'test']) AS item, month_no::VARCHAR AS measure,
    unnest([n_train, n_test])::DOUBLE AS amount
FROM ({MONTH_SHIFT_SQL})
UNION ALL SELECT 'overlap', entity_kind, unnest(['history_only', 'shared', 'test_only']),
    unnest([history_only, shared, test_only])
FROM ({ENTITY_OVERLAP_SQL})
UNION ALL SELECT 'horizons', horizon::VARCHAR, 'percent', adoption_percent FROM ({HORIZON_RATES_SQL})
UNION ALL SELECT 'topics', topic, unnest(['frequency', 'adoption_rate_07']), unnest([frequency, adoption_rate_07])
FROM ({TOPIC_STATS_SQL})
UNION ALL SELECT 'overall', 'prior', 'adoption_rate_07', avg({sql.ADOPTED_07}) FROM prior_sessions
"""
