"""Queries that compute historical adoption rates per farmer, trainer and group and join them to sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutcast.operators import history
from sproutcast.operators.history import HistoryColumns, TrackRecords
from sproutcast.plans.ingest import RateStore, batches_by_upload_time
from sproutcast.queries import sql_parts as sql
from sproutcast.relational.reshape import union_with_tag
from sproutcast.runtime.scratch import scratch_folder
from sproutcast.schema import FARMER, ID, ORIGIN
from sproutcast.sources.tables import load_periods, load_table, load_tables


def entity_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute adoption rates per farmer, trainer and group at each horizon, plus the global fallback rates."""
    return history.entity_rates(load_table(spark, data_dir, "prior_sessions"))


ENTITY_RATES_SQL = f"""
SELECT entity_kind, entity, count(id) AS prior_count, {sql.RATES}
FROM {sql.unpivot_entities_sql("prior_sessions")} WHERE entity IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'all', 'all', count(id), {sql.RATES} FROM prior_sessions
"""


def entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the prior sessions with a non-null id for each farmer."""
    counts = history.aggregate_entity_counts(
        load_table(spark, data_dir, "prior_sessions"), [FARMER], horizons=[]
    )
    return counts.select(
        F.col("entity").alias(FARMER.column), F.col("prior_count").alias(FARMER.count)
    )


ENTITY_COUNTS_SQL = """
SELECT farmer_name, count(id) AS farmer_prior_count FROM prior_sessions WHERE farmer_name IS NOT NULL GROUP BY 1
"""


def global_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the adoption rate at each horizon across all prior sessions."""
    return load_table(spark, data_dir, "prior_sessions").agg(*history.label_mean_aggs())


GLOBAL_RATES_SQL = f"SELECT {sql.RATES} FROM prior_sessions"


def attach_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join historical farmer, trainer and group adoption rates to each train and test session."""
    prior, train, test = load_periods(spark, data_dir)
    records = TrackRecords.fit(prior)
    return records.attach(union_with_tag({"train": train, "test": test})).select(
        ORIGIN, ID, *records.columns.names
    )


ATTACH_HISTORY_SQL = f"SELECT origin, id, farmer_prior_count, COLUMNS('_rate$') FROM {sql.join_history_sql(sql.SESSIONS)}"


def cold_start_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each test session's history features that fall back to the global rate, with the imputed value."""
    prior, test = load_tables(spark, data_dir, "prior_sessions", "test_sessions")
    return TrackRecords.fit(prior).stand_ins(test)


COLD_START_FALLBACK_SQL = sql.expand_template(
    f"""
    SELECT id, entity_kind || '_@_rate' AS feature, (SELECT avg(adopted_within_@_days) FROM prior_sessions) AS rate
    FROM {sql.unpivot_entities_sql("test_sessions")}
    ANTI JOIN (FROM {sql.unpivot_entities_sql("prior_sessions")} WHERE adopted_within_@_days IS NOT NULL)
        USING (entity_kind, entity)
    """,
    sql.TAGS,
    "UNION ALL",
)


def point_in_time_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``attach_history`` features using only outcomes known as of each session's date."""
    prior, train, test = load_periods(spark, data_dir)
    sessions = history.add_point_in_time_history(
        union_with_tag({"train": train, "test": test}), prior
    )
    return sessions.select(ORIGIN, ID, *HistoryColumns().names)


_KNOWN_RATE = (
    "SELECT avg(adopted_within_@_days) FROM past WHERE past.day + @ < asked.day"
)
_KNOWN_RATES = ", ".join(
    sql.expand_template(
        f"coalesce(({_KNOWN_RATE} AND past.{column} = asked.{column}), ({_KNOWN_RATE})) AS {kind}_@_rate",
        sql.TAGS,
    )
    for kind, column in sql.NAME_COLUMNS.items()
)
POINT_IN_TIME_HISTORY_SQL = f"""
WITH past AS (SELECT *, {sql.DAY} AS day FROM prior_sessions)
SELECT origin, id,
    (SELECT count(past.id) FROM past WHERE past.farmer_name = asked.farmer_name AND past.day < asked.day)
        AS farmer_prior_count,
    {_KNOWN_RATES}
FROM (SELECT *, {sql.DAY} AS day FROM {sql.SESSIONS}) AS asked
"""


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions that fall back to the global rate and sessions with history on or after their own date."""
    prior, train, test = load_periods(spark, data_dir)
    return history.history_coverage({"train": train, "test": test}, prior)


HISTORY_COVERAGE_SQL = f"""
WITH past AS (
    SELECT entity_kind, entity, true AS seen, max({sql.DAY}) AS last_day
    FROM {sql.unpivot_entities_sql("prior_sessions")} GROUP BY ALL
)
SELECT origin, entity_kind, count(id) AS sessions,
    count(id) FILTER (entity IS NULL) AS null_name,
    count(entity) FILTER (seen IS NULL) AS unseen,
    count(seen) AS with_history,
    count(id) FILTER (last_day >= {sql.DAY}) AS future_history
FROM (VALUES ('train'), ('test')) AS origins(origin)
CROSS JOIN (VALUES ('farmer'), ('trainer'), ('group')) AS kinds(entity_kind)
LEFT JOIN {sql.unpivot_entities_sql(sql.SESSIONS)} USING (origin, entity_kind)
LEFT JOIN past USING (entity_kind, entity)
GROUP BY ALL
"""


def entity_rates_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a stored rate table from prior sessions, then merge in the training sessions batch by batch."""
    prior, train = load_tables(spark, data_dir, "prior_sessions", "train_sessions")
    store = RateStore(spark, scratch_folder(spark, "rates"))
    store.merge({"history": prior, **batches_by_upload_time(train)})
    return store.rates()


ENTITY_RATES_MERGE_SQL = f"""
SELECT entity_kind, entity, count(id) AS prior_count, {sql.RATES}
FROM {sql.unpivot_entities_sql("(FROM prior_sessions UNION ALL BY NAME FROM train_sessions)")}
WHERE entity IS NOT NULL GROUP BY ALL
"""
