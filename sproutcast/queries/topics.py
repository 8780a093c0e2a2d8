"""Course topic queries: frequency, adoption rates and drift between periods."""

from pyspark.sql import DataFrame, SparkSession

from sproutcast.operators import topics
from sproutcast.queries import sql_parts as sql
from sproutcast.schema import DAYS_7, ID
from sproutcast.sources.tables import load_table, load_tables

_TOPIC_OUTCOMES = f"""
SELECT topic, count(id) AS frequency, avg({sql.ADOPTED_07}) AS adoption_rate_07
FROM (SELECT *, unnest({sql.TOPICS}) AS topic FROM prior_sessions) GROUP BY topic
"""


def explode_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each prior session's topic list into one row per topic."""
    exploded = topics.explode_topics(
        load_table(spark, data_dir, "prior_sessions"), [ID, DAYS_7.label]
    )
    return exploded.select(ID, "topic_no", "topic", DAYS_7.label)


EXPLODE_TOPICS_SQL = f"""
SELECT id, generate_subscripts(listed, 1)::INT AS topic_no, unnest(listed) AS topic, {sql.ADOPTED_07}
FROM (SELECT *, {sql.TOPICS} AS listed FROM prior_sessions)
"""


def topic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and 7-day adoption rate of each topic, excluding rare topics."""
    return topics.topic_stats(load_table(spark, data_dir, "prior_sessions"))


TOPIC_STATS_SQL = f"{_TOPIC_OUTCOMES} HAVING count(id) > 10"


def min_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topics and topic mentions retained and dropped by the minimum support threshold."""
    return topics.support_summary(
        topics.topic_outcomes(load_table(spark, data_dir, "prior_sessions"))
    )


MIN_SUPPORT_SQL = f"""
SELECT frequency > 10 AS kept, count(*) AS topics, sum(frequency)::BIGINT AS mentions
FROM ({_TOPIC_OUTCOMES}) GROUP BY 1
"""


def top_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five topics by frequency and the top five by adoption rate as separate rankings."""
    return topics.top_topics(topic_stats(spark, data_dir))


TOP_TOPICS_SQL = f"""
WITH stats AS ({TOPIC_STATS_SQL})
(SELECT 'frequency' AS ranking, * FROM stats ORDER BY frequency DESC, topic LIMIT 5)
UNION ALL
(SELECT 'rate', * FROM stats WHERE adoption_rate_07 IS NOT NULL ORDER BY adoption_rate_07 DESC, topic LIMIT 5)
"""


def notable_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per topic in the top five by frequency or adoption rate, with a flag for each ranking."""
    return topics.notable_topics(topic_stats(spark, data_dir))


NOTABLE_TOPICS_SQL = f"""
SELECT topic, frequency, adoption_rate_07,
    bool_or(ranking = 'frequency') AS top_frequency, bool_or(ranking = 'rate') AS top_rate
FROM ({TOP_TOPICS_SQL}) GROUP BY ALL
"""


def topic_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each topic as retired, kept or new between the training and test periods."""
    return topics.topic_shift(
        *load_tables(spark, data_dir, "train_sessions", "test_sessions")
    )


TOPIC_SHIFT_SQL = f"""
SELECT topic, count(*) FILTER (origin = 'train') AS n_train, count(*) FILTER (origin = 'test') AS n_test,
    n_train / nullif((SELECT count(*) FROM train_sessions), 0) AS train_share,
    n_test / nullif((SELECT count(*) FROM test_sessions), 0) AS test_share,
    CASE WHEN n_train = 0 THEN 'new' WHEN n_test = 0 THEN 'retired' ELSE 'kept' END AS status
FROM (SELECT origin, unnest(list_distinct({sql.TOPICS})) AS topic FROM {sql.SESSIONS}) GROUP BY topic
"""


def keyword_adoption_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute adoption rates and lift per course title keyword. Keywords are more stable over time than courses."""
    return topics.keyword_rates(load_table(spark, data_dir, "prior_sessions"))


KEYWORD_ADOPTION_RATES_SQL = f"""
SELECT term, count(*) AS sessions, {sql.RATES},
    rate_07 / nullif((SELECT avg({sql.ADOPTED_07}) FROM prior_sessions), 0) AS lift_07
FROM (SELECT *, unnest(list_distinct({sql.TERMS})) AS term FROM prior_sessions) GROUP BY term HAVING count(*) > 10
"""
