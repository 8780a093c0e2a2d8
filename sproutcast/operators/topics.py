"""Course topic frequencies, adoption rates, and distribution shift between periods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sproutcast.functions.names import build_named_expressions
from sproutcast.functions.text import strip, terms, split_topics
from sproutcast.operators.columns import require_topic_column
from sproutcast.operators.history import label_count_aggs, rates_from_counts
from sproutcast.relational.reshape import union_with_tag
from sproutcast.relational.versions import add_up
from sproutcast.schema import DAYS_7, HORIZONS, ID, ORIGIN, Horizon

# A topic or term must occur more often than this before its adoption rate is reported.
MIN_SUPPORT = 10


def explode_topics(sessions: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return one row per session and listed topic, with ``keep_cols``, a 1-based ``topic_no`` and ``topic``."""
    topics = split_topics(F.col(require_topic_column(sessions)))
    return sessions.select(
        *keep_cols, F.posexplode(topics).alias("place", "piece")
    ).select(
        *keep_cols,
        (F.col("place") + 1).alias("topic_no"),
        strip(F.col("piece")).alias("topic"),
    )


def _aggregate_by_topic_list(
    sessions: DataFrame, horizons: Sequence[Horizon], count_agg: Column
) -> DataFrame:
    """Pre-aggregate counts by topic list. A meeting's attendees share one list, so far fewer strings need parsing."""
    return sessions.groupBy(require_topic_column(sessions)).agg(
        count_agg, *label_count_aggs(horizons)
    )


def topic_outcomes(sessions: DataFrame, horizon: Horizon = DAYS_7) -> DataFrame:
    """Compute each topic's ``frequency`` (non-null ids only) and adoption rate, without deduplicating repeats."""
    list_counts = _aggregate_by_topic_list(
        sessions, [horizon], F.count(ID).alias("frequency")
    )
    topic_counts = add_up(
        explode_topics(list_counts, list_counts.columns[1:]).drop("topic_no"), ["topic"]
    )
    rates = topic_counts.select("topic", "frequency", *rates_from_counts([horizon]))
    return rates.withColumnRenamed(horizon.rate, f"adoption_{horizon.rate}")


def filter_by_min_support(
    counts: DataFrame, count_col: str, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Return the rows where ``count_col`` is strictly greater than ``min_support``."""
    return counts.where(F.col(count_col) > min_support)


def support_summary(outcomes: DataFrame, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Count ``topics`` and ``mentions`` in ``topic_outcomes``, by whether they exceed ``min_support`` (``kept``)."""
    return outcomes.groupBy((F.col("frequency") > min_support).alias("kept")).agg(
        F.count("*").alias("topics"), F.sum("frequency").alias("mentions")
    )


def topic_stats(
    sessions: DataFrame, horizon: Horizon = DAYS_7, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Return ``topic_outcomes``, excluding topics too rare for a reliable rate."""
    return filter_by_min_support(
        topic_outcomes(sessions, horizon), "frequency", min_support
    )


def top_topics(
    stats: DataFrame, horizon: Horizon = DAYS_7, top_n: int = 5
) -> DataFrame:
    """Return the top topics by frequency and by adoption rate, tagged in ``ranking``. Ties are broken by topic."""

    def get_top_by(metric_col: str) -> DataFrame:
        return (
            stats.orderBy(F.desc(metric_col), "topic")
            .limit(top_n)
            .where(F.col(metric_col).isNotNull())
        )

    return union_with_tag(
        {
            "frequency": get_top_by("frequency"),
            "rate": get_top_by(f"adoption_{horizon.rate}"),
        },
        "ranking",
    )


def notable_topics(
    stats: DataFrame, horizon: Horizon = DAYS_7, top_n: int = 5
) -> DataFrame:
    """Deduplicate ``top_topics`` to one row per topic, with flags for the rankings it appears in."""
    flags = (
        F.max(F.col("ranking") == ranking).alias(f"top_{ranking}")
        for ranking in ("frequency", "rate")
    )
    return top_topics(stats, horizon, top_n).groupBy(*stats.columns).agg(*flags)


def topic_shift(train: DataFrame, test: DataFrame) -> DataFrame:
    """Compute each topic's session count and share per period, and its status: new, retired or kept."""
    periods = {"train": train, "test": test}
    texts = {
        name: df.select(F.col(require_topic_column(df)).alias("text"))
        for name, df in periods.items()
    }
    count_aggs = build_named_expressions(
        **{f"n_{name}": f"count_if({ORIGIN} = '{name}')" for name in periods}
    )
    topic = F.explode(F.array_distinct(F.transform(split_topics(F.col("text")), strip)))
    counts = add_up(
        union_with_tag(texts)
        .groupBy("text")
        .agg(*count_aggs)
        .withColumn("topic", topic)
        .drop("text"),
        ["topic"],
    )
    shares = {
        f"{name}_share": F.try_divide(f"n_{name}", sessions.agg(F.count("*")).scalar())
        for name, sessions in periods.items()
    }
    status = (
        F.when(F.col("n_train") == 0, "new")
        .when(F.col("n_test") == 0, "retired")
        .otherwise("kept")
    )
    return counts.withColumns(shares).withColumn("status", status)


def keyword_rates(
    sessions: DataFrame,
    horizons: Sequence[Horizon] = HORIZONS,
    min_support: int = MIN_SUPPORT,
) -> DataFrame:
    """Compute each term's session count, adoption rates, and lift over the overall rate at the first horizon."""
    text_col = require_topic_column(sessions)
    list_counts = _aggregate_by_topic_list(
        sessions, horizons, F.count("*").alias("sessions")
    )
    exploded = list_counts.withColumn(
        "term", F.explode(F.array_distinct(terms(F.col(text_col))))
    ).drop(text_col)
    rates = add_up(exploded, ["term"]).select(
        "term", "sessions", *rates_from_counts(horizons)
    )
    first_horizon = horizons[0]
    lift = F.try_divide(
        first_horizon.rate, sessions.agg(F.avg(first_horizon.label)).scalar()
    )
    return filter_by_min_support(rates, "sessions", min_support).withColumn(
        f"lift_{first_horizon.tag}", lift
    )
