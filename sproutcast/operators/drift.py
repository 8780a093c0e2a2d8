"""Measure drift in seasonality and feature distributions between the training and scoring periods."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sproutcast.functions.dates import parse_iso_date
from sproutcast.functions.names import build_named_expressions, named
from sproutcast.operators.encoders import CATEGORY_KEY, unpivot_categories
from sproutcast.operators.metrics import (
    RANKING_DECIMALS,
    class_count_aggs,
    metrics_from_counts,
    rounded_score,
)
from sproutcast.relational.reshape import union_with_tag, fill_missing_keys
from sproutcast.schema import DAYS_7, ORIGIN, TRAINING_DAY, Horizon

MONTHS = range(1, 13)

# Kernel density estimate: 1.5 times Scott's bandwidth, on a 200-point grid extending 3 bandwidths past the data.
BANDWIDTH_FACTOR = 1.5
CURVE_POINTS = 200
CURVE_MARGIN = 3


def with_month(sessions: DataFrame, date_col: str = TRAINING_DAY) -> DataFrame:
    """Add ``month_no``, 1 to 12; null where the session has no valid date."""
    return sessions.withColumn("month_no", F.month(parse_iso_date(F.col(date_col))))


def filter_dated_sessions(
    sessions: DataFrame, date_col: str = TRAINING_DAY
) -> DataFrame:
    """Return the sessions that have a valid date, with ``month_no`` added."""
    return with_month(sessions, date_col).where(F.col("month_no").isNotNull())


def month_shift(
    train: DataFrame, test: DataFrame, horizon: Horizon = DAYS_7
) -> DataFrame:
    """Return each period's dated session count and share, and the training label rate, for all 12 months (years pooled)."""
    periods = {
        "train": train.select(TRAINING_DAY, horizon.label),
        "test": test.select(TRAINING_DAY),
    }
    count_cols = {name: f"n_{name}" for name in periods}
    rate_col = f"train_{horizon.rate}"
    monthly_stats = (
        filter_dated_sessions(union_with_tag(periods))
        .groupBy("month_no")
        .agg(
            F.avg(horizon.label).alias(rate_col),
            *(
                F.count_if(F.col(ORIGIN) == name).alias(col)
                for name, col in count_cols.items()
            ),
        )
    )
    with_totals = fill_missing_keys(
        monthly_stats, "month_no", MONTHS, list(count_cols.values())
    ).agg(
        F.collect_list(F.struct("*")).alias("months"),
        *(F.sum(col).alias(name) for name, col in count_cols.items()),
    )
    shares = (
        F.try_divide(col, name).alias(f"{name}_share")
        for name, col in count_cols.items()
    )
    return with_totals.select(F.inline("months"), *periods).select(
        "month_no", *count_cols.values(), *shares, rate_col
    )


def month_density(
    sessions: DataFrame,
    bandwidth_factor: float = BANDWIDTH_FACTOR,
    n_points: int = CURVE_POINTS,
) -> DataFrame:
    """Estimate the Gaussian kernel density of the session month per ``origin``. Months do not wrap around.

    Sessions are first aggregated to monthly counts per origin, which are enough to compute the curve exactly.
    An origin with fewer than two distinct months has zero variance and is omitted.
    """
    month = F.col("month_no")
    count = F.col("count")
    n = F.col("n")
    bandwidth = F.col("bandwidth")
    origin_window = Window.partitionBy(ORIGIN)
    summaries = (
        filter_dated_sessions(sessions)
        .groupBy(ORIGIN, "month_no")
        .count()
        .withColumn(
            "mean",
            F.sum(month * count).over(origin_window) / F.sum(count).over(origin_window),
        )
        .groupBy(ORIGIN)
        .agg(
            F.sort_array(F.collect_list(F.struct(month, count))).alias("months"),
            F.sum(count).alias("n"),
            F.sum(count * (month - F.col("mean")) ** 2).alias("squares"),
            F.min(month).alias("first"),
            F.max(month).alias("last"),
        )
        .where(F.col("first") < F.col("last"))
        .withColumn(
            "bandwidth", bandwidth_factor * F.sqrt(F.col("squares") / (n - 1)) * n**-0.2
        )
    )
    start = F.col("first") - CURVE_MARGIN * bandwidth
    stop = F.col("last") + CURVE_MARGIN * bandwidth
    kernel_sum = F.aggregate(
        "months",
        F.lit(0.0),
        lambda acc, entry: acc
        + entry["count"]
        * F.exp(-(((F.col("x") - entry.month_no) / bandwidth) ** 2) / 2),
    )
    return (
        summaries.withColumn(
            "point_no", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1)))
        )
        .withColumn("x", start + (stop - start) * F.col("point_no") / (n_points - 1))
        .withColumn("density", kernel_sum / (n * bandwidth * math.sqrt(2 * math.pi)))
        .select(ORIGIN, "point_no", "x", "bandwidth", "density")
    )


def attribute_drift(
    train: DataFrame, test: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's distinct count per period, total variation ``distance`` and ``unseen_share``.

    ``unseen_share`` is the fraction of test rows whose value is absent from training. Null counts as a distinct value.
    """
    n_train = F.col("n_train")
    n_test = F.col("n_test")
    value_counts = (
        union_with_tag(
            {
                "train": unpivot_categories(train, columns),
                "test": unpivot_categories(test, columns),
            }
        )
        .groupBy(*CATEGORY_KEY)
        .agg(
            *(
                F.count_if(F.col(ORIGIN) == name).alias(f"n_{name}")
                for name in ("train", "test")
            )
        )
        .withColumn(
            "train_share", F.try_divide(n_train, train.agg(F.count("*")).scalar())
        )
        .withColumn("test_share", F.try_divide(n_test, test.agg(F.count("*")).scalar()))
    )
    distance = F.least(
        F.sum(F.abs(F.col("train_share") - F.col("test_share"))) / 2, F.lit(1.0)
    )
    unseen_share = F.try_divide(
        F.sum(F.when(n_train == 0, n_test).otherwise(0)), F.sum(n_test)
    )
    has_both_periods = (F.sum(n_train) > 0) & (F.sum(n_test) > 0)
    report = value_counts.groupBy("column_name").agg(
        F.count_if(n_train > 0).alias("train_values"),
        F.count_if(n_test > 0).alias("test_values"),
        F.when(has_both_periods, distance).alias("distance"),
        F.when(has_both_periods, unseen_share).alias("unseen_share"),
    )
    return fill_missing_keys(
        report, "column_name", columns, ["train_values", "test_values"]
    )


def feature_drift(features: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Compute each numeric feature's mean per period and its univariate ``auc`` for separating test from train.

    An AUC near 0.5 indicates little drift, so what a model learns from the feature generalises to the test period.
    """
    values = F.array(*map(named, feature_names)).cast("array<double>")
    counts = (
        features.select(
            F.expr(f"int({ORIGIN} = 'test') AS label"),
            F.posexplode(values).alias("place", "score"),
        )
        .groupBy("place", rounded_score(RANKING_DECIMALS).alias("score"))
        .agg(
            *class_count_aggs(),
            *build_named_expressions(
                in_train="sum(score * (1 - label))", in_test="sum(score * label)"
            ),
        )
    )
    feature = F.lit(list(feature_names))[F.col("place")].alias("feature")
    means = build_named_expressions(
        train_mean="try_divide(in_train, negatives)",
        test_mean="try_divide(in_test, positives)",
    )
    return metrics_from_counts(counts, ["place"], ["in_train", "in_test"]).select(
        feature, *means, "auc"
    )
