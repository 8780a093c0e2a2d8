"""Data quality checks to run on labelled tables before training."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from sproutcast.functions.names import build_named_expressions, named
from sproutcast.operators.columns import ColumnRoleRules, fill_missing
from sproutcast.operators.encoders import CATEGORY_KEY, unpivot_categories
from sproutcast.operators.metrics import metrics_from_counts
from sproutcast.relational.reshape import create_literal_df, explode_variants
from sproutcast.schema import HORIZONS, ID, Horizon


def class_balance(
    sessions: DataFrame, horizons: Sequence[Horizon] = HORIZONS
) -> DataFrame:
    """Count total, labelled and positive rows per horizon, with the positive rate as a fraction and a percentage."""
    variants = [
        {
            "horizon": horizon.days,
            "n_rows": F.count("*"),
            "labelled": F.count(horizon.label),
            "positives": F.count_if(F.col(horizon.label) == 1),
        }
        for horizon in horizons
    ]
    return (
        sessions.select(explode_variants(variants))
        .withColumn("pos_rate", F.try_divide("positives", "labelled"))
        .withColumn("adoption_percent", F.col("pos_rate") * 100)
    )


def check_labels(
    sessions: DataFrame, horizons: Sequence[Horizon] = HORIZONS
) -> DataFrame:
    """Return a single row with counts of id and label violations and a ``trainable`` flag.

    Non-cumulative labels and ids with conflicting labels are reported but do not block training.
    """
    labels = [horizon.label for horizon in horizons]
    is_invalid = " OR ".join(
        f"{label} IS NULL OR {label} NOT IN (0, 1)" for label in labels
    )
    is_non_cumulative = " OR ".join(
        [
            "false",
            *(
                f"{shorter} = 1 AND {longer} = 0"
                for shorter, longer in combinations(labels, 2)
            ),
        ]
    )
    has_conflict = " OR ".join(
        f"min({label}) < max({label}) OR count({label}) NOT IN (0, count(*))"
        for label in labels
    )
    per_id_aggs = build_named_expressions(
        n="count(*)",
        bad=f"count_if({is_invalid})",
        falling=f"count_if({is_non_cumulative})",
        varies=has_conflict,
    )
    violation_aggs = build_named_expressions(
        n_rows="sum(n)",
        null_ids=f"sum(n) FILTER (WHERE {ID} IS NULL)",
        surplus_ids=f"sum(n - 1) FILTER (WHERE {ID} IS NOT NULL)",
        bad_labels="sum(bad)",
        not_cumulative="sum(falling)",
        conflicting_ids=f"count({ID}) FILTER (WHERE varies)",
    )
    report = sessions.groupBy(ID).agg(*per_id_aggs).agg(*violation_aggs).fillna(0)
    return report.withColumn(
        "trainable", F.expr("null_ids + surplus_ids + bad_labels = 0")
    )


def describe_columns(
    sessions: DataFrame, rules: ColumnRoleRules = ColumnRoleRules()
) -> DataFrame:
    """Profile each column: its role in feature engineering, and its exact null and distinct counts."""
    roles = [
        {"column_name": name, "column_role": role}
        for name, role in rules.roles(sessions).items()
    ]
    # Use epoch microseconds: distinct timestamps can have the same local-time string when DST ends.
    epoch_cols = {
        name: F.unix_micros(named(name))
        for name, dtype in sessions.dtypes
        if dtype == "timestamp"
    }
    counts = (
        unpivot_categories(sessions.withColumns(epoch_cols), sessions.columns)
        .groupBy(*CATEGORY_KEY)
        .count()
        .groupBy("column_name")
        .agg(
            F.sum(F.when(F.col("category").isNull(), F.col("count"))).alias("n_null"),
            F.count("category").alias("n_distinct"),
        )
    )
    return (
        create_literal_df(sessions.sparkSession, roles)
        .join(counts, "column_name", "left")
        .fillna(0)
    )


def screen_for_leakage(
    sessions: DataFrame, horizons: Sequence[Horizon] = HORIZONS
) -> DataFrame:
    """Compute each numeric column's univariate AUC per label. A ``strength`` near 1 indicates target leakage."""
    labels = [horizon.label for horizon in horizons]
    numeric_cols = [
        f.name
        for f in sessions.schema
        if isinstance(f.dataType, NumericType) and f.name not in labels
    ]
    scores = [named(name).cast("double").alias(name) for name in numeric_cols]
    value_counts = (
        fill_missing(sessions, numeric_cols)
        .unpivot(labels, scores, "column_name", "score")
        .groupBy("column_name", "score")
        .agg(
            *(
                F.count_if(F.col(label) == value).alias(f"{label}_{value}")
                for label in labels
                for value in (0, 1)
            )
        )
    )
    variants = (
        {
            "horizon": h.days,
            "positives": F.col(f"{h.label}_1"),
            "negatives": F.col(f"{h.label}_0"),
        }
        for h in horizons
    )
    keys = ["column_name", "horizon"]
    metrics = metrics_from_counts(
        value_counts.select("column_name", "score", explode_variants(variants)), keys
    )
    expected_keys = [
        {"column_name": name, "horizon": horizon.days}
        for name in numeric_cols
        for horizon in horizons
    ]
    return (
        create_literal_df(sessions.sparkSession, expected_keys)
        .join(metrics, keys, "left")
        .select(*keys, "auc", F.greatest("auc", 1 - F.col("auc")).alias("strength"))
    )
