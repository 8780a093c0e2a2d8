"""Normalise mixed-format training dates to the ISO format that all other jobs expect."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sproutcast.functions.dates import (
    FIELD_DATE_FORMATS,
    MISSING,
    UNREADABLE,
    detect_date_format,
    normalize_date,
)
from sproutcast.operators.columns import require_columns
from sproutcast.plans.reporting import report_table
from sproutcast.relational.reshape import create_literal_df, union_with_tag
from sproutcast.runtime.scratch import stage
from sproutcast.schema import ID, ORIGIN, TRAINING_DAY
from sproutcast.sources.outputs import write_table
from sproutcast.sources.tables import read_inputs

_ORIGINS = ("prior", "train", "test")
_IS_UNREADABLE = "is_unreadable"


def run_day_repair(
    spark: SparkSession,
    history: str,
    train: str,
    test: str,
    output: str,
    formats: Sequence[str] = FIELD_DATE_FORMATS,
) -> DataFrame:
    """Write the session tables with yyyy-MM-dd dates, a table of unparseable dates, and row counts per format.

    Returns each session's origin, id, ``raw_day``, ``day_format`` and normalised date, which is null if unparseable.
    """
    raw_date = F.col(TRAINING_DAY).cast("string")
    date_exprs = {
        "raw_day": raw_date,
        "day_format": detect_date_format(raw_date, formats),
        TRAINING_DAY: normalize_date(raw_date, formats),
    }
    tables = dict(zip(_ORIGINS, read_inputs(spark, history, train, test)))
    dates_by_origin = {}
    for origin, sessions in tables.items():
        require_columns(sessions, [ID, TRAINING_DAY], f"the {origin} sessions")
        dates_by_origin[origin] = sessions.select(
            ID, *(expr.alias(name) for name, expr in date_exprs.items())
        )
    # Stage the dates first, because a repaired table may overwrite its own input.
    staged_dates, format_counts = _stage_and_count(
        union_with_tag(dates_by_origin), formats
    )
    for origin, sessions in tables.items():
        write_table(
            sessions.withColumn(TRAINING_DAY, date_exprs[TRAINING_DAY]),
            f"{output}/{origin}_sessions.parquet",
        )
    write_table(
        staged_dates.where(_IS_UNREADABLE).select(ORIGIN, ID, "raw_day"),
        f"{output}/unreadable_days",
    )
    report_table(format_counts, output, "day_formats")
    return staged_dates.drop(_IS_UNREADABLE)


def _stage_and_count(
    dates: DataFrame, formats: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Stage the dates partitioned by ``is_unreadable``, and count rows per origin and format in the same scan."""
    group_keys = sorted(product(_ORIGINS, {*formats, MISSING, UNREADABLE}))
    count_exprs = (
        F.count_if((F.col(ORIGIN) == origin) & (F.col("day_format") == fmt))
        for origin, fmt in group_keys
    )
    observation = Observation()
    observed_dates = dates.observe(observation, F.array(*count_exprs).alias("n_rows"))
    staged_dates = stage(
        observed_dates.withColumn(_IS_UNREADABLE, F.col("day_format") == UNREADABLE),
        "days",
        _IS_UNREADABLE,
    )
    count_rows = (
        {ORIGIN: origin, "day_format": fmt, "n_rows": F.lit(n_rows).cast("bigint")}
        for (origin, fmt), n_rows in zip(group_keys, observation.get["n_rows"])
    )
    return staged_dates, create_literal_df(dates.sparkSession, count_rows).where(
        "n_rows > 0"
    )
