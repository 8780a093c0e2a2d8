"""Log job settings and small result tables, and write them to a report folder."""

import logging
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from sproutcast.runtime import files
from sproutcast.sources.outputs import write_table

log = logging.getLogger("sproutcast")


def report_settings(
    spark: SparkSession, folder: str, settings: Any, **extra_settings: Any
) -> None:
    """Log a settings dataclass and any extra settings, and write them to ``settings.json``."""
    all_settings = asdict(settings) | extra_settings
    log.info("settings: %s", all_settings)
    files.write_json(spark, f"{folder}/settings.json", all_settings)


def report_table(df: DataFrame, folder: str, name: str) -> None:
    """Write a small table, such as one with a row per fold, and log its rows."""
    saved_df = write_table(df, f"{folder}/{name}")
    if log.isEnabledFor(logging.INFO):
        for row in saved_df.sort(*saved_df.columns).collect():
            log.info("%s: %s", name, row.asDict())
