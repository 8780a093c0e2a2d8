"""Data profiling job: seasonal drift, cold starts, and adoption rates by horizon and topic."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutcast.functions.dates import ISO_DATE_FORMAT
from sproutcast.operators.drift import month_density, month_shift
from sproutcast.operators.entities import compute_entity_overlap
from sproutcast.operators.topics import notable_topics, topic_stats
from sproutcast.operators.validation import class_balance
from sproutcast.relational.reshape import explode_variants, union_with_tag, union_all
from sproutcast.runtime.concurrency import run_concurrently
from sproutcast.schema import DAYS_7, TRAINING_DAY
from sproutcast.sources.outputs import write_table
from sproutcast.sources.tables import read_sessions

_ADOPTION_RATE_COLUMN = f"adoption_{DAYS_7.rate}"


def profile(
    history: DataFrame, train: DataFrame, test: DataFrame, output: str
) -> DataFrame:
    """Write each section as a table under ``output``, and return their key metrics as a long-format report."""
    training_dates = union_with_tag(
        {"train": train.select(TRAINING_DAY), "test": test.select(TRAINING_DAY)}
    )
    sections = {
        "months": month_shift(train, test),
        "month_density": month_density(training_dates),
        "overlap": compute_entity_overlap([history, train], test),
        "horizons": class_balance(train),
        "topics": topic_stats(history),
        "overall": class_balance(history),
    }
    writes = (
        partial(write_table, df, f"{output}/{name}") for name, df in sections.items()
    )
    saved_sections = dict(zip(sections, run_concurrently(history.sparkSession, writes)))
    write_table(notable_topics(saved_sections["topics"]), f"{output}/notable_topics")
    return _build_long_report(saved_sections)


def _build_long_report(sections: dict[str, DataFrame]) -> DataFrame:
    def unpivot_section(
        section: str, df: DataFrame, *metrics: tuple[str | Column, str | Column, str]
    ) -> DataFrame:
        metric_rows = (
            {
                "section": section,
                "item": F.lit(item).cast("string"),
                "measure": F.lit(measure).cast("string"),
                "amount": F.col(value_col).cast("double"),
            }
            for item, measure, value_col in metrics
        )
        return df.select(explode_variants(metric_rows))

    metrics_by_section = {
        "months": [
            (split, F.col("month_no"), f"n_{split}") for split in ("train", "test")
        ],
        "overlap": [
            (F.col("entity_kind"), name, name)
            for name in ("history_only", "shared", "test_only")
        ],
        "horizons": [(F.col("horizon"), "percent", "adoption_percent")],
        "topics": [
            (F.col("topic"), name, name)
            for name in ("frequency", _ADOPTION_RATE_COLUMN)
        ],
        "overall": [("prior", _ADOPTION_RATE_COLUMN, "pos_rate")],
    }
    sections = sections | {
        "overall": sections["overall"].where(F.col("horizon") == DAYS_7.days)
    }
    return union_all(
        unpivot_section(section, sections[section], *metrics)
        for section, metrics in metrics_by_section.items()
    )


def run_profile(
    spark: SparkSession,
    history: str,
    train: str,
    test: str,
    output: str,
    day_formats: Sequence[str] = (ISO_DATE_FORMAT,),
) -> DataFrame:
    """Profile three session tables, writing one table per section."""
    return profile(*read_sessions(spark, [history, train, test], day_formats), output)
