"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sproutcast.queries import (
    baseline,
    calibration,
    columns,
    delivery,
    estimates,
    evaluation,
    features,
    history,
    ingestion,
    profiling,
    quality,
    streams,
    topics,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

# Ordered by forecast pipeline stage.
_QUERY_MODULES = (
    *(ingestion, quality, profiling, topics, history, columns, features),
    *(baseline, training, calibration, delivery, evaluation, streams, estimates),
)


def all_queries() -> dict[str, Query]:
    """Return the query modules' public functions that require only ``(spark, data_dir)``, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        if list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
        if len(inspect.signature(member).parameters) - len(member.__defaults__ or ())
        == 2
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
