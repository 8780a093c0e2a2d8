"""Entity overlap and cold-start detection between historical data and the scoring period.

These set operations use a tagged union and aggregation instead of joins. Null counts as one distinct entity.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sproutcast.operators.history import ENTITY_KEY, unpivot_entities
from sproutcast.relational.reshape import union_with_tag, union_all, fill_missing_keys
from sproutcast.schema import FARMER, ORIGIN, TRAINER, Entity

PERSON_ENTITIES = (FARMER, TRAINER)


def get_distinct_entities(
    tables: Sequence[DataFrame], entities: Sequence[Entity] = PERSON_ENTITIES
) -> DataFrame:
    """Return the distinct names of each entity kind across all tables."""
    return union_all(unpivot_entities(df, entities) for df in tables).distinct()


def unpivot_entities_by_period(
    past: Sequence[DataFrame], test: DataFrame, entities: Sequence[Entity]
) -> DataFrame:
    """Return one row per session and entity, with ``origin`` set to ``past`` or ``test``."""
    past_entities = union_all(unpivot_entities(df, entities) for df in past)
    return union_with_tag(
        {"past": past_entities, "test": unpivot_entities(test, entities)}
    )


def _aggregate_entity_occurrences(
    past: Sequence[DataFrame], test: DataFrame, entities: Sequence[Entity]
) -> DataFrame:
    in_test = F.col(ORIGIN) == "test"
    return (
        unpivot_entities_by_period(past, test, entities)
        .groupBy(*ENTITY_KEY)
        .agg(F.max(~in_test).alias("known"), F.count_if(in_test).alias("sessions"))
    )


def find_cold_starts(
    past: Sequence[DataFrame],
    test: DataFrame,
    entities: Sequence[Entity] = PERSON_ENTITIES,
) -> DataFrame:
    """Return the test-period entities that have no history, each with its ``sessions`` count."""
    return (
        _aggregate_entity_occurrences(past, test, entities)
        .where(~F.col("known"))
        .drop("known")
    )


def compute_entity_overlap(
    past: Sequence[DataFrame],
    test: DataFrame,
    entities: Sequence[Entity] = PERSON_ENTITIES,
) -> DataFrame:
    """Count the entities of each kind that occur only in the past, in both periods, or only in the test period."""
    in_past = F.col("known")
    in_test = F.col("sessions") > 0
    conditions = {
        "history_only": in_past & ~in_test,
        "shared": in_past & in_test,
        "test_only": ~in_past,
        "n_known": in_past,
        "n_test": in_test,
    }
    counts = (
        _aggregate_entity_occurrences(past, test, entities)
        .groupBy("entity_kind")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    return fill_missing_keys(
        counts, "entity_kind", [entity.kind for entity in entities], list(conditions)
    )
