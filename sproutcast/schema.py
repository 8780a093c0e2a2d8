"""Data model definitions: column names, horizons, entities and table schemas.

A *session* is one farmer at one training meeting. Its labels indicate whether the farmer adopted the
practice within each horizon.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = "id"
FARMER_NAME = "farmer_name"
TRAINING_DAY = "training_day"
UPDATED_AT = "updated_at"
ORIGIN = "origin"

# Columns that may hold the comma-separated course titles, in order of preference.
TOPIC_COLUMNS = ("topics_list", "topics")

# Columns that are only known after the outcome and would cause target leakage.
LEAKAGE_COLUMNS = ("has_second_training",)

# The descriptive attributes on which the baseline model is fitted.
BASELINE_ATTRIBUTES = (
    "gender",
    "registration",
    "age",
    "trainer",
    "belong_to_cooperative",
    "county",
    "subcounty",
    "ward",
)


@dataclass(frozen=True)
class Horizon:
    """A prediction horizon in days after a session, and its associated column names."""

    days: int

    @property
    def tag(self) -> str:
        return f"{self.days:02d}"

    @property
    def label(self) -> str:
        return f"adopted_within_{self.tag}_days"

    @property
    def score(self) -> str:
        return f"pred_{self.tag}"

    @property
    def rate(self) -> str:
        return f"rate_{self.tag}"


@dataclass(frozen=True)
class Entity:
    """An entity type with historical features, and the session column that identifies it."""

    kind: str
    column: str

    def rate(self, horizon: Horizon) -> str:
        return f"{self.kind}_{horizon.tag}_rate"

    @property
    def count(self) -> str:
        return f"{self.kind}_prior_count"

    @property
    def cold(self) -> str:
        return f"cold_{self.kind}"


DAYS_7, DAYS_90, DAYS_120 = HORIZONS = (Horizon(7), Horizon(90), Horizon(120))
LABELS = tuple(horizon.label for horizon in HORIZONS)

FARMER, TRAINER, GROUP = ENTITIES = (
    Entity("farmer", FARMER_NAME),
    Entity("trainer", "trainer"),
    Entity("group", "group_name"),
)
NAME_COLUMNS = tuple(entity.column for entity in ENTITIES)

SESSION_SCHEMA = StructType(
    [
        StructField(ID, StringType()),
        StructField(FARMER_NAME, StringType()),
        StructField(TRAINING_DAY, StringType()),
        StructField("gender", StringType()),
        StructField("registration", StringType()),
        StructField("age", StringType()),
        StructField("group_name", StringType()),
        StructField("belong_to_cooperative", IntegerType()),
        StructField("county", StringType()),
        StructField("subcounty", StringType()),
        StructField("ward", StringType()),
        StructField("trainer", StringType()),
        StructField("topics_list", StringType()),
        StructField("has_second_training", IntegerType()),
        *(StructField(label, IntegerType()) for label in LABELS),
        StructField(UPDATED_AT, TimestampType()),
    ]
)

HORIZON_SCORE_SCHEMA = StructType(
    [
        StructField(ID, StringType()),
        *(StructField(horizon.score, DoubleType()) for horizon in HORIZONS),
        StructField("scored_at", TimestampType()),
    ]
)

# The session columns that hold 0, 1 or null.
FLAG_COLUMNS = tuple(
    field.name for field in SESSION_SCHEMA if field.dataType == IntegerType()
)


def select_session_schema(*names: str) -> StructType:
    """Return the session schema projected to the given columns, for readers that need only a subset."""
    return StructType([SESSION_SCHEMA[name] for name in names])
