"""History features: past adoption rates per farmer, trainer and group.

Entity names are matched exactly and null names never match. No smoothing or minimum count is applied, and
history rows are not deduplicated.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sproutcast.functions.dates import parse_iso_date
from sproutcast.functions.names import build_named_expressions
from sproutcast.operators.columns import require_columns
from sproutcast.relational.lookups import Lookup, LookupTable, join_lookups
from sproutcast.relational.reshape import (
    create_literal_df,
    explode_variants,
    union_with_tag,
    union_all,
)
from sproutcast.runtime.concurrency import run_concurrently
from sproutcast.runtime.scratch import checkpoint
from sproutcast.schema import (
    ENTITIES,
    FARMER,
    HORIZONS,
    ID,
    ORIGIN,
    TRAINING_DAY,
    Entity,
    Horizon,
)

Default = TypeVar("Default", float, Column)

ENTITY_KEY = ("entity_kind", "entity")

# Synthetic entity that covers every session. Its rates are the fallback for cold-start entities.
GLOBAL_ENTITY = Entity("all", "_everyone")


def _entity_name(entity: Entity) -> Column:
    return F.col(entity.column).cast("string")


def unpivot_entities(
    sessions: DataFrame, entities: Sequence[Entity], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per session and entity: the ``keep`` columns, ``entity_kind`` and the name in ``entity``."""
    sessions = sessions.withColumn(GLOBAL_ENTITY.column, F.lit(GLOBAL_ENTITY.kind))
    return sessions.unpivot(
        list(keep),
        [_entity_name(entity).alias(entity.kind) for entity in entities],
        *ENTITY_KEY,
    )


def label_mean_aggs(horizons: Sequence[Horizon] = HORIZONS) -> list[Column]:
    """Return aggregate expressions for the adoption rate per horizon, ignoring unlabelled rows."""
    return [F.avg(horizon.label).alias(horizon.rate) for horizon in horizons]


def label_count_aggs(horizons: Sequence[Horizon] = HORIZONS) -> list[Column]:
    """Return aggregate expressions counting positive and labelled rows per horizon. Unlike rates, these are additive."""
    positives = {
        f"positives_{horizon.tag}": f"bigint(sum({horizon.label}))"
        for horizon in horizons
    }
    return build_named_expressions(
        **positives,
        **{
            f"labelled_{horizon.tag}": f"count({horizon.label})" for horizon in horizons
        },
    )


def rates_from_counts(horizons: Sequence[Horizon] = HORIZONS) -> list[Column]:
    """Return rate expressions over the ``label_count_aggs`` columns. A rate is null if no rows are labelled."""
    return build_named_expressions(
        **{h.rate: f"try_divide(positives_{h.tag}, labelled_{h.tag})" for h in horizons}
    )


def aggregate_entity_counts(
    history: DataFrame,
    entities: Sequence[Entity] = ENTITIES,
    horizons: Sequence[Horizon] = HORIZONS,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute the non-null id count, ``label_count_aggs`` and any extra aggregates in ``also`` per non-null entity.

    A single scan covers all entities, and map-side aggregation reduces a hot key to one row per task.
    """
    return (
        unpivot_entities(history, entities, history.columns)
        .where(F.col("entity").isNotNull())
        .groupBy(*ENTITY_KEY)
        .agg(F.count(ID).alias("prior_count"), *label_count_aggs(horizons), *also)
    )


def entity_rates(
    history: DataFrame,
    entities: Sequence[Entity] = ENTITIES,
    horizons: Sequence[Horizon] = HORIZONS,
) -> DataFrame:
    """Compute ``prior_count`` and a rate per horizon for each non-null entity and for the global ``all`` entity."""
    # An all-null row affects no aggregate, but ensures the global row exists even when the history is empty.
    placeholder_df = create_literal_df(history.sparkSession, [{ID: None}])
    counts = aggregate_entity_counts(
        union_all([history, placeholder_df]), [*entities, GLOBAL_ENTITY], horizons
    )
    return counts.select(*ENTITY_KEY, "prior_count", *rates_from_counts(horizons))


@dataclass(frozen=True)
class HistoryColumns:
    """History feature configuration: a rate per entity and horizon, plus counts for selected entities."""

    entities: tuple[Entity, ...] = ENTITIES
    horizons: tuple[Horizon, ...] = HORIZONS
    counted: tuple[Entity, ...] = (FARMER,)

    @property
    def names(self) -> list[str]:
        return [name for entity in self.entities for name in self.sources(entity)]

    def sources(self, entity: Entity) -> dict[str, str]:
        """Map an entity's feature names to their source columns in the rate table."""
        count_source = {entity.count: "prior_count"} if entity in self.counted else {}
        return count_source | {
            entity.rate(horizon): horizon.rate for horizon in self.horizons
        }

    def rates_of_other_horizons(self, horizon: Horizon) -> list[str]:
        return [
            entity.rate(other)
            for entity in self.entities
            for other in self.horizons
            if other != horizon
        ]

    def defaults(
        self, global_rates: Mapping[Horizon, Default]
    ) -> dict[str, Default | int]:
        """Return each feature's cold-start default: the horizon's global rate for rates, and 0 for counts."""
        rates = {
            entity.rate(horizon): rate
            for entity in self.entities
            for horizon, rate in global_rates.items()
        }
        return rates | {
            entity.count: 0 for entity in self.entities if entity in self.counted
        }


@dataclass(frozen=True)
class TrackRecords:
    """The output of ``entity_rates``, ready to be joined to batch or streaming sessions."""

    rates: LookupTable
    overall: dict[Horizon, float | None]
    columns: HistoryColumns

    @classmethod
    def fit(
        cls, history: DataFrame, columns: HistoryColumns = HistoryColumns()
    ) -> "TrackRecords":
        entity_cols = (e.column for e in columns.entities)
        label_cols = (h.label for h in columns.horizons)
        require_columns(
            history, [ID, *entity_cols, *label_cols], "the history sessions"
        )
        return cls.stored(
            checkpoint(entity_rates(history, columns.entities, columns.horizons)),
            columns,
        )

    @classmethod
    def stored(
        cls, rates: DataFrame, columns: HistoryColumns = HistoryColumns()
    ) -> "TrackRecords":
        """Create an instance from already materialized ``entity_rates`` output."""
        global_df = rates.where(F.col("entity_kind") == GLOBAL_ENTITY.kind)
        read_tasks = [
            partial(LookupTable.stored, rates, "entity_kind"),
            global_df.collect,
        ]
        rate_table, (global_row,) = run_concurrently(rates.sparkSession, read_tasks)
        return cls(
            rate_table,
            {horizon: global_row[horizon.rate] for horizon in columns.horizons},
            columns,
        )

    def lookups(self) -> list[Lookup]:
        """Return the lookups that add the history features, which are null for entities with no history."""
        return [
            self.rates.lookup(
                {"entity": _entity_name(entity)},
                self.columns.sources(entity),
                entity.kind,
            )
            for entity in self.columns.entities
        ]

    def fall_back(self, sessions: DataFrame) -> DataFrame:
        """Fill the nulls left by ``lookups`` with global rates and zero counts."""
        global_rates = {
            horizon: rate for horizon, rate in self.overall.items() if rate is not None
        }
        return sessions.fillna(self.columns.defaults(global_rates))

    def attach(self, sessions: DataFrame, few: bool = False) -> DataFrame:
        """Add the history features without dropping or duplicating sessions. See ``join_lookups`` for ``few``."""
        return self.fall_back(join_lookups(sessions, self.lookups(), few=few))

    def stand_ins(self, sessions: DataFrame) -> DataFrame:
        """Return one row per session and rate ``feature`` that has no history, with the global fallback ``rate``."""
        features = (
            {
                "feature": entity.rate(h),
                "own_rate": F.col(entity.rate(h)),
                "rate": F.lit(rate).cast("double"),
            }
            for entity in self.columns.entities
            for h, rate in self.overall.items()
        )
        rates = join_lookups(sessions, self.lookups()).select(
            ID, explode_variants(features)
        )
        return rates.where(F.isnull("own_rate")).drop("own_rate")


def flag_cold_starts(
    sessions: DataFrame, history: DataFrame, entities: Sequence[Entity]
) -> DataFrame:
    """Add a ``cold`` flag per entity, set when the entity name is null or absent from the history."""
    known_entities = (
        unpivot_entities(history, entities)
        .dropna()
        .distinct()
        .withColumn("cold", F.lit(False))
    )
    entity_table = LookupTable.build(known_entities, "entity_kind")
    lookups = [
        entity_table.lookup(
            {"entity": _entity_name(entity)}, {entity.cold: "cold"}, entity.kind
        )
        for entity in entities
    ]
    return join_lookups(sessions, lookups).fillna(
        True, [entity.cold for entity in entities]
    )


def add_point_in_time_history(
    sessions: DataFrame, history: DataFrame, columns: HistoryColumns = HistoryColumns()
) -> DataFrame:
    """Add history features built only from outcomes known as of each session's date.

    An outcome is known once its entire horizon ends before that date. A session without a valid date gets
    count 0 and null rates. Sessions are never joined to individual history rows: both are aggregated to one row
    per entity and day, so the number of days bounds the window size even for hot keys.
    """
    entities = (*columns.entities, GLOBAL_ENTITY)
    epoch_day = F.unix_date(parse_iso_date(F.col(TRAINING_DAY)))
    sessions = sessions.withColumns(
        {"_day": epoch_day, GLOBAL_ENTITY.column: F.lit(GLOBAL_ENTITY.kind)}
    )
    as_of_rates = _compute_point_in_time_rates(
        sessions, history.withColumn("_day", epoch_day), entities, columns.horizons
    )
    rates = LookupTable.build(as_of_rates, "entity_kind")
    lookups = [
        rates.lookup(
            {"entity": _entity_name(e), "_day": F.col("_day")},
            columns.sources(e),
            e.kind,
        )
        for e in entities
    ]
    defaults = columns.defaults(
        {horizon: F.col(GLOBAL_ENTITY.rate(horizon)) for horizon in columns.horizons}
    )
    fallbacks = {
        name: F.coalesce(name, F.lit(default)) for name, default in defaults.items()
    }
    filled = join_lookups(sessions, lookups).withColumns(fallbacks)
    return filled.drop("_day", GLOBAL_ENTITY.column, *columns.sources(GLOBAL_ENTITY))


def _compute_point_in_time_rates(
    sessions: DataFrame,
    history: DataFrame,
    entities: Sequence[Entity],
    horizons: Sequence[Horizon],
) -> DataFrame:
    """Compute each entity's count and rates as of each day on which it appears in ``sessions``."""
    outcomes = unpivot_entities(
        history, entities, ["_day", ID, *(horizon.label for horizon in horizons)]
    )
    requested_keys = unpivot_entities(sessions, entities, ["_day"]).withColumn(
        "asked", F.lit(True)
    )
    daily_counts = (
        union_all([outcomes, requested_keys])
        .where(F.col("entity").isNotNull() & F.col("_day").isNotNull())
        .groupBy(*ENTITY_KEY, "_day")
        .agg(
            F.max("asked").alias("asked"),
            F.count(ID).alias("prior_count"),
            *label_count_aggs(horizons),
        )
    )

    def sum_prior_days(count_col: str, lag_days: int) -> Column:
        window = Window.partitionBy(*ENTITY_KEY).orderBy("_day")
        return F.sum(count_col).over(
            window.rangeBetween(Window.unboundedPreceding, -lag_days - 1)
        )

    lags = {
        f"{prefix}_{h.tag}": h.days
        for prefix in ("positives", "labelled")
        for h in horizons
    }
    return (
        daily_counts.withColumns(
            {
                name: sum_prior_days(name, lag)
                for name, lag in {"prior_count": 0, **lags}.items()
            }
        )
        .where("asked")
        .select(*ENTITY_KEY, "_day", "prior_count", *rates_from_counts(horizons))
    )


def history_coverage(
    tables: dict[str, DataFrame],
    history: DataFrame,
    entities: Sequence[Entity] = ENTITIES,
) -> DataFrame:
    """Report history coverage per table and entity kind.

    Counts the sessions whose entity is null, is unseen, has history, or has history on or after the session date.
    The history is aggregated to one row per entity and the sessions to one per entity and day, so the number of
    days bounds the window size even for hot keys.
    """
    dated = union_with_tag({**tables, "_history": history}).withColumn(
        "day", parse_iso_date(F.col(TRAINING_DAY))
    )
    is_history = f"{ORIGIN} = '_history'"
    window = Window.partitionBy(*ENTITY_KEY)
    daily_counts = (
        unpivot_entities(dated, entities, [ORIGIN, "day"])
        .groupBy(
            *ENTITY_KEY, ORIGIN, F.expr(f"if({is_history}, NULL, day) AS session_day")
        )
        .agg(
            *build_named_expressions(
                n="count(*)", last_day=f"max(day) FILTER (WHERE {is_history})"
            )
        )
        .withColumns(
            {
                "seen": F.max(F.expr(is_history)).over(window),
                "last_day": F.max("last_day").over(window),
            }
        )
        .where(f"NOT {is_history}")
    )
    conditions = {
        "sessions": "n > 0",
        "null_name": "entity IS NULL",
        "unseen": "entity IS NOT NULL AND NOT seen",
        "with_history": "entity IS NOT NULL AND seen",
        "future_history": "entity IS NOT NULL AND last_day >= session_day",
    }
    # Zero-count placeholder rows keep empty tables in the report without affecting the totals.
    placeholders = (
        {ORIGIN: origin, "entity_kind": entity.kind, "n": 0}
        for origin in tables
        for entity in entities
    )
    aggs = build_named_expressions(
        **{
            name: f"sum(if({condition}, n, 0))"
            for name, condition in conditions.items()
        }
    )
    return (
        union_all([daily_counts, create_literal_df(history.sparkSession, placeholders)])
        .groupBy(ORIGIN, "entity_kind")
        .agg(*aggs)
    )
