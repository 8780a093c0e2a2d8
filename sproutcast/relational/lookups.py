"""Many-to-one joins against fitted lookup tables whose size is only known once they are materialized.

Small tables are broadcast. Larger tables use a shuffle join, and hot keys that would cause skew, such as a
placeholder name or null, are salted across all partitions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutcast.functions.names import quoted
from sproutcast.relational.dealing import Groups
from sproutcast.relational.frequent import frequent_values
from sproutcast.relational.sizing import TASK, choose_num_partitions
from sproutcast.runtime.scratch import checkpoint
from sproutcast.schema import ID

# Maximum number of keys salted per join. Any other key has under 0.1% of the rows.
MAX_HOT_KEYS = 1000

_SALT = "_salt"


def _estimate_size_bytes(df: DataFrame) -> Column:
    """Build an aggregate for in-memory size: 8 bytes per row, field and array element, plus variable-length data."""
    size_exprs = [str(8 * (len(df.columns) + 1))]
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary") or dtype.startswith(
            ("array", "struct", "map")
        ):
            size_exprs.append(f"coalesce(octet_length(string({quoted(name)})), 0)")
        if dtype.startswith("array"):
            size_exprs.append(f"8 * coalesce(array_size({quoted(name)}), 0)")
    return F.expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint if its estimated size is within the session's threshold."""
    checkpointed_df = checkpoint(df)
    size = checkpointed_df.agg(_estimate_size_bytes(checkpointed_df)).first()[0]
    return (
        F.broadcast(checkpointed_df)
        if size <= _get_broadcast_threshold(df.sparkSession)
        else checkpointed_df
    )


@dataclass(frozen=True)
class Lookup:
    """A left join specification: each row gets the ``values`` of its single matching entry, or nulls if unmatched.

    ``keys`` maps join key columns of ``entries`` to input expressions of the same type; the comparison is null-safe.
    ``values`` maps output column names to columns of ``entries``. If several entries share a key, a ``condition`` on
    the output columns selects one. ``size`` is the estimated size of ``entries`` in bytes.
    """

    entries: DataFrame
    size: int
    keys: Mapping[str, Column]
    values: Mapping[str, str]
    condition: Column | None = None


@dataclass(frozen=True)
class LookupTable:
    """A materialized lookup table with size and row count statistics.

    It may hold several lookups, distinguished by a low-cardinality ``part_column`` such as ``entity_kind``.
    Each part is sized separately: at scale, the gender lookup is broadcast while the farmer lookup is shuffled.
    """

    rows: DataFrame
    part_column: str | None
    sizes: dict[str | None, int]
    counts: dict[str | None, int]

    @classmethod
    def build(cls, df: DataFrame, part_column: str | None = None) -> "LookupTable":
        """Checkpoint ``df`` and compute its statistics."""
        return cls.stored(checkpoint(df), part_column)

    @classmethod
    def stored(cls, df: DataFrame, part_column: str | None = None) -> "LookupTable":
        """Compute statistics for a DataFrame that is already materialized."""
        stats = (
            df.groupBy(part_column or F.lit(None))
            .agg(_estimate_size_bytes(df), F.count("*"))
            .collect()
        )
        return cls(
            df,
            part_column,
            {part: size for part, size, _ in stats},
            {part: n for part, _, n in stats},
        )

    @property
    def n_rows(self) -> int:
        return sum(self.counts.values())

    def part(self, name: str | None) -> DataFrame:
        return (
            self.rows.where(F.equal_null(self.part_column, F.lit(name)))
            if self.part_column
            else self.rows
        )

    def lookup(
        self,
        keys: Mapping[str, Column],
        values: Mapping[str, str],
        part: str | None = None,
        condition: Column | None = None,
    ) -> Lookup:
        return Lookup(self.part(part), self.sizes.get(part, 0), keys, values, condition)


def join_lookups(
    df: DataFrame,
    lookups: Sequence[Lookup],
    spread_by: Sequence[str] = (ID,),
    few: bool = False,
    within: Sequence[str] = (),
) -> DataFrame:
    """Left join all lookups without dropping or duplicating rows. Lookups with the same join keys share one shuffle.

    Rows with a hot key are salted with a hash of their ``spread_by`` columns and their source partition ID, which also
    spreads exact duplicates. Unlike a random salt, this is deterministic when a task is retried.
    Set ``few`` when ``df`` is small, such as a streaming micro-batch. Large lookups are then first pruned to the keys
    present in ``df``, which avoids shuffling the full tables.

    ``within`` lists join keys that every lookup matches by name, and whose groups each have few enough entries to fit
    in one task. ``df`` is then shuffled once for all large lookups, regardless of their other keys.
    """
    spark = df.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    output_cols = [*df.columns, *(name for lookup in lookups for name in lookup.values)]
    threshold = _get_broadcast_threshold(spark)
    if few:
        lookups = [
            _prune_lookup(lookup, df) if lookup.size > threshold else lookup
            for lookup in lookups
        ]
    large = sorted(
        (lookup for lookup in lookups if lookup.size > threshold),
        key=lambda x: str([*x.keys.values()]),
    )

    salt_hash = F.xxhash64(F.spark_partition_id(), *map(quoted, spread_by))
    if (
        within
        and large
        and all(_key_types_match(df, lookup.entries, within) for lookup in large)
    ):
        df, large = _join_within_groups(df, large, within, salt_hash), []
    hot_keys_per_lookup = _find_hot_keys(df, large, n_partitions)
    if any(hot_keys_per_lookup):
        df = df.withColumn(_SALT, F.pmod(salt_hash, F.lit(n_partitions)).cast("int"))
    for lookup, hot_keys in zip(large, hot_keys_per_lookup):
        df = _join_lookup(
            df, _salt_lookup(lookup, hot_keys, n_partitions) if hot_keys else lookup
        )
    for lookup in lookups:
        if lookup.size <= threshold:
            df = _join_lookup(df, replace(lookup, entries=F.broadcast(lookup.entries)))
    return df.selectExpr(*map(quoted, output_cols))


def left_join_lookup(
    df: DataFrame, entries: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left join on ``keys`` using ``join_lookups``. ``entries`` must be materialized and have unique keys."""
    values = {name: name for name in entries.columns if name not in keys}
    return join_lookups(
        df,
        [LookupTable.stored(entries).lookup({key: F.col(key) for key in keys}, values)],
        spread_by,
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match ``keys_df`` on all its columns. Small key sets avoid shuffling ``df``."""
    distinct_keys_df = broadcast_if_small(
        keys_df.distinct().toDF(*(f"_wanted_{name}" for name in keys_df.columns))
    )
    return df.join(
        distinct_keys_df,
        [F.equal_null(name, f"_wanted_{name}") for name in keys_df.columns],
        "left_semi",
    )


def _prune_lookup(lookup: Lookup, df: DataFrame) -> Lookup:
    keys_df = df.select(*(key.alias(name) for name, key in lookup.keys.items()))
    pruned_table = LookupTable.build(semi_join(lookup.entries, keys_df))
    return pruned_table.lookup(lookup.keys, lookup.values, condition=lookup.condition)


def _join_lookup(df: DataFrame, lookup: Lookup) -> DataFrame:
    key_aliases = {f"_key_{name}": name for name in lookup.keys}
    aliases = key_aliases | dict(lookup.values)
    entries = lookup.entries.selectExpr(
        *(f"{quoted(name)} AS {quoted(alias)}" for alias, name in aliases.items())
    )
    join_conditions = [
        F.equal_null(lookup.keys[name], alias) for alias, name in key_aliases.items()
    ]
    if lookup.condition is not None:
        join_conditions.append(lookup.condition)
    return df.join(entries, join_conditions, "left").drop(*key_aliases)


def _key_types_match(df: DataFrame, entries: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether the key types match in both DataFrames. Equal numbers of different types hash differently."""
    return df.select(*keys).dtypes == entries.select(*keys).dtypes


def _join_within_groups(
    df: DataFrame, lookups: Sequence[Lookup], keys: Sequence[str], salt_hash: Column
) -> DataFrame:
    """Repartition ``df`` by group, then hash join each partition with the lookup entries for its groups."""
    groups = Groups.measure(df, keys)
    n_partitions = choose_num_partitions(df.sparkSession, groups.n_rows)
    df = groups.deal(df, n_partitions, salt_hash)
    same_partition = F.col(TASK) == F.col("_entry_task")
    for lookup in lookups:
        colocated_lookup = replace(
            lookup,
            entries=groups.copy(lookup.entries, n_partitions).hint("shuffle_hash"),
            values={**lookup.values, "_entry_task": TASK},
            condition=(
                same_partition
                if lookup.condition is None
                else same_partition & lookup.condition
            ),
        )
        df = _join_lookup(df, colocated_lookup).drop("_entry_task")
    return df.drop(TASK)


def _salt_lookup(lookup: Lookup, hot_keys: list[int], n_partitions: int) -> Lookup:
    """Add a salt to the lookup's join key. Only entries with hot keys are replicated for every salt value."""
    max_salt = F.when(
        F.xxhash64(*lookup.keys).isin(hot_keys), n_partitions - 1
    ).otherwise(0)
    entries = lookup.entries.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), max_salt))
    )
    salt = F.when(
        F.xxhash64(*lookup.keys.values()).isin(hot_keys), F.col(_SALT)
    ).otherwise(0)
    return replace(lookup, entries=entries, keys={**lookup.keys, _SALT: salt})


def _find_hot_keys(
    df: DataFrame, lookups: Sequence[Lookup], n_partitions: int
) -> list[list[int]]:
    """Return, per lookup, the hashes of keys that each exceed half an average partition, estimated in one scan."""
    if not lookups:
        return []
    key_hashes = [F.xxhash64(*lookup.keys.values()) for lookup in lookups]
    n_rows, top_keys = frequent_values(
        df, key_hashes, MAX_HOT_KEYS, tracked=10 * MAX_HOT_KEYS
    )
    return [
        sorted(
            key for key, count in counts.items() if count > n_rows / n_partitions / 2
        )
        for counts in top_keys
    ]
