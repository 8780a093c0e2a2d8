"""Deduplicate or aggregate to one row per key. Both are independent of input partitioning and row order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sproutcast.relational.key_filter import KEY_HASH, key_hash, split_by_keys
from sproutcast.runtime.scratch import checkpoint

# Up to this many rows, a full shuffle is cheaper than finding the duplicate keys first.
FEW_ROWS = 100_000


def latest(
    rows: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Keep the greatest row per key by ``precedence``, breaking ties on the other columns in order, nulls lowest.

    For rows with a unique key, only the key hash needs to be shuffled. This takes several scans, so ``rows`` should
    already be materialized.
    """
    if not _has_more_than(rows, FEW_ROWS):
        return _deduplicate_by_precedence(rows, keys, precedence)
    duplicate_keys_df = checkpoint(
        rows.groupBy(key_hash(keys)).count().where("count > 1").select(KEY_HASH)
    )
    possible_duplicates_df, unique_df = split_by_keys(rows, keys, duplicate_keys_df)
    return unique_df.unionByName(
        _deduplicate_by_precedence(possible_duplicates_df, keys, precedence)
    )


def _has_more_than(rows: DataFrame, count: int) -> bool:
    """Return whether there are more than ``count`` rows, stopping early instead of running a full count."""
    return len(rows.select().offset(count).take(1)) > 0


def _deduplicate_by_precedence(
    rows: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Keep the greatest row per key. Map-side partial aggregation keeps heavily duplicated keys from causing skew."""
    sort_cols = [
        *precedence,
        *(name for name in rows.columns if name not in (*keys, *precedence)),
    ]
    latest_df = rows.groupBy(*keys).agg(F.max(F.struct(*sort_cols)).alias("_winner"))
    return latest_df.select(*keys, "_winner.*").select(*rows.columns)


def add_up(
    tallies: DataFrame, keys: Sequence[str], maxima: Sequence[str] = ()
) -> DataFrame:
    """Group by ``keys`` and sum the remaining columns, taking the maximum instead for those in ``maxima``."""
    agg_cols = [name for name in tallies.columns if name not in keys]
    return tallies.groupBy(*keys).agg(
        *((F.max if name in maxima else F.sum)(name).alias(name) for name in agg_cols)
    )
