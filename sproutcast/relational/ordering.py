"""Exact ranks and running sums over groups of any size.

A window partitioned by group would sort each group, possibly an entire horizon, in a single task. Instead, the
rows are range partitioned evenly by sort order and summed within each partition. The few groups that cross a
partition boundary are then offset by the sums from their other partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sproutcast.runtime.scratch import checkpoint

_SLICE = "_slice"


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    measures: Mapping[str, Column],
    n_tasks: int | None = None,
) -> DataFrame:
    """Add two columns per measure: the inclusive running sum ``NAME`` and the group total ``NAME_total``.

    ``order`` must be unique within each group. Null keys form a group like any other. The rows are split into up to
    ``n_tasks`` range partitions, defaulting to the session's number of shuffle partitions.
    """
    if not keys:
        return running_sums(
            df.withColumn("_all", F.lit(0)), ["_all"], order, measures, n_tasks
        ).drop("_all")

    ranged_df = (
        df.repartitionByRange(n_tasks, *keys, *order)
        if n_tasks
        else df.repartitionByRange(*keys, *order)
    )
    # Checkpoint to freeze the sampled range boundaries, so both consumers below see the same partitions.
    partitioned_df = checkpoint(ranged_df.withColumn(_SLICE, F.spark_partition_id()))
    n_partitions = max(partitioned_df.rdd.getNumPartitions(), 1)

    partition_window = Window.partitionBy(_SLICE, *keys).orderBy(*order)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_sums = {
        name: F.sum(measure).over(running_window) for name, measure in measures.items()
    }
    local_sums |= {
        f"{name}_total": F.sum(measure).over(full_window)
        for name, measure in measures.items()
    }
    # Keep one range per task; hash partitioning would assign several ranges to some tasks and none to others.
    summed_df = partitioned_df.repartitionById(n_partitions, _SLICE).withColumns(
        local_sums
    )
    if n_partitions == 1:
        return summed_df.drop(_SLICE)

    # Safe to broadcast: each boundary splits at most one group, so there are fewer than two rows per partition.
    offsets_df = F.broadcast(_compute_slice_offsets(partitioned_df, keys, measures))
    join_condition = " AND ".join(f"{key} <=> _carry.{key}" for key in (_SLICE, *keys))
    return (
        summed_df.join(offsets_df, F.expr(join_condition), "left")
        .withColumns(
            {
                name: F.expr(f"{name} + coalesce(_carry.{name}, 0)")
                for name in local_sums
            }
        )
        .drop(_SLICE, "_carry")
    )


def _compute_slice_offsets(
    partitioned_df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """For each partition of a group that spans several, compute the sums of its preceding and all other partitions."""
    group_window = Window.partitionBy(*keys).orderBy(_SLICE)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = F.struct(
        _SLICE,
        *keys,
        *(F.sum(name).over(preceding_window).alias(name) for name in measures),
        *(
            (F.sum(name).over(full_window) - F.col(name)).alias(f"{name}_total")
            for name in measures
        ),
    )
    return (
        partitioned_df.groupBy(_SLICE, *keys)
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(offsets.alias("_carry"), F.count("*").over(full_window).alias("slices"))
        .where("slices > 1")
        .select("_carry")
    )


def with_rank(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Add ``rank_no``, the 1-based row number within the group, and ``group_size``."""
    ranked_df = running_sums(df, keys, order, {"rank_no": F.lit(1)})
    return ranked_df.withColumnRenamed("rank_no_total", "group_size")
