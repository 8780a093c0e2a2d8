"""Exact isotonic calibration of many score groups in one job.

A calibrator is the non-decreasing least-squares fit of a 0/1 label on a score. It is stored as *steps*:
score ranges from ``low`` to ``high`` with their ``n_rows`` and ``positives``, whose ratio is the fitted value.

The pool adjacent violators algorithm (PAVA) gives the same fit in any merge order, so each task first pools
its own partition of the sorted scores, and only a group's remaining steps are shuffled to a single task.
Their rates are distinct fractions, so a partition of n rows leaves at most about n^(2/3) steps, and typically
a few dozen. MLlib's ``IsotonicRegression`` gives the same fit but needs separate jobs for every group.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sproutcast.functions.names import build_named_expressions, quoted
from sproutcast.relational.lookups import LookupTable, join_lookups
from sproutcast.relational.reshape import explode_variants
from sproutcast.schema import ID

# Pickle the pooling helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Scores are bucketed so they can be matched to curve segments with an equi-join on the bucket.
NUM_SCORE_BUCKETS = 64


def aggregate_by_score(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` and ``positives`` per group and distinct ``score``."""
    return outcomes.groupBy(*keys, "score").agg(
        F.count("*").alias("n_rows"), F.sum("label").alias("positives")
    )


def _pool_adjacent_violators(steps: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    """Merge adjacent steps until the rate is strictly increasing in each group. Input must be sorted by score."""
    group_ids = steps.groupby(keys, sort=False, dropna=False).ngroup().to_numpy()
    order = np.argsort(group_ids, kind="stable")
    group_ids = group_ids[order]
    n_rows = steps["n_rows"].to_numpy()[order]
    positives = steps["positives"].to_numpy()[order]
    first_idx = np.arange(len(steps))
    while len(first_idx) > 1:
        starts = np.flatnonzero(
            np.r_[
                True,
                (np.diff(positives / n_rows) > 0)
                | (np.diff(group_ids[first_idx]) != 0),
            ]
        )
        if len(starts) == len(first_idx):
            break
        first_idx = first_idx[starts]
        n_rows = np.add.reduceat(n_rows, starts)
        positives = np.add.reduceat(positives, starts)
    last_idx = order[np.r_[first_idx, len(steps)][1:] - 1]
    return steps.iloc[order[first_idx]].assign(
        high=steps["high"].to_numpy()[last_idx], n_rows=n_rows, positives=positives
    )


def _pool_partition(
    batches: Iterator[pd.DataFrame], keys: list[str]
) -> Iterator[pd.DataFrame]:
    """Run PAVA on each batch of a partition, then again on the combined results."""
    pooled = [_pool_adjacent_violators(batch, keys) for batch in batches]
    if pooled:
        yield _pool_adjacent_violators(pd.concat(pooled), keys)


def _merge_partition_steps(steps: DataFrame, keys: list[str]) -> DataFrame:
    repartitioned = steps.repartition(*keys).sortWithinPartitions("low")
    return repartitioned.mapInPandas(
        lambda batches: _pool_partition(batches, keys), steps.schema
    )


def _points_to_steps(points: DataFrame) -> DataFrame:
    return points.withColumns({"low": F.col("score"), "high": F.col("score")}).drop(
        "score"
    )


def _partition_by_score(points: DataFrame) -> DataFrame:
    """Range-partition and sort by score. Groups span partitions, so uneven group sizes do not cause skew."""
    return points.repartitionByRange("score").sortWithinPartitions("score")


def fit_isotonic(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit a calibrator for each group in the output of ``aggregate_by_score``."""
    keys = list(keys)
    steps = _points_to_steps(_partition_by_score(points))
    return _merge_partition_steps(
        steps.mapInPandas(lambda batches: _pool_partition(batches, keys), steps.schema),
        keys,
    )


def fit_isotonic_out_of_fold(
    outcomes: DataFrame, keys: Sequence[str], folds: Sequence[int]
) -> DataFrame:
    """Fit a calibrator for each group and ``fold`` on the group's other folds.

    Each distinct score is shuffled once, with its counts per fold, rather than once for every fold.
    """
    keys, fold_keys = list(keys), [*keys, "fold"]
    count_aggs = {f"n_rows_{fold}": f"count_if(fold <> {fold})" for fold in folds}
    count_aggs |= {
        f"positives_{fold}": f"count_if(fold <> {fold} AND label = 1)" for fold in folds
    }
    points = outcomes.groupBy(*keys, "score").agg(
        *build_named_expressions(**count_aggs)
    )

    def expand_by_fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for fold in folds:
                counts = {
                    "n_rows": batch[f"n_rows_{fold}"],
                    "positives": batch[f"positives_{fold}"],
                }
                yield batch[[*keys, "low", "high"]].assign(fold=fold, **counts)[
                    counts["n_rows"] > 0
                ]

    output_schema = _points_to_steps(aggregate_by_score(outcomes, fold_keys)).schema
    steps = _points_to_steps(_partition_by_score(points))
    pooled = steps.mapInPandas(
        lambda batches: _pool_partition(expand_by_fold(batches), fold_keys),
        output_schema,
    )
    return _merge_partition_steps(pooled, fold_keys)


def _score_bucket(score_col: str) -> Column:
    """Map scores monotonically to buckets, which are narrowest near 0, where rare-event scores concentrate."""
    return F.expr(
        f"int(sqrt(least(greatest({score_col}, 0), 1)) * {NUM_SCORE_BUCKETS})"
    )


def build_curve_segments(steps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert calibrators to linear segments over ``[start, stop)``, with one row per overlapping score bucket.

    The curve is constant within a step and beyond the outermost steps, and linearly interpolated between steps.
    """
    window = Window.partitionBy(*keys).orderBy("low")
    level = F.col("level")
    next_low = F.col("next_low")
    infinity = float("inf")
    steps_with_next = steps.withColumn(
        "level", F.col("positives") / F.col("n_rows")
    ).withColumns(
        {
            "is_first": F.row_number().over(window) == 1,
            "next_low": F.lead("low").over(window),
            "next_level": F.lead("level").over(window),
        }
    )
    flat_segment = {
        "start": F.when(F.col("is_first"), -infinity).otherwise(F.col("low")),
        "stop": F.when(next_low.isNull(), infinity).otherwise(F.col("high")),
        "at_start": level,
        "at_stop": level,
    }
    linear_segment = {
        "start": F.col("high"),
        "stop": next_low,
        "at_start": level,
        "at_stop": F.col("next_level"),
    }
    return (
        steps_with_next.select(*keys, explode_variants([flat_segment, linear_segment]))
        .where(F.col("start") < F.col("stop"))
        .withColumn(
            "cell", F.explode(F.sequence(_score_bucket("start"), _score_bucket("stop")))
        )
    )


def apply_calibration(
    df: DataFrame,
    segments: LookupTable,
    outputs: Mapping[str, tuple[str, Mapping[str, Column]]],
    spread_by: Sequence[str] = (ID,),
    within: Sequence[str] = (),
) -> DataFrame:
    """Calibrate finite scores with their group's curve. The result is null if the score or curve is missing.

    ``outputs`` maps each new column to its score column and the join key expressions that identify its group in
    the output of ``build_curve_segments``. See ``join_lookups`` for ``spread_by`` and ``within``.
    """
    lookups, calibrated_exprs = [], []
    for output_col, (score_col, group_keys) in outputs.items():
        segment_cols = {
            f"_{output_col}_{name}": name
            for name in ("start", "stop", "at_start", "at_stop")
        }
        start, stop, at_start, at_stop = segment_cols
        in_segment = F.expr(f"{start} <= {score_col} AND {score_col} < {stop}")
        lookups.append(
            segments.lookup(
                {**group_keys, "cell": _score_bucket(score_col)},
                segment_cols,
                condition=in_segment,
            )
        )
        interpolated = f"{at_start} + ({at_stop} - {at_start}) * (({score_col} - {start}) / ({stop} - {start}))"
        calibrated_exprs.append(
            f"if({at_start} = {at_stop}, {at_start}, least({interpolated}, {at_stop})) AS {output_col}"
        )
    return join_lookups(df, lookups, spread_by, within=within).selectExpr(
        *map(quoted, df.columns), *calibrated_exprs
    )
