"""Stratified group k-fold cross-validation: folds balance the label and never split a farmer.

Farmers are ranked by positive count, then row count, and divided into *blocks* with one *slot* per fold. Slots
within a block can be permuted without unbalancing the positives, so they are arranged to balance row counts.
Blocks with the same range of positive counts form a *stratum* and share one slot-to-fold mapping. Since n
positives allow only about sqrt(2n) distinct per-farmer counts, there are few strata, and only their totals
are gathered in one task to compute the mapping.

Any two folds differ by at most one farmer's positive count and at most one farmer's row count.
"""

import sys
from collections.abc import Sequence
from datetime import date

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sproutcast.functions.dates import parse_iso_date
from sproutcast.functions.names import build_named_expressions
from sproutcast.operators.blending import label_for_horizon
from sproutcast.relational.lookups import Lookup, LookupTable, join_lookups
from sproutcast.relational.ordering import with_rank
from sproutcast.relational.reshape import explode_variants
from sproutcast.runtime.scratch import checkpoint
from sproutcast.schema import FARMER_NAME, HORIZONS, ID, TRAINING_DAY, Horizon

# Pickle the fold assignment helper by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FOLDS = 15
FOLD_SEED = 42

_STRATUM_KEY = ["most", "fewest"]


def fold_column(horizon: Horizon) -> str:
    return f"fold_{horizon.tag}"


def assign_folds(
    sessions: DataFrame,
    horizons: Sequence[Horizon] = HORIZONS,
    folds: int = FOLDS,
    seed: int = FOLD_SEED,
    group: str = FARMER_NAME,
) -> DataFrame:
    """Add a zero-based ``fold_column`` per horizon, independent of row order. Null keys form a single group."""
    return join_lookups(sessions, [fold_lookup(sessions, horizons, folds, seed, group)])


def fold_lookup(
    sessions: DataFrame, horizons: Sequence[Horizon], folds: int, seed: int, group: str
) -> Lookup:
    """Build the lookup used by ``assign_folds``. It can be joined to any table with the ``group`` column."""
    horizon_variants = (
        {"horizon": horizon.days, "positives": F.col(horizon.label)}
        for horizon in horizons
    )
    group_counts = (
        sessions.groupBy(F.col(group).alias("_group"))
        .agg(
            *build_named_expressions(
                n_rows="count(*)",
                **{h.label: f"count_if({h.label} = 1)" for h in horizons},
            )
        )
        .select("_group", "n_rows", explode_variants(horizon_variants))
    )
    group_slots = checkpoint(_assign_group_slots(group_counts, folds, seed))
    slot_keys = ["horizon", *_STRATUM_KEY, "seat"]
    slot_folds = (
        group_slots.groupBy(*slot_keys)
        .agg(F.sum("n_rows").alias("n_rows"))
        .groupBy("horizon")
        .applyInPandas(
            lambda pdf: _assign_slots_to_folds(pdf, folds),
            "horizon int, most long, fewest long, seat long, fold int",
        )
    )
    slot_lookup = LookupTable.build(slot_folds).lookup(
        {name: F.col(name) for name in slot_keys}, {"fold": "fold"}
    )
    fold_aggs = {
        fold_column(horizon): f"max(fold) FILTER (WHERE horizon = {horizon.days})"
        for horizon in horizons
    }
    per_group = join_lookups(group_slots, [slot_lookup], spread_by=["_group"]).groupBy(
        "_group"
    )
    group_folds = LookupTable.build(
        per_group.agg(*build_named_expressions(**fold_aggs))
    )
    if group_folds.n_rows < folds:
        raise ValueError(
            f"cannot make {folds} folds from {group_folds.n_rows} values of {group}"
        )
    return group_folds.lookup(
        {"_group": F.col(group)}, {name: name for name in fold_aggs}
    )


def _assign_group_slots(group_counts: DataFrame, folds: int, seed: int) -> DataFrame:
    """Assign each group a slot in its block (``seat``) and a stratum (the block's ``most`` and ``fewest`` positives)."""
    order = [
        F.desc("positives"),
        F.desc("n_rows"),
        F.xxhash64(F.lit(seed), "horizon", "_group"),
        F.col("_group"),
    ]
    block_window = f"(PARTITION BY horizon, (rank_no - 1) div {folds})"
    slot_exprs = build_named_expressions(
        seat=f"(rank_no - 1) % {folds}",
        most=f"max(positives) OVER {block_window}",
        fewest=f"min(positives) OVER {block_window}",
    )
    return with_rank(group_counts, ["horizon"], order).select(
        "horizon", "_group", "n_rows", *slot_exprs
    )


def _assign_slots_to_folds(slot_counts: pd.DataFrame, folds: int) -> pd.DataFrame:
    """For each stratum, greedily assign the largest slots to the folds with the fewest rows so far."""
    slot_counts = slot_counts.sort_values(
        [*_STRATUM_KEY, "n_rows", "seat"], ascending=False
    )
    fold_sizes = np.zeros(folds, dtype=np.int64)
    assignments = []
    for _, slots in slot_counts.groupby(_STRATUM_KEY, sort=False):
        smallest_folds = np.argsort(fold_sizes, kind="stable")[: len(slots)]
        fold_sizes[smallest_folds] += slots["n_rows"].to_numpy()
        assignments.extend(smallest_folds)
    return slot_counts.drop(columns="n_rows").assign(fold=assignments)


def is_held_out(horizon: Horizon, fold: int) -> Column:
    """Return whether a session is in the fold's holdout set, which its models score but do not train on."""
    return F.col(fold_column(horizon)) == fold


def is_on_or_after(cutoff: date, date_col: str = TRAINING_DAY) -> Column:
    """Return whether a session has a valid date on or after ``cutoff``. The result is never null."""
    # Valid ISO dates sort lexicographically, so only strings at or after the cutoff need parsing.
    meets_cutoff = F.col(date_col).cast("string") >= cutoff.isoformat()
    return F.when(meets_cutoff, parse_iso_date(F.col(date_col)).isNotNull()).otherwise(
        False
    )


def split_by_date(
    sessions: DataFrame, cutoff: date, date_col: str = TRAINING_DAY
) -> tuple[DataFrame, DataFrame]:
    """Split sessions into a training set and a holdout set starting at ``cutoff``. Undated sessions go to training."""
    is_holdout = is_on_or_after(cutoff, date_col)
    return sessions.where(~is_holdout), sessions.where(is_holdout)


def audit_folds(
    score_log: DataFrame, sessions: DataFrame, group: str = FARMER_NAME
) -> DataFrame:
    """Report training and holdout class balance, and farmers found in both, per horizon and fold of a score log."""
    per_farmer = (
        score_log.select(ID, "horizon", "fold")
        .distinct()
        .join(sessions, ID)
        .groupBy("horizon", "fold", group)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(label_for_horizon() == 1).alias("positives"),
        )
        .withColumn(
            "is_split", F.count("*").over(Window.partitionBy("horizon", group)) > 1
        )
    )
    per_fold = per_farmer.groupBy("horizon", "fold").agg(
        F.sum("n_rows").alias("held_out_rows"),
        F.sum("positives").alias("held_out_positives"),
        F.count("*").alias("farmers"),
        F.count_if("is_split").alias("split_farmers"),
    )
    training_counts = (
        (
            F.sum(f"held_out_{metric}").over(Window.partitionBy("horizon"))
            - F.col(f"held_out_{metric}")
        ).alias(f"fitting_{metric}")
        for metric in ("rows", "positives")
    )
    return per_fold.select(
        "horizon",
        "fold",
        "held_out_rows",
        "held_out_positives",
        *training_counts,
        "farmers",
        "split_farmers",
    )
