"""Combine two learners' raw scores into one probability: calibrate, clip, blend, average seeds, average folds.

The order matters, because the blend is not linear. The input is a *score log*: one row per ``id``,
``horizon``, ``fold`` and ``random_state`` with the learners' ``score_a`` and ``score_b``. Logs of held-out
sessions also include their ``label``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sproutcast.functions.names import build_named_expressions
from sproutcast.functions.probability import SCORE_FLOOR, Blend, clip
from sproutcast.operators import isotonic
from sproutcast.operators.metrics import RANKING_DECIMALS, ranking_metrics, tie_rates
from sproutcast.relational.dealing import Groups
from sproutcast.relational.lookups import LookupTable
from sproutcast.relational.reshape import explode_variants, union_with_tag
from sproutcast.relational.sizing import TASK, choose_num_partitions
from sproutcast.runtime.scratch import stage
from sproutcast.schema import HORIZONS, ID, Horizon

LEARNERS = ("a", "b")
FOLD_KEY = ("horizon", "fold")
FIT_KEY = (*FOLD_KEY, "random_state")
CALIBRATOR_KEY = (*FIT_KEY, "learner")

# Sentinel fold number for the report row that averages over all folds.
ALL_FOLDS = -1


def label_for_horizon(horizons: Sequence[Horizon] = HORIZONS) -> Column:
    """Select the label that matches the row's ``horizon``."""
    return F.coalesce(
        *(F.when(F.col("horizon") == h.days, F.col(h.label)) for h in horizons)
    )


def _repartition_by_session(score_log: DataFrame, n_rows: int) -> DataFrame:
    """Repartition a score log of up to ``n_rows`` rows by session id into partitions of bounded size."""
    return score_log.repartition(
        choose_num_partitions(score_log.sparkSession, n_rows), ID
    )


def join_labels(
    score_log: DataFrame, sessions: DataFrame, horizons: Sequence[Horizon] = HORIZONS
) -> DataFrame:
    """Add the session's ``label`` for each row's horizon. Ids with no matching session are dropped."""
    labels = sessions.select(ID, *(horizon.label for horizon in horizons))
    return (
        _repartition_by_session(score_log, score_log.count())
        .join(labels, ID)
        .select(*score_log.columns, label_for_horizon(horizons).alias("label"))
    )


def unpivot_learners(held_out: DataFrame) -> DataFrame:
    """Unpivot the score columns into one row per input row and ``learner``, with that learner's ``score``."""
    scores = [F.col(f"score_{learner}").alias(learner) for learner in LEARNERS]
    return held_out.unpivot([*FIT_KEY, "label"], scores, "learner", "score")


@dataclass(frozen=True)
class Calibrators:
    """One isotonic calibration curve per horizon, fold, seed and learner."""

    pieces: LookupTable

    @classmethod
    def fit(cls, held_out: DataFrame) -> "Calibrators":
        """Fit each curve on its own fold's sessions.

        Calibration is in-sample for those sessions, so metrics on their calibrated scores are optimistic.
        """
        return cls.from_points(
            isotonic.aggregate_by_score(unpivot_learners(held_out), CALIBRATOR_KEY)
        )

    @classmethod
    def from_points(cls, points: DataFrame) -> "Calibrators":
        return cls._from_steps(isotonic.fit_isotonic(points, CALIBRATOR_KEY))

    @classmethod
    def cross_fit(cls, held_out: DataFrame) -> "Calibrators":
        """Fit each fold's curves on the other folds' sessions to avoid label leakage."""
        folds = sorted(row.fold for row in held_out.select("fold").distinct().collect())
        keys = [key for key in CALIBRATOR_KEY if key != "fold"]
        return cls._from_steps(
            isotonic.fit_isotonic_out_of_fold(
                unpivot_learners(held_out), keys, folds or [0]
            )
        )

    @classmethod
    def _from_steps(cls, steps: DataFrame) -> "Calibrators":
        return cls(
            LookupTable.build(isotonic.build_curve_segments(steps, CALIBRATOR_KEY))
        )

    def apply(self, score_log: DataFrame) -> DataFrame:
        """Add the clipped ``calibrated_a`` and ``calibrated_b``; null where a row has no matching curve."""
        join_keys = {key: F.col(key) for key in FIT_KEY}
        output_specs = {
            f"calibrated_{name}": (
                f"score_{name}",
                join_keys | {"learner": F.lit(name)},
            )
            for name in LEARNERS
        }
        calibrated = isotonic.apply_calibration(
            score_log, self.pieces, output_specs, within=FOLD_KEY
        )
        return calibrated.withColumns(
            {output_col: clip(F.col(output_col)) for output_col in output_specs}
        )

    def blended(self, score_log: DataFrame, blend: Blend = Blend()) -> DataFrame:
        """Calibrate both scores with ``apply`` and add their ``blend``."""
        return self.apply(score_log).withColumn(
            "blend", blend.hybrid(F.col("calibrated_a"), F.col("calibrated_b"))
        )


def fit_calibration_points(held_out: DataFrame) -> DataFrame:
    """Return each calibrator's distinct scores with their counts and unclipped ``fitted`` values."""
    points = isotonic.aggregate_by_score(unpivot_learners(held_out), CALIBRATOR_KEY)
    output_specs = {"fitted": ("score", {key: F.col(key) for key in CALIBRATOR_KEY})}
    return isotonic.apply_calibration(
        points,
        Calibrators.from_points(points).pieces,
        output_specs,
        spread_by=["score"],
    )


def clip_scores(score_log: DataFrame) -> DataFrame:
    """Clip both learners' scores to a lower bound just above 0."""
    return score_log.withColumns(
        {f"score_{learner}": clip(F.col(f"score_{learner}")) for learner in LEARNERS}
    )


def add_uncalibrated_blends(score_log: DataFrame, blend: Blend = Blend()) -> DataFrame:
    """Clip the raw scores and add their ``arithmetic``, ``geometric`` and ``hybrid`` blends."""
    a, b = F.col("score_a"), F.col("score_b")
    blends = {
        "arithmetic": blend.arithmetic(a, b),
        "geometric": blend.geometric(a, b),
        "hybrid": blend.hybrid(a, b),
    }
    return clip_scores(score_log).withColumns(blends)


def average_seeds(blended: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Average ``blend`` into ``probability`` per session, horizon and fold; ``n_states`` counts the seeds used."""
    return blended.groupBy(ID, "horizon", "fold", *keep).agg(
        F.count("blend").cast("int").alias("n_states"),
        F.avg("blend").alias("probability"),
    )


def average_folds(blended: DataFrame) -> DataFrame:
    """Return the unweighted mean, min and max of the folds' seed averages per session and horizon."""
    fold_aggs = build_named_expressions(
        n_folds="int(count(probability))",
        probability="avg(probability)",
        lowest="min(probability)",
        highest="max(probability)",
    )
    # Partition by id so that both aggregations, and the horizon pivot that usually follows, share one shuffle.
    return average_seeds(blended.repartition(ID)).groupBy(ID, "horizon").agg(*fold_aggs)


def _clip_probability(probability: Column) -> Column:
    return clip(probability, SCORE_FLOOR, 1 - SCORE_FLOOR)


def out_of_fold(blended: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Return each held-out session's label and seed-averaged ``probability``, clipped to exclude 0 and 1.

    Pass the score log's ``n_rows`` to bound the partition size regardless of how the calibrators were joined.
    """
    if n_rows is not None:
        blended = _repartition_by_session(blended, n_rows)
    averaged = average_seeds(blended, ["label"]).where(F.col("n_states") > 0)
    return averaged.withColumn("probability", _clip_probability(F.col("probability")))


def fold_report(scores: DataFrame) -> DataFrame:
    """Compute ROC AUC and log loss of ``out_of_fold`` scores per fold. Fold -1 holds each horizon's unweighted means."""
    predictions = scores.withColumnRenamed("probability", "score")
    return (
        ranking_metrics(predictions, ["horizon", "fold"], RANKING_DECIMALS)
        .withColumn("fold", F.explode(F.array("fold", F.lit(ALL_FOLDS))))
        .groupBy("horizon", "fold")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.avg("auc").alias("auc"),
            F.avg(F.round("log_loss", 12)).alias("log_loss"),
        )
    )


def compare_blends(
    calibrated: DataFrame,
    a_percents: Sequence[int] = (20, 40, 60, 80),
    geometric_percents: Sequence[int] = (0, 70, 100),
) -> DataFrame:
    """Compute out-of-fold ROC AUC and log loss per horizon for each learner weight and geometric share.

    Candidates are kept as columns until the seeds are averaged, so the score log is shuffled only once. Each session
    is then exploded into one row per candidate, and partitions are sized for the exploded rows. Isotonic calibration
    produces tied scores within a fold, so its sessions are co-located and ties are pre-aggregated before the ranking shuffle.
    """
    a = F.col("calibrated_a")
    b = F.col("calibrated_b")
    candidates = {
        f"blend_{w}_{g}": (w, g) for w in a_percents for g in geometric_percents
    }
    session_keys = [ID, "horizon", "fold", "label"]
    score_log = stage(calibrated.select(*session_keys, a, b), "calibrated")
    fold_groups = Groups.measure_distinct(score_log, FOLD_KEY, session_keys)
    num_partitions = choose_num_partitions(
        score_log.sparkSession, fold_groups.n_rows * len(candidates)
    )
    partitioned = fold_groups.deal(score_log, num_partitions, F.xxhash64(ID))
    averaged = partitioned.groupBy(TASK, *session_keys).agg(
        *(
            F.avg(Blend(w / 100, g / 100).hybrid(a, b)).alias(name)
            for name, (w, g) in candidates.items()
        )
    )
    variants = (
        {"a_percent": w, "geometric_percent": g, "score": F.col(name)}
        for name, (w, g) in candidates.items()
    )
    predictions = averaged.select(TASK, "horizon", "label", explode_variants(variants))
    predictions = predictions.withColumn("score", _clip_probability(F.col("score")))
    keys = ["horizon", "a_percent", "geometric_percent"]
    return ranking_metrics(
        predictions, keys, RANKING_DECIMALS, tasks=num_partitions
    ).select(*keys, "auc", "log_loss")


def summarize_score_ties(blended: DataFrame) -> DataFrame:
    """Compute tie rates per horizon for learner b's raw and calibrated scores, the blend and its seed average."""
    stages = {"raw": "score_b", "calibrated": "calibrated_b", "blended": "blend"}
    variants = (
        {"stage": stage, "score": F.col(column)} for stage, column in stages.items()
    )
    averaged = average_seeds(blended).select(
        "horizon", F.col("probability").alias("score")
    )
    scores = blended.select("horizon", explode_variants(variants)).unionByName(
        union_with_tag({"averaged": averaged}, "stage")
    )
    return tie_rates(scores, ["horizon", "stage"], RANKING_DECIMALS)
