"""Exact ranking and loss metrics, for any number of groups in one job.

The input is a DataFrame of *outcomes*: a ``score``, a 0/1 ``label``, and optional grouping ``keys``. Scores
are compared exactly. Ties get equal credit, except in top-k selection, where they are broken by ascending id.
A metric whose denominator is 0 is null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sproutcast.functions.names import build_named_expressions
from sproutcast.functions.probability import (
    DECISION_THRESHOLD,
    cross_entropy,
    hard_label,
)
from sproutcast.relational.ordering import running_sums, with_rank
from sproutcast.relational.reshape import explode_variants, fill_missing_keys
from sproutcast.relational.sizing import TASK, choose_num_partitions
from sproutcast.relational.versions import add_up
from sproutcast.runtime.scratch import checkpoint
from sproutcast.schema import HORIZONS, ID, Horizon

TOP_PERCENTS = (5, 10, 20)
BY_HORIZON = ("horizon",)

# Computed scores are rounded to this many decimals for ranking, so that summation order cannot break a tie.
RANKING_DECIMALS = 9

# Rounded scores are merged within buckets of this many consecutive values, which bounds each window partition.
_BUCKET_WIDTH = 2**13


def unpivot_horizons(
    scored: DataFrame,
    keep_cols: Sequence[str] = (),
    horizons: Sequence[Horizon] = HORIZONS,
) -> DataFrame:
    """Unpivot the ``pred_NN`` score columns into one row per session and horizon.

    Returns id, ``keep_cols``, ``horizon``, ``score`` and, if the sessions are labelled, ``label``.
    Null and NaN scores are dropped.
    """
    has_labels = all(horizon.label in scored.columns for horizon in horizons)
    variants = (
        {"horizon": h.days, "score": F.col(h.score)}
        | ({"label": F.col(h.label)} if has_labels else {})
        for h in horizons
    )
    return scored.select(ID, *keep_cols, explode_variants(variants)).where(
        "score IS NOT NULL AND NOT isnan(score)"
    )


def fill_missing_horizons(
    report: DataFrame,
    count_cols: Sequence[str] = (),
    horizons: Sequence[Horizon] = HORIZONS,
) -> DataFrame:
    """Add a row for each missing horizon, with 0 in ``count_cols`` and null elsewhere."""
    return fill_missing_keys(
        report, "horizon", [horizon.days for horizon in horizons], count_cols
    )


def class_count_aggs() -> list[Column]:
    """Return aggregate expressions that count positive and negative labels."""
    return build_named_expressions(
        positives="count_if(label = 1)", negatives="count_if(label = 0)"
    )


def row_log_loss() -> Column:
    """Return the per-row cross-entropy."""
    return cross_entropy(F.col("score"), F.col("label"))


def rounded_score(decimals: int) -> Column:
    """Scale the score by ``10 ** decimals`` and round half up. Ranks like ``round``, but is much cheaper."""
    return F.expr(f"floor(score * 1e{decimals} + 0.5D)")


def top_count(n_rows: Column, percent: int | Column) -> Column:
    """Return ``percent`` of ``n_rows``, rounded up using integer arithmetic."""
    return F.call_function("div", n_rows * percent + 99, F.lit(100))


def _ranking_order() -> list[Column]:
    return [F.desc("score"), F.asc(ID)]


def _cumulative_counts_by_score(
    counts: DataFrame, keys: Sequence[str], tasks: int | None = None
) -> DataFrame:
    sum_cols = {
        "true_positives": F.col("positives"),
        "false_positives": F.col("negatives"),
    }
    return running_sums(counts, keys, [F.desc("score")], sum_cols, tasks)


def _score_aggregates() -> list[Column]:
    return [*class_count_aggs(), F.sum(row_log_loss()).alias("loss")]


def _with_mean_loss(metrics: DataFrame) -> DataFrame:
    return metrics.withColumn("log_loss", F.try_divide("loss", "n_rows")).drop("loss")


def _threshold_metrics() -> list[Column]:
    """Return metric aggregates. They expect one row per distinct score, with class counts and their running sums."""
    precision = "try_divide(true_positives, true_positives + false_positives)"
    return build_named_expressions(
        n_rows="sum(positives + negatives)",
        positives="sum(positives)",
        negatives="sum(negatives)",
        auc="try_divide(sum(negatives * (true_positives - positives / 2)), double(sum(positives)) * sum(negatives))",
        average_precision=f"try_divide(sum(positives * {precision}), sum(positives))",
    )


def _aggregate_per_partition(
    outcomes: DataFrame, keys: Sequence[str], score: Column, totals: Sequence[str]
) -> DataFrame:
    """Count classes per partition, group and score, summing loss and ``totals`` into a separate null-score row.

    Those sums do not affect the ranking, so they need not be shuffled with every score.
    """
    rank_cols = {"score": score, "label": F.col("label")}
    sum_cols = {"loss": row_log_loss()} | {name: F.col(name) for name in totals}
    exploded = outcomes.select(
        TASK,
        *keys,
        explode_variants(
            [rank_cols | dict.fromkeys(sum_cols), dict.fromkeys(rank_cols) | sum_cols]
        ),
    )
    sum_aggs = (F.sum(name).alias(name) for name in sum_cols)
    return (
        exploded.groupBy(TASK, *keys, "score")
        .agg(*class_count_aggs(), *sum_aggs)
        .drop(TASK)
    )


def _merge_negative_runs(
    counts: DataFrame, keys: Sequence[str], tasks: int
) -> DataFrame:
    """Sum the per-partition counts by rounded score, and merge consecutive scores that have no positives.

    The order among negatives affects no metric, so with a rare label this leaves few rows to sort.
    """
    bucket_keys = [*keys, "_cell"]
    bucket_id = F.expr(f"score div {_BUCKET_WIDTH}")
    bucketed = counts.repartition(tasks, *keys, bucket_id).withColumn(
        "_cell", bucket_id
    )
    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy("score")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    has_positives = F.col("positives") > 0
    run_keys = {
        "_hits": F.count_if(has_positives).over(running_window),
        "_is_hit": has_positives,
    }
    runs = add_up(bucketed, [*bucket_keys, "score"]).withColumns(run_keys)
    return add_up(runs, [*bucket_keys, *run_keys], maxima=["score"]).drop(
        "_cell", *run_keys
    )


def metrics_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    totals: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Compute ``ranking_metrics``, except log loss, from ``class_count_aggs`` per group and distinct score."""
    sum_aggs = build_named_expressions(**{name: f"sum({name})" for name in totals})
    return (
        _cumulative_counts_by_score(counts, keys, tasks)
        .groupBy(*keys)
        .agg(*_threshold_metrics(), *sum_aggs)
    )


def ranking_metrics(
    outcomes: DataFrame,
    keys: Sequence[str] = (),
    decimals: int | None = None,
    totals: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Compute n_rows, positives, negatives, auc, average_precision, log_loss and the sums of ``totals`` per group.

    Computed scores that should tie can differ by floating-point error; ``decimals`` rounds them for the ranking
    metrics. Log loss always uses the unrounded scores.

    Large inputs can be pre-partitioned by ``TASK`` into ``tasks`` partitions. No later stage then has larger tasks.
    """
    score = F.col("score") if decimals is None else rounded_score(decimals)
    if tasks is None:
        sum_aggs = build_named_expressions(**{name: f"sum({name})" for name in totals})
        counts = outcomes.groupBy(*keys, score.alias("score")).agg(
            *_score_aggregates(), *sum_aggs
        )
    elif decimals is None:
        raise ValueError(
            "outcomes that are dealt to tasks need decimals to be ranked at"
        )
    else:
        counts = checkpoint(
            _merge_negative_runs(
                _aggregate_per_partition(outcomes, keys, score, totals), keys, tasks
            )
        )
        tasks = choose_num_partitions(outcomes.sparkSession, counts.count())
    return _with_mean_loss(metrics_from_counts(counts, keys, ["loss", *totals], tasks))


def threshold_curve(outcomes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute true and false positives, precision, recall and false-positive rate at every distinct score."""
    metric_cols = build_named_expressions(
        precision_value="try_divide(true_positives, true_positives + false_positives)",
        recall="try_divide(true_positives, true_positives_total)",
        false_positive_rate="try_divide(false_positives, false_positives_total)",
    )
    counts = _cumulative_counts_by_score(
        outcomes.groupBy(*keys, "score").agg(*class_count_aggs()), keys
    )
    return counts.select(
        *keys,
        F.col("score").alias("threshold"),
        "true_positives",
        "false_positives",
        *metric_cols,
    )


def loss_metrics(outcomes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute n_rows, prevalence, log_loss and the loss of predicting the prevalence per group, without sorting."""
    prevalence = F.avg("label")
    return outcomes.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        prevalence.alias("prevalence"),
        F.avg(row_log_loss()).alias("log_loss"),
        cross_entropy(prevalence, prevalence).alias("constant_log_loss"),
    )


def confusion_counts(
    outcomes: DataFrame, keys: Sequence[str] = (), threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix per group, treating scores above ``threshold`` as positive predictions."""
    prediction = hard_label(F.col("score"), threshold)
    label = F.col("label")
    cells = {
        "true_positives": (1, 1),
        "false_positives": (1, 0),
        "false_negatives": (0, 1),
        "true_negatives": (0, 0),
    }
    return outcomes.groupBy(*keys).agg(
        *(
            F.count_if((prediction == predicted) & (label == actual)).alias(name)
            for name, (predicted, actual) in cells.items()
        )
    )


def evaluate(
    outcomes: DataFrame,
    keys: Sequence[str] = (),
    percents: Sequence[int] = TOP_PERCENTS,
) -> DataFrame:
    """Compute ``ranking_metrics`` and ``found_N``, the positive count in the top N percent, with a single sort."""
    sum_cols = {"rank_no": F.lit(1), "found": F.col("label")}
    ranked = running_sums(
        outcomes.select(*keys, ID, "score", "label"), keys, _ranking_order(), sum_cols
    )
    top_flags = {
        f"found_{p}": F.col("rank_no") <= top_count(F.col("rank_no_total"), p)
        for p in percents
    }
    by_score = ranked.withColumns(top_flags).groupBy(*keys, "score")
    count_aggs = build_named_expressions(
        true_positives="max(found)",
        false_positives="max(rank_no) - max(found)",
        **{name: f"count_if({name} AND label = 1)" for name in top_flags},
    )
    sum_aggs = build_named_expressions(
        **{name: f"sum({name})" for name in ("loss", *top_flags)}
    )
    return _with_mean_loss(
        by_score.agg(*_score_aggregates(), *count_aggs)
        .groupBy(*keys)
        .agg(*_threshold_metrics(), *sum_aggs)
    )


def unpivot_recall(
    metrics: DataFrame, keys: Sequence[str] = (), percents: Sequence[int] = TOP_PERCENTS
) -> DataFrame:
    """Unpivot ``evaluate`` output into one row per group and percentage, with k, top-k positives and recall."""
    variants = (
        {
            "top_percent": p,
            "k": top_count(F.col("n_rows"), p),
            "found": F.col(f"found_{p}"),
        }
        for p in percents
    )
    return (
        metrics.select(*keys, explode_variants(variants), "positives")
        .fillna(0, ["k", "found", "positives"])
        .withColumn("recall", F.try_divide("found", "positives"))
    )


def unpivot_metrics(
    metrics: DataFrame,
    keys: Sequence[str] = (),
    percents: Sequence[int] = TOP_PERCENTS,
    loss: bool = False,
) -> DataFrame:
    """Unpivot ``evaluate`` output into ``metric`` and ``metric_value`` rows, optionally including log loss."""
    # The keys are the display names used in the evaluation report.
    metric_cols = {
        "PR AUC (Average Precision)": F.col("average_precision"),
        "ROC AUC": F.col("auc"),
        **{
            f"Recall@{percent}%": F.try_divide(f"found_{percent}", "positives")
            for percent in percents
        },
        "Naive PR AUC (prevalence)": F.try_divide("positives", "n_rows"),
        **({"LogLoss": F.col("log_loss")} if loss else {}),
    }
    variants = (
        {"metric": name, "metric_value": value} for name, value in metric_cols.items()
    )
    return metrics.select(*keys, explode_variants(variants))


def top_fraction(
    scored: DataFrame, keys: Sequence[str] = (), percent: int = 10
) -> DataFrame:
    """Return the exact top ``percent`` of each group, rounded up, with a 1-based ``rank_no``. Needs no labels."""
    ranked = with_rank(scored, keys, _ranking_order())
    return ranked.where(
        F.col("rank_no") <= top_count(F.col("group_size"), percent)
    ).drop("group_size")


def reliability_curve(outcomes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the mean score and observed positive rate per score decile, numbered from the lowest scores."""
    ranked = with_rank(
        outcomes.select(*keys, ID, "score", "label"), keys, [F.asc("score"), F.asc(ID)]
    )
    by_decile = ranked.groupBy(
        *keys, F.expr("int((rank_no - 1) * 10 div group_size + 1) AS decile")
    )
    score_aggs = build_named_expressions(
        lowest="min(score)", highest="max(score)", mean_score="avg(score)"
    )
    return by_decile.agg(
        F.count("*").alias("n_rows"), *score_aggs, F.avg("label").alias("observed_rate")
    )


def tie_rates(scored: DataFrame, keys: Sequence[str], decimals: int) -> DataFrame:
    """Compute the fraction of tied score pairs and the fraction of rows with the most common score, per group."""
    score_counts = scored.groupBy(*keys, rounded_score(decimals)).agg(
        F.count("*").alias("size")
    )
    tie_aggs = build_named_expressions(
        n_scores="sum(size)",
        tied_share="try_divide(sum(size * (size - 1D)), sum(size) * (sum(size) - 1D))",
        largest_plateau_share="max(size) / sum(size)",
    )
    return score_counts.groupBy(*keys).agg(*tie_aggs)
