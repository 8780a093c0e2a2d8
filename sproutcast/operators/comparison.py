"""Paired statistical comparison of two models scored on the same sessions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sproutcast.functions.names import build_named_expressions
from sproutcast.functions.probability import cross_entropy
from sproutcast.operators.metrics import RANKING_DECIMALS, class_count_aggs
from sproutcast.relational.lookups import LookupTable, join_lookups
from sproutcast.relational.ordering import running_sums
from sproutcast.relational.reshape import explode_variants
from sproutcast.relational.sizing import choose_num_partitions
from sproutcast.runtime.scratch import checkpoint


def compare_scores(paired_scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ROC AUC and log loss of the ``old`` and ``new`` scores against ``label`` per group, with the
    standard errors of their differences.

    The AUC standard error uses DeLong's method, based on each session's *placement value*: the fraction of the opposite
    class it is correctly ranked against, with ties counting half. New scores are computed values, so they are rounded
    before ranking.
    """
    paired_scores = checkpoint(
        paired_scores.withColumn("_rounded", F.round("new", RANKING_DECIMALS))
    )
    ranking_cols = {"old": F.col("old"), "new": F.col("_rounded")}
    num_partitions = choose_num_partitions(
        paired_scores.sparkSession, paired_scores.count() * len(ranking_cols)
    )
    scores = paired_scores.select(
        *keys,
        "label",
        explode_variants(
            {"run": run, "score": score_col} for run, score_col in ranking_cols.items()
        ),
    )
    counts = scores.groupBy(*keys, "run", "score").agg(*class_count_aggs())
    cumulative_cols = {"hits": F.col("positives"), "misses": F.col("negatives")}
    placements = running_sums(
        counts, [*keys, "run"], [F.col("score")], cumulative_cols, num_partitions
    ).selectExpr(
        *(*keys, "run", "score"),
        "try_divide(misses - negatives / 2, misses_total) AS of_positive",
        "try_divide(hits_total - hits + positives / 2, hits_total) AS of_negative",
    )
    placement_table = LookupTable.build(placements, "run")
    for run, score in ranking_cols.items():
        join_keys = {key: F.col(key) for key in keys} | {"score": score}
        paired_scores = join_lookups(
            paired_scores,
            [
                placement_table.lookup(
                    join_keys,
                    {name: name for name in ("of_positive", "of_negative")},
                    run,
                )
            ],
        )
        metric_cols = {
            f"{run}_placement": F.expr("if(label = 1, of_positive, of_negative)"),
            f"{run}_loss": cross_entropy(F.col(run), F.col("label")),
        }
        paired_scores = paired_scores.withColumns(metric_cols).drop(
            "of_positive", "of_negative"
        )

    variance_template = "try_divide(var_samp(new_placement - old_placement) FILTER (WHERE label = {0}), count_if(label = {0}))"
    report_aggs = build_named_expressions(
        n_rows="count(*)",
        positives="count_if(label = 1)",
        auc_old="avg(old_placement) FILTER (WHERE label = 1)",
        auc_new="avg(new_placement) FILTER (WHERE label = 1)",
        auc_gap_error=f"sqrt({variance_template.format(1)} + {variance_template.format(0)})",
        log_loss_old="avg(old_loss)",
        log_loss_new="avg(new_loss)",
        loss_gap_error="try_divide(stddev_samp(new_loss - old_loss), sqrt(count(*)))",
    )
    return paired_scores.groupBy(*keys).agg(*report_aggs)
