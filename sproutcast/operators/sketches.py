"""Approximate aggregates with stated error bounds. Each needs one scan and shuffles only fixed-size sketches."""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sproutcast.functions.names import build_named_expressions
from sproutcast.functions.text import terms
from sproutcast.operators.columns import require_topic_column
from sproutcast.operators.metrics import TOP_PERCENTS
from sproutcast.operators.tfidf import VOCABULARY_SIZE
from sproutcast.relational.frequent import group_by_partition
from sproutcast.relational.reshape import (
    explode_variants,
    union_with_tag,
    union_all,
    fill_missing_keys,
)
from sproutcast.schema import ENTITIES, ORIGIN, Entity


def approx_overlap(
    past: Sequence[DataFrame],
    test: DataFrame,
    entities: Sequence[Entity] = ENTITIES,
    precision: int = 16,
) -> DataFrame:
    """Estimate the distinct counts of known, test, all, cold-start and shared entities per kind, ignoring nulls.

    HyperLogLog sketches of ``2 ** precision`` registers have a standard error of 0.4% by default. The cold-start
    and shared counts are differences, so their error is relative to the count of *all* entities.
    """
    columns = [entity.column for entity in entities]
    # Hash the values first because the sketch would skip empty strings.
    sketch_exprs = {
        e.kind: f"hll_sketch_agg(nvl2({e.column}, xxhash64({e.column}), NULL), {precision})"
        for e in entities
    }
    periods = {"past": union_all(df.select(*columns) for df in past), "test": test}
    sketches = union_with_tag(
        {
            name: group_by_partition(df).agg(*build_named_expressions(**sketch_exprs))
            for name, df in periods.items()
        }
    )
    estimates = build_named_expressions(
        n_known=f"hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE {ORIGIN} = 'past'))",
        n_test=f"hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE {ORIGIN} = 'test'))",
        n_all="hll_sketch_estimate(hll_union_agg(sketch))",
    )
    differences = build_named_expressions(
        n_cold="greatest(n_all - n_known, 0)",
        n_shared="greatest(n_known + n_test - n_all, 0)",
    )
    counts = (
        sketches.unpivot(ORIGIN, list(sketch_exprs), "entity_kind", "sketch")
        .groupBy("entity_kind")
        .agg(*estimates)
    )
    return fill_missing_keys(
        counts, "entity_kind", sketch_exprs, counts.columns[1:]
    ).select("*", *differences)


def _build_quantile_summary(
    scored: DataFrame, keys: Sequence[str], error: float
) -> tuple[DataFrame, int]:
    """Return evenly spaced score quantiles with a ``weight`` per group, and the weight equivalent to one row.

    The weighted CDF is within ``error`` of the exact CDF, regardless of skew or ties.
    A group keeps ``1 / error`` quantiles per several hundred tasks, few enough to sort in one window partition.
    """
    n_quantiles = math.ceil(1 / error)
    probabilities = F.split(
        F.lit(" ".join(str((i + 0.5) / n_quantiles) for i in range(n_quantiles))), " "
    ).cast("array<double>")
    quantiles = F.percentile_approx("score", probabilities, accuracy=4 * n_quantiles)
    summaries = group_by_partition(scored, keys).agg(
        F.count("*").alias("weight"), quantiles.alias("scores")
    )
    return (
        summaries.select(*keys, "weight", F.explode("scores").alias("score")),
        n_quantiles,
    )


def approx_auc(
    outcomes: DataFrame, keys: Sequence[str], error: float = 0.001
) -> DataFrame:
    """Compute exact class counts and ROC AUC within ``error`` per group. Each class's summary adds half the error."""
    summary, weight_per_row = _build_quantile_summary(
        outcomes, [*keys, "label"], error / 2
    )
    running_window = Window.partitionBy(*keys).orderBy("score")
    tie_window = Window.partitionBy(*keys, "score")
    negative_weight = F.sum(F.expr("weight * (1 - label)"))
    metric_aggs = build_named_expressions(
        positives=f"sum(weight * label) div {weight_per_row}",
        negatives=f"sum(weight * (1 - label)) div {weight_per_row}",
        auc="try_divide(sum(weight * label * beaten), double(sum(weight * label)) * sum(weight * (1 - label)))",
    )
    return (
        summary.withColumn(
            "beaten",
            negative_weight.over(running_window) - negative_weight.over(tie_window) / 2,
        )
        .groupBy(*keys)
        .agg(*metric_aggs)
    )


def approx_cutoffs(
    scored: DataFrame,
    keys: Sequence[str],
    percents: Sequence[int] = TOP_PERCENTS,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute ``n_rows`` and ``cutoff_N``, an observed score near the top N percent threshold, per group.

    The cutoff's rank is off by at most ``rank_error`` times the number of scores.
    """
    summary, weight_per_row = _build_quantile_summary(scored, keys, rank_error)
    group_window = Window.partitionBy(*keys)
    weight_sum = F.sum("weight")
    percent_above = (
        100
        * weight_sum.over(group_window.orderBy(F.desc("score")))
        / weight_sum.over(group_window)
    )
    cutoffs = {
        f"cutoff_{percent}": f"max(score) FILTER (WHERE percent_above >= {percent})"
        for percent in percents
    }
    aggs = build_named_expressions(
        n_rows=f"sum(weight) div {weight_per_row}", **cutoffs
    )
    return summary.withColumn("percent_above", percent_above).groupBy(*keys).agg(*aggs)


def unpivot_cutoffs(
    cutoffs: DataFrame, keys: Sequence[str], percents: Sequence[int] = TOP_PERCENTS
) -> DataFrame:
    """Unpivot ``approx_cutoffs`` output into one row per group and percentage."""
    variants = (
        {"top_percent": p, "n_rows": F.col("n_rows"), "cutoff": F.col(f"cutoff_{p}")}
        for p in percents
    )
    return cutoffs.select(*keys, explode_variants(variants))


def approx_frequent_terms(
    sessions: DataFrame, size: int = VOCABULARY_SIZE, error: float = 0.0005
) -> DataFrame:
    """Estimate the ``size`` most frequent terms. ``occurrences`` is off by at most ``error`` times the total count.

    Each task keeps a Misra-Gries summary of ``1 / error`` terms: on overflow, all counts are decremented by the
    largest evicted count. Zero-count terms may be retained, so that even uniform text yields ``size`` terms.
    """
    capacity = max(size, math.ceil(1 / error))

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = pa.schema({"term": pa.string(), "n": pa.int64()}).empty_table()
        for batch in batches:
            batch_counts = pa.table(
                pc.value_counts(batch["term"]).flatten(), schema=summary.schema
            )
            merged = (
                pa.concat_tables([summary, batch_counts])
                .group_by("term", use_threads=False)
                .aggregate([("n", "sum")])
            )
            merged = merged.sort_by([("n_sum", "descending"), ("term", "ascending")])
            decrement = merged["n_sum"][capacity] if len(merged) > capacity else 0
            summary = pa.table(
                [merged["term"], pc.subtract(merged["n_sum"], decrement)],
                schema=summary.schema,
            )[:capacity]
        yield from summary.to_batches()

    tokens = sessions.select(
        F.explode(terms(F.col(require_topic_column(sessions)))).alias("term")
    )
    by_term = tokens.mapInArrow(summarise_partition, "term string, n long").groupBy(
        "term"
    )
    return (
        by_term.agg(F.expr("greatest(sum(n), 1) AS occurrences"))
        .orderBy(F.desc("occurrences"), "term")
        .limit(size)
    )
