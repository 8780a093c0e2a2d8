"""Approximate queries with stated error bounds, for tables where exact computation is too slow."""

from pyspark.sql import DataFrame, SparkSession

from sproutcast.operators import sketches
from sproutcast.operators.metrics import BY_HORIZON, fill_missing_horizons
from sproutcast.queries.evaluation import load_scored
from sproutcast.sources.tables import load_periods, load_table


def approx_entity_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct counts of known, test and cold-start farmers, trainers and groups."""
    *past_periods, test = load_periods(spark, data_dir)
    return sketches.approx_overlap(past_periods, test)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC per horizon to within 0.001 without sorting the scores."""
    estimates = sketches.approx_auc(
        load_scored(spark, data_dir, "train_sessions"), BY_HORIZON
    )
    return fill_missing_horizons(estimates, ["positives", "negatives"])


def approx_score_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the score cutoffs for the top 5%, 10% and 20% of test sessions."""
    cutoffs = sketches.approx_cutoffs(
        load_scored(spark, data_dir, "test_sessions"), BY_HORIZON
    )
    return sketches.unpivot_cutoffs(
        fill_missing_horizons(cutoffs, ["n_rows"]), BY_HORIZON
    )


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 50 most frequent topic terms in the prior sessions without counting every rare term."""
    return sketches.approx_frequent_terms(load_table(spark, data_dir, "prior_sessions"))
