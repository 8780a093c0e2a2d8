"""Baseline model: a class-balanced logistic regression on one-hot encoded attributes."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutcast.models.logistic import MAX_ITERATIONS, fit_logistic
from sproutcast.operators.columns import cast_labels, require_columns
from sproutcast.operators.encoders import (
    CATEGORY_KEY,
    ModeImputer,
    ValueCounts,
    look_up_attributes,
)
from sproutcast.operators.weights import balanced_weight
from sproutcast.relational.lookups import LookupTable
from sproutcast.relational.reshape import create_literal_df
from sproutcast.runtime import files
from sproutcast.runtime.scratch import checkpoint
from sproutcast.schema import BASELINE_ATTRIBUTES, DAYS_7
from sproutcast.sources.outputs import write_table


@dataclass(frozen=True)
class BaselineModel:
    """A fitted baseline model that scores rows by summing coefficients from a lookup table."""

    imputer: ModeImputer
    coefficients: LookupTable
    intercept: float
    n_rows: int
    positives: int
    converged: bool = True

    @classmethod
    def fit(
        cls,
        sessions: DataFrame,
        label: str = DAYS_7.label,
        attributes: Sequence[str] = BASELINE_ATTRIBUTES,
        allow_one_class: bool = False,
        max_iterations: int = MAX_ITERATIONS,
    ) -> "BaselineModel":
        """Impute nulls with the mode, balance the class weights, and fit to convergence.

        Sessions are scanned once: identical rows are aggregated into one weighted example, which preserves the optimum.
        Single-class input raises ``ValueError`` or, with ``allow_one_class``, gives a model with a constant prediction.
        ``converged`` is False if the fit does not converge within ``max_iterations``.
        """
        require_columns(sessions, [*attributes, label], "the training sessions")
        labelled = cast_labels(sessions, [label])
        aggregated = checkpoint(
            labelled.groupBy(*attributes, F.col(label).alias("label")).count()
        )
        class_counts = dict(aggregated.groupBy("label").sum("count").collect())
        n_rows = sum(class_counts.values())
        positives = class_counts.get(1, 0)
        if len(class_counts) < 2 and not allow_one_class:
            raise ValueError(
                f"{label} needs both classes, but {positives} of {n_rows} sessions are positive"
            )

        value_counts = ValueCounts.of(aggregated, attributes, weight="count")
        imputer = value_counts.imputer()
        indicators = LookupTable.build(value_counts.indicators(imputer), "column_name")
        if len(class_counts) < 2:
            weights = np.zeros(indicators.n_rows)
            converged = True
            intercept = (
                math.nan if not class_counts else math.inf if positives else -math.inf
            )
        else:
            weight = F.col("count") * balanced_weight(
                F.col("label"), F.lit(n_rows), F.lit(positives)
            )
            examples = look_up_attributes(
                aggregated, imputer, indicators, "feature_index", attributes
            ).select(
                "label",
                weight.alias("weight"),
                F.array_compact("feature_index").alias("indices"),
            )
            weights, intercept, converged = fit_logistic(
                examples, indicators.n_rows, max_iterations
            )

        weights_table = pa.table(
            {
                "feature_index": np.arange(len(weights), dtype=np.int32),
                "coefficient": weights,
            }
        )
        coefficients = indicators.rows.join(
            sessions.sparkSession.createDataFrame(weights_table), "feature_index"
        )
        return cls(
            imputer,
            LookupTable.build(coefficients, "column_name"),
            intercept,
            n_rows,
            positives,
            converged,
        )

    def score(self, sessions: DataFrame, few: bool = False) -> DataFrame:
        """Add a ``probability`` column. Unseen categories contribute nothing. See ``join_lookups`` for ``few``."""
        require_columns(sessions, self.imputer.types, "the sessions")
        terms = (
            F.coalesce(F.col("coefficient")[index], F.lit(0.0))
            for index in range(len(self.imputer.types))
        )
        log_odds = sum(terms, F.lit(self.intercept))
        with_coefficients = look_up_attributes(
            sessions, self.imputer, self.coefficients, "coefficient", few=few
        )
        return with_coefficients.withColumn(
            "probability", 1 / (1 + F.exp(-log_odds))
        ).drop("coefficient")

    def odds_ratios(self) -> DataFrame:
        """Return the odds ratio of each attribute value, plus one row for the intercept."""
        coefficients = self.coefficients.rows
        n_rows = F.lit(self.n_rows).cast("bigint")
        intercept = {
            "column_name": "intercept",
            "category": "",
            "n_rows": n_rows,
            "coefficient": self.intercept,
        }
        terms = coefficients.drop("feature_index").unionByName(
            create_literal_df(coefficients.sparkSession, [intercept])
        )
        return terms.select(
            *CATEGORY_KEY, "n_rows", F.exp("coefficient").alias("odds_ratio")
        )

    def save(self, path: str) -> None:
        """Save the model to a folder. The coefficients are written last and serve as the completion marker."""
        metadata = {
            name: getattr(self, name)
            for name in ("intercept", "n_rows", "positives", "converged")
        }
        spark = self.coefficients.rows.sparkSession
        files.write_json(
            spark,
            f"{path}/baseline.json",
            {"imputer": asdict(self.imputer), **metadata},
        )
        write_table(self.coefficients.rows, f"{path}/coefficients")

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return files.is_write_complete(spark, f"{path}/coefficients")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BaselineModel":
        metadata = files.read_json(spark, f"{path}/baseline.json")
        coefficients = LookupTable.stored(
            spark.read.parquet(f"{path}/coefficients"), "column_name"
        )
        return cls(ModeImputer(**metadata.pop("imputer")), coefficients, **metadata)
